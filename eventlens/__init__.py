"""eventlens: clickstream, sensor and transaction analytics on Spark DataFrames.

The package decodes and lands event streams, computes windowed rollups and
hourly KPIs, runs configurable data-quality checks, scores anomalies, and turns
metric time series into tables of routed alerts.  Every operator is a function
from DataFrames to a DataFrame built from Spark's built-in expressions, so that
Catalyst can push filters into scans, prune columns and plan partial
aggregation.

Layout:

- ``sources``: reading tables and topics, writing lake tables and upserts.
- ``functions``: column-level helpers (event time parsing, windows, label sets).
- ``operators``: batch operators (ingest, rollups, anomalies, quality checks,
  metric series, alerts).
- ``streaming``: Structured Streaming jobs built from the same operators.
- ``plans``: ready-made queries that read a folder of tables and run one
  operator chain, with SQL statements of the same results beside them.
"""

__version__ = "0.1.0"
