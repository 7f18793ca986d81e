"""Data-quality checks, suites, SQL audits and quality gauges."""
