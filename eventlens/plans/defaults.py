"""Default parameters of the ready-made queries.

Reports that look back from a point in time take it as ``as_of``; the default
lies inside the two weeks the stored tables cover (3-17 March 2025, UTC), so
every trailing window has data.
"""

from __future__ import annotations

from datetime import datetime, timezone

AS_OF = datetime(2025, 3, 10, 12, 30, tzinfo=timezone.utc)
AS_OF_SQL = "TIMESTAMPTZ '2025-03-10 12:30:00+00'"
