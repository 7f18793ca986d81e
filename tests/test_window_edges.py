"""Rollups where rows sit on window bounds, repeat, or lack a user, a price or a quantity."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from eventlens.operators import rollups

HOUR = datetime(2025, 3, 3, 11)
TICK = timedelta(microseconds=1)


def test_previous_hour_is_a_utc_hour():
    half_past = timezone(timedelta(hours=5, minutes=30))
    start, end = rollups.previous_hour(datetime(2025, 3, 10, 18, tzinfo=half_past))  # 12:30 UTC
    assert (start, end) == (datetime(2025, 3, 10, 11, tzinfo=timezone.utc), datetime(2025, 3, 10, 12, tzinfo=timezone.utc))
