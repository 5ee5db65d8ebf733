"""Restating published days after late taps."""

from __future__ import annotations

import datetime as dt
import os
from farelink.plans.rides import day_spans
from farelink.sources.tables import  scan_service_days

D = dt.date(2025, 3, 4)


def test_days_split_where_the_gap_is_too_long():
    days = [D + dt.timedelta(n) for n in (0, 1, 3, 4)]
    assert day_spans(days) == [days[:2], days[2:]]
    assert day_spans(days, 2) == [days]
    assert day_spans([]) == []


def _files(path, day):
    folder = os.path.join(path, f"service_date={day}")
    return sorted((f, os.stat(os.path.join(folder, f)).st_mtime_ns) for f in os.listdir(folder))
