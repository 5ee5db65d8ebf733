"""The service calendar: version in force, day types, holidays and school breaks."""

from __future__ import annotations

import datetime as dt

from farelink.operators import calendar
from farelink.sources.tables import SCHEMAS


def _cal(spark, first, last, versions, holidays, breaks=()):
    v = spark.createDataFrame(versions, SCHEMAS["schedule_versions"])
    h = spark.createDataFrame(holidays, SCHEMAS["service_holidays"])
    spine = calendar.calendar_spine(spark, first, last)
    return {r.date: r for r in calendar.service_calendar(spine, v, h, breaks).collect()}


# Schedule versions and holidays below are made up for the test.
def test_versions_day_types_and_holidays(spark):
    versions = [("20250101", "20250331"), ("20250301", "20250630"), ("20250620", "20250831")]
    holidays = [("20250303", " F1 "), ("20250304", "X9")]
    got = _cal(spark, dt.date(2024, 12, 31), dt.date(2025, 6, 21), versions, holidays)
    assert got[dt.date(2024, 12, 31)].schedule_id is None
    # Two versions cover 2025-03-03; the latest start wins. It is a Monday and a holiday.
    mon = got[dt.date(2025, 3, 3)]
    assert (mon.schedule_id, mon.service_type, mon.detailed_type) == ("20250301", "FE", "F1")
    # A holiday code not starting with F changes nothing.
    assert (got[dt.date(2025, 3, 4)].service_type, got[dt.date(2025, 3, 4)].detailed_type) == ("SE", "SE")
    assert got[dt.date(2025, 3, 8)].service_type == "SA" and got[dt.date(2025, 3, 9)].service_type == "DI"
    # A version starting in June is a school-break version.
    assert got[dt.date(2025, 6, 21)].schedule_id == "20250620" and got[dt.date(2025, 6, 21)].school_break
    assert not got[dt.date(2025, 3, 5)].school_break


def test_listed_break_days(spark):
    got = _cal(spark, dt.date(2025, 3, 3), dt.date(2025, 3, 7), [("20250101", "20251231")], [],
               breaks=[dt.date(2025, 3, 5)])
    assert [d for d, r in sorted(got.items()) if r.school_break] == [dt.date(2025, 3, 5)]
    assert len(got) == 5
