"""Which service days are settled and due for publication, on built sets of days."""

from __future__ import annotations

import datetime as dt

from farelink.operators.reports import pending_service_days


def _days(spark, days):
    return spark.createDataFrame([(d,) for d in days], "service_date date")


def _pending(spark, taps, published, as_of):
    pub = None if published is None else _days(spark, published)
    out = pending_service_days(_days(spark, taps), pub, as_of, 15)
    return sorted(r.service_date for r in out.collect())


D = dt.date(2025, 3, 1)


def _d(n):
    return D + dt.timedelta(days=n)


def test_nothing_published_takes_days_up_to_newest_minus_lag(spark):
    taps = [_d(i) for i in range(30)]
    assert _pending(spark, taps, None, _d(100)) == [_d(i) for i in range(15)]
    # The run date bounds the days too.
    assert _pending(spark, taps, None, _d(20)) == [_d(i) for i in range(6)]


def test_waits_until_newest_tap_is_far_enough_ahead(spark):
    taps = [_d(i) for i in range(30)]
    # Newest tap 29, published up to 20: 9 days apart, so nothing is due.
    assert _pending(spark, taps, [_d(i) for i in range(21)], _d(100)) == []
    # Published up to day 9, 20 days behind the newest tap: unpublished days up to 29 - 15 = 14 are due.
    assert _pending(spark, taps, [_d(i) for i in range(10)], _d(100)) == [_d(i) for i in range(10, 15)]


def test_new_year_eve_releases_the_wait(spark):
    eve = dt.date(2025, 12, 31)
    taps = [eve - dt.timedelta(days=i) for i in range(40)]
    published = [eve - dt.timedelta(days=i) for i in range(20, 40)]
    got = _pending(spark, taps, published, dt.date(2026, 3, 1))
    assert got == [eve - dt.timedelta(days=i) for i in range(19, 14, -1)]


def test_recent_publication_blocks_until_it_settles(spark):
    taps = [_d(i) for i in range(40)]
    published = [_d(i) for i in range(10)]
    # Newest published day is 9; the run date is less than 15 days after it.
    assert _pending(spark, taps, published, _d(20)) == []


def test_late_taps_count_from_the_day_close(spark):
    from farelink.operators.reports import late_tap_arrivals
    from farelink.sources.tables import SCHEMAS

    tapped = dt.datetime(2025, 3, 4, 9, 0, 0)
    close = dt.datetime(2025, 3, 5, 4, 0, 0)
    received = [close, close + dt.timedelta(seconds=1), close + dt.timedelta(days=15),
                close + dt.timedelta(days=15, seconds=1), None]
    # Tap rows below are made up for the test; only the two times matter.
    rows = [(33, "1", "MENS", tapped, "7", "51", "331234", "0", r) for r in received]
    rows.append((33, "1", "MENS", None, "7", "51", "331234", "0", close))
    got = late_tap_arrivals(spark.createDataFrame(rows, SCHEMAS["card_taps"]), 15).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.service_date, r.taps, r.late, r.settled_late) == (dt.date(2025, 3, 4), 4, 3, 1)
    assert r.last_received == close + dt.timedelta(days=15, seconds=1)
