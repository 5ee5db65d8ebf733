"""Properties of the whole ride pipeline over the smallest sample feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelink.operators import sequence
from farelink.plans import jobs
from farelink.plans.rides import RIDE_COLUMNS, RideRun


@pytest.fixture(scope="module")
def finished(spark, small):
    return RideRun.from_parquet(spark, small).finished.persist()


def test_one_ride_per_home_network_tap_and_riders_kept(spark, small, finished):
    taps = sequence.dedupe_taps(
        sequence.union_taps(jobs._all_card_taps(spark, small), jobs._all_cash_taps(spark, small))
    ).where(F.col("network") == 33)
    a = finished.agg(F.count(F.lit(1)), F.countDistinct("tap_id"), F.sum("riders")).first()
    b = taps.agg(F.count(F.lit(1)), F.sum("riders")).first()
    assert a[0] == a[1] == b[0] and a[2] == b[1]
    assert finished.columns == RIDE_COLUMNS


def test_codes_and_methods_are_known_and_consistent(finished):
    codes = {r[0] for r in finished.select("match_code").distinct().collect()}
    assert {"A10", "B10"} <= codes
    assert codes <= {None, "A10", "A20", "A30", "A11", "A21", "A31", "B10", "B20", "B30", "B11", "B21", "B31", "A40",
                     "A41", "B40", "B41", "C11", "C21", "C31", "D10", "D11", "E10", "E11", "EXT", "CHA"}
    board = {r[0] for r in finished.select("board_method").distinct().collect()}
    assert {1, 2} <= board <= {None, 1, 2, 3, 4, 6}
    alight = {r[0] for r in finished.select("alight_method").distinct().collect()}
    assert {1, 2, 3} <= alight <= {None, 0, 1, 2, 3, 4, 5, 6}
    bad = finished.where(
        (F.col("alight_method").between(1, 6) & F.col("alight_stop").isNull())
        | ((F.col("alight_method") == 0) & F.col("alight_stop").isNotNull())
        | (F.col("board_method").isNotNull() & F.col("board_stop").isNull())
        | (F.col("match_code").isNull() & F.col("route").isNotNull())
    )
    assert bad.count() == 0


def test_alighting_only_after_boarding_on_the_trip(finished):
    moved = finished.where(F.col("alight_method").between(1, 5) & F.col("board_stop").isNull())
    assert moved.count() == 0
    same = finished.where(F.col("alight_stop") == F.col("board_stop"))
    assert same.count() == 0


def test_day_with_an_empty_feed_is_not_processed(spark, small):
    import datetime as dt

    from farelink.sources.tables import Feeds

    feeds = Feeds.from_parquet(spark, small)
    # Drop one day's observed stop events, as if that feed had not arrived.
    feeds = feeds.replace(observed_stop_events=feeds.observed_stop_events.where(F.trim("sdap_date") != "20250304"))
    run = RideRun(spark, feeds, dt.date(2025, 3, 3), dt.date(2025, 3, 4))
    assert run.blocked_days == [dt.date(2025, 3, 4)]
    days = {r[0] for r in run.finished.select("service_date").distinct().collect()}
    assert days == {dt.date(2025, 3, 3)}
    for taps in (run.rides, run.metro):  # taps do not need that feed and keep both days
        assert {r[0] for r in taps.select("service_date").distinct().collect()} == {dt.date(2025, 3, 3), dt.date(2025, 3, 4)}
    open_run = RideRun(spark, feeds, dt.date(2025, 3, 3), dt.date(2025, 3, 4), run.cfg.with_(complete_days_only=False))
    assert open_run.blocked_days == []


def test_two_day_run_matches_like_two_one_day_runs(spark, small):
    import datetime as dt

    from farelink.sources.tables import Feeds

    feeds = Feeds.from_parquet(spark, small)
    d1, d2 = dt.date(2025, 3, 5), dt.date(2025, 3, 6)
    cols = ["tap_id", "match_code", "bus", "block", "route", "dep_sec", "arr_sec", "trip_position", "chain_no"]
    both = RideRun(spark, feeds, d1, d2).matched.select(*cols)
    apart = RideRun(spark, feeds, d1, d1).matched.select(*cols).unionByName(
        RideRun(spark, feeds, d2, d2).matched.select(*cols)
    )
    assert both.count() > 0
    assert both.exceptAll(apart).count() == 0 and apart.exceptAll(both).count() == 0
