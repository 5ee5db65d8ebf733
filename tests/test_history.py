"""Habit alighting where habit results vote on later days: all-days passes equal day-by-day processing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelink.config import DEFAULT
from farelink.operators import alighting
from farelink.plans.history import VOTER_COLUMNS, habit_until_stable

D0 = dt.date(2025, 3, 3)
RIDES = (
    "tap_id string, card_id string, service_date date, service_sec int, board_stop int, board_position int, "
    "direction string, route int, declared_route int, block string, dep_sec int, alight_stop int, "
    "alight_method int, board_x bigint, board_y bigint"
)


# Cards and rides below are made up for the test.
def _ride(card, day, stop=None, method=None, sec=30100):
    d = D0 + dt.timedelta(days=day)
    return (f"{card}_{d}_{sec}", card, d, sec, 1, 1, "N", 51, 51, "B", 30000, stop, method, 0, 0)


def _frames(spark, rides):
    days = sorted({r[2] for r in rides})
    downstream = spark.createDataFrame(
        [(d, "B", 30000, s, p) for d in days for s, p in ((1, 1), (2, 2), (3, 3))],
        "service_date date, block string, dep_sec int, stop_id int, loop_position int",
    )
    stops = spark.createDataFrame(
        [(d, s, x, 0) for d in days for s, x in ((1, 0), (2, 1000), (3, 2000))],
        "service_date date, stop_id int, x bigint, y bigint",
    )
    return spark.createDataFrame(rides, RIDES), downstream, stops


def _sequential(rides, downstream, stops, cfg):
    """The days one after another, each seeing every earlier day's final result."""
    days = sorted(r.service_date for r in rides.select("service_date").distinct().collect())
    voters = rides.where(F.col("alight_method").isNotNull() & ~F.col("alight_method").isin(0, 5)).select(*VOTER_COLUMNS)
    done = {}
    for d in days:
        today = rides.where(F.col("service_date") == F.lit(d))
        out = alighting.alight_by_habit(today, voters, downstream, stops, cfg, habit_votes=True)
        for r in out.collect():
            done[r.tap_id] = (r.alight_stop, r.alight_method)
        voters = voters.unionByName(out.where(F.col("alight_method") == 5).select(*VOTER_COLUMNS))
    return done


def test_habit_chain_over_days(spark):
    cfg = DEFAULT.with_(history_days=1)
    rides = [_ride("c", 0, 2, 2), _ride("c", 1), _ride("c", 2), _ride("c", 3), _ride("e", 1), _ride("e", 2, 3, 2),
             _ride("e", 3)]
    r, ds, st = _frames(spark, rides)
    got = {x.tap_id: (x.alight_stop, x.alight_method) for x in habit_until_stable(r, ds, st, None, cfg).collect()}
    assert got == _sequential(r, ds, st, cfg)
    c = {k: v for k, v in got.items() if k.startswith("c_")}
    # Each day only sees the day before, so days 2 and 3 are resolved only through habit-on-habit votes.
    assert sorted(c.values()) == [(2, 2), (2, 5), (2, 5), (2, 5)]
    assert got[f"e_{D0 + dt.timedelta(days=1)}_30100"] == (None, None)
    assert got[f"e_{D0 + dt.timedelta(days=3)}_30100"] == (3, 5)


def test_plain_habit_ignores_habit_votes(spark):
    cfg = DEFAULT.with_(history_days=1)
    r, ds, st = _frames(spark, [_ride("c", 0, 2, 2), _ride("c", 1), _ride("c", 2)])
    out = alighting.alight_by_habit(r, r, ds, st, cfg)
    got = sorted((x.service_date, x.alight_method) for x in out.collect())
    assert got == [(D0, 2), (D0 + dt.timedelta(days=1), 5), (D0 + dt.timedelta(days=2), None)]


def test_band_join_pairs_each_match_once(spark):
    from farelink.plans.physical import band_join

    pts = spark.createDataFrame([("a", 1000), ("a", 1599), ("a", 2400), ("b", 0)], "k string, t int")
    oth = spark.createDataFrame([("a", 400), ("a", 1000), ("a", 1600), ("a", 3001), ("b", 600), ("b", 601)], "k string, h int")
    got = sorted(tuple(r) for r in band_join(pts, oth, ["k"], "t", "h", 600).select("k", "t", "h").collect())
    expect = sorted(
        (k, t, h) for k, t in [("a", 1000), ("a", 1599), ("a", 2400), ("b", 0)]
        for k2, h in [("a", 400), ("a", 1000), ("a", 1600), ("a", 3001), ("b", 600), ("b", 601)]
        if k == k2 and abs(t - h) <= 600
    )
    assert got == expect


def test_votes_reach_back_three_weeks_and_ten_minutes(spark):
    cases = {"today": (0, 0), "first": (1, 0), "last": (21, 0), "old": (22, 0), "edge": (5, 600), "late": (5, 601)}
    day = 30
    rides = [_ride(card, day) for card in cases]
    rides += [_ride(card, day - age, stop=3, method=2, sec=30100 + (gap or 1)) for card, (age, gap) in cases.items()]
    frame, downstream, _ = _frames(spark, rides)
    out = alighting.alight_from_history(frame.where("alight_method IS NULL"), frame, downstream)
    assert {r.tap_id.split("_")[0] for r in out.collect()} == {"first", "last", "edge"}


def test_next_day_pairs_take_the_last_located_ride_only_if_it_is_open(spark):
    def ride(card, day, seq, stop, method):
        return (f"{card}{day}{seq}", card, D0 + dt.timedelta(days=day), seq, stop, 10, 20, method)

    rows = [
        ride("a", 0, 1, 5, 2), ride("a", 0, 2, 5, None), ride("a", 0, 3, 6, 2), ride("a", 1, 1, 7, 2),
        ride("b", 0, 1, 5, 2), ride("b", 0, 2, 6, None), ride("b", 0, 3, None, None), ride("b", 1, 1, 7, 2),
    ]
    rides = spark.createDataFrame(
        rows, "tap_id string, card_id string, service_date date, tap_seq int, board_stop int, board_x bigint, board_y bigint, alight_method int"
    )
    assert [r.tap_id for r in alighting.next_day_pairs(rides).collect()] == ["b02"]
