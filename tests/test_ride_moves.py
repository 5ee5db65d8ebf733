"""How often rides are shuffled to find their stops, and that the stops are right. All rides below are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelink.operators import alighting, boarding
from farelink.plans.physical import store

DAY = dt.date(2025, 3, 4)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_next_taps_and_the_return_home_share_one_shuffle(spark):
    rides = spark.createDataFrame(
        [("a", "c", DAY, 1, 30000, 5, "7", 29900, 1, 1, 0, 0), ("b", "c", DAY, 2, 34000, 5, "8", 33900, 9, 1, 3000, 0)],
        "tap_id string, card_id string, service_date date, tap_seq int, service_sec int, route int, block string, dep_sec int, "
        "board_stop int, board_position int, board_x long, board_y long",
    )
    metro = spark.createDataFrame([], "tap_id string, card_id string, service_date date, tap_seq int, service_sec int, x long, y long")
    served = spark.createDataFrame(
        [(DAY, "7", 29900, 2, 2, "N", 31000, 3100, 0, 31000, "served"), (DAY, "8", 33900, 3, 2, "S", 35000, 100, 0, None, "unknown")],
        "service_date date, block string, dep_sec int, stop_id int, loop_position int, direction string, stop_sec int, x long, "
        "y long, obs_dep int, served string",
    )
    times = spark.createDataFrame([], "service_date date, block string, dep_sec int, stop_role string, position int, stop_id int")
    stops = served.select("service_date", "stop_id", "x", "y")
    plans = []

    def keep(df):
        plans.append(_plan(df))
        return store(df)

    found = alighting.alight_by_chaining(rides, rides, metro, served, times, stops, stage=keep)
    assert {r.tap_id: (r.alight_stop, r.alight_method) for r in found.collect()} == {"a": (2, 2), "b": (3, 3)}
    assert len(plans) == 1 and plans[0].count("hashpartitioning(card_id") == 1 and "hashpartitioning(tap_id" not in plans[0]


def test_rides_sure_of_their_stop_are_not_shuffled_for_chains(spark):
    rows = [("a", 1, 10, 2), ("b", 1, 11, 1), ("c", 1, None, None), ("d", 2, 12, 1), ("e", 2, None, None), ("f", None, None, None)]
    rides = spark.createDataFrame(
        [(tap, "n" * 9, DAY, 100 + i, 33, chain, 5, stop, method) for i, (tap, chain, stop, method) in enumerate(rows)],
        "tap_id string, note string, service_date date, service_sec int, device int, chain_no int, route int, stop int, method int",
    )
    board = F.struct("stop", F.lit(1).alias("position"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), "method")
    rides = store(rides.withColumn("board", board).withColumn("rule", F.lit(None).cast("int")).drop("stop", "method"))
    out = boarding.board_chains(rides)
    assert {r.tap_id: (r.board.stop, r.board.method) for r in out.collect()} == {
        "a": (10, 2), "b": (10, 4), "c": (10, 4), "d": (12, 1), "e": (12, 1), "f": (None, None)
    }
    assert "Window" not in _plan(out)
