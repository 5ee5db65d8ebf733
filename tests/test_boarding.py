"""Boarding rules on hand-built rides, stop times and observed events, with their edge seconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelink.operators import boarding

DAY = dt.date(2025, 3, 4)
RIDES = (
    "tap_id string, card_id string, service_date date, calendar_date date, service_sec int, wall_sec int, "
    "route int, block string, declared_block string, declared_route int, dep_sec int, direction string, "
    "device int, chain_no int"
)
STOP_TIMES = (
    "service_date date, block string, dep_sec int, route int, stop_id int, position int, stop_sec int, "
    "run_sec int, x bigint, y bigint, stop_role string"
)
EVENTS = (
    "service_date date, schedule_id string, block string, route int, dep_key int, stop_id int, position int, "
    "arr_sec int, dep_sec int, x bigint, y bigint"
)


# Rides, stops and stop events below are made up for the test.
def _ride(tap, sec, route=51, block="7", dep=30000, device=1, chain=None, card="c"):
    return (tap, card, DAY, DAY, sec, sec, route, block, block, route, dep, "N", device, chain)


def _stops(route=51, block="7", dep=30000):
    # Three stops 100 s apart, each 100 s to the next; the last has no running time.
    return [
        (DAY, block, dep, route, 101, 1, dep, 100, 0, 0, "pre"),
        (DAY, block, dep, route, 102, 2, dep + 100, 100, 1000, 0, None),
        (DAY, block, dep, route, 103, 3, dep + 200, 0, 2000, 0, "der"),
    ]


def _board(spark, rides, stop_times, events=()):
    r = spark.createDataFrame(rides, RIDES)
    st = spark.createDataFrame(stop_times, STOP_TIMES)
    ev = spark.createDataFrame(list(events), EVENTS)
    out = boarding.flatten_board(boarding.infer_boardings(r, st, ev, None))
    return {x.tap_id: (x.board_stop, x.board_method) for x in out.collect()}


def test_observed_dwell_window_and_slack(spark):
    events = [(DAY, "s", "7", 51, 30000, 102, 2, 30000, 30020, 1000, 0)]
    rides = [_ride("a", 29999, dep=None), _ride("b", 30035, dep=None), _ride("c", 30036, dep=None)]
    got = _board(spark, rides, [], events)
    assert got == {"a": (None, None), "b": (102, 2), "c": (None, None)}


def test_nearest_scheduled_stop(spark):
    got = _board(spark, [_ride("a", 30055), _ride("b", 30060)], _stops())
    assert got == {"a": (101, 1), "b": (102, 1)}


def test_before_departure_lead(spark):
    got = _board(spark, [_ride("a", 29099), _ride("b", 29100), _ride("c", 29959)], _stops())
    assert got["a"] == (None, None) and got["b"] == (101, 1) and got["c"] == (101, 1)


def test_shuttle_first_stop_then_observed_override(spark):
    events = [(DAY, "s", "7", 45, 30000, 102, 2, 30090, 30110, 1000, 0)]
    rides = [_ride("a", 30100, route=45), _ride("b", 30500, route=45)]
    got = _board(spark, rides, _stops(route=45), events)
    assert got == {"a": (102, 2), "b": (101, 6)}


def test_chain_takes_observed_stop(spark):
    events = [(DAY, "s", "7", 51, 30000, 102, 2, 30090, 30110, 1000, 0)]
    rides = [
        _ride("a", 30100, device=9, chain=3),
        _ride("b", 30130, device=9, chain=3, card="d"),
        _ride("c", 30130, device=9, chain=4, card="e"),
    ]
    got = _board(spark, rides, _stops(), events)
    assert got["a"] == (102, 2) and got["b"] == (102, 4) and got["c"] == (102, 1)


def test_one_row_per_ride(spark):
    rides = [_ride(f"k{i}", 29000 + 50 * i) for i in range(40)]
    r = spark.createDataFrame(rides, RIDES)
    st = spark.createDataFrame(_stops(), STOP_TIMES)
    ev = spark.createDataFrame([], EVENTS)
    out = boarding.infer_boardings(r, st, ev, None)
    assert out.count() == 40 and out.select(F.countDistinct("tap_id")).first()[0] == 40


def test_boardings_at_the_last_stop_move_to_the_next_trip_if_asked(spark):
    """The first ride boards where its trip ends, at stop 103. The next trip of the block leaves from stop 201 at 31000."""
    from farelink.config import DEFAULT

    rides = spark.createDataFrame([_ride("end", 30200), _ride("middle", 30100)], RIDES)
    stops = spark.createDataFrame(_stops(), STOP_TIMES)
    events = spark.createDataFrame([], EVENTS)
    handoffs = spark.createDataFrame(
        [(DAY, "7", 30000, 103, 3, 31000, 201, 1, 2010, 5)],
        "service_date date, block string, dep_sec int, last_stop int, last_position int, next_dep_sec int, next_first_stop int, "
        "next_position int, next_x bigint, next_y bigint",
    )
    for enabled, want in ((False, (30000, 103, 3, 2000)), (True, (31000, 201, 1, 2010))):
        out = boarding.infer_boardings(rides, stops, events, None, handoffs, DEFAULT.with_(terminal_correction=enabled))
        got = {r.tap_id: (r.dep_sec, r.board.stop, r.board.position, r.board.x) for r in out.collect()}
        assert got == {"end": want, "middle": (30000, 102, 2, 1000)}


def test_observed_events_are_looked_up_without_moving_the_rides(spark):
    """A ride stays one row beside the events of its hour, so its winner needs no exchange by tap."""
    rides = spark.createDataFrame([_ride("a", 30010), _ride("b", 33000)], RIDES)
    events = spark.createDataFrame([(DAY, "s", "7", 51, 30000, s, s, 30000, 30020, 0, 0) for s in (1, 2)], EVENTS)
    found = boarding.board_observed_clock(rides, events)
    assert [(r.tap_id, r.w.stop) for r in found.collect()] == [("a", 1)]
    assert "hashpartitioning(tap_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_habits_count_over_every_edge_of_time(spark):
    """One observed boarding 1 to 22 days earlier, up to 601 s off; only those within 21 days and 600 s vote."""
    stops = spark.createDataFrame(_stops(), STOP_TIMES)
    cards = [(f"{days}_{off}", days, off) for days in range(23) for off in (-601, -600, 0, 600, 601)]
    for sec in (28800, 30000):
        rides = spark.createDataFrame([_ride(c, sec, card=c) for c, _, _ in cards], RIDES).withColumns(
            {"board": boarding.empty_board(), "rule": F.lit(None).cast("int")}
        )
        past = spark.createDataFrame(
            [(c, DAY - dt.timedelta(days), sec + off, 51, "N", 103, 2) for c, days, off in cards],
            "card_id string, service_date date, service_sec int, route int, direction string, board_stop int, board_method int",
        )
        got = {r.tap_id for r in boarding.board_from_history(rides, past, stops).where("votes = 1 AND board.stop = 103").collect()}
        assert got == {c for c, days, off in cards if 1 <= days <= 21 and abs(off) <= 600}
