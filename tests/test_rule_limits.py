"""Limits of single boarding and alighting rules, on rides and stops made up for the test."""

from __future__ import annotations

import datetime as dt

from farelink.operators import alighting, boarding

DAY = dt.date(2025, 3, 3)
RIDE = (
    "tap_id string, card_id string, service_date date, tap_seq int, service_sec int, block string, dep_sec int, "
    "board_stop int, board_position int, board_x long, board_y long, alight_stop int, alight_method int"
)
METRO = "tap_id string, card_id string, service_date date, tap_seq int, service_sec int, x long, y long"
SERVED = (
    "service_date date, block string, dep_sec int, stop_id int, loop_position int, direction string, stop_sec int, "
    "x long, y long, own_trip boolean, obs_dep int, served string"
)


def _ride(tap_id, seq, sec, stop, x=0, alight=None, method=None):
    return (tap_id, "c", DAY, seq, sec, "7", 30000, stop, None if stop is None else 1, x, 0, alight, method)


def test_a_ride_pairs_with_the_very_next_tap_only(spark):
    rides = spark.createDataFrame([_ride("a", 1, 1, 10), _ride("b", 2, 2, None), _ride("c", 3, 3, 11, 50), _ride("d", 5, 9, 12)], RIDE)
    metro = spark.createDataFrame([("m", "c", DAY, 4, 5, 70, 80)], METRO)
    got = {r.tap_id: (r.next_tap_id, r.next_kind, r.next_sec, r.target_x) for r in alighting.next_tap_pairs(rides, rides, metro).collect()}
    # The tap after a has no stop, and b has none itself; nothing follows d.
    assert got == {"c": ("m", "metro", 5, 70)}


def test_the_last_ride_pairs_with_a_located_first_ride(spark):
    rides = spark.createDataFrame([_ride("a", 1, 1, 10), _ride("b", 2, 2, 11), _ride("c", 3, 3, 12)], RIDE)
    assert [(r.tap_id, r.target_stop) for r in alighting.last_first_pairs(rides).collect()] == [("c", 10)]
    nowhere = spark.createDataFrame([_ride("a", 1, 1, 10), _ride("b", 2, 2, 11), _ride("c", 3, 3, None)], RIDE)
    assert alighting.last_first_pairs(nowhere).count() == 0


def _alights(spark, kind, next_sec, served, obs_dep):
    rides = spark.createDataFrame([_ride("a", 1, 30000, 10)], RIDE)
    pairs = spark.createDataFrame([("a", kind, next_sec, 1000, 0)], "tap_id string, next_kind string, next_sec int, target_x long, target_y long")
    stops = spark.createDataFrame([(DAY, "7", 30000, 20, 5, "N", 31000, 1000, 0, True, obs_dep, served)], SERVED)
    return [(r.w_stop, r.w_method) for r in alighting.alight_next_tap(rides, pairs, stops).collect()]


def test_a_served_stop_must_be_left_before_the_next_bus_tap(spark):
    assert _alights(spark, "bus", 31001, "served", 31000) == [(20, 2)]
    assert _alights(spark, "bus", 31000, "served", 31000) == []


def test_a_stop_not_served_is_no_alighting(spark):
    assert _alights(spark, "metro", 39000, "not_served", None) == []
    assert _alights(spark, "metro", 39000, "unknown", None) == [(20, 1)]


def test_rides_under_the_least_length_are_rejected(spark):
    rides = spark.createDataFrame([_ride("a", 1, 1, 10, 0, 20, 2), _ride("b", 2, 2, 10, 0, 21, 2), _ride("c", 3, 3, 10, 0, 99, 2)], RIDE)
    stops = spark.createDataFrame([(DAY, 20, 299, 0), (DAY, 21, 300, 0)], "service_date date, stop_id int, x long, y long")
    got = {r.tap_id: (r.alight_stop, r.alight_method) for r in alighting.reject_short_ride(rides, stops).collect()}
    assert got == {"a": (None, 0), "b": (21, 2), "c": (99, 2)}


def test_events_on_the_service_clock_serve_taps_after_midnight(spark):
    rides = spark.createDataFrame(
        [(i, DAY, s, 5, "7") for i, s in (("early", 86999), ("first", 87000), ("last", 87035), ("late", 87036))],
        "tap_id string, service_date date, service_sec int, route int, block string",
    ).withColumn("board", boarding.empty_board())
    events = spark.createDataFrame(
        [(DAY, 5, "7", 10, 3, 87000, 87020, 1, 2)],
        "service_date date, route int, block string, stop_id int, position int, arr_sec int, dep_sec int, x long, y long",
    )
    got = boarding.board_observed_service(rides, events).collect()
    assert sorted(r.tap_id for r in got) == ["first", "last"] and {r.w.stop for r in got} == {10}


def test_a_stop_is_not_served_if_the_closing_trip_was_seen_without_known_stops(spark):
    """The trip at 200 closes the loop of the one at 100. It has events, but none of its stops is located."""
    from farelink.operators import network

    day = dt.date(2025, 3, 3)
    stops = "service_date date, block string, dep_sec int, stop_id int, loop_position int, src_dep_sec int, src_position int"
    downstream = spark.createDataFrame([(day, "1", 100, 7, 1, 100, 1), (day, "2", 100, 7, 1, 100, 1)], stops)
    loops = spark.createDataFrame([(day, "1", 100, 200)], "service_date date, block string, dep_sec int, next_dep_sec int")
    events = spark.createDataFrame([(day, "1", 200, 4, 250)], "service_date date, block string, dep_key int, position int, dep_sec int")
    got = network.served_stops(downstream, loops, events, events).collect()
    assert {r.block: r.served for r in got} == {"1": "not_served", "2": "unknown"}


def test_a_run_covers_days_with_cash_only(spark):
    from farelink.plans.rides import tap_day_range

    card = spark.createDataFrame([(dt.datetime(2025, 3, 4, 9),), (None,)], "dthr_operation timestamp_ntz")
    cash = spark.createDataFrame([(dt.datetime(2025, 3, 3, 3, 59),), (dt.datetime(2025, 3, 6, 4),)], "ts timestamp_ntz")
    assert tap_day_range(card) == (dt.date(2025, 3, 4), dt.date(2025, 3, 4))
    assert tap_day_range(card, cash) == (dt.date(2025, 3, 2), dt.date(2025, 3, 6))


def test_a_ride_meets_the_stops_near_its_target_without_being_copied(spark):
    """Stops 300 m apart on one trip; the target lies at 900 m, so those at 600, 900 and 1,200 m are near enough."""
    rides = spark.createDataFrame(
        [("a", DAY, "7", 100, 1, 900, 0)], "tap_id string, service_date date, block string, dep_sec int, board_position int, tx long, ty long"
    )
    stops = spark.createDataFrame(
        [(DAY, "7", 100, n, n, "N", 100 + n, 300 * n, 0) for n in range(8)],
        "service_date date, block string, dep_sec int, stop_id int, loop_position int, direction string, stop_sec int, x long, y long",
    )
    near = alighting._downstream_of(rides, stops, 500)
    assert sorted((r.stop_id, r.d2) for r in near.collect()) == [(2, 90000), (3, 0), (4, 90000)]
    assert "explode(" not in near._jdf.queryExecution().optimizedPlan().toString()
