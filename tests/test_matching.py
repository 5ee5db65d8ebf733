"""Trip matching on hand-built rides and trips: rule order, leftovers, school extras, chain override."""

from __future__ import annotations

import datetime as dt

from farelink.operators import matching

DAY = dt.date(2025, 3, 4)  # a Tuesday
THU = dt.date(2025, 3, 6)
TRIPS = (
    "service_date date, block string, route int, dep_sec int, arr_sec int, direction string, pattern int, "
    "trip_position int, period string, bus int, obs_bus int, obs_start int, obs_end int"
)
RIDES = "tap_id string, service_date date, service_sec int, declared_route int, declared_block string, device int, chain_no int"


# Trips and rides below are made up for the test.
def _trip(block, route, dep, arr, bus=None, obs_bus=None, obs=(None, None), pos=0, day=DAY):
    return (day, block, route, dep, arr, "N", 1, pos, "AM", bus, obs_bus, obs[0], obs[1])


def _match(spark, rides, trips):
    r = spark.createDataFrame(rides, RIDES)
    t = spark.createDataFrame(trips, TRIPS)
    out = matching.flatten_trip(matching.match_trips(r, t))
    return {x.tap_id: x for x in out.collect()}


def test_rule_order_beats_key_specificity(spark):
    # On trip 1 the tap fits A40 (route and block, observed times); on trip 2 it fits B31
    # (dispatched bus only, scheduled times). B31 comes first in the rule order.
    trips = [
        _trip("10", 51, 30000, 31000, bus=None, obs_bus=None, obs=(29800, 31000)),
        _trip("20", 99, 30100, 31200, bus=1234),
    ]
    got = _match(spark, [("t1", DAY, 29900, 51, "10", 1234, 1)], trips)
    assert got["t1"].match_code == "B31" and got["t1"].block == "20" and got["t1"].bus == 1234


def test_observed_bus_rules_and_lead(spark):
    trips = [_trip("10", 51, 30000, 31000, bus=1234, obs_bus=1234, obs=(30010, 31005))]
    rides = [
        ("in", DAY, 30500, 51, "10", 1234, 1),
        ("early", DAY, 29800, 51, "10", 1234, 2),
        ("other_route", DAY, 30500, 7, "10", 1234, 3),
        ("too_early", DAY, 29000, 51, "10", 1234, 4),
    ]
    got = _match(spark, rides, trips)
    assert got["in"].match_code == "A10"
    assert got["early"].match_code == "A11"
    assert got["other_route"].match_code == "A30"
    assert got["too_early"].match_code is None and got["too_early"].dep_sec is None


def test_route_only_prefers_trips_without_bus(spark):
    trips = [_trip("10", 51, 30000, 31000, bus=7777), _trip("11", 51, 30200, 31100, bus=None)]
    got = _match(spark, [("r", DAY, 30500, 51, "99", 1, None)], trips)
    assert got["r"].match_code == "D10" and got["r"].block == "11" and got["r"].bus == 1


def test_route_only_wide_lead(spark):
    trips = [_trip("10", 51, 30000, 31000, bus=7777)]
    got = _match(spark, [("r", DAY, 29500, 51, "99", 1, None)], trips)
    assert got["r"].match_code == "E11"


def test_school_extras_on_thursday_midday(spark):
    rides = [("x", THU, 45000, 550, "1", 5, None), ("y", DAY, 45000, 550, "1", 5, None), ("z", THU, 60000, 550, "1", 5, None)]
    got = _match(spark, rides, [_trip("10", 51, 30000, 31000, day=THU)])
    assert got["x"].match_code == "EXT" and got["x"].block == "EXT" and got["x"].period == "HP"
    assert got["x"].dep_sec is None and got["x"].direction == "R"
    assert got["y"].match_code is None and got["z"].match_code is None


def test_chain_moves_to_latest_trip(spark):
    trips = [
        _trip("10", 51, 30000, 31000, bus=1234, obs_bus=1234, obs=(30000, 31000)),
        _trip("11", 52, 31000, 32000, bus=1234, obs_bus=1234, obs=(31000, 32000)),
    ]
    rides = [
        ("a", DAY, 30995, 51, "10", 1234, 5),
        ("b", DAY, 31002, 52, "11", 1234, 5),
        ("c", DAY, 30500, 51, "10", 1234, 4),
    ]
    got = _match(spark, rides, trips)
    assert got["a"].match_code == "CHA" and got["a"].dep_sec == 31000
    assert got["b"].match_code == "A10" and got["c"].match_code == "A10"


def test_donor_trip_for_leftovers(spark):
    # Ride d1 matches by route and block; d2 (same route, device, block) taps 10 minutes before the
    # trip leaves, outside every lead, and borrows d1's trip.
    trips = [_trip("10", 51, 30000, 31000, pos=1)]
    rides = [("d1", DAY, 30500, 51, "10", 4321, 1), ("d2", DAY, 29000, 51, "10", 4321, 2)]
    got = _match(spark, rides, trips)
    assert got["d1"].match_code == "B40"
    assert got["d2"].match_code == "C11" and got["d2"].dep_sec == 30000


def test_every_ride_kept_once(spark):
    trips = [_trip("10", 51, 30000, 31000, bus=1234)]
    rides = [(f"k{i}", DAY, 29000 + 100 * i, 51, "10", 1234, i) for i in range(30)]
    rides.append(("nulls", DAY, None, None, None, None, None))
    got = _match(spark, rides, trips)
    assert sorted(got) == sorted(r[0] for r in rides)


def test_equal_trips_go_to_the_least_bus_of_the_trip_not_the_least_position(spark):
    trips = [_trip("10", 51, 30000, 31000, bus=9000, pos=1), _trip("10", 51, 30000, 31000, bus=8000, pos=2)]
    got = _match(spark, [("t", DAY, 30500, 51, "10", 1234, None)], trips)
    assert (got["t"].match_code, got["t"].trip_position, got["t"].bus) == ("B40", 2, 1234)


def test_rides_stay_in_place_when_a_chain_moves_to_a_later_trip(spark):
    """Chain 1 holds two departures and its rides take the later one; the others keep theirs. No ride is shuffled."""
    day = dt.date(2025, 3, 4)
    rows = [("a", day, 100, 7, 1, "A10", (50,)), ("b", day, 103, 7, 1, "A10", (90,)), ("c", day, 104, 7, 1, None, None),
            ("d", day, 500, 7, 2, "B10", (60,)), ("e", day, 105, None, 1, "D10", (10,)), ("f", day, 101, 7, None, "D10", (10,))]
    rides = spark.createDataFrame(
        rows, "tap_id string, service_date date, service_sec int, device int, chain_no int, match_code string, trip struct<dep_sec: int>"
    )
    out = matching.chain_override(rides)
    got = {r.tap_id: (r.match_code, r.trip and r.trip.dep_sec) for r in out.collect()}
    assert got == {"a": ("CHA", 90), "b": ("A10", 90), "c": (None, None), "d": ("B10", 60), "e": ("D10", 10), "f": ("D10", 10)}
    assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
