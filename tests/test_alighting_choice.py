"""Choosing one alighting stop among candidates of both directions of a loop."""

from __future__ import annotations

from farelink.operators.alighting import choose_alighting

CANDS = "tap_id string, stop_id int, loop_position int, direction string, x bigint, y bigint, d2 bigint"


def _choose(spark, rows):
    return {r.tap_id: r.alight_stop for r in choose_alighting(spark.createDataFrame(rows, CANDS)).collect()}


def test_single_direction_takes_nearest(spark):
    rows = [("a", 1, 3, "N", 0, 0, 400), ("a", 2, 4, "N", 10, 0, 100), ("a", 3, 5, "N", 20, 0, 900)]
    assert _choose(spark, rows) == {"a": 2}


def test_twins_close_together_take_first_reached(spark):
    # Nearest stops of the two directions are 50 m apart: the one reached first wins, though farther.
    rows = [("b", 10, 9, "N", 1000, 0, 2500), ("b", 20, 4, "S", 1050, 0, 10000)]
    assert _choose(spark, rows) == {"b": 20}


def test_far_apart_take_nearer_to_target(spark):
    rows = [("c", 10, 9, "N", 1000, 0, 2500), ("c", 20, 4, "S", 1500, 0, 10000)]
    assert _choose(spark, rows) == {"c": 10}


def test_ties_break_on_position_then_stop(spark):
    rows = [("d", 7, 6, "N", 0, 0, 100), ("d", 5, 6, "N", 0, 0, 100), ("d", 9, 2, "N", 0, 0, 100)]
    assert _choose(spark, rows) == {"d": 9}


def test_twin_radius_edge(spark):
    # Target at the origin; the outbound best at (150, 0) is reached first, the inbound one later.
    twins = [("e", 1, 3, "O", 150, 0, 22500), ("e", 2, 8, "I", 50, 0, 2500)]
    apart = [("f", 1, 3, "O", 150, 0, 22500), ("f", 2, 8, "I", 49, 0, 2401)]
    assert _choose(spark, twins + apart) == {"e": 1, "f": 2}
