"""Tap ranks, journey linking and boarding chains against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import time

from farelink.config import DEFAULT
from farelink.operators import sequence
from farelink.plans.physical import store, store_taps
from farelink.sources.taps import TAP_COLUMNS

DAY = dt.date(2025, 3, 4)
SCHEMA = (
    "tap_id string, card_id string, network int, product_code string, calendar_date date, service_date date, "
    "service_sec int, declared_route int, declared_block string, device int, riders int"
)


# Cards, routes and seconds below are made up for the test.
def _tap(card, sec, route, network=33, device=1234, day=DAY):
    return (f"{card}_{day}_{sec}", card, network, "MENS", day, day, sec, route, "7", device, 1)


def _fold(taps, window=5400):
    """Journey numbers and tap types of one card-day, in time order (the rule as plain Python)."""
    out, j, anchor, used = [], 0, None, []
    for sec, route in taps:
        if (
            j > 0
            and sec - anchor[0] <= window
            and route is not None
            and anchor[1] is not None
            and route != anchor[1]
            and route not in used
        ):
            used.append(route)
            out.append((j, "Bjc"))
        else:
            j += 1
            anchor, used = (sec, route), []
            out.append((j, "Bj1"))
    return out


def _linked(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sequence.link_journeys(df).where("network = 33").orderBy("card_id", "service_sec").collect()
    return [(r.journey_no, r.tap_type) for r in got]


def test_link_journeys_worked_cases(spark):
    assert _linked(spark, [_tap("a", 30000, 1), _tap("a", 35400, 2), _tap("a", 35401, 3)]) == [
        (1, "Bj1"), (1, "Bjc"), (2, "Bj1")
    ]
    assert _linked(spark, [_tap("b", 30000, 1), _tap("b", 30060, 2), _tap("b", 30120, 1)]) == [
        (1, "Bj1"), (1, "Bjc"), (2, "Bj1")
    ]
    routes = [1, 2, 3, 2, 1]
    rows = [_tap("c", 30000 + 60 * i, r) for i, r in enumerate(routes)]
    assert _linked(spark, rows) == [(1, "Bj1"), (1, "Bjc"), (1, "Bjc"), (2, "Bj1"), (2, "Bjc")]


def test_link_journeys_null_routes_and_other_networks(spark):
    rows = [_tap("d", 30000, None), _tap("d", 30010, 5), _tap("d", 30020, None), _tap("d", 30030, 6, network=1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.service_sec: (r.journey_no, r.tap_type) for r in sequence.link_journeys(df).collect()}
    assert got == {30000: (1, "Bj1"), 30010: (2, "Bj1"), 30020: (3, "Bj1"), 30030: (None, None)}


def test_link_journeys_matches_python_fold(spark):
    rng = random.Random(7)
    rows, expect = [], {}
    for c in range(40):
        secs = sorted(rng.sample(range(20000, 90000, 30), rng.randint(1, 12)))
        taps = [(s, rng.choice([1, 2, 3, 4, None])) for s in secs]
        for (s, r), lab in zip(taps, _fold(taps)):
            rows.append(_tap(f"k{c}", s, r))
            expect[f"k{c}_{DAY}_{s}"] = lab
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.tap_id: (r.journey_no, r.tap_type) for r in sequence.link_journeys(df).collect()}
    assert got == expect


def test_tap_and_bus_sequence(spark):
    rows = [_tap("e", 30000, 1, network=1), _tap("e", 30100, 2), _tap("e", 30200, 3, network=16), _tap("e", 30300, 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.tap_seq, r.bus_seq) for r in sequence.tap_sequence(df).orderBy("service_sec").collect()]
    assert got == [(1, 0), (2, 1), (3, 0), (4, 2)]


def test_dedupe_keeps_one_per_key_and_drops_null_cards(spark):
    rows = [_tap("f", 30000, 2), _tap("f", 30000, 1), (None, None, 33, "X", DAY, DAY, 1, 1, "1", 1, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sequence.dedupe_taps(df).collect()
    assert len(got) == 1 and got[0].declared_route == 1
    assert sequence.dedupe_taps(df).columns == TAP_COLUMNS


def test_vehicle_gaps_and_chains_across_buckets(spark):
    # Seconds straddle hour buckets so the two-level scan must carry offsets between them.
    secs = [3590, 3599, 3601, 3614, 3626, 7199, 7200, 7212, 7300, 10900]
    rows = [_tap(f"g{i}", s, 1) for i, s in enumerate(secs)]
    rows.append(_tap("other", 3600, 1, device=999))
    df = spark.createDataFrame(rows, SCHEMA)
    gaps = sequence.vehicle_tap_gaps(df)
    chains = sequence.boarding_chains(gaps).where("device = 1234").orderBy("service_sec").collect()
    prev = [None] + secs[:-1]
    assert [r.vehicle_rank for r in chains] == list(range(1, len(secs) + 1))
    assert [r.prev_sec for r in chains] == prev
    expect, n = [], 0
    for s, p in zip(secs, prev):
        if p is None or s - p > DEFAULT.chain_gap:
            n += 1
        expect.append(n)
    assert [r.chain_no for r in chains] == expect


def test_new_rows_is_set_difference_with_null_equal(spark):
    inc = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a int, b string")
    ex = spark.createDataFrame([(1, None), (3, "y")], "a int, b string")
    assert [tuple(r) for r in sequence.new_rows(inc, ex).collect()] == [(2, "x")]


def test_a_very_busy_card_day_is_linked_like_a_quiet_one_and_in_little_time(spark):
    rng = random.Random(11)
    taps = [(s, rng.choice([1, 2, 3, 4, 5, None])) for s in range(14400, 14400 + 40_000)]
    start = time.monotonic()
    assert _linked(spark, [_tap("busy", s, r) for s, r in taps]) == _fold(taps)
    assert time.monotonic() - start < 30


def test_taps_of_a_card_are_shuffled_once(spark):
    """Removing repeats, ranks and journeys share one shuffle by card and day, and no part of it is read twice."""
    taps = spark.createDataFrame([_tap("a", s, 10 + s % 3, network=33 if s % 2 else 1) for s in range(9)], SCHEMA)
    linked = sequence.link_journeys(sequence.tap_sequence(sequence.dedupe_taps(taps, 4)))
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    rows = linked.collect()
    assert len(rows) == 9 and all((r.journey_no is None) == (r.network == 1) for r in rows)


def test_tap_keys_are_neither_shuffled_nor_stored(spark):
    """The key is as long as the rest of a tap, so it is made again from its parts, with the same value."""
    rows = [_tap(card, s, 10) for card in ("a", "b_1") for s in (30000, 30005, 33599, 33602, 33700)]
    taps = spark.createDataFrame(rows, SCHEMA)
    stored = []

    def keep(df):
        stored.append(df.columns)
        return store(df)

    chained = sequence.boarding_chains(store_taps(sequence.dedupe_taps(taps)), keep=keep)
    assert "tap_id" not in stored[0] and "chain_no" not in stored[0]
    assert chained._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(service_date") <= 2
    assert sorted((r.tap_id, r.chain_no) for r in chained.collect()) == sorted(
        (r[0], {30000: 1, 30005: 1, 33599: 2, 33602: 2, 33700: 3}[r[6]]) for r in rows
    )
    files = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in store_taps(taps).inputFiles()})
    assert "tap_id" not in files.columns
