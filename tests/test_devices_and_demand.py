"""Clock drift, joint boarding stops, balanced matrices, card summaries, route sequences and live groups on built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from farelink.operators import  devices, sequence

DAY = dt.date(2025, 3, 3)
TAP = "tap_id string, network int, service_date date, device int, service_sec int"


def _network(spark, stays):
    """Observed trips and stop events of bus 7: one trip with these (arrival, departure) pairs."""
    trips = spark.createDataFrame([(DAY, 7, "1", 100)], "service_date date, bus int, block string, dep_sec int")
    events = spark.createDataFrame([(DAY, "1", 100, p, a, b) for p, (a, b) in enumerate(stays)], "service_date date, block string, dep_key int, position int, arr_sec int, dep_sec int")
    return trips, events


def _votes(seconds, stays, reach):
    fits = Counter(d for s in seconds for d in range(-reach, reach + 1) if any(a <= s - d <= b + 15 for a, b in stays))
    best = sorted(d for d in fits if fits[d] == max(fits.values()))
    return (best[(len(best) - 1) // 2] if best else None, len(seconds), max(fits.values(), default=0), fits[0])


@pytest.mark.parametrize("offset", [0, 40, -173])
def test_clock_drift_equals_a_count_of_every_second(spark, offset):
    rng = random.Random(offset)
    stays = [(t, t + rng.randrange(0, 40)) for t in sorted(rng.sample(range(30_000, 36_000), 25))]
    seconds = [a + rng.randrange(0, b - a + 1) + offset for a, b in stays for _ in range(2)] + [33_333, 50_000]
    taps = [(f"t{i}", 33, DAY, 7, s) for i, s in enumerate(seconds)] + [("m", 1, DAY, 7, 30_000), ("n", 33, DAY, None, 30_000), ("o", 33, DAY, 8, 30_000)]
    got = {r.device: tuple(r)[2:] for r in devices.farebox_clock_drift(spark.createDataFrame(taps, TAP), *_network(spark, stays)).collect()}
    assert got == {7: _votes(seconds, stays, 300), 8: (None, 1, 0, 0)}
    assert abs(got[7][0] - offset) < 15


def test_a_clock_put_ahead_raises_the_drift_by_as_much(spark):
    stays = [(1_000, 1_020), (1_200, 1_203), (1_500, 1_550)]
    drift = []
    for ahead in (0, 60):
        taps = [(f"t{s}", 33, DAY, 7, s + ahead) for s in (1_005, 1_201, 1_540)]
        drift.append(devices.farebox_clock_drift(spark.createDataFrame(taps, TAP), *_network(spark, stays)).first().drift_sec)
    assert drift[1] == drift[0] + 60


def test_clock_drift_keeps_one_row_for_the_taps_of_a_second(spark, monkeypatch):
    """Every tap counts, but what is stored and compared with the stays grows with the seconds and holds no keys."""
    stored = []
    monkeypatch.setattr(devices, "store", lambda df: stored.append(df) or df)
    taps = [(f"t{s}-{i}", 33, DAY, 7, s) for s in (1_005, 1_201) for i in range(50)] + [("u", 33, DAY, 7, None)]
    got = devices.farebox_clock_drift(spark.createDataFrame(taps, TAP), *_network(spark, [(1_000, 1_020), (1_200, 1_203)])).first()
    assert (got.taps, got.fitted, got.fitted_now) == (101, 100, 100)
    assert stored[0].count() == 3 and "tap_id" not in stored[0].columns


RIDE = "service_date date, route int, direction string, dep_sec int, board_stop int, alight_stop int, riders int, card_id string"
