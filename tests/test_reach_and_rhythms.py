"""Earliest arrivals, delays of riders, forecasts and weekly rhythms on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelink.operators import calendar, rhythms

DAY = dt.date(2025, 3, 3)
CALLS = "service_date date, block string, dep_sec int, position int, stop_id int, stop_sec int, x long, y long"


def _plain_search(calls, stations, start):
    """Arrivals by number of trips: every departure of every trip is tried again for each further trip."""
    points = {(d, s): (x, y) for d, _, _, _, s, _, x, y in calls}
    trips = defaultdict(list)
    for d, block, dep, position, stop, sec, _, _ in calls:
        trips[d, block, dep].append((position, stop, sec))
    metres = lambda a, b: math.dist(a, b) if math.dist(a, b) < 500 else None
    found = {}
    for day in {d for d, _ in points}:
        stops = {s: p for (d, s), p in points.items() if d == day}
        for station, x, y in stations:
            at = {s: start + math.ceil(m) for s, p in stops.items() if (m := metres((x, y), p)) is not None}
            best = {s: (t, 0) for s, t in at.items()}
            for n in range(1, 12):
                off = {}
                for (d, _, _), row in trips.items():
                    for p, s, on in row if d == day else []:
                        if s in best and best[s][0] <= on:
                            for q, t, sec in row:
                                if q > p and sec >= on:
                                    off[t] = min(off.get(t, sec), sec)
                for s, sec in off.items():
                    for t, p in stops.items():
                        m = 0 if s == t else metres(stops[s], p)
                        if m is not None:
                            best[t] = min(best.get(t, (math.inf, 0)), (sec + math.ceil(m), n))
            found |= {(day, station, s): b for s, b in best.items()}
    return found


TAPS = "card_id string, service_date date, service_sec int"


def _taps(card, hours, times=1):
    """Taps of a card in these hours of the week, each ``times`` times."""
    return [(card, DAY + dt.timedelta(days=h // 24), (h % 24 + 4) * 3_600 + n) for h in hours for n in range(times)]


def test_few_different_rhythms_are_groups_of_their_own(spark):
    kinds = [[0, 10], [0, 0, 10], [160], [5, 6, 7]]
    taps = [t for k, hours in enumerate(kinds) for c in range(5 - k) for t in _taps(f"{k}-{c}", hours, 1 + c)]
    got = rhythms.rider_rhythms(spark.createDataFrame(taps, TAPS)).collect()
    assert {(r.card_id[0], r.rhythm) for r in got} == {("0", 1), ("1", 2), ("2", 3), ("3", 4)}
    assert {r.card_id: r.taps for r in got} == Counter(card for card, _, _ in taps)
    assert rhythms.rider_rhythms(spark.createDataFrame([], TAPS)).collect() == []


def test_planted_rhythms_are_found_again_on_every_run(spark):
    rng = random.Random(4)
    centre = [rng.sample(range(rhythms.HOURS), 6) for _ in range(8)]
    taps = [t for k in range(8) for c in range(60 - 5 * k) for t in _taps(f"{k}-{c}", rng.choices(centre[k], k=25) + [rng.randrange(168)])]
    rows = spark.createDataFrame(taps, TAPS)
    got = {r.card_id: r.rhythm for r in rhythms.rider_rhythms(rows).collect()}
    assert {(card[0], rhythm) for card, rhythm in got.items()} == {(str(k), k + 1) for k in range(8)}
    assert got == {r.card_id: r.rhythm for r in rhythms.rider_rhythms(rows.repartition(7, "service_sec")).collect()}


def test_cards_are_in_the_group_of_the_nearest_mean(spark):
    rng = random.Random(5)
    taps = [t for c in range(700) for t in _taps(str(c), [min(167, int(rng.gauss(60, 30)) % 168) for _ in range(rng.randrange(1, 9))])]
    got = {r.card_id: r.rhythm for r in rhythms.rider_rhythms(spark.createDataFrame(taps, TAPS)).collect()}
    shares = np.zeros((700, rhythms.HOURS))
    for card, day, sec in taps:
        shares[int(card), (day - DAY).days * 24 + sec // 3_600 - 4] += 1
    shares /= shares.sum(1, keepdims=True)
    group = np.array([got[str(c)] for c in range(700)]) - 1
    means = np.stack([shares[group == g].mean(0) for g in range(8)])
    nearest = ((shares[:, None] - means) ** 2).sum(2).argmin(1)
    assert (nearest == group).mean() >= 0.99 and (np.diff(np.bincount(group)) <= 0).all()
