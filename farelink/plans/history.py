"""Habit alighting where each day's habit results vote on later days.

Processing the days strictly one after another would take one pass per day. Instead every pass runs
all days at once: pass k gives each unresolved ride the habit vote of the base voters (rides resolved
by trip chaining, and earlier published rides) plus the habit results of pass k - 1 on earlier days.
Votes only come from earlier days, so after pass k the first k days are final, and a pass that changes
nothing is a fixed point. A fixed point satisfies the same day-after-day recursion as sequential
processing, which has exactly one solution, so the result equals the sequential one. In practice the
chains of habit-on-habit votes are short and two or three passes settle it. Each pass is materialised,
so the plan does not grow with the number of passes. A card's votes never leave its own
(card, boarding stop, direction) join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.operators import alighting
from farelink.plans.physical import store

VOTER_COLUMNS = [
    "card_id", "service_date", "service_sec", "board_stop", "direction", "route", "declared_route",
    "alight_stop", "alight_method",
]


def _changed(a: DataFrame, b: DataFrame) -> int:
    """Number of rides whose alighting stop or method differs between two passes."""
    x = a.select("tap_id", F.col("alight_stop").alias("s1"), F.col("alight_method").alias("m1"))
    y = b.select("tap_id", F.col("alight_stop").alias("s2"), F.col("alight_method").alias("m2"))
    same = F.col("s1").eqNullSafe(F.col("s2")) & F.col("m1").eqNullSafe(F.col("m2"))
    return x.join(y, "tap_id", "full").where(~same).count()


def habit_until_stable(
    chained: DataFrame,
    downstream: DataFrame,
    stops_by_day: DataFrame,
    history: DataFrame | None,
    cfg,
) -> DataFrame:
    """Rides after chaining and rejects (all days) -> rides after recursive habit alighting.

    Passes repeat until one changes nothing. Votes only come from earlier days, so each pass settles one more
    day at least.
    """
    base = store(chained)
    voters = base.select(*VOTER_COLUMNS).where(F.col("alight_method").isNotNull() & ~F.col("alight_method").isin(0, 5))
    if history is not None:
        voters = voters.unionByName(history.select(*VOTER_COLUMNS).where(F.col("alight_method").isNotNull()))
    voters = store(voters)
    current = store(alighting.alight_by_habit(base, voters, downstream, stops_by_day, cfg, habit_votes=True))
    while True:
        own = current.where(F.col("alight_method") == 5).select(*VOTER_COLUMNS)
        nxt = store(
            alighting.alight_by_habit(base, voters.unionByName(own), downstream, stops_by_day, cfg, habit_votes=True)
        )
        if _changed(current, nxt) == 0:
            return nxt
        current = nxt


def alight_day_by_day(run, history: DataFrame | None) -> DataFrame:
    """``RideRun`` alighting with recursive habit votes (``recursive_history=True``)."""
    chained = alighting.alight_by_chaining(
        alighting.narrow_rides(run.boarded), run.taps, run.metro, run.served, run.stop_times, run.stops_by_day,
        run.cfg, stage=run._keep,
    )
    out = habit_until_stable(chained, run.served, run.stops_by_day, history, run.cfg)
    return alighting.join_alightings(run.boarded, out)
