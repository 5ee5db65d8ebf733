"""Alighting-stop inference by trip chaining, the return home and habit, with plausibility rejects.

Methods: 0 rejected, 1 next metro tap, 2 next bus tap, 3 return home, 4 next day, 5 habit,
6 shuttle; NULL unresolved. Candidates are the downstream stops of the ride's trip (its own stops
after the boarding rank plus those of the trip closing its loop) within a radius of a target point.
All pairings are equality joins on (card, day, rank) or the trip key; nothing pairs all rides of a
group with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.plans.physical import broadcast_if_small, gathered, recent_join
from farelink.plans.physical import store as materialize


#: Up to this many trips or stops of a day are sent to every task; more are joined by their keys.
_SMALL = 1_000_000


def _open() -> Column:
    """Rides that could still get an alighting stop."""
    return F.col("alight_method").isNull() & F.col("board_stop").isNotNull()


def _take(rides: DataFrame, stop: Column, method: Column) -> DataFrame:
    """Set the alighting of rides without one where ``stop`` is known."""
    takes = F.col("alight_method").isNull() & stop.isNotNull()
    return rides.withColumns({
        "alight_stop": F.when(takes, stop).otherwise(F.col("alight_stop")),
        "alight_method": F.when(takes, method).otherwise(F.col("alight_method")),
    })


def apply_alight(rides: DataFrame, winners: DataFrame) -> DataFrame:
    """Fill (alight_stop, alight_method) from winners (tap_id, w_stop, w_method) on rides with NULL method."""
    j = rides.join(winners.select("tap_id", "w_stop", "w_method"), "tap_id", "left")
    take = F.col("w_method").isNotNull() & F.col("alight_method").isNull()
    return (
        j.withColumn("alight_stop", F.when(take, F.col("w_stop")).otherwise(F.col("alight_stop")))
        .withColumn("alight_method", F.when(take, F.col("w_method")).otherwise(F.col("alight_method")))
        .drop("w_stop", "w_method")
    )


_TRIP = ["service_date", "block", "dep_sec"]


def _last_stops(stop_times: DataFrame) -> DataFrame:
    last = stop_times.where(F.col("stop_role") == "der").groupBy(*_TRIP).agg(F.min(F.struct("position", "stop_id")).alias("_last"))
    return broadcast_if_small(last, _SMALL)


def alight_shuttle(rides: DataFrame, stop_times: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Shuttle routes: the matched trip's last stop (role 'der'); method 6."""
    r = rides.where(F.col("route").isin(list(cfg.shuttle_routes)) & F.col("dep_sec").isNotNull()).select("tap_id", *_TRIP)
    return r.join(_last_stops(stop_times), _TRIP, "inner").select(
        "tap_id", F.col("_last.stop_id").alias("w_stop"), F.lit(6).alias("w_method")
    )


def _choose(rides: DataFrame, cfg: RideConfig) -> DataFrame:
    """Add as ``_won`` one of each ride's candidates ``_near`` (stop_id, loop_position, direction, x, y, d2).

    Per direction the best is the least d2, then position, then stop. One direction wins outright. With
    two, if their bests are within ``twin_radius`` of each other the one reached first (smaller loop
    position) wins, else the one nearer the target (then position).
    """
    ranked = F.transform("_near", lambda c: F.struct(*[
        c[f].alias(f) for f in ("d2", "loop_position", "stop_id", "x", "y", "direction")
    ]))
    other_way = lambda c: ~c["direction"].eqNullSafe(F.col("_a.direction"))
    r = rides.withColumn("_a", F.array_min(ranked)).withColumn("_b", F.array_min(F.filter(ranked, other_way)))
    a, b = F.col("_a"), F.col("_b")
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    twins = F.coalesce((dx * dx + dy * dy) <= cfg.twin_radius * cfg.twin_radius, F.lit(False))
    return r.withColumn("_won", F.when(twins & (a["loop_position"] > b["loop_position"]), b).otherwise(a)).drop("_a", "_b")


def choose_alighting(cands: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """One stop per ride from (tap_id, stop_id, loop_position, direction, x, y, d2), as ``_choose`` picks it."""
    near = F.collect_list(F.struct("stop_id", "loop_position", "direction", "x", "y", "d2"))
    return _choose(cands.groupBy("tap_id").agg(near.alias("_near")), cfg).select(
        "tap_id", F.col("_won.stop_id").alias("alight_stop"), F.col("_won.loop_position").alias("loop_position")
    )


def _stops_of_trips(downstream: DataFrame) -> DataFrame:
    fields = ["stop_id", "loop_position", "direction", "stop_sec", "x", "y", *[c for c in ("obs_dep", "served") if c in downstream.columns]]
    return gathered(downstream, {c: F.col(c) for c in _TRIP}, fields)


def _with_near(rides: DataFrame, trips: DataFrame, radius: int, fits=None) -> DataFrame:
    """Add as ``_near`` the downstream stops of the ride's trip strictly after its boarding rank and within ``radius``
    metres of the ride's target (tx, ty), with the squared distance ``d2``. ``fits`` (optional) tests a stop further.

    The stops of a trip are gathered in one row of ``trips``, so a ride is moved at most once to meet them.
    """
    dx, dy = (lambda s: s["x"] - F.col("tx")), (lambda s: s["y"] - F.col("ty"))
    d2 = lambda s: dx(s) * dx(s) + dy(s) * dy(s)
    close = lambda s: (s["loop_position"] > F.col("board_position")) & (d2(s) < radius * radius)
    near = F.filter("stops", close if fits is None else lambda s: close(s) & F.coalesce(fits(s), F.lit(False)))
    found = rides.join(trips, _TRIP, "left").withColumn("_near", near)
    return found.withColumn("_near", F.transform("_near", lambda s: s.withField("d2", d2(s)))).drop("stops")


def _downstream_of(rides: DataFrame, downstream: DataFrame, radius: int) -> DataFrame:
    """Ride x stop for the stops that ``_with_near`` finds."""
    return _with_near(rides, _stops_of_trips(downstream), radius).select(*rides.columns, F.inline("_near"))


def _with_next_tap(rides: DataFrame, metro: DataFrame) -> DataFrame:
    """Add as ``_next`` the card's next tap of the day (tap_seq + 1) to each ride, when that tap is a metro tap (target:
    the station) or a ride with a boarding stop (target: that stop). Rides are shuffled once, by card and day."""
    stations = metro.select(
        "tap_id", "card_id", "service_date", "tap_seq", "service_sec", F.col("x").cast("long").alias("board_x"),
        F.col("y").cast("long").alias("board_y"), F.lit("metro").alias("_kind"),
    )
    r = rides.withColumn("_kind", F.when(F.col("board_stop").isNotNull(), F.lit("bus")))
    taps = r.unionByName(stations, allowMissingColumns=True).repartition("card_id", "service_date")
    tap = F.when(F.col("_kind").isNotNull(), F.struct(
        "tap_seq", F.col("tap_id").alias("next_tap_id"), F.col("_kind").alias("next_kind"), F.col("service_sec").alias("next_sec"),
        F.col("board_x").alias("target_x"), F.col("board_y").alias("target_y"),
    ))
    following = F.lead(tap).over(Window.partitionBy("card_id", "service_date").orderBy("tap_seq"))
    found = taps.withColumn("_next", following).where(F.col("_kind").isNull() | (F.col("_kind") == "bus"))
    return found.withColumn("_next", F.when(F.col("_next.tap_seq") == F.col("tap_seq") + 1, F.col("_next"))).drop("_kind")


def next_tap_pairs(rides: DataFrame, taps: DataFrame, metro: DataFrame) -> DataFrame:
    """Pair each ride having a boarding stop with the card's next tap of the day, as ``_with_next_tap`` finds it."""
    columns = ["tap_id", "card_id", "service_date", "tap_seq", "service_sec", "board_stop", "board_x", "board_y"]
    return _with_next_tap(rides.select(*columns), metro).where("board_stop IS NOT NULL AND _next IS NOT NULL").select(
        "tap_id", *[f"_next.{c}" for c in ("next_tap_id", "next_kind", "next_sec", "target_x", "target_y")]
    )


def _at_next_tap(rides: DataFrame, trips: DataFrame, cfg: RideConfig) -> DataFrame:
    """Add ``_near`` and ``_won`` for the target (tx, ty) of a next tap (next_kind, next_sec).

    A candidate must be within ``alight_radius`` of the target and reachable in time: a served stop
    needs t2 > observed departure (- ``metro_lead`` before a metro tap); a stop of unknown service
    needs t2 > scheduled time - ``metro_lead`` / ``bus_lead``; a stop not served is out.
    """
    metro, t2 = F.col("next_kind") == "metro", F.col("next_sec")

    def timely(s: Column) -> Column:
        served = t2 > s["obs_dep"] - F.when(metro, cfg.metro_lead).otherwise(0)
        unknown = t2 > s["stop_sec"] - F.when(metro, cfg.metro_lead).otherwise(cfg.bus_lead)
        return F.when(s["served"] == "served", served).when(s["served"] == "unknown", unknown)

    return _choose(_with_near(rides, trips, cfg.alight_radius, timely), cfg)


def _next_method() -> Column:
    return F.when(F.col("next_kind") == "metro", 1).otherwise(2)


def alight_next_tap(
    rides: DataFrame, pairs: DataFrame, served: DataFrame, cfg: RideConfig = DEFAULT, kind: str | None = None
) -> DataFrame:
    """Alighting before the next metro tap (method 1) or the next located bus ride (method 2)."""
    p = pairs if kind is None else pairs.where(F.col("next_kind") == kind)
    r = rides.where(_open()).select("tap_id", *_TRIP, "board_position").join(
        p.select("tap_id", "next_kind", "next_sec", F.col("target_x").alias("tx"), F.col("target_y").alias("ty")), "tap_id"
    )
    return _at_next_tap(r, _stops_of_trips(served), cfg).where("_won IS NOT NULL").select(
        "tap_id", F.col("_won.stop_id").alias("w_stop"), _next_method().alias("w_method")
    )


def last_first_pairs(rides: DataFrame) -> DataFrame:
    """Pair the card's last bus ride of the day (greatest tap_seq > 1 without alighting) with its
    first ride (tap_seq = 1), both with boarding stops; target is the first boarding stop."""
    keys = ["card_id", "service_date"]
    last = rides.where((F.col("tap_seq") > 1) & F.col("alight_stop").isNull()).groupBy(*keys).agg(
        F.max(F.struct("tap_seq", "tap_id", F.col("board_stop").alias("bs"))).alias("l")
    ).where(F.col("l.bs").isNotNull())
    first = rides.where((F.col("tap_seq") == 1) & F.col("board_stop").isNotNull()).select(
        *keys, F.col("tap_id").alias("first_tap_id"), F.col("board_stop").alias("target_stop"),
        F.col("board_x").alias("target_x"), F.col("board_y").alias("target_y"),
    )
    return last.join(first, keys, "inner").select(
        F.col("l.tap_id").alias("tap_id"), "first_tap_id", "target_stop", "target_x", "target_y"
    )


def alight_toward(rides: DataFrame, pairs: DataFrame, downstream: DataFrame, method: int, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Nearest downstream stop to a target (return home, next day): no time or service test."""
    r = rides.where(_open()).select("tap_id", *_TRIP, "board_position").join(pairs.select("tap_id", F.col("target_x").alias("tx"), F.col("target_y").alias("ty")), "tap_id")
    found = _choose(_with_near(r, _stops_of_trips(downstream), cfg.alight_radius), cfg).where("_won IS NOT NULL")
    return found.select("tap_id", F.col("_won.stop_id").alias("w_stop"), F.lit(method).alias("w_method"))


def next_day_pairs(rides: DataFrame) -> DataFrame:
    """The card's last located ride of day D, if it has no alighting, paired with its first ride of D + 1."""
    keys = ["card_id", "service_date"]
    last = rides.where(F.col("board_stop").isNotNull()).groupBy(*keys).agg(
        F.max(F.struct("tap_seq", "tap_id", F.col("alight_method").isNull().alias("open"))).alias("l")
    ).where("l.open")
    first = rides.where((F.col("tap_seq") == 1) & F.col("board_stop").isNotNull()).select(
        "card_id", F.date_sub("service_date", 1).alias("service_date"), F.col("board_x").alias("target_x"),
        F.col("board_y").alias("target_y"),
    )
    return last.join(first, keys, "inner").select(F.col("l.tap_id").alias("tap_id"), "target_x", "target_y")


def reject_same_stop(rides: DataFrame) -> DataFrame:
    """An alighting at the boarding stop itself becomes method 0 with no stop."""
    same = F.coalesce(F.col("alight_stop") == F.col("board_stop"), F.lit(False))
    return rides.withColumn("alight_method", F.when(same, F.lit(0)).otherwise(F.col("alight_method"))).withColumn(
        "alight_stop", F.when(same, F.lit(None).cast("int")).otherwise(F.col("alight_stop"))
    )


def reject_short_ride(rides: DataFrame, stops_by_day: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """An alighting under ``minimum_ride`` metres from the boarding point becomes method 0 with no stop.
    Alighting coordinates come from the stops in force that day; unknown coordinates change nothing."""
    s = stops_by_day.groupBy("service_date", F.col("stop_id").alias("alight_stop")).agg(
        F.min(F.struct("x", "y")).alias("ac")
    )
    j = rides.join(broadcast_if_small(s, _SMALL), ["service_date", "alight_stop"], "left")
    dx = F.col("ac.x") - F.col("board_x")
    dy = F.col("ac.y") - F.col("board_y")
    short = F.coalesce((dx * dx + dy * dy) < cfg.minimum_ride * cfg.minimum_ride, F.lit(False))
    return (
        j.withColumn("alight_method", F.when(short, F.lit(0)).otherwise(F.col("alight_method")))
        .withColumn("alight_stop", F.when(short, F.lit(None).cast("int")).otherwise(F.col("alight_stop")))
        .drop("ac")
    )


def alight_from_history(
    rides: DataFrame, history: DataFrame, downstream: DataFrame, cfg: RideConfig = DEFAULT, habit_votes: bool = False
) -> DataFrame:
    """The card's habit: the stop it alighted at most often from the same boarding stop and direction,
    within ``history_tol`` seconds, over the previous ``history_days`` days, with agreeing routes.
    Rejected (0) results never vote; habit (5) results vote only with ``habit_votes``. The voted stop
    must be downstream of today's boarding (``alight_check='boarding'`` instead requires the boarding
    stop on today's trip). Most votes, then least stop. Method 5; winners carry ``votes``."""
    r = rides.where(_open()).select(
        "tap_id", "card_id", "service_date", "service_sec", "board_stop", "board_position", "direction", "route",
        "declared_route", "block", "dep_sec",
    )
    excluded = [0] if habit_votes else [0, 5]
    h = history.where(
        F.col("alight_method").isNotNull() & ~F.col("alight_method").isin(*excluded) & F.col("alight_stop").isNotNull()
    ).select(
        "card_id", "board_stop", "direction", F.col("service_date").alias("h_date"), F.col("service_sec").alias("h_sec"),
        F.col("route").alias("h_route"), F.col("declared_route").alias("h_declared"), F.col("alight_stop").alias("stop_id"),
    )
    agree = (
        (F.col("h_route") == F.col("route")) | (F.col("h_route") == F.col("declared_route"))
        | (F.col("h_declared") == F.col("route"))
    )
    votes = (
        recent_join(r, h, ["card_id", "board_stop", "direction"], cfg.history_tol, cfg.history_days)
        .where(F.coalesce(agree, F.lit(False)))
        .groupBy("tap_id", "stop_id")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    # Only the voted stops are looked up on today's trip, not every stop of the trip.
    trip = r.select("tap_id", "service_date", "block", "dep_sec", "board_stop", "board_position")
    if cfg.alight_check == "boarding":
        ds = downstream.select("service_date", "block", "dep_sec", F.col("stop_id").alias("board_stop")).distinct()
        ok = trip.join(ds, ["service_date", "block", "dep_sec", "board_stop"], "left_semi").select("tap_id")
        votes = votes.join(ok, "tap_id", "left_semi")
    else:
        ds = downstream.select("service_date", "block", "dep_sec", "stop_id", "loop_position")
        ok = (
            votes.select("tap_id", "stop_id")
            .join(trip, "tap_id", "inner")
            .join(ds, ["service_date", "block", "dep_sec", "stop_id"], "inner")
            .where(F.col("loop_position") > F.col("board_position"))
            .select("tap_id", "stop_id")
        )
        votes = votes.join(ok, ["tap_id", "stop_id"], "left_semi")
    best = votes.groupBy("tap_id").agg(F.min(F.struct((-F.col("votes")).alias("nv"), "stop_id", "votes")).alias("s"))
    return best.select("tap_id", F.col("s.stop_id").alias("w_stop"), F.lit(5).alias("w_method"), F.col("s.votes").alias("votes"))


def alight_by_chaining(
    rides: DataFrame,
    taps: DataFrame,
    metro: DataFrame,
    served: DataFrame,
    stop_times: DataFrame,
    stops_by_day: DataFrame,
    cfg: RideConfig = DEFAULT,
    stage=None,
    trace: dict | None = None,
) -> DataFrame:
    """Shuttle, next metro tap, next bus tap, return home (and next day when enabled), then the two
    rejects. ``rides`` are flattened boarded rides (board_stop, board_position, board_x, board_y, ...)."""
    keep = stage or materialize
    t = trace if trace is not None else {}
    trips = _stops_of_trips(served)
    r = rides.withColumn("alight_stop", F.lit(None).cast("int")).withColumn("alight_method", F.lit(None).cast("int"))
    on_shuttle = F.col("route").isin(list(cfg.shuttle_routes))
    r = _take(r.join(_last_stops(stop_times), _TRIP, "left"), F.when(on_shuttle, F.col("_last.stop_id")), F.lit(6)).drop("_last")
    # From here to the return home all rides of a card and day stay in one task.
    r = _with_next_tap(r, metro)
    target = lambda on, at, x, y: {"tx": F.when(on, F.col(f"{at}.{x}")), "ty": F.when(on, F.col(f"{at}.{y}"))}
    r = r.withColumns({
        "next_kind": F.col("_next.next_kind"), "next_sec": F.col("_next.next_sec"), **target(_open(), "_next", "target_x", "target_y"),
    })
    r = _at_next_tap(r.drop("_next"), trips, cfg)
    t["next_tap_candidates"] = r.select("tap_id", F.inline("_near"))
    r = _take(r, F.col("_won.stop_id"), _next_method()).drop("_near", "_won", "next_kind", "next_sec", "tx", "ty")
    card_day = Window.partitionBy("card_id", "service_date")
    r = r.withColumns({
        "_last": F.max(F.when((F.col("tap_seq") > 1) & F.col("alight_stop").isNull(), F.col("tap_seq"))).over(card_day),
        "_home": F.max(F.when((F.col("tap_seq") == 1) & F.col("board_stop").isNotNull(), F.struct("board_x", "board_y"))).over(card_day),
    })
    r = r.withColumns(target(_open() & (F.col("tap_seq") == F.col("_last")), "_home", "board_x", "board_y"))
    r = _choose(_with_near(r, trips, cfg.alight_radius), cfg)
    r = keep(_take(r, F.col("_won.stop_id"), F.lit(3)).select(*rides.columns, "alight_stop", "alight_method"))
    won = lambda *methods: r.where(F.col("alight_method").isin(*methods)).select(
        "tap_id", F.col("alight_stop").alias("w_stop"), F.col("alight_method").alias("w_method")
    )
    t["next_tap"], t["return_home"] = won(1, 2), won(3)
    if cfg.next_day_alighting:
        t["next_day"] = alight_toward(r, next_day_pairs(r), served, 4, cfg)
        r = apply_alight(r, t["next_day"])
    t["before_reject"] = r
    return reject_short_ride(reject_same_stop(r), stops_by_day, cfg)


def alight_by_habit(
    rides: DataFrame, voters: DataFrame, downstream: DataFrame, stops_by_day: DataFrame, cfg: RideConfig = DEFAULT,
    trace: dict | None = None, habit_votes: bool = False,
) -> DataFrame:
    """Habit alighting for rides still unresolved, then the two rejects again."""
    habit = alight_from_history(rides, voters, downstream, cfg, habit_votes)
    if trace is not None:
        trace["habit"] = habit
    r = apply_alight(rides.where(_open()), habit.drop("votes")).select(*rides.columns).unionByName(rides.where(~_open()))
    return reject_short_ride(reject_same_stop(r), stops_by_day, cfg)


def infer_alightings(
    rides: DataFrame,
    taps: DataFrame,
    metro: DataFrame,
    served: DataFrame,
    stop_times: DataFrame,
    stops_by_day: DataFrame,
    history: DataFrame | None = None,
    cfg: RideConfig = DEFAULT,
    stage=None,
    trace: dict | None = None,
) -> DataFrame:
    """Apply the alighting rules in order: shuttle, next metro tap, next bus tap, return home,
    (next day, when enabled), reject same stop, reject short ride, habit, and the two rejects again.

    ``history`` holds earlier published rides; the run's own rides of earlier days vote as well, so
    all days run in the same jobs (habit results themselves do not vote; see ``alight_day_by_day``
    for the variant where they do).
    """
    keep = stage or materialize
    r = alight_by_chaining(rides.drop("alight_stop", "alight_method"), taps, metro, served, stop_times, stops_by_day, cfg, stage, trace)
    voters = r if history is None else r.unionByName(history, allowMissingColumns=True)
    return keep(alight_by_habit(r, voters, served, stops_by_day, cfg, trace))


# Ride columns the alighting rules read; they run on these plus (alight_stop, alight_method).
ALIGHT_INPUT = [
    "tap_id", "card_id", "service_date", "service_sec", "tap_seq", "route", "declared_route", "block", "dep_sec",
    "direction", "board_stop", "board_position", "board_x", "board_y", "board_method",
]


def narrow_rides(rides: DataFrame) -> DataFrame:
    """The columns of boarded rides that the alighting rules need, so their joins move narrow rows."""
    return rides.select(*[c for c in ALIGHT_INPUT if c in rides.columns])


def join_alightings(rides: DataFrame, alighted: DataFrame) -> DataFrame:
    """Wide rides with the alighting stop and method of the narrow result (one join on tap_id)."""
    return rides.drop("alight_stop", "alight_method").join(
        alighted.select("tap_id", "alight_stop", "alight_method"), "tap_id", "left"
    )
