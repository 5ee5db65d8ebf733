"""Boarding-stop inference: ten ordered rules give each ride a stop, rank, coordinates and method.

Methods: 1 schedule, 2 observed, 3 habit, 4 chain, 6 shuttle; NULL when no rule applies. A ride
carries its boarding as one struct ``board`` (stop, position, x, y, method), so the fields of a
boarding always come from one winning candidate, and the ``rule`` that set it. Stops and stop events
are gathered by trip or by hour, so looking them up leaves a ride one row, and no rule joins its
winners back to the rides. Rides whose stop was not observed are shuffled once for the card's habits and once for
boarding chains; the others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.plans.physical import gathered
from farelink.plans.physical import store as materialize

BOARD_FIELDS = ["stop", "position", "x", "y", "method"]

# The rules in the order they are tried; a ride's ``rule`` is one of these.
SHUTTLE, WALL_CLOCK, SERVICE_CLOCK, NEAREST_SCHEDULED, BEFORE_DEPARTURE, BLOCK_SCHEDULE = 1, 2, 3, 4, 5, 6
HISTORY, CHAIN_OBSERVED, CHAIN_SCHEDULED = 7, 8, 9

#: Seconds of the day and days in which a card's boardings are gathered.
_HABIT_SEC, _HABIT_DAYS = 7200, 84


def empty_board() -> Column:
    return F.struct(
        *[F.lit(None).cast("int" if f in ("stop", "position", "method") else "bigint").alias(f) for f in BOARD_FIELDS]
    )


def _winner(stop: Column, rule: Column | int, off: Column | int, method: int) -> Column:
    """A candidate: the least by rule, ``off``, position and stop wins."""
    number = lambda c, name: (F.lit(c) if isinstance(c, int) else c).cast("int").alias(name)
    board = F.struct(
        number(stop["stop_id"], "stop"), number(stop["position"], "position"), stop["x"].cast("bigint").alias("x"),
        stop["y"].cast("bigint").alias("y"), number(method, "method"),
    )
    return F.struct(
        number(rule, "rule"), number(off, "off"), number(stop["position"], "position"), number(stop["stop_id"], "stop_id"),
        board.alias("board"),
    )


def _look_up(rides: DataFrame, stops: DataFrame, keys: dict[str, Column], name: str) -> DataFrame:
    """Add to each ride the array of stops found under its ``keys`` as column ``name``."""
    keyed = rides.withColumns({f"_{k}": c for k, c in keys.items()})
    found = stops.withColumnsRenamed({**{k: f"_{k}" for k in keys}, "stops": name})
    return keyed.join(found, [f"_{k}" for k in keys], "left").drop(*[f"_{k}" for k in keys])


def _hour(sec: Column, cfg: RideConfig) -> Column:
    return F.floor(sec / F.lit(cfg.bucket_sec)).cast("long")


def _by_hour(stops: DataFrame, keys: dict[str, Column], fields: list[str], cfg: RideConfig) -> DataFrame:
    """``stops`` gathered by ``keys`` and every hour between their seconds ``lo`` and ``hi``."""
    hours = F.sequence(_hour(F.col("lo"), cfg), _hour(F.col("hi"), cfg))
    open_stops = stops.where(F.col("lo") <= F.col("hi")).withColumn("hour", F.explode(hours))
    return gathered(open_stops, {**keys, "hour": F.col("hour")}, fields)


def _won(rides: DataFrame) -> DataFrame:
    return rides.where(F.col("won").isNotNull()).select("tap_id", F.col("won.board").alias("w"))


def _set_by(rides: DataFrame, rule: int, *extra: str) -> DataFrame:
    return rides.where(F.col("rule") == rule).select("tap_id", F.col("board").alias("w"), *extra)


def _with_first_stop(rides: DataFrame, stop_times: DataFrame, cfg: RideConfig) -> DataFrame:
    """Add ``first_stop``, the winner of the shuttle rule."""
    trip = {c: F.col(c) for c in ("service_date", "block", "dep_sec")}
    first = gathered(stop_times.where(F.col("position") == 1), trip, ["stop_id", "position", "x", "y"])
    best = F.array_min(F.transform("_first", lambda s: _winner(s, SHUTTLE, 0, 6)))
    on_shuttle = F.col("route").isin(list(cfg.shuttle_routes))
    return _look_up(rides, first, trip, "_first").withColumn("first_stop", F.when(on_shuttle, best)).drop("_first")


def board_shuttle(rides: DataFrame, stop_times: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Shuttle routes: the matched trip's first stop (method 6)."""
    return _won(_with_first_stop(rides, stop_times, cfg).withColumnRenamed("first_stop", "won"))


def _events_by_hour(events: DataFrame, cfg: RideConfig) -> DataFrame:
    timed = events.withColumns({"lo": F.col("arr_sec"), "hi": F.col("dep_sec") + cfg.observed_slack})
    keys = {"date": F.col("service_date"), "route": F.col("route"), "block": F.col("block")}
    return _by_hour(timed, keys, ["lo", "hi", "stop_id", "position", "x", "y"], cfg)


def _with_observed(rides, events, rule: int, date: str, sec: str, name: str, cfg: RideConfig) -> DataFrame:
    """Add as ``name`` the stop event of the ride's route and block at its time in [arrival, departure + slack]."""
    t = F.col(sec)
    at = {"date": F.col(date), "route": F.col("route"), "block": F.col("block"), "hour": _hour(t, cfg)}
    here = F.filter("_events", lambda e: t.between(e["lo"], e["hi"]))
    best = F.array_min(F.transform(here, lambda e: _winner(e, rule, t - e["lo"], 2)))
    return _look_up(rides, events, at, "_events").withColumn(name, best).drop("_events")


def board_observed_clock(rides: DataFrame, events: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Observed stop events by calendar date and wall-clock second in [arrival, departure + slack]."""
    return _won(_with_observed(rides, _events_by_hour(events, cfg), WALL_CLOCK, "calendar_date", "wall_sec", "won", cfg))


def _late() -> Column:
    """Before midnight both clocks agree, so only later rides can find an event on the 28-hour clock that the
    wall clock missed."""
    return F.col("service_sec") >= 86400


def board_observed_service(rides: DataFrame, events: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """The same on the service date and 28-hour clock, for rides still without a stop."""
    late = rides.where(F.col("board.stop").isNull() & _late())
    return _won(_with_observed(late, _events_by_hour(events, cfg), SERVICE_CLOCK, "service_date", "service_sec", "won", cfg))


def board_scheduled(rides: DataFrame, stop_times: DataFrame, cfg: RideConfig) -> DataFrame:
    """Set the board of rides without one to a scheduled stop on the matched or declared block, by the first of three rules.

    1. The stop of the matched departure nearest in time to the tap, with t in [stop - lead, stop + running time].
    2. The trip's first stop, for a tap in [departure - lead, departure).
    3. The nearest stop of any trip of the declared route on the block, with t in [stop - lead, stop + running time];
       this needs no matched trip.
    """
    t, stop_sec, end = F.col("service_sec"), F.col("stop_sec"), F.col("stop_sec") + F.col("run_sec")
    # From the earliest to the last second at which any of the rules can choose the stop.
    earliest = F.least(
        stop_sec - max(cfg.nearest_lead, cfg.block_lead), F.when(F.col("position") == 1, F.col("dep_sec") - cfg.departure_lead)
    )
    latest = F.greatest(end, F.when(F.col("position") == 1, F.col("dep_sec")))
    by_hour = _by_hour(
        stop_times.withColumns({"lo": earliest, "hi": latest}), {"date": F.col("service_date"), "block": F.col("block")},
        ["route", "dep_sec", "stop_id", "position", "stop_sec", "run_sec", "x", "y"], cfg,
    )

    def candidate(s: Column) -> Column:
        until, own_trip = s["stop_sec"] + s["run_sec"], s["dep_sec"] == F.col("dep_sec")
        near = own_trip & t.between(s["stop_sec"] - cfg.nearest_lead, until)
        early = own_trip & (s["position"] == 1) & (t >= s["dep_sec"] - cfg.departure_lead) & (t < s["dep_sec"])
        on_block = (s["route"] == F.col("declared_route")) & t.between(s["stop_sec"] - cfg.block_lead, until)
        rule = F.when(near, NEAREST_SCHEDULED).when(early, BEFORE_DEPARTURE).when(on_block, BLOCK_SCHEDULE)
        off = F.abs(t - s["stop_sec"])
        return _winner(s, rule, F.when(near, off).when(early, 0).otherwise(off), 1)

    found = rides
    for name, block in (("_own", "block"), ("_declared", "declared_block")):
        at = {"date": F.col("service_date"), "block": F.col(block), "hour": _hour(t, cfg)}
        best = F.array_min(F.filter(F.transform(name, candidate), lambda c: c["rule"].isNotNull()))
        found = _look_up(found, by_hour, at, name).withColumn(name, F.when(F.col("board.stop").isNull(), best))
    return _settle(found.withColumn("_best", F.least("_own", "_declared")), F.col("_best")).drop("_own", "_declared", "_best")


def _low_method(include_unlocated: bool) -> Column:
    m = F.col("board.method")
    return (m < 2) | m.isNull() if include_unlocated else F.coalesce(m < 2, F.lit(False))


def _unsure() -> Column:
    """Rides without a stop, or with one from the timetable only: later rules may still set it."""
    return F.coalesce(F.col("board.method") < 2, F.lit(True))


def board_from_history(rides: DataFrame, history: DataFrame, stop_times: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """The card's habit: the stop it boarded at most often, observed (method 2), on the same route and
    direction within ``history_tol`` seconds over the previous ``history_days`` days, provided that stop
    is on today's trip, by its matched or declared block. Most votes, then least stop id. Method 3.

    All rides are returned, with ``votes`` where a habit was found. A card's boardings are gathered by hours and
    weeks, so a ride meets those of one such group; a boarding near the edge of a group is in the next one too.
    """
    width, days, tol = F.lit(_HABIT_SEC), F.lit(_HABIT_DAYS), cfg.history_tol
    card = ["card_id", "route", "direction"]
    block = lambda value, size: F.floor(value / size).cast("long")
    day, sec = F.unix_date("service_date"), F.col("service_sec")
    past = (
        history.where((F.col("board_method") == 2) & F.col("route").isNotNull() & F.col("direction").isNotNull())
        .select(*card, day.alias("day"), sec.alias("sec"), "board_stop")
        .withColumn("_days", F.explode(F.sequence(block(F.col("day") + 1, days), block(F.col("day") + cfg.history_days, days))))
        .withColumn("_secs", F.explode(F.sequence(block(F.col("sec") - tol, width), block(F.col("sec") + tol, width))))
        .groupBy(*card, "_days", "_secs").agg(F.collect_list(F.struct("day", "sec", "board_stop")).alias("_past"))
    )
    alike = F.filter("_past", lambda h: h["day"].between(day - cfg.history_days, day - 1) & (F.abs(h["sec"] - sec) <= tol))
    r = rides.withColumns({"_days": block(day, days), "_secs": block(sec, width)}).join(past, [*card, "_days", "_secs"], "left")
    r = r.withColumn("_past", F.when(_low_method(cfg.include_unlocated), F.transform(alike, lambda h: h["board_stop"])))
    trip = {c: F.col(c) for c in ("service_date", "block", "dep_sec")}
    trips = gathered(stop_times, trip, ["stop_id", "position", "x", "y"])

    def habit(stop: Column) -> Column:
        votes = F.size(F.filter("_past", lambda s: s == stop["stop_id"])).cast("bigint")
        return F.struct((-votes).alias("less"), stop["stop_id"].alias("stop_id"), _winner(stop, HISTORY, 0, 3).alias("won"))

    for name, on in (("_own", "block"), ("_declared", "declared_block")):
        voted = F.filter(name, lambda stop: F.array_contains("_past", stop["stop_id"]))
        best = F.when(F.size("_past") > 0, F.array_min(F.transform(voted, habit)))
        r = _look_up(r, trips, {**trip, "block": F.col(on)}, name).withColumn(name, best)
    r = r.withColumn("_best", F.least("_own", "_declared"))
    return _settle(r, F.col("_best.won")).withColumn("votes", -F.col("_best.less")).drop(
        "_days", "_secs", "_past", "_own", "_declared", "_best"
    )


def _settle(rides: DataFrame, won: Column) -> DataFrame:
    """Set ``board`` and ``rule`` of the rides for which ``won`` is not NULL."""
    return rides.withColumns({
        "board": F.coalesce(won["board"], F.col("board")), "rule": F.coalesce(won["rule"], F.col("rule")),
    })


def board_chains(rides: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Boarding chains: rides of one route that board a bus together share their stop.

    First they take the stop of the earliest member located by observed events (method 4), unless they have one from
    events, habit or a shuttle. Rides still without a stop then take that of the earliest schedule-located member (method 1).
    """
    keys = ["service_date", "device", "chain_no", "route"]
    # Rides that are sure of their stop only give, so they are not shuffled with all their columns.
    in_chain = F.least(*[F.col(k).isNotNull() for k in keys[1:]])
    takes = in_chain & _unsure()
    donor = F.struct("service_sec", "tap_id", "board")
    given = rides.where(in_chain & F.col("board.method").isin(1, 2)).groupBy(*keys).agg(
        F.min(F.when(F.col("board.method") == 2, donor)).alias("_observed"),
        F.min(F.when(F.col("board.method") == 1, donor)).alias("_scheduled"),
    )
    stop = lambda name, rule, method: F.struct(
        F.lit(rule).alias("rule"), F.col(f"{name}.board").withField("method", F.lit(method)).alias("board")
    )
    observed = F.col("_observed").isNotNull()
    won = F.when(observed & _low_method(cfg.include_unlocated), stop("_observed", CHAIN_OBSERVED, 4)).when(
        ~observed & F.col("_scheduled").isNotNull() & F.col("board.stop").isNull(), stop("_scheduled", CHAIN_SCHEDULED, 1)
    )
    taken = _settle(rides.where(takes).join(given, keys, "left"), won).select(*rides.columns)
    return rides.where(~takes).unionByName(taken)


def board_terminal_correction(rides: DataFrame, handoffs: DataFrame) -> DataFrame:
    """Move a boarding at the trip's last stop to the first stop of the block's next trip (and that
    trip's departure). The method is kept."""
    h = handoffs.select(
        "service_date", "block", "dep_sec", "last_stop", "last_position", "next_dep_sec", "next_first_stop",
        "next_position", "next_x", "next_y",
    )
    j = rides.join(h, ["service_date", "block", "dep_sec"], "left")
    hit = F.coalesce(
        (F.col("board.stop") == F.col("last_stop")) & (F.col("board.position") == F.col("last_position")), F.lit(False)
    )
    moved = F.struct(
        F.col("next_first_stop").alias("stop"), F.col("next_position").alias("position"), F.col("next_x").alias("x"),
        F.col("next_y").alias("y"), F.col("board.method").alias("method"),
    )
    return (
        j.withColumns({
            "board": F.when(hit, moved).otherwise(F.col("board")),
            "dep_sec": F.when(hit, F.col("next_dep_sec")).otherwise(F.col("dep_sec")),
        })
        .drop("last_stop", "last_position", "next_dep_sec", "next_first_stop", "next_position", "next_x", "next_y")
    )


def infer_boardings(
    rides: DataFrame,
    stop_times: DataFrame,
    events: DataFrame,
    history: DataFrame | None,
    handoffs: DataFrame | None = None,
    cfg: RideConfig = DEFAULT,
    stage=None,
    trace: dict | None = None,
) -> DataFrame:
    """Apply the boarding rules in order. ``history`` (rides of earlier days with card_id, service_date,
    service_sec, route, direction, board_stop, board_method) supplies habit votes; when None, the
    method-2 boardings of ``rides`` themselves are the history, which is exact because observed
    boardings never depend on history. ``stage`` (optional) materialises intermediate results.

    The rides are materialised after the rules on stops and stop events and again after chains, those that need a habit
    also in between.
    """
    keep = stage or materialize
    t = trace if trace is not None else {}
    r = _with_first_stop(rides, stop_times, cfg)
    by_hour = _events_by_hour(events, cfg)
    r = _with_observed(r, by_hour, WALL_CLOCK, "calendar_date", "wall_sec", "_wall", cfg)
    r = _with_observed(r, by_hour, SERVICE_CLOCK, "service_date", "service_sec", "_service", cfg)
    # An observed event on the wall clock overrides the shuttle rule.
    r = r.withColumn("_won", F.coalesce("_wall", "first_stop", F.when(_late(), F.col("_service"))))
    r = r.withColumns({"board": F.coalesce("_won.board", empty_board()), "rule": F.col("_won.rule")})
    r = keep(board_scheduled(r.drop("_wall", "_service", "first_stop", "_won", "wall_sec"), stop_times, cfg))
    t["observed_service"] = _set_by(r, SERVICE_CLOCK)
    t["nearest_scheduled"] = _set_by(r, NEAREST_SCHEDULED)
    t["before_departure"] = _set_by(r, BEFORE_DEPARTURE)
    t["block_schedule"] = _set_by(r, BLOCK_SCHEDULE)
    own = r.select(
        "card_id", "service_date", "service_sec", "route", "direction",
        F.col("board.stop").alias("board_stop"), F.col("board.method").alias("board_method"),
    )
    votes_from = own if history is None else own.unionByName(
        history.select("card_id", "service_date", "service_sec", "route", "direction", "board_stop", "board_method")
    )
    by_habit = keep(board_from_history(r.where(_unsure()), votes_from, stop_times, cfg))
    r = by_habit.unionByName(r.where(~_unsure()).withColumn("votes", F.lit(None).cast("bigint")))
    r = keep(board_chains(r, cfg))
    t["history"] = _set_by(r, HISTORY, "votes")
    t["chain_observed"] = _set_by(r, CHAIN_OBSERVED)
    t["chain_scheduled"] = _set_by(r, CHAIN_SCHEDULED)
    r = r.drop("rule", "votes")
    return board_terminal_correction(r, handoffs) if cfg.terminal_correction and handoffs is not None else r


def flatten_board(rides: DataFrame) -> DataFrame:
    return rides.select(
        *[c for c in rides.columns if c != "board"],
        *[F.col(f"board.{f}").alias(f"board_{f}") for f in BOARD_FIELDS],
    )
