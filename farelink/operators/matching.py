"""Tap-to-trip matching: which scheduled trip was each home-network ride on.

Twenty-five rules are tried in a fixed order and the first that fits wins. Instead of one join per
rule, rides are joined to trips through five candidate joins that each cover a family of rules:

  a. trips whose observed bus is the tap's device          (A10 A20 A30 A11 A21 A31)
  b. trips whose dispatched bus is the tap's device        (B10 B20 B30 B11 B21 B31)
  c. trips of the declared route and block                 (A40 A41 B40 B41)
  d. trips already held by rides of the same route/device/block (C11 C21 C31), for leftovers
  e. trips of the declared route                           (D10 D11 E10 E11), for leftovers

Trips are gathered by key and hour, so every join is an equality join that leaves a ride one row, and a busy
route or bus is split by hour. Each candidate gets the rank of the first rule it satisfies; the winner is the
least of the ride's candidates by (rank, |t - departure|, block, departure, bus). Unmatched rides then may be
school extras (EXT), and finally a ride moves to the latest-departing trip held in its boarding chain (CHA).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.plans.physical import broadcast_if_small
from farelink.plans.physical import store as materialize

# Match codes in the order the rules are tried; the position is the rule's rank.
RULE_ORDER = (
    "A10", "A20", "A30", "A11", "A21", "A31",
    "B10", "B20", "B30", "B11", "B21", "B31",
    "A40", "A41", "B40", "B41",
    "C11", "C21", "C31",
    "D10", "D11", "E10", "E11",
    "EXT", "CHA",
)
RANK = {code: i + 1 for i, code in enumerate(RULE_ORDER)}

# Trip columns a match copies onto the ride.
TRIP_FIELDS = ["block", "route", "dep_sec", "arr_sec", "direction", "pattern", "trip_position", "period", "bus"]
RIDE_KEYS = ["tap_id", "service_date", "service_sec", "declared_route", "declared_block", "device"]


#: Up to this many trips are sent to every task; more are joined by their keys.
_SMALL = 300_000


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _offer(rides: DataFrame, groups: DataFrame, keys: list[str], rank, bus) -> DataFrame:
    """Add the trips of ``groups`` (``keys``, array ``trips``) that ``rank`` accepts to each ride's ``candidates``.

    Every key has one row of ``groups``, so a ride stays one row and its winner needs no further shuffle.
    ``rank`` and ``bus`` take a trip and give the rule's rank (NULL if none fits) and the bus of the match.
    Families are offered in the order of their ranks, so a ride that has a candidate needs no further one.
    """
    fitting = F.filter(
        F.transform("trips", lambda t: F.struct(
            rank(t).alias("rank"), F.abs(F.col("service_sec") - t["dep_sec"]).alias("dist"), t["block"].alias("o_block"),
            t["dep_sec"].alias("o_dep"), t["bus"].isNull().alias("o_bus_null"), t["bus"].alias("o_bus"),
            F.struct(*[t[f].alias(f) for f in TRIP_FIELDS if f != "bus"], bus(t).alias("bus")).alias("trip"),
        )),
        lambda c: c["rank"].isNotNull(),
    )
    best = F.array_compact(F.array(F.array_min(fitting)))
    if "candidates" in rides.columns:
        best = F.when(F.size("candidates") > 0, F.col("candidates")).otherwise(best)
    return rides.join(groups, keys, "left").withColumn("candidates", best).drop("trips")


def _offer_running(rides, trips, on: dict[str, str], lo: Column, hi: Column, rank, bus, cfg: RideConfig) -> DataFrame:
    """``_offer`` of the trips with ``lo <= service_sec <= hi`` on the same service date and ``on`` (ride: trip column)."""
    hour = lambda sec: F.floor(sec / F.lit(cfg.bucket_sec)).cast("long")
    running = trips.withColumns({"lo": lo, "hi": hi}).where(F.col("lo") <= F.col("hi"))
    fields = dict.fromkeys([*TRIP_FIELDS, "obs_start", "obs_end", "lo", "hi"])
    groups = running.withColumn("_hour", F.explode(F.sequence(hour(F.col("lo")), hour(F.col("hi"))))).groupBy(
        "service_date", *[F.col(trip).alias(f"_{ride}") for ride, trip in on.items()], "_hour"
    ).agg(F.collect_list(F.struct(*fields)).alias("trips")).withColumnsRenamed({f"_{ride}": ride for ride in on})
    if trips.limit(_SMALL + 1).count() <= _SMALL:
        groups = F.broadcast(groups)
    in_time = lambda t: F.when(F.col("service_sec").between(t["lo"], t["hi"]), rank(t))
    keys = ["service_date", *on, "_hour"]
    return _offer(rides.withColumn("_hour", hour(F.col("service_sec"))), groups, keys, in_time, bus).drop("_hour")


def _best(rides: DataFrame) -> DataFrame:
    """Rides with the ``match_code`` and ``trip`` of their first candidate by rank, |t - dep|, block, departure, the
    trip's bus (NULL last); NULL without candidates."""
    w = F.array_min("candidates")
    code = F.when(w.isNotNull(), F.element_at(F.array(*[F.lit(c) for c in RULE_ORDER]), w["rank"]))
    return rides.withColumns({"match_code": code, "trip": w["trip"]}).drop("candidates")


def _own_device(t: Column) -> Column:
    return F.col("device")


def _trip_bus(t: Column) -> Column:
    return t["bus"]


def _by_agreement(letter: str, start: str, end: str):
    """Ranks of the rules for a known bus: within the trip's times or just before, and by what the farebox declared."""

    def rank(t: Column) -> Column:
        core = _ok(F.col("service_sec").between(t[start], t[end]))
        r, b = _ok(t["route"] == F.col("declared_route")), _ok(t["block"] == F.col("declared_block"))
        return (
            F.when(core & r & b, RANK[f"{letter}10"]).when(core & r, RANK[f"{letter}20"]).when(core, RANK[f"{letter}30"])
            .when(r & b, RANK[f"{letter}11"]).when(r, RANK[f"{letter}21"]).otherwise(RANK[f"{letter}31"])
        )

    return rank


def observed_bus_candidates(rides: DataFrame, trips: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    return _offer_running(
        rides, trips, {"device": "obs_bus"}, F.col("obs_start") - cfg.match_lead, F.col("obs_end"),
        _by_agreement("A", "obs_start", "obs_end"), _trip_bus, cfg,
    )


def dispatched_bus_candidates(rides: DataFrame, trips: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    return _offer_running(
        rides, trips, {"device": "bus"}, F.col("dep_sec") - cfg.match_lead, F.col("arr_sec"),
        _by_agreement("B", "dep_sec", "arr_sec"), _trip_bus, cfg,
    )


def route_block_candidates(rides: DataFrame, trips: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    s = F.col("service_sec")
    rank = lambda t: (
        F.when(_ok(s.between(t["obs_start"], t["obs_end"])), RANK["A40"])
        .when(_ok(s.between(t["obs_start"] - cfg.match_lead, t["obs_end"])), RANK["A41"])
        .when(_ok(s.between(t["dep_sec"], t["arr_sec"])), RANK["B40"])
        .when(_ok(s.between(t["dep_sec"] - cfg.match_lead, t["arr_sec"])), RANK["B41"])
    )
    return _offer_running(
        rides, trips, {"declared_route": "route", "declared_block": "block"},
        F.least(F.col("obs_start") - cfg.match_lead, F.col("dep_sec") - cfg.match_lead),
        F.greatest(F.col("obs_end"), F.col("arr_sec")), rank, _own_device, cfg,
    )


DONOR_KEYS = ["service_date", "declared_route", "device", "declared_block"]


def donor_trips(matched: DataFrame) -> DataFrame:
    """The distinct trips held by matched rides of the same route, device and block."""
    held = matched.where(F.col("trip").isNotNull()).select(*DONOR_KEYS, "trip").distinct()
    return held.groupBy(*DONOR_KEYS).agg(F.collect_list("trip").alias("trips"))


def donor_candidates(leftover: DataFrame, donors: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Leftover rides against ``donor_trips``."""
    s = F.col("service_sec")

    def rank(t: Column) -> Column:
        dep, arr, pos = t["dep_sec"], t["arr_sec"], t["trip_position"]
        return (
            F.when(_ok((pos == 1) & (s > dep - cfg.donor_first_lead) & (s <= dep)), RANK["C11"])
            .when(_ok(s.between(dep - cfg.donor_any_lead, dep)), RANK["C21"])
            .when(_ok((pos == 2) & s.between(dep, arr + cfg.donor_last_lag)), RANK["C31"])
        )

    return _offer(leftover, donors, DONOR_KEYS, rank, _trip_bus)


def route_only_candidates(rides: DataFrame, trips: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    s = F.col("service_sec")

    def rank(t: Column) -> Column:
        no_bus, core = t["bus"].isNull(), _ok(s.between(t["dep_sec"], t["arr_sec"]))
        lead = _ok(s.between(t["dep_sec"] - cfg.match_lead, t["arr_sec"]))
        return (
            F.when(no_bus & core, RANK["D10"]).when(no_bus & lead, RANK["D11"]).when(core, RANK["E10"])
            .otherwise(RANK["E11"])
        )

    return _offer_running(
        rides, trips, {"declared_route": "route"}, F.col("dep_sec") - cfg.route_only_lead, F.col("arr_sec"), rank,
        _own_device, cfg,
    )


def school_extras(rides: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Mark unmatched Thursday-midday rides on school routes as unscheduled school extras (code EXT)."""
    lo_r, hi_r = cfg.extra_routes
    lo_t, hi_t = cfg.extra_window
    fits = F.col("match_code").isNull() & _ok(
        F.col("declared_route").between(lo_r, hi_r)
        & (F.dayofweek("service_date") == cfg.extra_weekday)
        & F.col("service_sec").between(lo_t, hi_t)
    )
    trip = F.struct(
        F.lit("EXT").alias("block"), F.col("declared_route").alias("route"), F.lit(None).cast("int").alias("dep_sec"),
        F.lit(None).cast("int").alias("arr_sec"), F.lit("R").alias("direction"), F.lit(None).cast("int").alias("pattern"),
        F.lit(None).cast("int").alias("trip_position"), F.lit("HP").alias("period"), F.col("device").alias("bus"),
    )
    return rides.withColumns({
        "match_code": F.when(fits, F.lit("EXT")).otherwise(F.col("match_code")),
        "trip": F.when(fits, trip).otherwise(F.col("trip")),
    })


def chain_override(rides: DataFrame, keep=materialize) -> DataFrame:
    """A matched ride takes the latest-departing trip held in its boarding chain (code CHA).

    The chain's donor is the ride with the greatest departure (ties: least second, then tap_id). Rides without
    a departure (unmatched, school extras), a device or a chain neither give nor take. Most chains hold one
    departure; only the others have a donor, so rides are not shuffled as long as these are few.
    """
    keys, dep = ["service_date", "device", "chain_no"], F.col("trip.dep_sec")
    held = dep.isNotNull() & F.col("chain_no").isNotNull() & F.col("device").isNotNull()
    chains = rides.where(held).groupBy(*keys).agg(F.min(dep).alias("_first"), F.max(dep).alias("_last"))
    mixed = keep(chains.where("_first < _last").select(*keys, "_last"))
    donors = keep(
        rides.where(held).join(broadcast_if_small(mixed, _SMALL), keys).where(dep == F.col("_last")).groupBy(*keys)
        .agg(F.min(F.struct("service_sec", "tap_id", "trip")).alias("_latest"))
    )
    takes = held & _ok(F.col("_latest.trip.dep_sec") > dep)
    return rides.join(broadcast_if_small(donors, _SMALL), keys, "left").withColumns({
        "match_code": F.when(takes, F.lit("CHA")).otherwise(F.col("match_code")),
        "trip": F.when(takes, F.col("_latest.trip")).otherwise(F.col("trip")),
    }).select(*rides.columns)


def match_trips(
    rides: DataFrame, trips: DataFrame, cfg: RideConfig = DEFAULT, stages: dict | None = None, keep=None
) -> DataFrame:
    """All rides with ``match_code`` and a ``trip`` struct (block, route, dep_sec, arr_sec, direction,
    pattern, trip_position, period, bus); unmatched rides keep NULLs.

    ``rides`` needs tap_id, service_date, service_sec, declared_route, declared_block, device, chain_no.
    ``trips`` is operated trips with observed times. ``stages``, when given, receives the winners of
    each family for inspection. ``keep`` (optional) materialises intermediate results.

    A ride collects its candidates as an array and picks the winner in place, so rides are not shuffled as long
    as the trips are few enough to be sent to every task.
    """
    keep = keep or materialize
    columns = [*rides.columns, "match_code", "trip"]
    known = observed_bus_candidates(rides, trips, cfg)
    known = route_block_candidates(dispatched_bus_candidates(known, trips, cfg), trips, cfg)
    donors = keep(donor_trips(_best(known.select(*RIDE_KEYS, "candidates"))))
    # Rules rank in the order they are tried, so the families meet in one choice.
    found = _best(route_only_candidates(donor_candidates(known, broadcast_if_small(donors, _SMALL), cfg), trips, cfg))
    found = keep(school_extras(found, cfg).select(*columns))
    if stages is not None:
        of = lambda codes: found.where(F.col("match_code").isin(*codes)).select("tap_id", "match_code", "trip")
        first, donor, route_only = RULE_ORDER[:16], RULE_ORDER[16:19], RULE_ORDER[19:23]
        stages.update(first=of(first), donor=of(donor), route_only=of(route_only), extras=of(["EXT"]))
    return chain_override(found, keep)


def flatten_trip(rides: DataFrame) -> DataFrame:
    """Spread the ``trip`` struct into columns named as in ``TRIP_FIELDS``."""
    return rides.select(
        *[c for c in rides.columns if c != "trip"], *[F.col(f"trip.{f}").alias(f) for f in TRIP_FIELDS]
    )
