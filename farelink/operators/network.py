"""The operated network of each service day: dated timetable, dispatch, observed times and stop lists.

Timetables are expanded onto dates through the service calendar, which is small and broadcast.
Every join between dated tables carries the service date as part of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.functions.clock import clock_seconds, yyyymmdd_date
from farelink.functions.text import last4_int
from farelink.plans.physical import broadcast_if_small

_CAL_ROWS = 1_000_000


def _calendar_keys(calendar: DataFrame) -> DataFrame:
    return broadcast_if_small(
        calendar.where(F.col("schedule_id").isNotNull()).select(
            F.col("date").alias("service_date"), "schedule_id", F.col("detailed_type").alias("service_type")
        ),
        _CAL_ROWS,
    )


def dispatch_intervals(bus_dispatch: DataFrame) -> DataFrame:
    """Typed dispatch rows: date, trimmed block, 4-digit bus and the worked interval in seconds."""
    return bus_dispatch.select(
        yyyymmdd_date("sar_date").alias("service_date"),
        F.trim("voiture").alias("block"),
        last4_int("no_bus").alias("bus"),
        clock_seconds("hre_dep").alias("start_sec"),
        clock_seconds("hre_fin").alias("end_sec"),
        F.trim("assignation").alias("schedule_id"),
        F.trim("type_service").alias("service_type"),
    )


def dispatch_occurrences(dispatch: DataFrame) -> DataFrame:
    """Number each block-day's dispatch rows from 1 by start, end, then bus (NULL last)."""
    from pyspark.sql import Window

    w = Window.partitionBy("service_date", "block").orderBy(
        "start_sec", "end_sec", F.col("bus").asc_nulls_last()
    )
    return dispatch.withColumn("occurrence", F.row_number().over(w))


def active_stops(stops: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stops with coordinates of the version in force on each day of the calendar."""
    cal = _calendar_keys(calendar).select("service_date", "schedule_id")
    s = stops.select(
        F.trim("assignation").alias("schedule_id"),
        F.col("no_arret").alias("stop_id"),
        F.col("coord_x").alias("x"),
        F.col("coord_y").alias("y"),
    ).distinct()
    return cal.join(s, "schedule_id", "inner").select("service_date", "schedule_id", "stop_id", "x", "y").distinct()


def dated_scheduled_trips(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Timetable trips laid on each service day by version and detailed day type; route 0 dropped."""
    cal = _calendar_keys(calendar)
    t = trips.where(F.col("ligne") != 0).select(
        F.trim("assignation").alias("schedule_id"),
        F.trim("type_service").alias("service_type"),
        F.col("ligne").alias("route"),
        F.trim("voiture").alias("block"),
        F.col("periode").alias("period"),
        clock_seconds("hre_pre_dep").alias("dep_sec"),
        clock_seconds("hre_pre_arr").alias("arr_sec"),
        F.col("no_seq_course").alias("trip_seq"),
        F.col("no_voyage").alias("loop_no"),
        F.col("direction"),
        F.col("trace").alias("pattern"),
        F.col("pos_arr").alias("last_pos"),
    )
    return cal.join(t, ["schedule_id", "service_type"], "inner").select(
        "service_date", "schedule_id", "service_type", "route", "block", "period", "dep_sec", "arr_sec",
        "trip_seq", "loop_no", "direction", "pattern", "last_pos",
    ).distinct()


def dated_stop_times(stop_times: DataFrame, trips: DataFrame, stops_by_day: DataFrame, calendar: DataFrame) -> DataFrame:
    """Dated stop times with seconds, running time, stop role, trip direction and stop coordinates.

    ``trips`` is ``dated_scheduled_trips``; ``stops_by_day`` is ``active_stops``. Stop times whose trip
    is missing (or route 0) or whose stop has no coordinates that day are dropped.
    """
    cal = _calendar_keys(calendar)
    st = stop_times.select(
        F.trim("assignation").alias("schedule_id"),
        F.trim("type_service").alias("service_type"),
        F.trim("voiture").alias("block"),
        clock_seconds("hre_pre_dep").alias("dep_sec"),
        F.col("no_arret").alias("stop_id"),
        F.col("position"),
        clock_seconds("hre_pre_arret").alias("stop_sec"),
        F.col("tmps_par_pre").alias("run_sec"),
        F.trim("info_acces").alias("stop_role"),
    )
    dated = cal.join(st, ["schedule_id", "service_type"], "inner")
    trip_keys = trips.select("service_date", "schedule_id", "service_type", "block", "dep_sec", "route", "direction").distinct()
    located = stops_by_day.select("service_date", "stop_id", "x", "y")
    return (
        dated.join(trip_keys, ["service_date", "schedule_id", "service_type", "block", "dep_sec"], "inner")
        .join(located, ["service_date", "stop_id"], "inner")
        .select(
            "service_date", "schedule_id", "service_type", "route", "block", "dep_sec", "stop_id", "position",
            "stop_sec", "run_sec", "stop_role", "direction", "x", "y",
        )
        .distinct()
    )


def observed_stop_times(events: DataFrame, stops: DataFrame, dwell_only: bool = True) -> DataFrame:
    """Observed stop arrivals and departures in seconds with stop coordinates.

    ``dwell_only``: events with a dwell, coordinates from the stop table (NULL when unknown). Otherwise
    all events, with measured coordinates where the stop is unknown. Exact repeats are removed.
    """
    e = events.where(F.col("duree") > 0) if dwell_only else events
    s = stops.select(
        F.trim("assignation").alias("schedule_id"), F.col("no_arret").alias("stop_id"), F.col("coord_x").alias("sx"), F.col("coord_y").alias("sy"),
    ).dropDuplicates(["schedule_id", "stop_id"])
    typed = e.select(
        yyyymmdd_date("sdap_date").alias("service_date"),
        F.trim("assignation").alias("schedule_id"),
        F.trim("voiture").alias("block"),
        F.col("ligne").alias("route"),
        clock_seconds("hre_pre_dep").alias("dep_key"),
        F.col("no_arret").alias("stop_id"),
        "position",
        clock_seconds("hre_reel_arr").alias("arr_sec"),
        clock_seconds("hre_reel_dep").alias("dep_sec"),
        F.col("coord_x_reel").alias("mx"),
        F.col("coord_y_reel").alias("my"),
    ).join(s, ["schedule_id", "stop_id"], "left")
    if dwell_only:
        x, y = F.col("sx"), F.col("sy")
    else:
        x, y = F.coalesce("sx", "mx"), F.coalesce("sy", "my")
    return typed.select(
        "service_date", "schedule_id", "block", "route", "dep_key", "stop_id", "position", "arr_sec", "dep_sec",
        x.alias("x"), y.alias("y"),
    ).distinct()


def observed_trip_times(observed_trips: DataFrame, events: DataFrame) -> DataFrame:
    """Actual start and end of each observed trip. The start is the earliest stop arrival, so taps made
    while the bus waits at its first stop still fall inside the trip."""
    trips = (
        observed_trips.where(F.col("ligne") != 0)
        .select(
            yyyymmdd_date("sdap_date").alias("service_date"),
            F.col("no_bus").try_cast("int").alias("bus"),
            F.trim("voiture").alias("block"),
            clock_seconds("hre_pre_dep").alias("dep_sec"),
            clock_seconds("hre_reel_arr").alias("obs_end"),
            F.col("sdap_date"), F.col("no_bus"), F.col("hre_pre_dep"), F.col("hre_reel_arr"),
        )
        .dropDuplicates(["sdap_date", "no_bus", "block", "hre_pre_dep", "hre_reel_arr"])
        .drop("sdap_date", "no_bus", "hre_pre_dep", "hre_reel_arr")
    )
    starts = events.select(
        yyyymmdd_date("sdap_date").alias("service_date"),
        F.trim("voiture").alias("block"),
        clock_seconds("hre_pre_dep").alias("dep_sec"),
        clock_seconds("hre_reel_arr").alias("arr"),
    ).groupBy("service_date", "block", "dep_sec").agg(F.min("arr").alias("obs_start"))
    return trips.join(starts, ["service_date", "block", "dep_sec"], "left").select(
        "service_date", "bus", "block", "dep_sec", "obs_start", "obs_end"
    )


def block_spans(dispatch: DataFrame, trips: DataFrame) -> DataFrame:
    """Per day, block and dispatched bus: first/last trip and span of the trips wholly inside its interval."""
    d = dispatch.select("service_date", "block", "bus", "start_sec", "end_sec").distinct()
    t = trips.select("service_date", "block", "dep_sec", "arr_sec", "trip_seq")
    inside = t.join(d, ["service_date", "block"], "inner").where(
        (F.col("start_sec") <= F.col("dep_sec")) & (F.col("arr_sec") <= F.col("end_sec"))
    )
    return inside.groupBy("service_date", "block", "bus").agg(
        F.min("trip_seq").alias("first_seq"),
        F.max("trip_seq").alias("last_seq"),
        F.min("dep_sec").alias("span_start"),
        F.max("arr_sec").alias("span_end"),
    )


def operated_trips(trips: DataFrame, spans: DataFrame) -> DataFrame:
    """Trips inside a dispatched bus's span, with their position in it (1 first, 2 last, else 0)."""
    s = spans.select("service_date", "block", "bus", "first_seq", "last_seq")
    pos = (
        F.when(F.col("trip_seq") == F.col("first_seq"), 1)
        .when(F.col("trip_seq") == F.col("last_seq"), 2)
        .otherwise(0)
    )
    return (
        trips.join(s, ["service_date", "block"], "inner")
        .where((F.col("first_seq") <= F.col("trip_seq")) & (F.col("trip_seq") <= F.col("last_seq")))
        .withColumn("trip_position", pos)
        .drop("first_seq", "last_seq")
    )


def assign_buses(trips: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Each trip with every distinct bus whose dispatch interval contains it; NULL and contained=false
    when none does."""
    t = trips.select("service_date", "block", "dep_sec", "arr_sec")
    d = dispatch.select(
        "service_date", "block", F.col("bus").alias("d_bus"), "start_sec", "end_sec", F.lit(True).alias("hit")
    )
    cond = (
        (t["service_date"] == d["service_date"]) & (t["block"] == d["block"])
        & (d["start_sec"] <= t["dep_sec"]) & (t["arr_sec"] <= d["end_sec"])
    )
    return (
        t.join(d, cond, "left")
        .select(t["service_date"], t["block"], t["dep_sec"], F.col("d_bus").alias("bus"),
                F.coalesce(F.col("hit"), F.lit(False)).alias("contained"))
        .distinct()
    )


def attach_observed_times(operated: DataFrame, observed: DataFrame) -> DataFrame:
    """Add the observed bus, start and end to each operated trip (first by bus, start, end; NULLs last)."""
    best = observed.groupBy("service_date", "block", "dep_sec").agg(
        F.min(
            F.struct(
                F.col("bus").isNull().alias("bn"), F.col("bus").alias("obs_bus"),
                F.col("obs_start").isNull().alias("sn"), "obs_start",
                F.col("obs_end").isNull().alias("en"), "obs_end",
            )
        ).alias("o")
    ).select("service_date", "block", "dep_sec", "o.obs_bus", "o.obs_start", "o.obs_end")
    return operated.join(best, ["service_date", "block", "dep_sec"], "left")


def loop_trips(trips: DataFrame) -> DataFrame:
    """Each trip with the block's next trip (trip_seq + 1, same route and loop_no) closing its round trip."""
    a = trips.select(
        "service_date", "schedule_id", "service_type", "block", "dep_sec", "route", "loop_no", "trip_seq",
        F.col("last_pos").alias("first_last_pos"),
    )
    b = trips.select(
        "service_date", "schedule_id", "service_type", "block", "route", "loop_no",
        (F.col("trip_seq") - 1).alias("trip_seq"),
        F.col("dep_sec").alias("next_dep_sec"), F.col("direction").alias("next_direction"),
        F.col("pattern").alias("next_pattern"),
    )
    return a.join(b, ["service_date", "schedule_id", "service_type", "block", "route", "loop_no", "trip_seq"], "inner")


def terminal_handoffs(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Link each trip's last stop to the first stop of the block's next trip on the same route."""
    keys = ["service_date", "schedule_id", "service_type", "block", "route"]
    a = trips.select(*keys, "dep_sec", "trip_seq")
    b = trips.select(*keys, (F.col("trip_seq") - 1).alias("trip_seq"), F.col("dep_sec").alias("next_dep_sec"))
    pairs = a.join(b, keys + ["trip_seq"], "inner")
    last = stop_times.where(F.col("stop_role") == "der").select(
        "service_date", "block", "dep_sec", F.col("stop_id").alias("last_stop"), F.col("position").alias("last_position")
    )
    first = stop_times.where(F.col("stop_role") == "pre").select(
        "service_date", "block", F.col("dep_sec").alias("next_dep_sec"), F.col("stop_id").alias("next_first_stop"),
        F.col("position").alias("next_position"), F.col("x").alias("next_x"), F.col("y").alias("next_y"),
    )
    return (
        pairs.join(last, ["service_date", "block", "dep_sec"], "inner")
        .join(first, ["service_date", "block", "next_dep_sec"], "inner")
        .select(
            "service_date", "block", "dep_sec", "last_stop", "last_position", "next_dep_sec", "next_first_stop",
            "next_position", "next_x", "next_y",
        )
    )


def downstream_stops(stop_times: DataFrame, loops: DataFrame) -> DataFrame:
    """Each trip's own stops plus those of the trip closing its loop (positions offset by the first
    trip's last position). ``src_dep_sec``/``src_position`` name the trip and rank each stop belongs to."""
    own = stop_times.select(
        "service_date", "block", "dep_sec", "stop_id", F.col("position").alias("loop_position"), "direction",
        "stop_sec", "x", "y", F.lit(True).alias("own_trip"), F.col("dep_sec").alias("src_dep_sec"),
        F.col("position").alias("src_position"),
    )
    nxt = stop_times.select(
        "service_date", "block", F.col("dep_sec").alias("next_dep_sec"), "stop_id", "position", "direction",
        "stop_sec", "x", "y",
    )
    closing = loops.select("service_date", "block", "dep_sec", "next_dep_sec", "first_last_pos").join(
        nxt, ["service_date", "block", "next_dep_sec"], "inner"
    ).select(
        "service_date", "block", "dep_sec", "stop_id",
        (F.col("position") + F.col("first_last_pos")).alias("loop_position"), "direction", "stop_sec", "x", "y",
        F.lit(False).alias("own_trip"), F.col("next_dep_sec").alias("src_dep_sec"), F.col("position").alias("src_position"),
    )
    return own.unionByName(closing).distinct()


def served_stops(downstream: DataFrame, loops: DataFrame, dwell_events: DataFrame, all_events: DataFrame) -> DataFrame:
    """Mark each downstream stop 'served' (a dwell event of its own trip at its rank; obs_dep is that
    event's departure), 'not_served' (no such event, but the trip or the one closing its loop in ``loops``
    has stop events that day) or 'unknown'."""
    dwell = dwell_events.groupBy(
        "service_date", "block", F.col("dep_key").alias("src_dep_sec"), F.col("position").alias("src_position")
    ).agg(F.min("dep_sec").alias("obs_dep"))
    seen = all_events.select("service_date", "block", F.col("dep_key").alias("trip_dep")).distinct()
    own = downstream.select("service_date", "block", "dep_sec", F.col("dep_sec").alias("src_dep_sec"))
    closing = loops.select("service_date", "block", "dep_sec", F.col("next_dep_sec").alias("src_dep_sec"))
    trips_of_loop = own.unionByName(closing).distinct()
    observed_loop = (
        trips_of_loop.join(seen, (trips_of_loop["service_date"] == seen["service_date"]) & (trips_of_loop["block"] == seen["block"])
                           & (seen["trip_dep"] == trips_of_loop["src_dep_sec"]), "inner")
        .select(trips_of_loop["service_date"], trips_of_loop["block"], trips_of_loop["dep_sec"])
        .distinct()
        .withColumn("loop_seen", F.lit(True))
    )
    served = (
        F.when(F.col("obs_dep").isNotNull(), F.lit("served"))
        .when(F.col("loop_seen"), F.lit("not_served"))
        .otherwise(F.lit("unknown"))
    )
    return (
        downstream.join(dwell, ["service_date", "block", "src_dep_sec", "src_position"], "left")
        .join(observed_loop, ["service_date", "block", "dep_sec"], "left")
        .withColumn("served", served)
        .drop("loop_seen")
    )
