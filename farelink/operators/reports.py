"""Ridership summaries and run-control tables computed from taps and finished rides.

All are single-pass aggregates (partial aggregation map-side, then one shuffle on the group key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelink.functions.clock import service_date, yyyymmdd_date


def _count_if(c):
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def journeys_per_route_day(linked: DataFrame, home_network: int = 33) -> DataFrame:
    """Taps, journeys started and transfers per service day and declared route."""
    return (
        linked.where(F.col("network") == home_network)
        .groupBy("service_date", F.col("declared_route").alias("route"))
        .agg(
            F.count(F.lit(1)).alias("taps"),
            _count_if(F.col("tap_type") == "Bj1").alias("journeys"),
            _count_if(F.col("tap_type") == "Bjc").alias("transfers"),
        )
    )


def transfer_flows(linked: DataFrame, home_network: int = 33) -> DataFrame:
    """Transfers per service day from the route that opened the journey to the route transferred to.

    A transfer tap ('Bjc') is paired with its journey's opening tap ('Bj1') by one aggregate per
    (card, day, journey), so no window spans a card's whole day.
    """
    home = linked.where((F.col("network") == home_network) & F.col("journey_no").isNotNull())
    keys = ["card_id", "service_date", "journey_no"]
    anchors = home.where(F.col("tap_type") == "Bj1").groupBy(*keys).agg(
        F.min(F.struct("service_sec", "declared_route")).alias("a")
    )
    return (
        home.where(F.col("tap_type") == "Bjc")
        .join(anchors, keys, "inner")
        .groupBy("service_date", F.col("a.declared_route").alias("from_route"), F.col("declared_route").alias("to_route"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("riders").cast("bigint").alias("riders"))
    )


def stop_boardings_by_period(rides: DataFrame) -> DataFrame:
    """Rides and riders boarding per service day, matched route, boarding stop and time period."""
    return (
        rides.where(F.col("board_stop").isNotNull())
        .groupBy("service_date", "route", "board_stop", "period")
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("riders").cast("bigint").alias("riders"))
    )


def stop_to_stop_flows(rides: DataFrame) -> DataFrame:
    """Rides and riders per service day, route, boarding stop and alighting stop (resolved rides only)."""
    return (
        rides.where(F.col("board_stop").isNotNull() & F.col("alight_method").isNotNull() & (F.col("alight_method") != 0))
        .groupBy("service_date", "route", "board_stop", "alight_stop")
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("riders").cast("bigint").alias("riders"))
    )


def trip_ridership(rides: DataFrame) -> DataFrame:
    """Per matched trip and day: route, rides, riders, and rides located at boarding and at alighting."""
    return (
        rides.where(F.col("dep_sec").isNotNull())
        .groupBy("service_date", "block", "dep_sec")
        .agg(
            F.min("route").alias("route"),
            F.count(F.lit(1)).alias("rides"),
            F.sum("riders").cast("bigint").alias("riders"),
            _count_if(F.col("board_stop").isNotNull()).alias("boarded_located"),
            _count_if(F.col("alight_method").between(1, 6)).alias("alighted_located"),
        )
    )


def late_tap_arrivals(card_taps: DataFrame, lag_days: int = 15, cutoff_hour: int = 4) -> DataFrame:
    """Per service day: taps, taps received after the day closed (next day at the cutoff), taps received
    more than ``lag_days`` after that, and the last receipt time. Taps without a tap or receipt time do not count."""
    day = service_date("dthr_operation", cutoff_hour)
    close = F.date_add(F.col("service_date"), 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(cutoff_hour))
    settled = F.date_add(F.col("service_date"), 1 + lag_days).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(cutoff_hour)
    )
    rec = F.col("dthr_reception")
    return (
        card_taps.where(F.col("dthr_operation").isNotNull() & rec.isNotNull())
        .select(day.alias("service_date"), rec)
        .groupBy("service_date")
        .agg(
            F.count(F.lit(1)).alias("taps"),
            _count_if(rec > close).alias("late"),
            _count_if(rec > settled).alias("settled_late"),
            F.max(rec).alias("last_received"),
        )
    )


def rule_yield(rides: DataFrame) -> DataFrame:
    """Rides and riders per service day, stage (trip, boarding, alighting) and method; NULL is unresolved."""
    stages = F.array(
        F.struct(F.lit("trip").alias("stage"), F.col("match_code").alias("method")),
        F.struct(F.lit("boarding").alias("stage"), F.col("board_method").cast("string").alias("method")),
        F.struct(F.lit("alighting").alias("stage"), F.col("alight_method").cast("string").alias("method")),
    )
    return (
        rides.select("service_date", "riders", F.explode(stages).alias("s"))
        .groupBy("service_date", F.col("s.stage").alias("stage"), F.col("s.method").alias("method"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("riders").cast("bigint").alias("riders"))
    )


FEEDS = ("cash", "card", "dispatch", "observed_trips", "observed_stops")


def source_completeness(
    spark: SparkSession,
    card_taps: DataFrame,
    cash_transactions: DataFrame,
    bus_dispatch: DataFrame,
    observed_trips: DataFrame,
    observed_stop_events: DataFrame,
    first,
    last,
    cutoff_hour: int = 4,
) -> DataFrame:
    """Row count per service day and feed over [first, last], zero-count feeds included; a day is
    complete only when all five feeds have rows."""
    from farelink.operators.calendar import calendar_spine

    f = first if isinstance(first, dt.date) else dt.date.fromisoformat(str(first))
    la = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
    after = la + dt.timedelta(days=1)

    def timed(df: DataFrame, ts: str, feed: str) -> DataFrame:
        start, end = (F.lit(f"{d} {cutoff_hour:02}:00:00").cast("timestamp_ntz") for d in (f, after))
        return df.where((F.col(ts) >= start) & (F.col(ts) < end)).select(
            service_date(ts, cutoff_hour).alias("service_date"), F.lit(feed).alias("feed")
        )

    def dated(df: DataFrame, day: str, feed: str) -> DataFrame:
        within = (F.col(day) >= f.strftime("%Y%m%d")) & (F.col(day) < after.strftime("%Y%m%d"))
        return df.where(within).select(yyyymmdd_date(day).alias("service_date"), F.lit(feed).alias("feed"))

    # The bounds are on the raw columns, so a short range reads only its own days.
    counted = (
        timed(cash_transactions, "ts", "cash")
        .unionByName(timed(card_taps, "dthr_operation", "card"))
        .unionByName(dated(bus_dispatch, "sar_date", "dispatch"))
        .unionByName(dated(observed_trips, "sdap_date", "observed_trips"))
        .unionByName(dated(observed_stop_events, "sdap_date", "observed_stops"))
    )
    counts = (
        counted.where(F.col("service_date").between(F.lit(f), F.lit(la)))
        .groupBy("service_date", "feed")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    grid = calendar_spine(spark, f, la).select(
        F.col("date").alias("service_date"), F.explode(F.array(*[F.lit(x) for x in FEEDS])).alias("feed")
    )
    w = Window.partitionBy("service_date")
    return (
        grid.join(counts, ["service_date", "feed"], "left")
        .withColumn("row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint"))
        .withColumn("complete", F.min(F.col("row_count") > 0).over(w))
    )


def complete_days(completeness: DataFrame) -> DataFrame:
    """Service days whose five feeds all have rows; incomplete days must not be processed."""
    return completeness.groupBy("service_date").agg(F.min("complete").alias("ok")).where("ok").select("service_date")


def pending_service_days(
    tap_days: DataFrame, published_days: DataFrame | None, as_of, lag_days: int = 15
) -> DataFrame:
    """Settled service days not yet published, as of ``as_of``.

    ``tap_days`` and ``published_days`` have a ``service_date`` column. With N the newest tap day and
    P the newest published day, work proceeds when (N - P >= lag or N is 31 December) and
    P <= as_of - lag (or nothing is published). Then a day qualifies when it has taps, is unpublished
    and is at most N - lag and as_of - lag. Only the two maxima reach the driver.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    days = tap_days.select("service_date").where(F.col("service_date").isNotNull()).distinct()
    newest = days.agg(F.max("service_date").alias("n")).first()["n"]
    published = None
    if published_days is not None:
        published = published_days.select("service_date").where(F.col("service_date").isNotNull()).distinct()
    latest = None if published is None else published.agg(F.max("service_date").alias("p")).first()["p"]
    lag = dt.timedelta(days=lag_days)
    if newest is None:
        return days.where(F.lit(False))
    proceeds = latest is None or (
        ((newest - latest) >= lag or (newest.month == 12 and newest.day == 31)) and latest <= as_of - lag
    )
    if not proceeds:
        return days.where(F.lit(False))
    bound = min(newest - lag, as_of - lag)
    out = days.where(F.col("service_date") <= F.lit(bound))
    if published is not None:
        out = out.join(published, "service_date", "left_anti")
    return out
