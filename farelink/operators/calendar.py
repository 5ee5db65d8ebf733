"""Calendar, service types, ride labels and fare dimensions.

The calendar has one row per day of the processed range, so it is small and bounded by the range
length, not by data volume; dimension joins against it are broadcast behind a checked row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.functions.clock import time_period, yyyymmdd_date
from farelink.plans.physical import broadcast_if_small


def calendar_spine(spark: SparkSession, first, last) -> DataFrame:
    """One row per date of [first, last], both included, with its parts and ``yyyyMMdd`` text.

    Weekday is 1 for Sunday to 7 for Saturday. Built from ``spark.range`` so any range length works.
    """
    first = first if isinstance(first, dt.date) else dt.date.fromisoformat(str(first))
    last = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
    n = (last - first).days + 1
    d = F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(0, max(n, 0), numPartitions=1)
        .select(d.alias("date"))
        .select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            F.dayofweek("date").alias("weekday"),
            F.date_format("date", "yyyyMMdd").alias("date_num"),
        )
    )


def service_calendar(spine: DataFrame, versions: DataFrame, holidays: DataFrame, breaks=()) -> DataFrame:
    """Per date: the schedule version in force, the day type, the detailed day type and the school break.

    A version is in force when its start (the ``yyyyMMdd`` name) <= date <= its last day; the latest start
    wins. A holiday whose trimmed code starts with 'F' makes the day type 'FE' and keeps the code as the
    detailed type; otherwise both are SA (Saturday), DI (Sunday) or SE. A listed break day, or a version
    starting in June or July, is a school break.
    """
    v = broadcast_if_small(
        versions.select(F.trim("assignation").alias("schedule_id"), F.trim("date_fin").alias("date_fin")), 10_000
    )
    in_force = (
        spine.select("date", "date_num")
        .join(v, (F.col("schedule_id") <= F.col("date_num")) & (F.col("date_num") <= F.col("date_fin")), "inner")
        .groupBy("date")
        .agg(F.max("schedule_id").alias("schedule_id"))
    )
    h = broadcast_if_small(
        holidays.select(F.trim("date_ferie").alias("date_num"), F.trim("type_service").alias("holiday"))
        .where(F.col("holiday").startswith("F"))
        .groupBy("date_num")
        .agg(F.min("holiday").alias("holiday")),
        100_000,
    )
    base = F.when(F.col("weekday") == 7, F.lit("SA")).when(F.col("weekday") == 1, F.lit("DI")).otherwise(F.lit("SE"))
    break_days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in breaks]
    listed = F.col("date").isin([F.lit(d.isoformat()).cast("date") for d in break_days]) if break_days else F.lit(False)
    start_month = F.month(yyyymmdd_date("schedule_id"))
    return (
        spine.join(in_force, "date", "left")
        .join(h, "date_num", "left")
        .select(
            "date",
            "schedule_id",
            F.when(F.col("holiday").isNotNull(), F.lit("FE")).otherwise(base).alias("service_type"),
            F.coalesce(F.col("holiday"), base).alias("detailed_type"),
            (listed | F.coalesce(start_month.isin(6, 7), F.lit(False))).alias("school_break"),
            "weekday",
        )
    )


def bus_rides(taps: DataFrame, calendar: DataFrame, products: DataFrame | None = None, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Home-network taps as rides with product name, schedule version and detailed day type.

    ``products`` has columns (product_code, product_name); codes compare trimmed, ignoring case.
    Unknown products stay with a NULL name.
    """
    rides = taps.where(F.col("network") == cfg.home_network)
    if products is None:
        rides = rides.withColumn("product_name", F.lit(None).cast("string"))
    else:
        names = broadcast_if_small(
            products.select(F.lower(F.trim("product_code")).alias("_code"), F.col("product_name"))
            .groupBy("_code")
            .agg(F.min("product_name").alias("product_name")),
            1_000_000,
        )
        rides = rides.withColumn("_code", F.lower(F.trim("product_code"))).join(names, "_code", "left").drop("_code")
    cal = broadcast_if_small(
        calendar.select(
            F.col("date").alias("service_date"), "schedule_id", "detailed_type", "service_type", "weekday"
        ),
        1_000_000,
    )
    return rides.join(cal, "service_date", "left")


def metro_taps(taps: DataFrame, stations: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Taps off the home network whose device is a metro station and that are not the card's first tap
    of the day, with the station's coordinates."""
    st = broadcast_if_small(
        stations.select(
            F.col("no_station").alias("device"), F.col("coord_x").alias("x"), F.col("coord_y").alias("y")
        ).dropDuplicates(["device"]),
        1_000_000,
    )
    return (
        taps.where((F.col("network") != cfg.home_network) & (F.col("tap_seq") > 1))
        .join(st, "device", "inner")
        .withColumn("station", F.col("device"))
    )


def with_time_period(rides: DataFrame, sec: str = "service_sec") -> DataFrame:
    """Overwrite the ride's period with the band of its 28-hour second."""
    return rides.withColumn("period", time_period(sec))


# Fare categories by product code; codes compare trimmed and ignoring case, and anything else is 'Autres'.
# Cash is the only code this library makes itself. Networks pass the list of their own products.
FARE_CATEGORIES = (("Comptants", ("COMPT",)),)
OTHER_CATEGORY = "Autres"


def category_table(spark: SparkSession, categories=FARE_CATEGORIES) -> DataFrame:
    """(code, category) rows, one per code ignoring case; the first listing of a code wins."""
    seen: dict[str, tuple[str, str]] = {}
    for category, codes in categories:
        for code in codes:
            seen.setdefault(code.strip().lower(), (code, category))
    return spark.createDataFrame([(k, v[1]) for k, v in seen.items()], "code_key string, category string")


def with_fare_category(rides: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` by the trimmed, case-folded product code; 'Autres' when unknown or NULL.

    ``categories`` has columns (code_key, category) with lower-cased codes (see ``category_table``).
    """
    cat = broadcast_if_small(categories, 100_000)
    return (
        rides.withColumn("code_key", F.lower(F.trim("product_code")))
        .join(cat, "code_key", "left")
        .withColumn("category", F.coalesce(F.col("category"), F.lit(OTHER_CATEGORY)))
        .drop("code_key")
    )
