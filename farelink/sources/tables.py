"""Schemas of the raw feeds and a loader that reads them from Parquet folders or a JDBC database.

Each feed is read with an explicit schema, so a wrong file fails early instead of being silently
reinterpreted, and Parquet scans prune to the columns each job uses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelink.functions.clock import service_date

SCHEMAS: dict[str, T.StructType] = {
    "card_taps": T.StructType(
        [
            T.StructField("reseauoperation", T.IntegerType()),
            T.StructField("num_serie_support", T.StringType()),
            T.StructField("code_produit_titre", T.StringType()),
            T.StructField("dthr_operation", T.TimestampNTZType()),
            T.StructField("num_service", T.StringType()),
            T.StructField("code_ligne", T.StringType()),
            T.StructField("nobus", T.StringType()),
            T.StructField("ind_support_test", T.StringType()),
            T.StructField("dthr_reception", T.TimestampNTZType()),
        ]
    ),
    "cash_transactions": T.StructType(
        [
            T.StructField("loc_n", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("tr_seq", T.IntegerType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("bus", T.StringType()),
            T.StructField("route", T.StringType()),
            T.StructField("run", T.StringType()),
        ]
    ),
    "cash_amounts": T.StructType(
        [
            T.StructField("loc_n", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("tr_seq", T.IntegerType()),
            T.StructField("amt", T.DecimalType(12, 2)),
        ]
    ),
    "bus_dispatch": T.StructType(
        [
            T.StructField(c, T.StringType())
            for c in ("sar_date", "voiture", "hre_dep", "hre_fin", "no_bus", "assignation", "type_service")
        ]
    ),
    "observed_trips": T.StructType(
        [
            T.StructField("sdap_date", T.StringType()),
            T.StructField("no_bus", T.StringType()),
            T.StructField("voiture", T.StringType()),
            T.StructField("ligne", T.IntegerType()),
            T.StructField("hre_pre_dep", T.StringType()),
            T.StructField("hre_reel_arr", T.StringType()),
        ]
    ),
    "observed_stop_events": T.StructType(
        [
            T.StructField("assignation", T.StringType()),
            T.StructField("sdap_date", T.StringType()),
            T.StructField("voiture", T.StringType()),
            T.StructField("ligne", T.IntegerType()),
            T.StructField("hre_pre_dep", T.StringType()),
            T.StructField("no_arret", T.IntegerType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("hre_reel_arr", T.StringType()),
            T.StructField("hre_reel_dep", T.StringType()),
            T.StructField("duree", T.IntegerType()),
            T.StructField("coord_x_reel", T.LongType()),
            T.StructField("coord_y_reel", T.LongType()),
        ]
    ),
    "scheduled_trips": T.StructType(
        [
            T.StructField("assignation", T.StringType()),
            T.StructField("type_service", T.StringType()),
            T.StructField("ligne", T.IntegerType()),
            T.StructField("voiture", T.StringType()),
            T.StructField("periode", T.StringType()),
            T.StructField("hre_pre_dep", T.StringType()),
            T.StructField("hre_pre_arr", T.StringType()),
            T.StructField("no_seq_course", T.IntegerType()),
            T.StructField("no_voyage", T.IntegerType()),
            T.StructField("direction", T.StringType()),
            T.StructField("trace", T.IntegerType()),
            T.StructField("pos_arr", T.IntegerType()),
        ]
    ),
    "scheduled_stop_times": T.StructType(
        [
            T.StructField("assignation", T.StringType()),
            T.StructField("type_service", T.StringType()),
            T.StructField("ligne", T.IntegerType()),
            T.StructField("voiture", T.StringType()),
            T.StructField("hre_pre_dep", T.StringType()),
            T.StructField("no_arret", T.IntegerType()),
            T.StructField("hre_pre_arret", T.StringType()),
            T.StructField("tmps_par_pre", T.IntegerType()),
            T.StructField("info_acces", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ]
    ),
    "bus_stops": T.StructType(
        [
            T.StructField("assignation", T.StringType()),
            T.StructField("no_arret", T.IntegerType()),
            T.StructField("coord_x", T.LongType()),
            T.StructField("coord_y", T.LongType()),
        ]
    ),
    "schedule_versions": T.StructType(
        [T.StructField("assignation", T.StringType()), T.StructField("date_fin", T.StringType())]
    ),
    "service_holidays": T.StructType(
        [T.StructField("date_ferie", T.StringType()), T.StructField("type_service", T.StringType())]
    ),
    "metro_stations": T.StructType(
        [
            T.StructField("no_station", T.IntegerType()),
            T.StructField("nom_station", T.StringType()),
            T.StructField("coord_x", T.LongType()),
            T.StructField("coord_y", T.LongType()),
        ]
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed from ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The raw feeds one run reads. Any field may be replaced, e.g. by a day range or a stream batch."""

    card_taps: DataFrame
    cash_transactions: DataFrame
    cash_amounts: DataFrame
    bus_dispatch: DataFrame
    observed_trips: DataFrame
    observed_stop_events: DataFrame
    scheduled_trips: DataFrame
    scheduled_stop_times: DataFrame
    bus_stops: DataFrame
    schedule_versions: DataFrame
    service_holidays: DataFrame
    metro_stations: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(**{name: read_table(spark, root, name) for name in SCHEMAS})

    @classmethod
    def from_jdbc(
        cls, spark: SparkSession, url: str, properties: dict, first: dt.date, last: dt.date, tables: dict[str, str] | None = None,
        cutoff_hour: int = 4,
    ) -> "Feeds":
        """Read the service days ``first``..``last`` from a database, each day of a feed in a query and a task of its own.

        ``tables`` maps feed names to database table names. Timetable and stop tables are read whole. The day after the last
        one is read too, because observed stops past midnight can carry its date.
        """
        tables = tables or {}
        frames = {}
        for name, schema in SCHEMAS.items():
            parts = day_predicates(name, first, last + dt.timedelta(days=1), cutoff_hour)
            split = {"predicates": parts} if parts else {}
            df = spark.read.jdbc(url, tables.get(name, name), properties=properties, **split)
            frames[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return cls(**frames)

    def replace(self, **frames: DataFrame) -> "Feeds":
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(frames)
        return Feeds(**values)


#: The column that dates the rows of a feed: a time, or a day as yyyyMMdd text.
TIME_COLUMNS = {"card_taps": "dthr_operation", "cash_transactions": "ts"}
DAY_COLUMNS = {"bus_dispatch": "sar_date", "observed_trips": "sdap_date", "observed_stop_events": "sdap_date"}
#: Amounts carry no date, so they are read in this many parts by payment id.
AMOUNT_PARTS = 16


def day_predicates(feed: str, first: dt.date, last: dt.date, cutoff_hour: int = 4) -> list[str]:
    """SQL conditions that split the service days ``first``..``last`` of a feed, one a day; none for an undated feed.

    Together they select each row of these days once. They compare plain columns, so a database can use its indexes.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    after = dt.timedelta(days=1)
    if feed in TIME_COLUMNS:
        column = TIME_COLUMNS[feed]
        return [f"{column} >= '{d} {cutoff_hour:02}:00:00' AND {column} < '{d + after} {cutoff_hour:02}:00:00'" for d in days]
    if feed in DAY_COLUMNS:
        column = DAY_COLUMNS[feed]
        return [f"{column} >= '{d:%Y%m%d}' AND {column} < '{d + after:%Y%m%d}'" for d in days]
    return [f"ABS(id) % {AMOUNT_PARTS} = {k}" for k in range(AMOUNT_PARTS)] if feed == "cash_amounts" else []


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def scan_service_days(card_taps: DataFrame, first=None, last=None, cutoff_hour: int = 4) -> DataFrame:
    """Card taps of the service days ``first``..``last`` (both included; default all), with their service_date.

    A service day D covers [D cutoff, D+1 cutoff). The filter is on the raw timestamp so it reaches the
    Parquet or JDBC scan; receipt time plays no part.
    """
    ts = F.col("dthr_operation")
    cond = ts.isNotNull()
    if first is not None:
        start = dt.datetime.combine(_as_date(first), dt.time(cutoff_hour))
        cond = cond & (ts >= F.lit(start.isoformat(" ")).cast("timestamp_ntz"))
    if last is not None:
        end = dt.datetime.combine(_as_date(last) + dt.timedelta(days=1), dt.time(cutoff_hour))
        cond = cond & (ts < F.lit(end.isoformat(" ")).cast("timestamp_ntz"))
    return card_taps.where(cond).withColumn("service_date", service_date(ts, cutoff_hour))
