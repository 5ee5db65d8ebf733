"""Fare devices: how far each one's clock is off, judged by the bus's observed stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.plans.physical import interval_join, store

#: Largest clock error looked for, in seconds.
REACH = 300


def farebox_clock_drift(
    taps: DataFrame, observed_trips: DataFrame, events: DataFrame, reach: int = REACH, cfg: RideConfig = DEFAULT
) -> DataFrame:
    """The clock error of each device and service day: the shift by which most of its taps fall into a stay at a stop.

    ``observed_trips`` (``observed_trip_times``) tells the bus of each trip, ``events`` (``observed_stop_times``) its stays. A
    tap votes for every whole number of seconds that moves it into a stay, up to ``observed_slack`` seconds after the
    bus left. ``drift_sec`` has the most votes; of several numbers the middle one, or the lower of two. It is positive if
    the clock is ahead, and NULL if no number fits a tap. ``fitted`` and ``fitted_now`` count the taps that fit with this
    correction and without one.

    Taps of one second vote alike, so they are counted first and stored as one row, without their keys. Votes are kept as the
    ends of ranges, so what is grouped by device grows with ``reach``, not with the taps.
    """
    device = ["service_date", "device"]
    second = [*device, "service_sec"]
    taps = taps.where((F.col("network") == cfg.home_network) & F.col("device").isNotNull())
    taps = store(taps.groupBy(*second).agg(F.count(F.lit(1)).alias("n")))
    buses = observed_trips.select(F.col("service_date").alias("day"), "bus", "block", F.col("dep_sec").alias("dep_key"))
    stays = (
        events.select(F.col("service_date").alias("day"), "block", "dep_key", "arr_sec", (F.col("dep_sec") + cfg.observed_slack).alias("left_sec"))
        .join(buses, ["day", "block", "dep_key"])
        .select("day", "bus", "arr_sec", "left_sec", (F.col("arr_sec") - reach).alias("from_sec"), (F.col("left_sec") + reach).alias("to_sec"))
        .where("arr_sec <= left_sec")
        .distinct()
    )
    near = interval_join(taps, stays, [("service_date", "day"), ("device", "bus")], "service_sec", "from_sec", "to_sec", cfg.bucket_sec)
    low = F.greatest(F.col("service_sec") - F.col("left_sec"), F.lit(-reach))
    high = F.least(F.col("service_sec") - F.col("arr_sec"), F.lit(reach))
    votes = near.select(*second, "n", low.alias("low"), high.alias("high"))
    # A second votes once for a number, however many stays it would fall into.
    earlier = Window.partitionBy(*second).orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    votes = votes.withColumn("low", F.greatest("low", F.max("high").over(earlier) + 1)).where("low <= high")

    ends = F.array(F.struct(F.col("low").alias("at"), F.col("n")), F.struct((F.col("high") + 1).alias("at"), (-F.col("n")).alias("n")))
    changes = votes.select(*device, F.explode(ends).alias("e")).groupBy(*device, "e.at").agg(F.sum("e.n").alias("n"))
    along = Window.partitionBy(*device).orderBy("at")
    ranges = changes.select(
        *device, "at", (F.lead("at").over(along) - F.col("at")).alias("width"),
        F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("votes"),
    )
    whole = Window.partitionBy(*device)
    best = ranges.withColumn("most", F.max("votes").over(whole)).where(F.col("votes") == F.col("most"))
    best = best.withColumns({
        "before": F.coalesce(F.sum("width").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "middle": F.floor((F.sum("width").over(whole) - 1) / 2),
    })
    holds_middle = (F.col("before") <= F.col("middle")) & (F.col("middle") < F.col("before") + F.col("width"))
    drift = best.where(holds_middle).select(*device, (F.col("at") + F.col("middle") - F.col("before")).cast("int").alias("drift_sec"), F.col("votes").alias("fitted"))
    now = ranges.where((F.col("at") <= 0) & (F.col("at") + F.col("width") > 0)).select(*device, F.col("votes").alias("fitted_now"))
    return (
        taps.groupBy(*device).agg(F.sum("n").alias("taps"))
        .join(drift, device, "left")
        .join(now, device, "left")
        .select(*device, "drift_sec", "taps", F.coalesce("fitted", F.lit(0)).alias("fitted"), F.coalesce("fitted_now", F.lit(0)).alias("fitted_now"))
    )
