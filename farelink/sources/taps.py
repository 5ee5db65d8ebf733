"""Typed taps from the raw fare feeds: smart-card taps, their validation, and farebox cash payments.

Both kinds of tap end on one schema (``TAP_COLUMNS``) so the rest of the pipeline treats a cash
payment like a card tap of a one-off card.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.functions.clock import service_date, service_sec
from farelink.functions.text import blank_to_null, digits_int, last4_int, route_int, tap_key

# Columns of a typed tap, card or cash, in the order the pipeline carries them.
TAP_COLUMNS = [
    "tap_id",
    "card_id",
    "network",
    "product_code",
    "calendar_date",
    "service_date",
    "service_sec",
    "declared_route",
    "declared_block",
    "device",
    "riders",
]


def service_day_clock(card_taps: DataFrame, cutoff_hour: int = 4) -> DataFrame:
    """Service day, 28-hour second and plain hour of every timed tap (repeats kept)."""
    ts = F.col("dthr_operation")
    return card_taps.where(ts.isNotNull()).select(
        ts,
        F.to_date(ts).alias("calendar_date"),
        service_date(ts, cutoff_hour).alias("service_date"),
        service_sec(ts, cutoff_hour).alias("service_sec"),
        F.hour(ts).alias("hour24"),
    )


def clean_card_taps(card_taps: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Real-card taps parsed into typed fields, with tap_id; repeats stay (dedupe_taps removes them).

    Keeps rows whose trimmed test flag is '0' and whose time is set. The route drops one trailing
    letter, the device is the last four characters of the fare box number, and the group product
    counts several riders.
    """
    ts = F.col("dthr_operation")
    product = F.trim("code_produit_titre")
    typed = card_taps.where((F.trim("ind_support_test") == "0") & ts.isNotNull()).select(
        F.col("reseauoperation").alias("network"),
        F.trim("num_serie_support").alias("card_id"),
        product.alias("product_code"),
        F.to_date(ts).alias("calendar_date"),
        service_date(ts, cfg.cutoff_hour).alias("service_date"),
        service_sec(ts, cfg.cutoff_hour).alias("service_sec"),
        blank_to_null("num_service").alias("declared_block"),
        route_int("code_ligne").alias("declared_route"),
        last4_int("nobus").alias("device"),
        F.when(F.upper(product) == cfg.group_product.upper(), F.lit(cfg.group_riders)).otherwise(F.lit(1)).alias("riders"),
    )
    return typed.withColumn("tap_id", tap_key("card_id", "service_date", "service_sec"))


def tap_validation(card_taps: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Every raw card tap with the first reason it cannot be used, or NULL when usable.

    Reasons, in order: test_card, no_card, no_time, and on the home network bad_route, bad_bus.
    """
    card = F.trim("num_serie_support")
    route_text = F.regexp_replace(F.trim("code_ligne"), "[^0-9]$", "")
    bus4 = F.substring(F.trim("nobus"), -4, 4)
    home = F.col("reseauoperation") == cfg.home_network
    reason = (
        F.when(F.coalesce(F.trim("ind_support_test") != "0", F.lit(True)), F.lit("test_card"))
        .when(card.isNull() | (card == ""), F.lit("no_card"))
        .when(F.col("dthr_operation").isNull(), F.lit("no_time"))
        .when(home & ~F.coalesce(route_text.rlike("^[0-9]+$"), F.lit(False)), F.lit("bad_route"))
        .when(home & ~F.coalesce(bus4.rlike("^[0-9]+$"), F.lit(False)), F.lit("bad_bus"))
    )
    return card_taps.select(
        card.alias("card_id"),
        "dthr_operation",
        "reseauoperation",
        reason.alias("reason"),
        *[c for c in card_taps.columns if c not in ("dthr_operation", "reseauoperation")],
    )


def write_quarantine(validated: DataFrame, path: str, cutoff_hour: int = 4) -> None:
    """Write the rejected taps with their reason, partitioned by service day (NULL day for untimed rows).

    Partitions of the days written are replaced, so rerunning a day does not duplicate its rejects.
    """
    rejected = validated.where(F.col("reason").isNotNull()).withColumn(
        "service_date", service_date("dthr_operation", cutoff_hour)
    )
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("service_date")
        .parquet(path)
    )


def cash_ridership(cash_amounts: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Riders of each cash amount line: whole fares, plus one when the remainder reaches the threshold.

    Lines below the threshold are dropped. Arithmetic is exact decimal. ``cfg.cash_rounding='floor'``
    counts whole fares only.
    """
    return cash_amounts.where(F.col("amt") >= F.lit(Decimal(cfg.fare_threshold))).withColumn(
        "riders", riders_from_amount("amt", cfg)
    )


def riders_from_amount(amt, cfg: RideConfig = DEFAULT):
    a = F.col(amt) if isinstance(amt, str) else amt
    fare = F.lit(Decimal(cfg.fare))
    whole = F.floor(a / fare)
    if cfg.cash_rounding == "floor":
        return whole.cast("int")
    if cfg.cash_rounding != "threshold":
        raise ValueError(f"unknown cash rounding {cfg.cash_rounding!r}")
    rest = a - whole * fare
    return (whole + F.when(rest >= F.lit(Decimal(cfg.fare_threshold)), 1).otherwise(0)).cast("int")


def cash_taps(transactions: DataFrame, amounts: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Farebox cash payments as home-network taps, one per service day, device and second.

    Transactions and amounts join on their three-part key; lines below the threshold and rows without
    a 4-digit bus are dropped. Of several payments in one second on one bus the smallest key is kept;
    the choice is an aggregate, so it combines map-side before the shuffle.
    """
    ts = F.col("ts")
    bus4 = F.substring(F.trim("bus"), -4, 4)
    route = F.trim("route")
    joined = transactions.join(amounts, ["loc_n", "id", "tr_seq"], "inner").where(
        (F.col("amt") >= F.lit(Decimal(cfg.fare_threshold))) & bus4.rlike("^[0-9]+$")
    )
    shaped = joined.select(
        service_date(ts, cfg.cutoff_hour).alias("service_date"),
        digits_int(bus4).alias("device"),
        service_sec(ts, cfg.cutoff_hour).alias("service_sec"),
        F.struct(
            "loc_n",
            "id",
            "tr_seq",
            bus4.alias("bus4"),
            F.to_date(ts).alias("calendar_date"),
            F.when(route.rlike("^[0-9]+$"), F.least(route.try_cast("long"), F.lit(9999)).cast("int")).alias(
                "declared_route"
            ),
            F.trim("run").alias("declared_block"),
            riders_from_amount("amt", cfg).alias("riders"),
        ).alias("p"),
    )
    first = shaped.groupBy("service_date", "device", "service_sec").agg(F.min("p").alias("p"))
    card = F.concat(
        F.lit("COMPT-"),
        F.date_format("service_date", "yyyy-MM-dd"),
        F.lit("-"),
        F.col("service_sec").cast("string"),
        F.lit("-"),
        F.col("p.bus4"),
    )
    return first.select(
        card.alias("card_id"),
        F.lit(cfg.home_network).alias("network"),
        F.lit("COMPT").alias("product_code"),
        F.col("p.calendar_date").alias("calendar_date"),
        "service_date",
        "service_sec",
        "device",
        F.col("p.declared_route").alias("declared_route"),
        F.col("p.declared_block").alias("declared_block"),
        F.col("p.riders").alias("riders"),
    ).withColumn("tap_id", tap_key("card_id", "service_date", "service_sec"))
