"""Tap sets and sequences: union, deduplication, per-card ranks, journeys and boarding chains.

Per-card work is partitioned by (card_id, service_date); the ranks and the journey fold share that
one shuffle. Per-vehicle scans (gaps, chains) use a two-level scan over time buckets, so one busy
device-day is split into many tasks instead of landing whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.functions.text import tap_key
from farelink.plans.physical import broadcast_if_small
from farelink.sources.taps import TAP_COLUMNS


def union_taps(card: DataFrame, cash: DataFrame) -> DataFrame:
    """Bag union of card and cash taps on the common tap schema; a missing column is NULL."""
    return card.select(*[c for c in TAP_COLUMNS if c in card.columns]).unionByName(
        cash.select(*[c for c in TAP_COLUMNS if c in cash.columns]), allowMissingColumns=True
    ).select(*TAP_COLUMNS)


def dedupe_taps(taps: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per tap key (card, service day, second); NULL cards are set aside.

    Of several rows the first in the order network, declared_route, device, declared_block,
    product_code (ascending, NULLs last) is kept. Repeats are rare, so taps are not combined before the
    shuffle, which would sort each task's whole input. The shuffle is by card and day, parts of the key, and
    serves the ranks and journeys of a card too. It moves no ``tap_id``, which is made again from its parts.
    ``tasks`` sets how many tasks share the taps (see ``tasks_for``).
    """
    order = ["network", "declared_route", "device", "declared_block", "product_code"]
    keys = ["card_id", "service_date", "service_sec"]
    rest = [c for c in taps.columns if c not in (*order, *keys, "tap_id")]
    keyed = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"{c}__null"), F.col(c))], *rest)
    cards = taps.where(F.col("card_id").isNotNull()).drop("tap_id")
    by_card = cards.repartition(*([tasks] if tasks else []), "card_id", "service_date")
    best = by_card.groupBy(*keys).agg(F.min(keyed).alias("r"))
    made = {c: F.col(c) for c in keys} | {"tap_id": tap_key(*keys)}
    return best.select(*[made.get(c, F.col(f"r.{c}")).alias(c) for c in taps.columns])


def new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct incoming rows with no equal row in existing; NULLs compare equal (SQL EXCEPT)."""
    return incoming.subtract(existing.select(*incoming.columns))


def _card_day() -> Window:
    return Window.partitionBy("card_id", "service_date").orderBy("service_sec", "tap_id")


def tap_sequence(taps: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Add tap_seq (rank of the card's tap in its service day over all networks) and bus_seq
    (rank among home-network taps; 0 for other networks). Both use one window, one shuffle."""
    w = _card_day()
    home = F.col("network") == cfg.home_network
    running = F.sum(F.when(home, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return taps.withColumn("tap_seq", F.row_number().over(w)).withColumn(
        "bus_seq", F.when(home, running).otherwise(F.lit(0)).cast("int")
    )


#: Taps folded at a time when journeys are linked.
FOLD_SLICE = 128


def link_journeys(taps: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Number journeys and flag transfers per card and service day by a left fold over its taps.

    Home-network taps are walked in time order. The first opens journey 1 and is its anchor. A tap
    within ``journey_window`` seconds of the anchor whose declared route differs from the anchor's
    and from every earlier transfer of the journey is a transfer ('Bjc'); any other tap opens the
    next journey and becomes the anchor ('Bj1'). A NULL route opens a journey. Taps of other
    networks pass through with NULL journey columns. The anchor depends on earlier decisions, so
    this is a fold (Spark's ``aggregate`` higher-order function), not a window.

    All taps of a card-day go through the fold, so the table is read once.

    A card-day is folded in slices of ``FOLD_SLICE`` taps. Only the anchor, the routes used and the journey
    number pass from one slice to the next, so the time grows in proportion to the taps, however busy the card.
    """
    cols = taps.columns
    packed = F.struct("service_sec", "tap_id", *[c for c in cols if c not in ("service_sec", "tap_id")])
    grouped = taps.groupBy("card_id", "service_date").agg(
        F.sort_array(F.collect_list(packed)).alias("taps")
    )
    label = "STRUCT<tap_id: STRING, journey_no: INT, tap_type: STRING>"
    in_slice = f"""
        aggregate(
          part,
          named_struct('a_sec', g.a_sec, 'a_route', g.a_route, 'used', g.used, 'j', g.j, 'out', CAST(array() AS ARRAY<{label}>)),
          (s, x) -> CASE
                      WHEN x.network IS NULL OR x.network <> {int(cfg.home_network)} THEN
                       named_struct('a_sec', s.a_sec, 'a_route', s.a_route, 'used', s.used, 'j', s.j,
                                    'out', concat(s.out, array(named_struct('tap_id', x.tap_id,
                                                   'journey_no', CAST(NULL AS INT), 'tap_type', CAST(NULL AS STRING)))))
                      WHEN s.j > 0 AND x.service_sec - s.a_sec <= {int(cfg.journey_window)}
                        AND x.declared_route <> s.a_route
                        AND NOT array_contains(s.used, x.declared_route) THEN
                       named_struct('a_sec', s.a_sec, 'a_route', s.a_route,
                                    'used', concat(s.used, array(x.declared_route)), 'j', s.j,
                                    'out', concat(s.out, array(named_struct('tap_id', x.tap_id,
                                                   'journey_no', s.j, 'tap_type', 'Bjc'))))
                      ELSE
                       named_struct('a_sec', x.service_sec, 'a_route', x.declared_route,
                                    'used', CAST(array() AS ARRAY<INT>), 'j', s.j + 1,
                                    'out', concat(s.out, array(named_struct('tap_id', x.tap_id,
                                                   'journey_no', s.j + 1, 'tap_type', 'Bj1'))))
                      END)
    """
    fold = F.expr(
        f"""
        aggregate(
          transform(sequence(0, (size(taps) - 1) div {FOLD_SLICE}), k -> slice(taps, CAST(k * {FOLD_SLICE} + 1 AS INT), {FOLD_SLICE})),
          named_struct('a_sec', CAST(NULL AS INT), 'a_route', CAST(NULL AS INT), 'used', CAST(array() AS ARRAY<INT>), 'j', 0,
                       'out', CAST(array() AS ARRAY<ARRAY<{label}>>)),
          (g, part) -> transform(array({in_slice}), r -> named_struct(
              'a_sec', r.a_sec, 'a_route', r.a_route, 'used', r.used, 'j', r.j, 'out', concat(g.out, array(r.out))))[0],
          g -> flatten(g.out))
        """
    )
    labels = grouped.select(
        F.explode(F.arrays_zip(F.col("taps").alias("t"), fold.alias("j"))).alias("p")
    ).select("p.t.*", F.col("p.j.journey_no").alias("journey_no"), F.col("p.j.tap_type").alias("tap_type"))
    return labels.select(*cols, "journey_no", "tap_type")


def _bucketed(df: DataFrame, cfg: RideConfig) -> DataFrame:
    return df.withColumn("bucket", F.floor(F.col("service_sec") / F.lit(cfg.bucket_sec)).cast("int"))


def vehicle_tap_gaps(taps: DataFrame, cfg: RideConfig = DEFAULT) -> DataFrame:
    """Rank home-network taps per service day and device by (service_sec, tap_id) and attach the
    previous tap's second and the gap.

    Two-level scan: ranks and lags inside each (day, device, hour bucket), then a small per-bucket
    table carries the running offset and the previous bucket's last second. A device with a huge day
    is thus spread over its buckets.
    """
    keys = ["service_date", "device"]
    t = _bucketed(
        taps.where((F.col("network") == cfg.home_network) & F.col("device").isNotNull() & F.col("service_sec").isNotNull()),
        cfg,
    )
    w_in = Window.partitionBy(*keys, "bucket").orderBy("service_sec", "tap_id")
    t = t.withColumn("rank_in", F.row_number().over(w_in)).withColumn("prev_in", F.lag("service_sec").over(w_in))
    stats = t.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"), F.max("service_sec").alias("last_sec"))
    w_b = Window.partitionBy(*keys).orderBy("bucket")
    stats = stats.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("last_sec").over(w_b).alias("prev_last"),
    )
    out = t.join(stats, keys + ["bucket"], "inner")
    prev = F.when(F.col("rank_in") == 1, F.col("prev_last")).otherwise(F.col("prev_in"))
    return (
        out.withColumn("vehicle_rank", (F.col("offset") + F.col("rank_in")).cast("int"))
        .withColumn("prev_sec", prev.cast("int"))
        .withColumn("gap", (F.col("service_sec") - F.col("prev_sec")).cast("int"))
        .drop("rank_in", "prev_in", "offset", "prev_last")
    )


#: Up to this many hours of devices are sent to every task; more are joined by their keys.
_SMALL = 1_000_000


def boarding_chains(taps: DataFrame, cfg: RideConfig = DEFAULT, keep=None) -> DataFrame:
    """Number boarding chains per day and device: a gap over ``chain_gap`` seconds (or the first tap)
    starts the next chain. Taps without a device or second have none.

    Same two-level scan as ``vehicle_tap_gaps``: chain starts are counted inside each bucket, then a small
    per-bucket table tells how many came before and whether the bucket's first tap starts one. ``keep``
    (optional) materialises the taps in between, so that they are shuffled only once. Taps of one second are in
    the same chain, so their order does not matter and their ``tap_id`` is made again after the shuffle.
    """
    keys = ["service_date", "device", "bucket"]
    t = _bucketed(taps.drop("tap_id"), cfg)
    timed = F.col("device").isNotNull() & F.col("service_sec").isNotNull()
    w_in = Window.partitionBy(*keys).orderBy("service_sec")
    start = F.when(F.col("service_sec") - F.lag("service_sec").over(w_in) > cfg.chain_gap, 1).otherwise(0)
    running = F.sum("_start").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = t.where(timed).withColumn("_start", start).withColumn("_starts", running.cast("int")).drop("_start").unionByName(
        t.where(~timed).withColumn("_starts", F.lit(None).cast("int"))
    )
    t = keep(t) if keep else t
    w_b = Window.partitionBy("service_date", "device").orderBy("bucket")
    gap = F.col("first_sec") - F.lag("last_sec").over(w_b)
    buckets = t.where(timed).groupBy(*keys).agg(
        F.min("service_sec").alias("first_sec"), F.max("service_sec").alias("last_sec"), F.max("_starts").alias("k")
    ).withColumn("opens", F.when(gap <= cfg.chain_gap, 0).otherwise(1))
    earlier = F.sum(F.col("k") + F.col("opens")).over(w_b.rowsBetween(Window.unboundedPreceding, -1))
    before = buckets.select(*keys, (F.coalesce(earlier, F.lit(0)) + F.col("opens")).alias("_before"))
    return (
        t.join(broadcast_if_small(before, _SMALL) if keep else before, keys, "left")
        .withColumn("chain_no", (F.col("_before") + F.col("_starts")).cast("int"))
        .withColumn("tap_id", tap_key("card_id", "service_date", "service_sec"))
        .select(*[c for c in taps.columns if c != "bucket"], "chain_no")
    )
