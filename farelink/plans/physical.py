"""Physical-plan helpers: checked broadcasts, lineage cuts and bucketed interval joins.

* ``broadcast_if_small`` hints a broadcast only after counting the side (dimension tables only), and
  otherwise leaves the join to the planner (sort-merge, or an adaptive broadcast at run time).
* ``stage`` cuts the lineage between pipeline stages with a reliable checkpoint in the folder the
  cluster names in ``spark.checkpoint.dir``, so a lost executor recomputes one stage, not the run.
* ``store`` does the same with Parquet files. It suits tables of rides: they take about half the space there,
  and later steps read only the columns they use. ``store_taps`` also leaves out their key.
* ``interval_join`` joins points to intervals on equality keys plus a time bucket: each interval is
  exploded over the buckets it overlaps, so a busy key (a route, a bus) is split into many join keys
  and no theta join degenerates into a Cartesian product.
* ``band_join`` pairs rows whose times are within a tolerance on equality keys plus a bucket of that
  width, so the rows of one busy key (a card's past rides) meet only those near in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.functions.text import tap_key
from farelink.plans.workspace import fresh_dir, work_dir

#: Rows that one task sorts or groups at a time.
TASK_ROWS = 250_000

#: Stops or stop events that fit into the memory of every task's executor.
SMALL_STOPS = 3_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast-hint ``df`` if it has at most ``max_rows`` rows; otherwise return it unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stage(df: DataFrame) -> DataFrame:
    """Materialise a stage as a reliable checkpoint in the session's working folder (see ``work_dir``)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write a stage to Parquet files in a new folder of the session's working folder, and read it from there."""
    path = fresh_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_taps(df: DataFrame) -> DataFrame:
    """``store`` for taps and rides without their ``tap_id``, which is made again from its parts on reading.

    The key takes about as much space as all other columns of a ride together."""
    if not {"tap_id", "card_id", "service_date", "service_sec"} <= set(df.columns):
        return store(df)
    key = tap_key("card_id", "service_date", "service_sec")
    return store(df.drop("tap_id")).withColumn("tap_id", key).select(*df.columns)


def tasks_for(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Into how many tasks to deal out ``df`` so that each gets about ``rows`` rows, however large the table is."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def gathered(stops: DataFrame, keys: dict[str, Column], fields: list) -> DataFrame:
    """One row for each of ``keys`` with its ``stops`` as an array, so that looking them up leaves a ride one row.

    Up to ``SMALL_STOPS`` stops are sent to every task; more are joined by their keys."""
    by_key = stops.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(F.collect_list(F.struct(*fields)).alias("stops"))
    return F.broadcast(by_key) if stops.limit(SMALL_STOPS + 1).count() <= SMALL_STOPS else by_key


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: list[tuple[str, str]],
    point: str,
    lo: str,
    hi: str,
    bucket_sec: int,
    how: str = "inner",
    extra: Column | None = None,
) -> DataFrame:
    """Rows of ``points`` paired with the ``intervals`` that contain them: ``lo <= point <= hi``.

    ``keys`` are (point column, interval column) equality pairs. Column names of the two sides must
    not collide apart from what the caller aliases. ``extra`` is an optional residual condition.
    """
    b = F.floor(F.col(point) / F.lit(bucket_sec)).cast("long")
    p = points.withColumn("_pb", b)
    span = F.sequence(
        F.floor(F.col(lo) / F.lit(bucket_sec)).cast("long"), F.floor(F.col(hi) / F.lit(bucket_sec)).cast("long")
    )
    i = intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi))).withColumn(
        "_ib", F.explode(span)
    )
    cond = F.col("_pb") == F.col("_ib")
    for pk, ik in keys:
        cond = cond & (p[pk] == i[ik])
    cond = cond & (F.col(point) >= F.col(lo)) & (F.col(point) <= F.col(hi))
    if extra is not None:
        cond = cond & extra
    return p.join(i, cond, how).drop("_pb", "_ib")


def band_join(
    points: DataFrame, others: DataFrame, keys: list[str], point: str, other: str, width: int
) -> DataFrame:
    """Inner join of ``points`` and ``others`` on ``keys`` and ``|point - other| <= width``.

    ``others`` fall in one bucket of ``width`` seconds each; every point is sent to the (at most three)
    buckets its band overlaps, so each qualifying pair meets exactly once.
    """
    w = F.lit(width)
    p = points.withColumn(
        "_bk", F.explode(F.sequence(F.floor((F.col(point) - w) / w), F.floor((F.col(point) + w) / w)))
    )
    o = others.withColumn("_bk", F.floor(F.col(other) / w))
    return (
        p.join(o, keys + ["_bk"], "inner")
        .where(F.abs(F.col(point) - F.col(other)) <= w)
        .drop("_bk")
    )


def recent_join(rides: DataFrame, past: DataFrame, keys: list[str], tolerance: int, days: int) -> DataFrame:
    """Rides paired with ``past`` rides (``h_date``, ``h_sec``) of the ``days`` days before, near in time of day.

    The key also carries a block of ``days`` days. A ride looks into the two blocks that its past can lie in, so
    the pairs grow with the rides and not with the square of the days in the run.
    """
    block = lambda day: F.floor(F.unix_date(day) / F.lit(days))
    day = F.col("service_date")
    looking = rides.withColumn("_days", F.explode(F.array_distinct(F.array(block(F.date_sub(day, days)), block(F.date_sub(day, 1))))))
    found = band_join(looking, past.withColumn("_days", block(F.col("h_date"))), [*keys, "_days"], "service_sec", "h_sec", tolerance)
    return found.where(F.col("h_date").between(F.date_sub(day, days), F.date_sub(day, 1))).drop("_days")


def top1(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` by ``order`` (a total order makes the choice deterministic)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
