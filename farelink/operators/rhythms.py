"""Groups of cards that travel at the same times of the week."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.plans.physical import stage

#: Hours of a week: seven days from 04:00 to 04:00 of the next.
HOURS = 7 * 24
GROUPS = 8
#: Profiles drawn for each further group; the one that lowers the distances most is taken.
DRAWS = 8
#: Share of cards that may still change their group when the groups are taken as settled.
UNSETTLED = 0.002
#: Shares are added up as whole numbers of this size, so that the order of rows cannot change a sum.
UNIT = 1 << 30


def week_profiles(taps: DataFrame) -> DataFrame:
    """Cards with their ``taps`` and ``profile``: sorted (hour of the week, taps) pairs without a common divisor.

    Cards with the same shares of taps in each hour thus have equal profiles, however much they travel.
    """
    hour = (F.weekday("service_date") * 24 + F.floor(F.col("service_sec") / 3600) - 4).cast("int")
    hourly = taps.groupBy("card_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    cards = hourly.groupBy("card_id").agg(F.sum("n").alias("taps"), F.array_sort(F.collect_list(F.struct("hour", "n"))).alias("hours"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hours = batch.column("hours")
            n = hours.flatten().field("n").to_numpy()
            starts = hours.offsets.to_numpy()[:-1] - hours.offsets[0].as_py()
            if len(starts):
                n = n // np.repeat(np.gcd.reduceat(n, starts), np.diff(hours.offsets.to_numpy()))
            pairs = pa.StructArray.from_arrays([hours.flatten().field("hour"), pa.array(n)], ["hour", "n"])
            lengths = np.append(starts, len(n)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("card_id"), batch.column("taps"), pa.ListArray.from_arrays(lengths, pairs)], ["card_id", "taps", "profile"])

    return cards.mapInArrow(reduce, "card_id string, taps long, profile array<struct<hour int, n long>>")


def _shares(profiles: pa.ListArray) -> np.ndarray:
    """One row of ``HOURS`` shares for each profile."""
    pairs, ends = profiles.flatten(), profiles.offsets.to_numpy()
    shares = np.zeros((len(profiles), HOURS))
    shares[np.repeat(np.arange(len(profiles)), np.diff(ends)), pairs.field("hour").to_numpy()] = pairs.field("n").to_numpy()
    return shares / shares.sum(1, keepdims=True)


def _distances(shares: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centre."""
    return np.stack([((shares - c) ** 2).sum(1) for c in centres], 1)


def _nearest(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """``profiles`` with the number of their nearest centre (``at``) and the squared distance to it (``off``)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _distances(_shares(batch.column("profile")), centres)
            yield batch.append_column("at", pa.array(off.argmin(1).astype(np.int32))).append_column("off", pa.array(off.min(1)))

    return profiles.mapInArrow(place, f"{profiles._jdf.schema().toDDL()}, at int, off double")


def _totals(profiles: DataFrame, measure, size: int) -> np.ndarray:
    """Sum over all rows of the ``size`` whole numbers that ``measure(shares, cards)`` gives for a batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += measure(_shares(batch.column("profile")), batch.column("cards").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["at", "n"])

    sums = profiles.mapInArrow(add, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(size, np.int64)
    for row in sums:
        out[row["at"]] = row["n"]
    return out


def _add_centre(profiles: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """``centres`` and one more profile, or None if each profile is a centre already.

    Profiles are drawn with a chance in proportion to their cards and squared distance. The draw depends on hashes of the
    profiles alone, so it is the same on every run.
    """
    chance = (F.pmod(F.xxhash64("profile", F.lit(len(centres))), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    placed = _nearest(profiles, centres) if len(centres) else profiles.withColumn("off", F.lit(1.0))
    drawn = placed.where(F.col("off") > 1e-12).orderBy(-F.log(chance) / (F.col("cards") * F.col("off")), "profile").limit(DRAWS).select("profile").toArrow()
    if not drawn.num_rows:
        return None
    found = _shares(drawn.column("profile").combine_chunks())
    if len(centres):
        def left_over(shares, cards):
            old = _distances(shares, centres).min(1, keepdims=True)
            return (np.rint(np.minimum(_distances(shares, found), old) * UNIT).astype(np.int64) * cards[:, None]).sum(0)

        found = found[[_totals(profiles, left_over, len(found)).argmin()]]
    return np.concatenate([centres, found[:1]])


def _means(profiles: DataFrame, centres: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean profile and number of cards of each centre's group, and how many cards had another centre ``before``."""
    k = len(centres)

    def measure(shares, cards):
        at = _distances(shares, centres).argmin(1)
        moved = cards.sum() if before is None else cards[at != _distances(shares, before).argmin(1)].sum()
        sums = np.zeros((k, HOURS), np.int64)
        np.add.at(sums, at, np.rint(shares * UNIT).astype(np.int64) * cards[:, None])
        return np.concatenate([sums.ravel(), np.bincount(at, cards, k).astype(np.int64), [moved]])

    totals = _totals(profiles, measure, k * HOURS + k + 1)
    sums, cards = totals[: k * HOURS].reshape(k, HOURS), totals[k * HOURS : -1]
    return sums / np.maximum(cards, 1)[:, None] / UNIT, cards, int(totals[-1])


def rider_rhythms(taps: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Cards in ``groups`` groups by when in the week they travel: k-means over the shares of their taps in each hour.

    Group 1 has the most cards. Equal profiles share a group, and with no more than ``groups`` different ones each is a group of
    its own. Groups are settled when all but ``UNSETTLED`` of the cards are in the group whose mean is nearest. Only the
    means, ``groups`` rows of 168 numbers, pass through the driver. The same taps always give the same groups.
    """
    cards = stage(week_profiles(taps))
    profiles = stage(cards.groupBy("profile").agg(F.count(F.lit(1)).alias("cards")))
    centres, before = np.empty((0, HOURS)), None
    while len(centres) < groups and (more := _add_centre(profiles, centres)) is not None:
        centres = more
    if not len(centres):
        return cards.select("card_id", "taps", F.lit(None).cast("int").alias("rhythm"))
    while True:
        means, sizes, moved = _means(profiles, centres, before)
        if not sizes.all():  # a centre that lost all its cards starts anew at a profile far from the others
            centres, before = _add_centre(profiles, centres[sizes > 0]), None
        elif moved <= UNSETTLED * sizes.sum():
            break
        else:
            centres, before = means, centres
    # The cards hardly moved since the centres before: these groups have the present centres as their means.
    settled = centres if before is None else before
    _, sizes, _ = _means(profiles, settled, None)
    rank = np.empty(len(sizes), int)
    rank[np.lexsort((np.arange(len(sizes)), -sizes))] = np.arange(1, len(sizes) + 1)
    number = F.element_at(F.array(*[F.lit(int(r)) for r in rank]), F.col("at") + 1)
    return _nearest(cards, settled).select("card_id", "taps", number.alias("rhythm"))
