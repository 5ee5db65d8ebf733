"""Documents that share most of their word shingles: a Jaccard join that gives groups, not all pairs.

Every document is its set of distinct five-word shingles. Two documents link if the sets have a Jaccard
similarity of at least 3/4. The join finds all groups of linked documents without comparing all pairs:

1. Documents with the same set are one node from the start.
2. Shingles are ordered from rare to frequent. Two similar sets must share a shingle among the first quarter of
   each, so only these prefixes are shuffled. The order needs frequencies only roughly: a table of counts by hash
   over all documents, which grows with them up to a fixed size.
3. Nodes that share a prefix shingle meet. The sizes (length filter) and the places of the shingle in both
   orders (positional filter) already rule most pairs out.
4. First every node of a shingle's group is compared with the group's centre, the node with the fewest rarer
   shingles. A group of near copies thereby becomes one component after as many comparisons as it has nodes.
5. Then the pairs that could still join two components are compared, each once, and no others. So no link that
   matters is lost, whatever the shape of a group. A shingle's place in a set bounds the size of the sets that it can
   link it with, so only nodes of suitable sizes meet: pages made from one template do not all meet each other.

A comparison first looks at a quarter of both sets, which bounds what they can have in common (suffix filter),
and at the whole sets only if that leaves the pair a chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, slices
from farelink.llm.components import components
from farelink.plans.physical import stage

SHINGLE = 5
#: The least similarity as a fraction.
NEAR, OF = 3, 4
#: Entries of the frequency table as powers of two: the least, the most, and shingles for each entry in between.
FREQUENCY_BITS = (19, 24)
SHINGLES_PER_ENTRY = 256
#: Expected rows of one shingle from which its group is split.
GROUP_ROWS = 200_000
#: Nodes meet by size in bands that grow by this factor.
BAND = 1.15
#: Bits of the filter by which tasks know the documents whose sets are needed. Documents that it lets pass in vain are dropped later.
FILTER_BITS = 26
MAX_KNOWN = 400_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


class Shingler:
    """Turns a text into the sorted 64-bit hashes of its distinct shingles."""

    def __init__(self, size: int = SHINGLE):
        self.size = size
        self.known = WordHashes()

    def __call__(self, text: bytes) -> np.ndarray:
        """Words are what stands between ASCII blanks, A-Z in lower case; a text of few words is one shingle."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        known = self.known
        if len(known) > MAX_KNOWN:
            known.clear()
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        out = np.full(len(h) - size + 1, size, np.uint64)
        for k in range(size):
            out = out * _FACTOR + h[k : len(h) - size + 1 + k]
        out = (out ^ (out >> np.uint64(31))) * _MIX
        return np.unique(out ^ (out >> np.uint64(29)))


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``set_id`` (equal for equal sets, null for an empty one) and ``n_shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler()
        for ids, texts in slices(batches):
            sets = [shingles(t) for t in texts]
            names = [_set_id(s) if len(s) else None for s in sets]
            yield _batch("doc_id set_id n_shingles", ids, pa.array(names, pa.int64()), pa.array([len(s) for s in sets], pa.int64()))

    return docs.mapInArrow(run, "doc_id long, set_id long, n_shingles long")


class Unseen:
    """Tells whether a set is new to this task, so that a page with very many copies counts once in each task."""

    def __init__(self):
        self.known: set[int] = set()

    def __call__(self, set_id: int) -> bool:
        if set_id in self.known:
            return False
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        self.known.add(set_id)
        return True


def _set_id(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def frequency_bits(documents: DataFrame) -> int:
    """The size of the frequency table for the ``n_shingles`` of all documents."""
    total = documents.agg(F.sum("n_shingles")).first()[0] or 0
    least, most = FREQUENCY_BITS
    return min(max((total // SHINGLES_PER_ENTRY).bit_length(), least), most)


def shingle_frequencies(docs: DataFrame, bits: int) -> np.ndarray:
    """How many shingles of the different sets fall on each of 2^``bits`` hash values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts, unseen = Shingler(), np.zeros(1 << bits, np.int64), Unseen()
        for _, texts in slices(batches):
            sets = [s for s in map(shingles, texts) if len(s) and unseen(_set_id(s))]
            found = np.concatenate([np.empty(0, np.uint64), *sets]) >> np.uint64(64 - bits)
            counts += np.bincount(found.astype(np.int64), minlength=1 << bits)
        filled = np.flatnonzero(counts)
        for part in np.array_split(filled, len(filled) // 100_000 + 1):
            yield _batch("slot n", part, counts[part])

    table = np.zeros(1 << bits, np.int64)
    for row in docs.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow().to_batches():
        table[row.column("slot").to_numpy()] = row.column("n").to_numpy()
    return table


def prefixes(docs: DataFrame, frequencies: np.ndarray, group_rows: int) -> DataFrame:
    """The rarest quarter of every set: ``shingle``, ``part``, ``set_id``, ``n`` (its size) and ``at`` (place in the order).

    The group of a shingle that is expected in more than ``group_rows`` sets is split into parts from 1 on; the
    part of a whole group is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)
    shift = np.uint64(65 - len(frequencies).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts, unseen = Shingler(), shared.value, Unseen()
        usual = counts.mean()
        for _, texts in slices(batches):
            cols: list[list[np.ndarray]] = [[] for _ in range(5)]
            for found in map(shingles, texts):
                n, set_id = len(found), _set_id(found)
                if not n or not unseen(set_id):
                    continue
                often = counts[(found >> shift).astype(np.int64)]
                first = np.argsort(often, kind="stable")[: n - -(-NEAR * n // OF) + 1]
                parts = 1 + np.maximum(often[first] - 2 * usual, 0).astype(np.int64) // group_rows
                values = (found[first].view(np.int64), np.where(parts > 1, set_id % parts + 1, 0).astype(np.int32),
                          np.full(len(first), set_id), np.full(len(first), n, np.int32), np.arange(len(first), dtype=np.int32))
                for col, v in zip(cols, values):
                    col.append(v)
            if cols[0]:
                yield _batch("shingle part set_id n at", *map(np.concatenate, cols))

    return docs.mapInArrow(run, "shingle long, part int, set_id long, n int, at int")


def may_link(n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Length and positional filter for sets whose first common shingle stands at these places."""
    needed = F.ceil((n + other_n) * NEAR / (NEAR + OF))
    return (F.least(n, other_n) * OF >= F.greatest(n, other_n) * NEAR) & (F.least(n - at, other_n - other_at) >= needed)


def _band(size: Column) -> Column:
    return F.floor(F.log(size) / math.log(BAND))


def partner_bands(n: Column, at: Column) -> Column:
    """The size bands of the sets with which a set of ``n`` can link if their first common shingle stands at ``at`` in it."""
    least = F.greatest(F.ceil(n * NEAR / OF), F.lit(1))
    most = F.least(F.floor(n * OF / NEAR), F.floor((n - at) * (NEAR + OF) / NEAR) - n)
    return F.when(most >= least, F.sequence(_band(least), _band(most)))


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets may still be similar enough.

    ``sets`` has for each ``set_id`` its size ``n`` and its shingles, or only those below some value. What the
    pair has in common there, and the smaller rest, bound the intersection; with whole sets this is exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n_a, n_b, x, y in zip(*(batch.column(c) for c in ("n_a", "n_b", "set_a", "set_b"))):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                n_a, n_b = n_a.as_py(), n_b.as_py()
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append((NEAR + OF) * (common + min(n_a - len(a), n_b - len(b))) >= NEAR * (n_a + n_b))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("shingles").alias(f"set_{c}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "n_a", "n_b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def linked(pairs: DataFrame, documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets are similar enough.

    A quarter of each set rules out most others (suffix filter); whole sets are fetched for what remains.
    """
    likely = stage(compare(pairs, _sets_of(pairs, documents, texts, below=1 << 62)))
    return stage(compare(likely, _sets_of(likely, documents, texts, below=None)))


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def link_near_copies(
    docs: DataFrame, group_rows: int = GROUP_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the least ``doc_id`` reachable over links, itself included.

    A text without words, or a null one, has no shingles and is linked with nothing. Rows with equal texts are
    in one component, so repeated rows are too. Rows with a null id get a null component and link nobody. An
    empty table gives no rows. Columns other than the id and the text play no part.
    """
    texts = id_and_text(docs, id_col, text_col)
    known = texts.where(F.col("doc_id").isNotNull())
    documents = stage(shingle_sets(texts))
    by_shingle = Window.partitionBy("shingle", "part").orderBy(F.col("at") / F.col("n"), "set_id")
    node = F.struct("set_id", "n", "at")
    met = prefixes(known, shingle_frequencies(known, frequency_bits(documents)), group_rows).select(
        "shingle", "part", "set_id", "n", "at",
        F.first(node).over(by_shingle.rowsBetween(Window.unboundedPreceding, 0)).alias("centre"),
        F.lead("set_id").over(by_shingle).alias("after"),
    )
    last_copy = ~F.col("after").eqNullSafe(F.col("set_id"))
    alone = F.col("after").isNull() & (F.col("centre.set_id") == F.col("set_id"))
    met = stage(met.where(last_copy & (~alone | (F.col("part") > 0))).drop("after"))

    centre = F.col("centre")
    to_centre = met.where((F.col("set_id") != centre["set_id"]) & may_link(F.col("n"), F.col("at"), centre["n"], centre["at"]))
    compared = stage(to_centre.select(*_pair("set_id", "centre.set_id")).distinct())
    links = linked(compared, documents, texts)
    found = components(links)

    placed = met.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = stage(placed.select("shingle", "set_id", "n", "at", "component"))
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("n_components"))
    apart = placed.join(main.where("n_components > 1").select("shingle", "main"), "shingle")
    one = apart.where("component != main").withColumn("band", _band(F.col("n"))).alias("x")
    two = apart.withColumn("band", F.explode(partner_bands(F.col("n"), F.col("at")))).alias("y")
    crossing = one.join(two, F.expr("x.shingle = y.shingle and x.band = y.band and x.component != y.component") & may_link(*map(F.col, ("x.n", "x.at", "y.n", "y.at"))))
    rest = stage(crossing.select(*_pair("x.set_id", "y.set_id")).distinct().join(compared, ["a", "b"], "left_anti"))
    found = components(links.unionByName(linked(rest, documents, texts)))

    named = documents.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` without those linked to a document with a lower id.

    Of rows with the same id and text one stays. Rows without an id take part too: their place is given by a hash
    of their text, from 2^62 up, so that documents with ordinary ids come before them.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    place = F.coalesce(F.col(id_col).cast("long"), text_hash.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62)))
    rows = docs.select(F.struct("*").alias("row"), place.alias("place"), text_hash.alias("text_hash"), F.col(text_col).alias("text"))
    keys = ["place", "text_hash"]
    repeated = stage(rows.groupBy(keys).count().where("count > 1").select(keys))
    if not repeated.isEmpty():  # only rows that are repeated are compared with all their columns
        rows = rows.join(repeated, keys, "left_anti").unionByName(rows.join(repeated, keys, "left_semi").dropDuplicates(keys))
    linked_below = link_near_copies(rows, id_col="place").where("component_id < doc_id")
    return rows.join(linked_below.select(F.col("doc_id").alias("place")), "place", "left_anti").select("row.*")


def _id_filter(ids: DataFrame, bits: int) -> np.ndarray:
    """A table of 2^``bits`` bits, of which those are set that the hashes of ``doc_id`` fall on."""
    slots = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits)).alias("slot"))
    words = slots.selectExpr("shiftright(slot, 5) AS at", "shiftleft(1L, CAST(slot & 31 AS INT)) AS bit")
    table = np.zeros(1 << bits - 5, np.int64)
    for batch in words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow().to_batches():
        table[batch.column("at").to_numpy()] = batch.column("bits").to_numpy()
    return table.astype(np.uint32)


def _sets_of(pairs: DataFrame, documents: DataFrame, texts: DataFrame, below: int | None) -> DataFrame:
    """``set_id``, ``n`` and the sorted shingles (as bytes) of the sets in ``pairs``, each from one document that has it.

    With ``below``, only the shingles under this value. Texts are not shuffled: a filter of fixed size tells which ones are
    needed. The few sets that pass it in vain find no partner in a join.
    """
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = documents.join(members, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    shared = pairs.sparkSession.sparkContext.broadcast(_id_filter(chosen, FILTER_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, table, unseen = Shingler(), shared.value, Unseen()

        def needed(batch: pa.RecordBatch) -> pa.RecordBatch:
            slot = batch.column("slot").to_numpy()
            return batch.filter(pa.array((table[slot >> 5] >> (slot & 31).astype(np.uint32) & 1).astype(bool)))

        for _, found in slices(map(needed, batches)):
            sets = [s for s in map(shingles, found) if len(s) and unseen(_set_id(s))]
            parts = [(s if below is None else s[: np.searchsorted(s, np.uint64(below))]).tobytes() for s in sets]
            yield _batch("set_id n shingles", pa.array(map(_set_id, sets), pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(parts, pa.binary()))

    slots = texts.where("doc_id is not null").withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)))
    return stage(slots.mapInArrow(run, "set_id long, n long, shingles binary"))
