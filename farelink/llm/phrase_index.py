"""Test items that occur in training documents, found with a positional index of the training words.

``index_words`` stores for every word where it occurs. Documents are indexed in segments of a few megabytes, in
which positions run on from one document to the next with a gap between them, so a word has one sorted list of
positions in each segment and an index row is small.

``find_windows`` looks up test items as windows of consecutive words. A window's positions start from the list of its
rarest word, shifted by the word's place in the window, and are intersected with the lists of the other words from
rare to frequent. What is left at the word's exact place is a phrase match. If every word is only near its
place, it is a proximity match.

Only lists of words that occur in test items are shuffled, by segment. Items are looked up in blocks of a fixed number of
windows, so what is sent to all executors has a fixed size, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, slices
from farelink.llm.near_copies import WordHashes
from farelink.plans.physical import stage
from farelink.plans.workspace import fresh_dir

WINDOW = 10
#: How far from its place a word may stand in a proximity match.
SLOP = 5
#: Windows that are looked up together.
BLOCK_WINDOWS = 200_000
#: Positions that are intersected at once.
MAX_STARTS = 1_000_000
MAX_KNOWN = 400_000

#: Words are runs of digits, letters and everything outside ASCII; A-Z become lower case.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

MATCH = "segment long, window_id long, start long, anchor long, length long, exact boolean"
INDEX = "segment long, word long, n int, positions binary, doc_id long, start int"


class WordReader:
    """The hashes of a text's words, in order."""

    def __init__(self):
        self.known = WordHashes()

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.translate(_WORD_BYTES).split()
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)).view(np.int64)


def index_words(docs: DataFrame, gap: int = WINDOW + 2 * SLOP) -> DataFrame:
    """The positional index of all documents: ``segment``, ``word``, ``n`` and ``positions`` (sorted 32-bit integers).

    Each document also has a row without a word: its ``doc_id``, the position ``start`` of its first word, and ``n``
    words. Positions of two documents are at least ``gap`` apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, segment = WordReader(), TaskContext.get().partitionId() << 32
        for ids, texts in slices(batches):
            found = [read(t) for t in texts]
            n = np.fromiter(map(len, found), np.int64, len(found))
            starts = np.cumsum(n + gap) - n - gap
            words = np.concatenate(found)
            positions = np.arange(len(words)) + np.repeat(starts - (np.cumsum(n) - n), n)
            order = np.argsort(words, kind="stable")
            words, positions = words[order], positions[order].astype(np.int32)
            first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.empty(0, np.int64)
            bounds = pa.array(np.append(first, len(words)) * 4, pa.int32())
            lists = pa.Array.from_buffers(pa.binary(), len(first), [None, bounds.buffers()[1], pa.py_buffer(positions.tobytes())])
            yield _index_rows(segment, len(ids), n=n, doc_id=ids, start=starts)
            for a in range(0, len(first), 50_000):
                some = slice(a, a + 50_000)
                yield _index_rows(segment, len(first[some]), word=words[first[some]], n=np.diff(np.append(first, len(words)))[some], positions=lists[some])
            segment += 1

    return docs.mapInArrow(run, INDEX)


def _index_rows(segment: int, rows: int, **columns) -> pa.RecordBatch:
    types = {"segment": pa.int64(), "word": pa.int64(), "n": pa.int32(), "positions": pa.binary(), "doc_id": pa.int64(), "start": pa.int32()}
    columns["segment"] = np.full(rows, segment)
    whole = lambda c, t: columns[c] if isinstance(columns[c], pa.Array) else pa.array(columns[c], t)
    return pa.RecordBatch.from_arrays([whole(c, t) if c in columns else pa.nulls(rows, t) for c, t in types.items()], [*types])


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id`` (as text) and ``words``: every ``window`` consecutive words of an item, or all of them if it has fewer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = WordReader()
        for batch in batches:
            for item, text in zip(batch.column("item_id"), batch.column("text").cast(pa.large_binary()).to_pylist()):
                words = read(text).tolist()
                for a in range(0, max(len(words) - window, 0) + 1, 10_000):
                    some = [words[i : i + window] for i in range(a, min(a + 10_000, max(len(words) - window, 0) + 1)) if words]
                    yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(some), pa.string()), pa.array(some, pa.list_(pa.int64()))], ["item_id", "words"])

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "item_id string, words array<long>")


class Segment:
    """The position lists of one segment, behind one another in one sorted array."""

    def __init__(self, words: np.ndarray, n: np.ndarray, positions: bytes):
        self.words, self.n, self.first = words, n, np.cumsum(n) - n
        self.positions = np.frombuffer(positions, np.int32).astype(np.int64)
        self.keys = (np.repeat(np.arange(len(words)), n) << 32) + self.positions

    def find(self, words: np.ndarray, places: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where windows start, as arrays (row of the window, start, whether it is an exact phrase).

        Each row of ``words`` and ``places`` has the words of a window and their places in it, from rare to
        frequent; a place below zero is empty.
        """
        at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        row = np.flatnonzero(((self.words[at] == words) | (places < 0)).all(1))
        counts = self.n[at[row, 0]]
        for some in np.split(row, np.searchsorted(np.cumsum(counts), np.arange(MAX_STARTS, counts.sum() + MAX_STARTS, MAX_STARTS))):
            n = self.n[at[some, 0]]
            window = np.repeat(some, n)
            listed = np.arange(n.sum()) + np.repeat(self.first[at[some, 0]] - (np.cumsum(n) - n), n)
            start = self.positions[listed] - places[window, 0]
            exact = np.ones(len(start), bool)
            for k in range(1, words.shape[1]):
                used = places[window, k] >= 0
                key = (at[window, k] << 32) + start + places[window, k]
                lowest = np.searchsorted(self.keys, key - slop).clip(max=len(self.keys) - 1)
                highest = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
                near = ~used | (self.keys[lowest] >= key - slop) & (self.keys[lowest] <= key + slop)
                exact = (exact & (~used | (self.keys[highest] == key)))[near]
                window, start = window[near], start[near]
            yield window, start, exact


def _lookup(postings: DataFrame, block: pa.Table, slop: int) -> DataFrame:
    """Matches of a block of windows (``window_id``, ``words``). ``anchor`` is the position of the rarest word."""
    spark = postings.sparkSession
    lists = block.column("words").combine_chunks()
    length = np.diff(lists.offsets.to_numpy())
    words = np.zeros((len(length), length.max()), np.int64)
    places = np.where(np.arange(words.shape[1]) < length[:, None], np.arange(words.shape[1]), -1)
    words[places >= 0] = lists.flatten().to_numpy()

    wanted = np.unique(lists.flatten().to_numpy())
    terms = spark.createDataFrame(pa.table({"word": wanted}))
    postings = postings.join(F.broadcast(terms), "word", "left_semi")
    frequency = np.zeros(len(wanted), np.int64)
    counted = postings.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequency[np.searchsorted(wanted, counted.column("word").to_numpy())] = counted.column("n").to_numpy()
    rare_first = np.argsort(np.where(places >= 0, frequency[np.searchsorted(wanted, words).clip(max=len(wanted) - 1)], 1 << 62), 1, kind="stable")
    ordered = np.take_along_axis(words, rare_first, 1), np.take_along_axis(places, rare_first, 1)
    shared = spark.sparkContext.broadcast((block.column("window_id").to_numpy(), length, *ordered))

    def matches(segment: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, lengths, words, places = shared.value
        listed = Segment(np.array([p[0] for p in parts]), np.array([p[1] for p in parts]), b"".join(p[2] for p in parts))
        for window, start, exact in listed.find(words, places, slop):
            anchor = start + places[window, 0]
            columns = np.full(len(window), segment), ids[window], start, anchor, lengths[window].astype(np.int64), exact
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "window_id", "start", "anchor", "length", "exact"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for segment, *part in zip(*(batch.column(c).to_pylist() for c in ("segment", "word", "n", "positions"))):
                if segment != current:
                    if parts:
                        yield from matches(current, parts)
                    current, parts = segment, []
                parts.append(part)
        if parts:
            yield from matches(current, parts)

    placed = postings.select("segment", "word", "n", "positions").repartition("segment").sortWithinPartitions("segment", "word")
    return placed.mapInArrow(run, MATCH)


def find_windows(index: DataFrame, windows: DataFrame, slop: int = SLOP, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Where the distinct ``windows`` (``window_id``, ``words``) occur in an index, exactly or nearly."""
    postings = index.where(F.col("word").isNotNull())
    blocks = windows.count() // block_windows + 1
    found = None
    for block in range(blocks):
        table = windows.where(F.pmod("window_id", F.lit(blocks)) == block).toArrow()
        if table.num_rows:
            matches = stage(_lookup(postings, table, slop))
            found = matches if found is None else found.unionByName(matches)
    if found is None:
        return index.sparkSession.createDataFrame([], MATCH)
    return found


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP, block_windows: int = BLOCK_WINDOWS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document with the test items (``item_id``, ``text``) that it quotes.

    An item is quoted where ``window`` consecutive words of it occur, or all its words if it has fewer. Returns one row
    for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any quote), ``items`` (the sorted ids, as
    text, of the items quoted) and ``n_near_items`` (items of which the words of a window occur together, each at
    most ``slop`` words from its place; quoted ones included).

    Null and empty texts have no words: such a document quotes nothing, such an item is never found. Repeated rows are
    told apart. An empty table of items gives zeros. Columns other than those named play no part.
    """
    path = fresh_dir(docs.sparkSession, "word-index")
    index_words(id_and_text(docs, id_col, text_col), window + 2 * slop).write.parquet(path)
    index = docs.sparkSession.read.parquet(path)
    of_items = stage(item_windows(items, window).distinct().withColumn("window_id", F.xxhash64("words")))
    found = find_windows(index, of_items.select("window_id", "words").distinct(), slop, block_windows)

    documents = index.where(F.col("word").isNull()).select("segment", F.col("start").cast("long").alias("first"), "doc_id", F.col("n").cast("long").alias("n_words"))
    # A match belongs to the last document that starts before its rarest word.
    earlier = Window.partitionBy("segment").orderBy("anchor", F.col("window_id").isNotNull())
    firsts = documents.select("segment", F.col("first").alias("anchor"), "first")
    matches = firsts.unionByName(found, allowMissingColumns=True).withColumn("first", F.last("first", True).over(earlier))
    matches = stage(matches.where(F.col("window_id").isNotNull()))

    ahead = Window.partitionBy("segment", "first").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.where("exact").groupBy("segment", "first", "start").agg((F.col("start") + F.max("length")).alias("end"))
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(ahead), F.lit(0))))
    hits = spans.withColumn("new", covered).groupBy("segment", "first").agg(F.sum("new").alias("n_hit"))
    named = matches.groupBy("segment", "first", "window_id").agg(F.max("exact").alias("exact")).join(of_items.select("window_id", "item_id"), "window_id")
    quoted = named.groupBy("segment", "first").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"), F.countDistinct("item_id").alias("n_near_items")
    )
    joined = documents.join(hits, ["segment", "first"], "left").join(quoted, ["segment", "first"], "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )
