"""Rare spellings beside the frequent words that they differ from by one letter.

Comparing every word with every other would take the square of the vocabulary. Instead each word is described by
how often each group of letters occurs in it, and words are arranged in a trie by these counts, one group a level.
One inserted, deleted or replaced letter changes the counts by one surplus and one deficit at most, so a
depth-first search that may spend one of each reaches every near word and few others. Words in the leaves it
reaches are then verified letter by letter.

An edit leaves the first or the last letters of a word as they are. So there is a trie for each beginning and one for
each ending, and a word is stored and searched in two of them. A task searches a trie, or a part of one: a node with
too many words for one task is opened into its children. A word is stored below one closed node and searched below
those that its budget reaches. The list of opened nodes has a fixed bound (``MAX_OPEN`` for each level), so it can be
sent to all executors however large the vocabulary is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, slices
from farelink.plans.physical import stage

#: Letters that are counted together, about equally frequent groups; other letters are dealt out by code point.
LETTER_GROUPS = ("e", "t", "a", "i", "n", "o", "s", "r", "hz", "lq", "dx", "cj", "umk", "pgv", "fbwy")
#: Words below a trie node that one task searches.
NODE_WORDS = 10_000
#: At most so many nodes of one level are opened. With more words than both limits allow, tasks get more words.
MAX_OPEN = 5_000
#: Nodes with fewer words are not divided further.
LEAF_WORDS = 16
#: Queries answered together.
MAX_QUERIES = 20_000
#: Letters compared in arrays; longer words are compared one by one.
WIDTH = 32
MIN_LENGTH, MIN_COUNT, TIMES = 7, 2, 10
MAX_COUNTED = 400_000

_ZERO, _TOP = ord("0"), 60


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n``: maximal runs of Latin letters, A-Z in lower case, with how often they occur in all texts."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for _, texts in slices(batches):
            for text in texts:
                found.update(run.findall(text.lower().decode()))
                if len(found) > MAX_COUNTED:
                    yield from _batches(found)
                    found.clear()
        yield from _batches(found)

    def _batches(found: Counter[str]) -> Iterator[pa.RecordBatch]:
        table = pa.table({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
        return iter(table.to_batches(max_chunksize=20_000))

    counted = id_and_text(docs).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _group_of() -> dict[int, str]:
    letters = [*map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(0xC0, 0x100))]
    named = {letter: g for g, group in enumerate(LETTER_GROUPS) for letter in group}
    return {ord(c): chr(ord("A") + named.get(c, ord(c) % len(LETTER_GROUPS))) for c in letters}


_GROUPS = _group_of()


def trie_path(word: str) -> str:
    """How often each letter group occurs in ``word``, one character a group. Counts stop at a limit, which keeps
    the counts of near words as near as they are."""
    grouped = word.translate(_GROUPS)
    return "".join(chr(_ZERO + min(grouped.count(chr(65 + g)), _TOP)) for g in range(len(LETTER_GROUPS)))


def differs_by_one(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]
    return len(a) != len(b)


def word_ends(word: str, size: int) -> tuple[str, str]:
    """The root of the two tries that hold a word: one for its first letters and one for its last ones."""
    return "<" + word[:size], ">" + word[len(word) - size :]


def reachable(end: str, path: str, opened: dict[str, int]) -> list[str]:
    """The closed nodes below which words near one with this path can be stored."""
    found, waiting = [], [(end, 0, 1, 1)]
    while waiting:
        node, level, surplus, deficit = waiting.pop()
        if node not in opened or level == len(path):
            found.append(node)
            continue
        count = ord(path[level])
        waiting.append((node + chr(count), level + 1, surplus, deficit))
        if surplus:
            waiting.append((node + chr(count + 1), level + 1, 0, deficit))
        if deficit and count > _ZERO:
            waiting.append((node + chr(count - 1), level + 1, surplus, 0))
    return found


def home(end: str, path: str, opened: dict[str, int]) -> str:
    """The closed node below which a word with this path is stored."""
    return next((end + path[:k] for k in range(len(path)) if end + path[:k] not in opened), end + path)


class Words:
    """Words as arrays: their counts by letter group, and their letters aligned to the left and to the right."""

    def __init__(self, words: list[str], n: list[int], paths: list[str], pad: bytes):
        self.words, self.n = words, n
        self.counts = np.frombuffer("".join(paths).encode(), np.uint8).reshape(len(words), -1).astype(np.int16)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        encoded = [w.encode("latin-1") for w in words]
        matrix = lambda rows: np.frombuffer(b"".join(rows), np.uint8).reshape(len(words), WIDTH + 1)
        self.left = matrix([w[:WIDTH].ljust(WIDTH, b"\0") + pad for w in encoded])
        self.right = matrix([w[:-WIDTH - 1 : -1].ljust(WIDTH, b"\0") + pad for w in encoded])


def _verified(stored: Words, first: int, last: int, queries: Words, at: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Pairs (query, stored word) one letter apart, of the queries ``at`` and the words from ``first`` to ``last``.

    What two words share from the left and from the right must leave one letter. Pairs that share ``least`` letters
    from the left are left out.
    """
    for some in np.array_split(at, len(at) * (last - first) // 200_000 + 1):
        a, b = queries.length[some][:, None], stored.length[None, first:last]
        q, w = np.nonzero(np.abs(a - b) <= 1)
        q, w = some[q], w + first
        head = (queries.left[q] != stored.left[w]).argmax(1)
        near = np.flatnonzero(head < least)
        q, w, head = q[near], w[near], head[near]
        tail = (queries.right[q] != stored.right[w]).argmax(1)
        longest = np.maximum(queries.length[q], stored.length[w])
        near = (head + tail >= longest - 1) & (head < WIDTH) | (longest > WIDTH)
        for i, j in zip(q[near].tolist(), w[near].tolist()):
            if len(queries.words[i]) < WIDTH or differs_by_one(queries.words[i], stored.words[j]):
                yield i, j


def search_trie(stored: Words, queries: Words, level: int, spent: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Depth-first search for pairs (query, stored word) one letter apart, for all queries together.

    ``stored`` is sorted by path, so a node of the trie is a range of it. ``level`` levels lie above the node
    where the search starts; there each query has ``spent`` a surplus (first column) or a deficit (second one).
    """
    waiting = [(0, len(stored.words), level, np.arange(len(queries.words)), spent)]
    while waiting:
        first, last, level, at, spent = waiting.pop()
        if last - first <= LEAF_WORDS or level == len(LETTER_GROUPS):
            yield from _verified(stored, first, last, queries, at, least)
            continue
        counts = stored.counts[first:last, level]
        bounds = [0, *(np.flatnonzero(counts[1:] != counts[:-1]) + 1).tolist(), last - first]
        own = queries.counts[at, level]
        for start, end in zip(bounds, bounds[1:]):
            step = counts[start] - own
            after = spent + np.stack([step == 1, step == -1], 1)
            may = np.flatnonzero((np.abs(step) <= 1) & (after.max(1) <= 1))
            if len(may):
                waiting.append((first + start, first + end, level + 1, at[may], after[may]))


def _opened_nodes(words: DataFrame, node_words: int) -> tuple[dict[str, int], int]:
    """Nodes with more words than one task should search, with their number of words, and that limit."""
    limit = max(node_words, words.count() // MAX_OPEN)
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(len(LETTER_GROUPS))), lambda k: F.concat("end", F.substr("path", F.lit(1), k)))
    ends = words.select(F.explode("ends").alias("end"), "path").groupBy("end", "path").agg(F.count("*").alias("n"))
    heavy = ends.select(F.explode(prefixes).alias("node"), "n").groupBy("node").agg(F.sum("n").alias("n")).where(F.col("n") > limit)
    return {row.node: row.n for row in heavy.collect()}, limit


def find_near(words: DataFrame, end_size: int, node_words: int = NODE_WORDS) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``, ``path``, ``ends``) that has near words: their number
    ``n_near``, and the most frequent one in ``near`` (``neg_n``: its count below zero, ``word``)."""
    opened, limit = _opened_nodes(words, node_words)
    shared = words.sparkSession.sparkContext.broadcast(opened)
    routed = pa.schema([("node", pa.string()), ("part", pa.int64()), ("kind", pa.int32()), ("path", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every word as one to store (kind 0) and as a query (kind 1), with the node and part where it belongs.

        Equal counts in all groups cannot be divided by the trie, so the words of such a node are dealt to parts.
        """
        nodes = shared.value
        parts = lambda node: -(-nodes[node] // limit) if node in nodes else 1
        for batch in batches:
            rows = []
            for word, n, path, ends in zip(*(batch.column(c).to_pylist() for c in ("word", "n", "path", "ends"))):
                for end in ends:
                    node = home(end, path, nodes)
                    rows.append((node, zlib.crc32(word.encode()) % parts(node), 0, path, word, n))
                    rows += [(node, p, 1, path, word, n) for node in reachable(end, path, nodes) for p in range(parts(node))]
            for first in range(0, len(rows), 50_000):
                columns = zip(*rows[first : first + 50_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, routed)], schema=routed)

    def answer(stored: Words, node: str, queries: list[tuple]) -> Iterator[pa.RecordBatch]:
        paths, words, n = zip(*queries)
        asked = Words(words, n, paths, b"\1")
        above = node[end_size + 1 :]
        steps = np.frombuffer(above.encode(), np.uint8).astype(np.int16) - asked.counts[:, : len(above)]
        spent = np.stack([(steps == 1).sum(1), (steps == -1).sum(1)], 1)
        n_near: Counter[int] = Counter()
        best: dict[int, tuple[int, str]] = {}
        for i, j in search_trie(stored, asked, len(above), spent, end_size if node[0] == ">" else WIDTH + 1):
            n_near[i] += 1
            found = (-stored.n[j], stored.words[j])
            if i not in best or found < best[i]:
                best[i] = found
        columns = [words[i] for i in best], [n_near[i] for i in best], [b[0] for b in best.values()], [b[1] for b in best.values()]
        types = pa.string(), pa.int64(), pa.int64(), pa.string()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "neg_n", "near"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer the queries of each node, which follow its stored words."""
        place, rows, stored = None, [], None
        for batch in batches:
            for node, part, kind, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, part, kind) != place or len(rows) == MAX_QUERIES and kind:
                    if rows and place[2] and stored:
                        yield from answer(stored, place[0], rows)
                    if kind and (not place or place != (node, part, 1)):
                        same = place == (node, part, 0)
                        stored = Words([r[1] for r in rows], [r[2] for r in rows], [r[0] for r in rows], b"\2") if same else None
                    place, rows = (node, part, kind), []
                rows.append(row)
        if rows and place[2] and stored:
            yield from answer(stored, place[0], rows)

    places = words.mapInArrow(route, "node string, part long, kind int, path string, word string, n long")
    placed = places.repartition("node", "part").sortWithinPartitions("node", "part", "kind", "path")
    found = placed.mapInArrow(search, "word string, n_near long, neg_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("neg_n", F.col("near").alias("word"))).alias("near"))


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of ``links`` (``word``, ``form``) that starts at the word.

    Every pass doubles the distance covered. Chains must not close to a circle.
    """
    ends = stage(links.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if joined.where("moved").isEmpty():
            return joined.select("word", "root")
        ends = joined.select("word", "root")


def spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    times: int = TIMES,
    node_words: int = NODE_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Every word of the corpus with the frequent word that it is a variant of, if any.

    Words are maximal runs of Latin letters (A-Z, and U+00C0 to U+00FF) of at least ``min_length`` code points, A-Z in
    lower case, that occur at least ``min_count`` times. Two are near if one inserted, deleted or replaced code point
    turns one into the other. Returns ``word``, ``form`` (the most frequent near word if it occurs at least ``times`` as
    often, else null; of equally frequent ones the first in code-point order), ``root`` (where the forms lead in the
    end; the word itself without a form), ``n``, ``n_near`` and ``form_n``.

    Null and empty texts have no words; repeated rows count as often as they occur. An empty table gives no rows.
    Columns other than the text play no part.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            ends = pa.array([word_ends(w, end_size) for w in words], pa.list_(pa.string()))
            yield batch.append_column("path", pa.array(map(trie_path, words), pa.string())).append_column("ends", ends)

    end_size = (min_length - 1) // 2
    texts = docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"))
    words = stage(count_words(texts, min_length, min_count).mapInArrow(describe, "word string, n long, path string, ends array<string>"))
    joined = words.join(find_near(words, end_size, node_words), "word", "left")
    form_n = -F.col("near.neg_n")
    is_form = form_n >= times * F.col("n")
    named = stage(joined.select(
        "word", F.when(is_form, F.col("near.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, form_n).alias("form_n"),
    ))
    roots = follow(named.where(F.col("form").isNotNull()))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
