"""Packing documents into training sequences of one length with little padding.

Bounded-space online packing. Each partition keeps a fixed number of open windows. A document goes to the
open window with the least room that still holds it. When none holds it and no more may be opened, the
fullest window is emitted. What is left open when a partition ends is merged with the leftovers of the
partitions next to it.

Memory is bounded by ``open_windows`` x ``window`` ids for a partition, and by ``merge_partitions`` times
that for a merge, however long the input is. Documents are never shuffled. The pieces go to Parquet files with
their ids, so a reader that wants only their places does not read the ids.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, slices
from farelink.llm.word_ids import encoder
from farelink.plans.physical import store

WINDOW = 4096
OPEN_WINDOWS = 64
#: An emitted window with more room than this is first filled with the head of the waiting piece.
MAX_GAP = 16
MERGE_PARTITIONS = 64

PIECE = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.list_(pa.int32())), ("is_open", pa.bool_())]
)
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>, is_open boolean"


class Packer:
    """Places pieces (document, start, document's ids in all, ids as bytes) into windows of ``window`` ids."""

    def __init__(self, window: int, open_windows: int, max_gap: int):
        self.window, self.open_windows, self.max_gap = window, open_windows, max_gap
        self.open: list[tuple[int, int]] = []  # (room, window), least room first
        self.content: dict[int, list[tuple]] = {}
        self.opened = 0
        self.emitted: list[tuple[int, list[tuple]]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            self._put(self._new(), self.window, doc_id, start, total, ids, self.window)
            start += self.window
        while start < total:
            start += self._place(doc_id, start, total, ids)

    def _place(self, doc_id: int | None, start: int, total: int, ids: bytes) -> int:
        """Place the rest of a document, or its head if that fills the fullest window; how many ids were placed."""
        left = total - start
        at = bisect.bisect_left(self.open, (left, -1))
        if at == len(self.open) and len(self.open) >= self.open_windows:
            room, number = self.open.pop(0)
            if room > self.max_gap:
                return self._put(number, room, doc_id, start, total, ids, room)
            self.emitted.append((number, self.content.pop(number)))
        room, number = self.open.pop(at) if at < len(self.open) else (self.window, self._new())
        return self._put(number, room, doc_id, start, total, ids, left)

    def _new(self) -> int:
        self.opened += 1
        self.content[self.opened] = []
        return self.opened

    def _put(self, number: int, room: int, doc_id, start: int, total: int, ids: bytes, length: int) -> int:
        self.content[number].append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
        if room > length:
            bisect.insort(self.open, (room - length, number))
        else:
            self.emitted.append((number, self.content.pop(number)))
        return length

    def take(self) -> list[tuple[int, list[tuple]]]:
        done, self.emitted = self.emitted, []
        return done


def _rows(windows: list[tuple[int, list[tuple]]], first_id: int, is_open: bool) -> pa.RecordBatch:
    cols: list[list] = [[] for _ in PIECE.names[:-2]]
    held: list[bytes] = []
    for number, pieces in windows:
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            row = (doc_id, start, length, zlib.crc32(ids), total, first_id + number, offset)
            for col, value in zip(cols, row):
                col.append(value)
            held.append(ids)
            offset += length
    ends = np.cumsum([0, *map(len, held)]) // 4
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(held), "<i4")))
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in cols), lists, pa.array([is_open] * len(held), pa.bool_())], schema=PIECE
    )


def pack(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 2,
    window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS,
    max_gap: int = MAX_GAP,
    merge_partitions: int = MERGE_PARTITIONS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document's ids, with ``end_id`` behind them, into sequences of at most ``window`` ids.

    Returns one row for each piece: ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` (position in the sequence) and ``ids`` (the piece's ids). The pieces of a document cover each id once.

    A null or empty text is the end id alone. A null document id stays null. Repeated rows are packed as
    often as they occur. An empty table gives no rows. Columns other than the id and the text play no part.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), end_id.to_bytes(4, "little")
        first_id = TaskContext.get().partitionId() << 32
        packer = Packer(window, open_windows, max_gap)
        for ids, texts in slices(batches):
            for doc_id, encoded in zip(ids.to_pylist(), words.encode(texts)):
                packer.add(doc_id, encoded + end)
            yield _rows(packer.take(), first_id, is_open=False)
        yield _rows(list(packer.content.items()), first_id, is_open=True)

    def merge(leftovers: pa.Table) -> pa.Table:
        """Join the leftovers one behind another and cut them at every full window."""
        leftovers = leftovers.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        ids = memoryview(pa.concat_arrays([c.flatten() for c in leftovers["ids"].chunks]).to_numpy().astype("<i4").tobytes())
        number, room, windows, before = 1 << 31, 0, [], 0
        for x in leftovers.drop_columns(["ids"]).to_pylist():
            at = 0
            while at < x["length"]:
                if not room:
                    number, room = number + 1, window
                    windows.append((number, []))
                length = min(room, x["length"] - at)
                part = ids[4 * (before + at) : 4 * (before + at + length)]
                windows[-1][1].append((x["doc_id"], x["start"] + at, length, x["doc_tokens"], part))
                at, room = at + length, room - length
            before += at
        first = leftovers["sequence_id"][0].as_py() >> 32 << 32
        return pa.Table.from_batches([_rows(windows, first, is_open=False)])

    placed = store(id_and_text(docs, id_col, text_col).mapInArrow(place, SCHEMA))
    merged = (
        placed.where("is_open")
        .groupBy(F.floor(F.shiftright("sequence_id", 32) / merge_partitions).alias("neighbours"))
        .applyInArrow(merge, SCHEMA)
    )
    return placed.where("not is_open").unionByName(merged).drop("is_open")
