"""Token ids of documents in ORC files that can be read by stripe and searched by document.

Ids are stored as integer lists, which ORC run-length encodes. Rows lie in ascending document order, over
files and within them. Row indexes and Bloom filters on ``doc_id`` let a reader that wants few documents
skip all other stripes and row groups, and each stripe can go to another task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, slices
from farelink.llm.word_ids import encoder

ROW = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64())]
    + [("ids", pa.list_(pa.int32()))]
)
LAYOUT = {"orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "2000", "orc.stripe.size": str(32 << 20)}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every document, with ``end_id`` behind them, to new ORC files in ``path``.

    ``part`` numbers the files in document order; ``part_start`` counts the file's ids before the document.
    Texts are shuffled once, by range of ``doc_id``, and encoded behind that shuffle. A null or empty text is
    the end id alone. Null document ids come first; repeated ids stand side by side in the order of their
    texts. An empty table gives no rows. Columns other than the id and the text play no part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part, before = encoder(vocabulary), end_id.to_bytes(4, "little"), TaskContext.get().partitionId(), 0
        for ids, texts in slices(batches):
            encoded = [x + end for x in words.encode(texts)]
            sizes = np.array([len(x) // 4 for x in encoded])
            ends = np.cumsum(sizes)
            values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.full(len(sizes), part), pa.int32()), pa.array(before + ends - sizes), pa.array(sizes), lists],
                schema=ROW,
            )
            before += int(ends[-1])

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(encode, "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
    rows.write.options(**LAYOUT).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Only one count for each file passes through a single task and is sent to all executors.
    """
    files = spark.read.schema("doc_id long, part int, part_start long, n_tokens long, ids array<int>").orc(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            ends = (lists.offsets.to_numpy() * 4).tolist()
            crc = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], crc], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        sums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
