"""How the operators see documents: an id and a text, whatever else the table holds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every row; a null text is empty.

    Other columns are left out, or with ``whole_rows`` kept together in the struct ``row``.
    """
    row = [F.struct("*").alias("row")] if whole_rows else []
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *row)


def with_text(row: str, columns: list[str], text: Column, text_col: str = "text", length_col: str = "n_chars") -> list[Column]:
    """The columns of a struct of whole rows with another text and, if there is such a column, its length."""
    new = {text_col: text, length_col: F.length(text).cast("long")}
    return [new.get(c, F.col(f"{row}.`{c}`")).alias(c) for c in columns]


def keep_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter after the columns of ``rows`` are computed.

    Spark moves a plain filter below the columns it reads and computes them there again, and columns that array
    functions read even once for each element. It moves no filter past a row number.
    """
    numbered = rows.withColumn("_row_number", F.monotonically_increasing_id())
    return numbered.where(condition & (F.col("_row_number") >= 0)).drop("_row_number")


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and UTF-8 texts in slices of about ``max_bytes``, so that a worker's memory stays bounded.

    A text longer than that makes a slice of its own.
    """
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.large_binary())
        first = size = 0
        held: list[bytes] = []
        for i, text in enumerate(texts):
            data = text.as_py()
            if held and size + len(data) > max_bytes:
                yield ids.slice(first, len(held)), held
                first, size, held = i, 0, []
            held.append(data)
            size += len(data)
        if held:
            yield ids.slice(first, len(held)), held
