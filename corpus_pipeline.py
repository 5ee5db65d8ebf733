"""From raw documents to packed training sequences, in stages that each write their result.

A stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the same columns; the last one
returns the pieces of the packed sequences. Every result is written as Parquet and read again, so a lost
executor costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelink.llm import line_rules, near_copies, packing, rule_classifier, secret_scan
from farelink.llm.jobs import WORDS
from farelink.llm.word_ids import vocabulary_path
from farelink.plans.workspace import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones accepts."""
    model = rule_classifier.train_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rule_classifier.keep_good_documents(docs, model)


def clean_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without noisy lines, if enough of their text is left."""
    return line_rules.keep_clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of one length."""
    return packing.pack(docs, vocabulary_path(None, WORDS))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", clean_texts),
    ("near copies", drop_near_copies),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder, docs = fresh_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        path = f"{folder}/{number}"
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
