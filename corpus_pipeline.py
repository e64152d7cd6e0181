"""Prepare a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that it leaves; its result is
written and read again before the next one starts. The folder holds the tables that stages learn from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.llm import mixing, near_duplicates, quality, secret_scan, tokens
from shiftmetrics.plans.storage import checkpoint_root


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labelled ones among them.

    Null and empty texts fail the rules. Extra columns and repeated rows are kept as they are.
    """
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Null and empty texts stay, as do repeated rows of a kept id and all extra columns.
    """
    return near_duplicates.keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts; null texts and all other columns stay as they are."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, with all their columns.

    A null source is a source of its own; null and empty texts have no words, and come along as the mix draws them.
    """
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, ready for training; null and empty texts have none. Other columns are left out."""
    return tokens.encode_documents(docs, tokens.tokenizer_file(), decode=False)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near-duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in folder.

    Results between stages are written under spark.checkpoint.dir, which all machines must share. Each is
    deleted once the next one has been written; the last one stays, as the returned table reads it.
    """
    shared = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{shared}/{number}")
        docs = spark.read.parquet(f"{shared}/{number}")
        if number:
            before = spark._jvm.org.apache.hadoop.fs.Path(f"{shared}/{number - 1}")
            before.getFileSystem(spark._jsc.hadoopConfiguration()).delete(before, True)
    return docs
