"""Prepare a raw corpus for training: drop, merge, decontaminate, redact, pack.

``run(spark, root)`` applies the stages to ``documents`` of ``root``. Each
stage works on all rows that the one before it kept, written as Parquet and
read back in between. All stages but the last return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.columns import unused
from vaultline.llm.decontaminate import find_items
from vaultline.llm.packing import pack, token_pieces
from vaultline.llm.personal_data import redact
from vaultline.llm.quality_rules import keep_good
from vaultline.llm.similar import similar_groups
from vaultline.llm.store import stored


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a unique number in ``row``, stored so that it stays: ids can be null or repeat."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the quality rules of their language and source."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of exact or near copies; texts without words all stay."""
    row = unused(docs, "_row")
    docs = _numbered(docs, row)
    groups = similar_groups(docs.select(F.col(row).alias("doc_id"), "text"))
    copies = groups.where("n_shingles > 0 and component_id != doc_id").select(F.col("doc_id").alias(row))
    return docs.join(copies, row, "left_anti").drop(row)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents in which no item of ``benchmark`` is found."""
    row = unused(docs, "_row")
    docs = _numbered(docs, row)
    found = find_items(docs.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind in the place of every span of personal data."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every piece of every document, with its training sequence and offset."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed training sequences from the ``documents`` of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
