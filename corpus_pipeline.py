"""From raw documents to packed training sequences.

Each stage reads all that the stage before kept.  Its result is written as
Parquet and read back, so a stage can be repeated on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import exact_dedup, near_dedup, quality_classifier, sequence_packing, source_mix, tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the ``labels`` table, accepts."""
    return quality_classifier.accepted_documents(docs, quality_classifier.training_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return sequence_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.RANKS))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.saved(stage(spark, docs, sf_dir))
    return docs
