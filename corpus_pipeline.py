"""From raw documents to packed training sequences.

Each stage reads all documents its predecessor kept, removes those it decides
against, and hands on the rest with all their columns.  The last one places the
documents' tokens in sequences of fixed length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import decontaminate, language, near_dedup, packing, quality
from pitwall.llm.tables import read, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents at or above the quality threshold learned from the labelled ones."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, sf_dir, "labels")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters whose text fits one of the languages named in the table."""
    return language.keep_identified(docs, language.shared(docs, language.train(docs)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark questions or answers."""
    return decontaminate.keep_clean(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences, with its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, path, with_ids=True)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each stage returns is written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
