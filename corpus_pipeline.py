"""Cleaning of a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept.  Between stages they
are written as Parquet, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeframe.llm import decontaminate, exact_dedup, jaccard_join, mixture, quality
from galeframe.llm.jobs import read
from galeframe.llm.storage import stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a grader trained on the labelled ones puts in the top grade."""
    return quality.keep_top_grade(docs, quality.train(docs, read(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return jaccard_join.drop_similar_texts(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontaminate.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of a mixture that favours small sources."""
    return mixture.in_mixture_order(mixture.mix(docs, mixture.tempered_weights(docs)))


STAGES = [
    ("quality", select_quality),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the training mixture."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
