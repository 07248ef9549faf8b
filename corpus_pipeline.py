"""Cleaning of a text corpus for training: five stages over the `documents` table.

Each stage takes (spark, docs, source_dir), works on all that the stage before it
kept and returns the columns of `documents`; the last adds `mix_position` and returns
the rows in mixed order. `run` writes every stage's result below the session's
checkpoint folder and reads it back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, line_dedup, mixing, simhash, toxicity
from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop toxic documents, by a classifier fitted on the labelled ones among them."""
    labels = read_table(spark, source_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that many documents repeat; every document stays."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put all documents in an order in which every prefix holds the sources' target weights."""
    return mixing.in_mixed_order(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the `documents` of `source_dir`."""
    docs = read_table(spark, source_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir))
    return docs
