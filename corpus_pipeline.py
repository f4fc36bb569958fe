"""Prepare the documents table for training: clean, deduplicate, decontaminate, mix and shard.

STAGES lists the steps in order. Each takes the session, the documents that the
step before left, and the folder of the input tables, and returns documents with
the same columns; the last adds the shard and the slot in it. run() stores the
documents after each step, so a step reads its input instead of computing it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainwise.llm import decontamination, mixing, ngram_join, quality_rules, sharding
from retainwise.llm.text import table
from retainwise.sources.store import stored


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies: 80% of all distinct runs of five words are in both."""
    return ngram_join.one_of_each_group(docs, size=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up 5% or more."""
    return decontamination.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.shard(docs)


STAGES = [
    ("quality rules", drop_bad_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_").lower())
    return docs
