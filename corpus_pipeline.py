"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, warehouse)`` and works on all rows that the
stage before it kept. Between stages the documents are written as Parquet,
so that a stage that fails can be run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm import mixing, packing, quality_classifier, quality_rules, simhash
from clickmill.session import stored


def _labels(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse}/labels.parquet")


def drop_low_quality(spark, docs, warehouse):
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, _labels(spark, warehouse))


def drop_rule_failures(spark, docs, warehouse):
    """Drop documents that fail the base rules or a proven cutoff."""
    return quality_rules.keep_passing(docs, _labels(spark, warehouse))


def drop_near_duplicates(spark, docs, warehouse):
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_group(docs, shingle_words=4, max_bits=4)


def mix_sources(spark, docs, warehouse):
    """Repeat and thin documents so that their sources reach the target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark, docs, warehouse):
    """Pack the mixed documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_failures),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """All stages over the stored documents; returns the packing list."""
    docs = spark.read.parquet(f"{warehouse}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, warehouse), name.replace(" ", "_"))
    return docs
