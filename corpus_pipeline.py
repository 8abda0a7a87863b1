"""From raw documents to training input: filter, deduplicate, clean, mix and encode.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last returns their pieces. Every stage's result is written as Parquet before the next
one starts, so a failure costs the running stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dormkit.llm import mixing, pieces, secrets, simhash, toxicity
from dormkit.llm.common import staged, table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a model learnt from the labelled ones."""
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    return simhash.keep_first_of_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by the names of their kinds; all documents stay."""
    return secrets.redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target shares."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as pieces."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data directory."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
