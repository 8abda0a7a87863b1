"""Helpers shared by the training-data operators: tables, staging, seeded draws and skew-safe joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.session import scratch_dir
from dormkit.sources.tables import read_table

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data directory, by any path that Spark can read."""
    return read_table(spark, data_dir, name)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts lineage durably: a lost executor costs only the tasks that were reading.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def uniform(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) drawn from ``seed`` and the values of ``cols``: equal on every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def join_split(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Equi-join on ``key``, null-safe, whose hot keys adaptive execution can split.

    ``right`` often comes from a grouping by ``key``. Spark would then reuse that partitioning,
    and a partition it relies on cannot be split. Joining on the key wrapped in a struct makes it
    shuffle both sides for this join alone. A struct also equals another when both hold null.
    """
    wrapped = right.withColumn("_key", F.struct(F.col(key).alias("k"))).drop(key)
    return left.withColumn("_key", F.struct(F.col(key).alias("k"))).join(wrapped, "_key", how).drop("_key")


def packed(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all others in one struct, where their names clash with no column to be added."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns) if c not in used]
    return df.select(*used, F.struct(F.lit(0).alias("n"), *others).alias("_others"))


def unpacked(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The original ``columns`` of a table that ``packed`` has wrapped, in their order."""
    return df.select(*[F.col(c) if c in used else F.col("_others")[f"c{i}"].alias(c) for i, c in enumerate(columns)])
