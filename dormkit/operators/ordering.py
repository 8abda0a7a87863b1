"""Ordering helpers that never pull a whole table into one task.

``with_position`` numbers rows 1..n in a total order. A window without ``PARTITION BY`` would move
every row to one task; instead the rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row counts of the partitions before them. Only one row per
partition (a bounded, known-size table) is broadcast.

``top_k`` keeps the k first rows of an order with ``TakeOrderedAndProject`` (a per-partition heap,
no global sort) and numbers those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_range(df: DataFrame, order: list[Column | str], num_partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on ``order``. Unless a number is given, Spark merges small neighbouring partitions."""
    return df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order`` (which must be a total order).

    Rows are sorted within range partitions and numbered as they stream past, so a single shuffle
    does the work. The numbered rows are checkpointed: the partition counts and the rows they
    shift are read from the same materialised data even if executors are lost.
    """
    # The id holds the partition number above bit 33 and the row's place in the partition below it.
    numbered = (_by_range(df, order, num_partitions).sortWithinPartitions(*order)
                .withColumn("_seq", F.monotonically_increasing_id()).checkpoint(eager=True))
    local = (numbered.withColumn("_part", F.shiftright("_seq", 33))
             .withColumn("_local", F.col("_seq").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_seq"))
    # One row per partition: few rows, so broadcasting it is bounded by construction.
    offsets = (local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with ``name`` = 1..k."""
    head = df.orderBy(*order).limit(k)
    # ``head`` has at most k rows, so this one-partition window is bounded by k.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_max_plus(df: DataFrame, order: str, add: str, floor: str, start: int, name: str = "before",
                     num_partitions: int | None = None) -> DataFrame:
    """Value of a running register just *before* each row, in ``order``, as a decimal.

    The register starts at ``start`` and each row applies ``x -> max(x + add, floor)`` (a null ``add`` adds
    nothing, a null ``floor`` means no floor). Such steps compose associatively, so rows are range-partitioned
    on ``order``, each partition computes its own cumulative sum and maximum of ``floor - sum``, and is
    shifted by the combined totals of the partitions before it (one row per partition, broadcast).

    Used for the largest id of a table as files are appended: a file with ids raises it to its largest one,
    a file numbered serially adds its record count.
    """
    number = "decimal(38,0)"
    lowest = F.lit(f"-{10**30}").cast(number)
    w = Window.partitionBy("_part").orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = (_by_range(df, [F.col(order)], num_partitions).withColumn("_part", F.spark_partition_id())
             .withColumn("_add", F.coalesce(F.col(add).cast("decimal(20,0)"), F.lit(0)))
             .withColumn("_sum", F.sum("_add").over(upto).cast(number))
             .withColumn("_over", F.coalesce((F.col(floor).cast(number) - F.col("_sum")).cast(number), lowest))
             .withColumn("_most", F.coalesce(
                 F.max("_over").over(w.rowsBetween(Window.unboundedPreceding, -1)), lowest)))
    local = local.checkpoint(eager=True)
    # Partition table: few rows, so the window and the broadcast are bounded.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (local.groupBy("_part").agg(F.sum("_add").cast(number).alias("_total"), F.max("_over").alias("_peak"))
             .withColumn("_ahead", F.coalesce(F.sum("_total").over(before).cast(number), F.lit(0).cast(number)))
             .withColumn("_high", F.coalesce(F.max((F.col("_peak") - F.col("_ahead")).cast(number)).over(before), lowest)))
    joined = local.join(F.broadcast(parts.select("_part", "_ahead", "_high")), "_part")
    # Register before this row: S(prev) + max(start, max over earlier rows of floor - S).
    most = F.greatest(F.lit(start).cast(number), F.col("_high"), (F.col("_most") - F.col("_ahead")).cast(number))
    value = F.col("_ahead") + F.col("_sum") - F.col("_add") + most
    return joined.withColumn(name, value.cast(number)).drop("_part", "_add", "_sum", "_over", "_most", "_ahead", "_high")
