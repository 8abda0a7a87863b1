"""Approximate quantiles of room occupancy and of student ages.

Both use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna summary built per partition
and combined), whose rank error is at most ``1 / accuracy`` of the population. The default
accuracy of 10,000 keeps the error at 0.01% of n, well inside the 1% the reports promise. The
maximum is read exactly with ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormkit.functions.age import as_of_literal, age_key
from dormkit.operators.reports import AsOf, room_counts

OCCUPANCY_QUANTILES = (0.5, 0.9, 0.99, 1.0)
AGE_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _quantile_rows(values: DataFrame, column: str, qs: tuple[float, ...], accuracy: int) -> DataFrame:
    approx = [q for q in qs if q < 1.0]
    aggs = [F.percentile_approx(column, list(approx), accuracy).alias("approx")] if approx else []
    aggs.append(F.max(column).alias("top"))
    one = values.agg(*aggs)  # a global aggregate: partial summaries per partition, one small merge
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("approx")[i].cast("long").alias("value"))
             for i, q in enumerate(approx)]
    if 1.0 in qs:
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("top").cast("long").alias("value")))
    return one.select(F.explode(F.array(*pairs)).alias("p")).select("p.q", "p.value")


def approx_occupancy_quantiles(rooms: DataFrame, students: DataFrame, qs: tuple[float, ...] = OCCUPANCY_QUANTILES,
                               accuracy: int = 10_000) -> DataFrame:
    """Quantiles of students per occupied room (rooms present in ``rooms``)."""
    counts = room_counts(students).join(rooms.select(F.col("id").alias("room_id")), "room_id", "left_semi")
    return _quantile_rows(counts, "students_amount", qs, accuracy)


def approx_age_quantiles(students: DataFrame, qs: tuple[float, ...] = AGE_QUANTILES, as_of: AsOf = None,
                         accuracy: int = 10_000) -> DataFrame:
    """Quantiles of every student's calendar age key."""
    keys = students.select(age_key(F.col("birthday"), as_of_literal(as_of)).alias("age_key"))
    return _quantile_rows(keys, "age_key", qs, accuracy)
