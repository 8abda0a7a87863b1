"""Run SQL files against the rooms and students tables.

The runner registers ``rooms`` and ``students`` as temporary views and the SQL function
``age_key(birthday)`` (the calendar-age comparison key as of a fixed instant), then hands the file
to Spark SQL. SQL runs in Spark's dialect: Spark cannot group by a primary key while selecting a
column that merely depends on it (list that column in ``GROUP BY``), and a SQL function cannot be
called inside ``ORDER BY`` (select it under an alias and sort on the alias). The shipped report
files follow both rules.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.functions.age import DAY_MICROS, DEFAULT_AS_OF
from dormkit.operators.ordering import with_position

SQL_DIR = os.path.dirname(os.path.abspath(__file__))
REPORT_FILES = {"query1": "query1.sql", "query2": "query2.sql", "query3": "query3.sql", "query4": "query4.sql"}


def _age_key_sql(as_of: str) -> str:
    """Body of the ``age_key`` SQL function: the calendar-age key of ``b`` as of ``as_of``."""
    a = f"TIMESTAMP_NTZ '{as_of}'"
    lo, hi = f"least(b, {a})", f"greatest(b, {a})"

    def off(t: str) -> str:
        return (f"((dayofmonth({t}) - 1) * {DAY_MICROS} + hour({t}) * 3600000000L + minute({t}) * 60000000L"
                f" + CAST(date_part('SECOND', {t}) * 1000000 AS BIGINT))")

    months = f"(12 * (year({hi}) - year({lo})) + month({hi}) - month({lo}))"
    rest = f"({off(hi)} - {off(lo)})"
    key = (f"CASE WHEN {rest} < 0 THEN ({months} - 1) * 30 * {DAY_MICROS} + {rest} + dayofmonth(last_day({lo})) * {DAY_MICROS}"
           f" ELSE {months} * 30 * {DAY_MICROS} + {rest} END")
    return f"CASE WHEN b > {a} THEN -({key}) ELSE {key} END"


def register(spark: SparkSession, rooms: DataFrame, students: DataFrame, as_of: str = DEFAULT_AS_OF) -> None:
    """Make the tables and ``age_key`` visible to SQL in this session."""
    rooms.createOrReplaceTempView("rooms")
    students.createOrReplaceTempView("students")
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat(sep=" ") if isinstance(as_of, _dt.datetime) else f"{as_of.isoformat()} 00:00:00"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION age_key(b TIMESTAMP_NTZ) RETURNS BIGINT RETURN {_age_key_sql(as_of)}")


def read_sql(path: str) -> str:
    with open(path, encoding="utf-8") as handle:
        return handle.read().strip().rstrip(";")


def run_sql_file(spark: SparkSession, path: str, rooms: DataFrame, students: DataFrame,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run one SQL file over the given tables and return its rows."""
    register(spark, rooms, students, as_of)
    return spark.sql(read_sql(path))


def sql_file_reports(spark: SparkSession, rooms: DataFrame, students: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The four report files run in turn, tagged by file and numbered in each file's row order.

    A sorted result keeps its order across partitions, so a monotonically increasing id taken
    right after the sort numbers rows in report order without moving them to one task.
    """
    out = None
    for report, name in REPORT_FILES.items():
        df = run_sql_file(spark, os.path.join(SQL_DIR, name), rooms, students, as_of)
        if "students_amount" not in df.columns:
            df = df.withColumn("students_amount", F.lit(None).cast("long"))
        if report == "query4":
            df = df.withColumn("position", F.lit(None).cast("long"))
        else:
            df = with_position(df.withColumn("_seq", F.monotonically_increasing_id()), [F.col("_seq")]).drop("_seq")
        df = df.select(F.lit(report).alias("report"), F.col("position").cast("long"), "name",
                       F.col("students_amount").cast("long"))
        out = df if out is None else out.unionByName(df)
    return out
