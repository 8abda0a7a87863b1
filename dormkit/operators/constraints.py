"""Checks of stored tables against their declared constraints.

Parquet tables enforce no primary key, reference or length rule, so these are data-quality jobs:
each returns one row per offending stored row and rule, and an empty result means the tables are
sound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormkit.sources.tables import NAME_MAX_CHARS, ROOMS, STUDENTS, TableSpec

VIOLATION_COLUMNS = ["target", "rule", "id", "column"]


def name_too_long(name_col: F.Column, limit: int = NAME_MAX_CHARS) -> F.Column:
    """True when a name exceeds ``limit`` code points once trailing U+0020 spaces are ignored."""
    return F.length(F.rtrim(name_col)) > limit


def _tag(df: DataFrame, target: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(target).alias("target"), F.lit(rule).alias("rule"),
                     F.col("id").cast("long").alias("id"), F.lit(column).alias("column"))


def primary_key_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose key is null or shared with another row (every sharer is listed)."""
    key = spec.primary_key
    bad = table.groupBy(F.col(key).alias("_bad")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1 OR _bad IS NULL").select("_bad")
    offenders = table.select(F.col(key).alias("id")).join(bad, F.col("id").eqNullSafe(F.col("_bad")), "left_semi")
    return _tag(offenders, spec.name, "primary_key", key)


def value_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Missing required values and over-long names, from one pass over the table."""
    broken = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column")))
              for c in spec.required if c != spec.primary_key]
    broken += [F.when(name_too_long(F.col(c), limit), F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column")))
               for c, limit in spec.length_limits.items()]
    rows = table.select(F.col(spec.primary_key).alias("id"), F.explode(F.array_compact(F.array(*broken))).alias("b"))
    return rows.select(F.lit(spec.name).alias("target"), "b.rule", F.col("id").cast("long").alias("id"), "b.column")


def foreign_key_violations(children: DataFrame, parents: DataFrame, child_col: str = "room",
                           target: str = "students") -> DataFrame:
    """Child rows whose non-null reference names no parent id.

    The distinct referenced ids are checked first (one row per id, however hot), and only the
    few missing ids are joined back to the child rows.
    """
    referenced = children.select(F.col(child_col).alias("ref")).filter(F.col("ref").isNotNull()).distinct()
    missing = referenced.join(parents.select(F.col("id").alias("ref")), "ref", "left_anti")
    offenders = children.join(missing.withColumnRenamed("ref", child_col), child_col, "left_semi")
    return _tag(offenders, target, "foreign_key", child_col)


def stored_constraint_violations(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every broken rule of the stored tables: keys, required columns, room reference, name length."""
    return (primary_key_violations(rooms, ROOMS)
            .unionByName(primary_key_violations(students, STUDENTS))
            .unionByName(foreign_key_violations(students, rooms))
            .unionByName(value_violations(rooms, ROOMS))
            .unionByName(value_violations(students, STUDENTS)))


# Reference SQL (DuckDB dialect) for the stored-table checks, over tables registered by name.
STORED_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'rooms' AS target, 'primary_key' AS rule, id, 'id' AS "column" FROM rooms
WHERE id IS NULL OR id IN (SELECT id FROM rooms GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'students', 'primary_key', id, 'id' FROM students
WHERE id IS NULL OR id IN (SELECT id FROM students GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'students', 'not_null', id, 'birthday' FROM students WHERE birthday IS NULL
UNION ALL SELECT 'students', 'not_null', id, 'name' FROM students WHERE name IS NULL
UNION ALL SELECT 'students', 'not_null', id, 'room' FROM students WHERE room IS NULL
UNION ALL SELECT 'students', 'not_null', id, 'sex' FROM students WHERE sex IS NULL
UNION ALL
SELECT 'students', 'foreign_key', id, 'room' FROM students s
WHERE s.room IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms r WHERE r.id = s.room)
UNION ALL SELECT 'rooms', 'length', id, 'name' FROM rooms WHERE length(rtrim(name, ' ')) > 50
UNION ALL SELECT 'students', 'length', id, 'name' FROM students WHERE length(rtrim(name, ' ')) > 50
"""
