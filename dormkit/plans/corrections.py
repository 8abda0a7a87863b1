"""Landed student records taken as corrections of the stored students.

A load refuses an id it has seen before. Here a repeated id is a newer version of the same student:
the latest sound record replaces the stored row, or adds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormkit.operators.validation import RECORD_KEY, orphan_flags, own_faults
from dormkit.sources.tables import ROOMS, STUDENTS


def _with_faults(parsed: DataFrame) -> DataFrame:
    """Records with the rules they break on their own; a correction always needs an id."""
    no_id = F.when(F.col("parsed") & F.col("id_value").isNull() & ~F.array_contains("type_cols", "id"), F.lit("required"))
    return parsed.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*own_faults(), no_id)))))


def student_corrections(rooms: DataFrame, students: DataFrame, room_parsed: DataFrame, student_parsed: DataFrame,
                        apart: str) -> DataFrame:
    """One row per student id that is stored or has a sound record, with its current values.

    ``versions`` counts the id's sound records and ``change`` tells what the newest one did: inserted,
    updated or unchanged. A student's room must be stored or have a sound record of its own. Records that
    are not sound are written to ``apart`` with their reasons. Versions are reduced to the newest before
    any row moves, so an id corrected very often costs no more than others.
    """
    judged_rooms = _with_faults(room_parsed)
    known = rooms.select(F.col("id").cast("long").alias("id")).unionByName(
        judged_rooms.filter(F.size("reasons") == 0).select(F.col("id_value").alias("id"))).distinct()
    orphans = orphan_flags(student_parsed, known).select(*RECORD_KEY, F.array(F.lit("orphan")).alias("_orphan"))
    judged = (_with_faults(student_parsed).join(orphans, RECORD_KEY, "left")
              .withColumn("reasons", F.array_sort(F.concat("reasons", F.coalesce("_orphan", F.array().cast("array<string>"))))))

    def unsound(records: DataFrame, target: str) -> DataFrame:
        return records.filter(F.size("reasons") > 0).select(F.lit(target).alias("target"), *RECORD_KEY, "doc", "reasons")

    unsound(judged_rooms, ROOMS.name).unionByName(unsound(judged, STUDENTS.name)).write.parquet(apart)

    values = [c for c in STUDENTS.columns if c != "id"]
    newest = (judged.filter(F.size("reasons") == 0).groupBy(F.col("id_value").alias("id"))
              .agg(F.max(F.struct("arrived_at", "file_path", "line_no", *[f"{c}_value" for c in values])).alias("new"),
                   F.count(F.lit(1)).alias("versions")))
    stored = students.select(F.col("id").cast("long").alias("id"), F.struct(*values).alias("old"))
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}_value"))
    return stored.join(newest, "id", "full").select(
        "id", *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}_value")).otherwise(F.col(f"old.{c}")).alias(c) for c in values],
        F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
        F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNotNull() & ~same, "updated").otherwise("unchanged")
        .alias("change"))
