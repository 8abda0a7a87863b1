"""Loads that follow one another on the same tables, and chains of files that decide each other's fate.

All landed files here are made up for the tests.
"""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from dormkit.operators import validation as v
from dormkit.operators.ordering import with_position
from dormkit.sources.tables import DOCS_SCHEMA, ROOMS

START = dt.datetime(2024, 1, 1)


def landed(spark, target, files):
    """Records of ``(minute, name, rows)`` files; a dict is written as JSON, text stays as it is."""
    rows = [(f"landing/{name}/{target}.json", n, START + dt.timedelta(minutes=minute), r if isinstance(r, str) else json.dumps(r))
            for minute, name, records in files for n, r in enumerate(records)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


def student(room, **more):
    return {"birthday": "2001-02-03T00:00:00", "name": "Made Up", "room": room, "sex": "F", **more}


def verdicts(files):
    return {(r["target"], r["file_path"].split("/")[1], r["arrived_at"].minute): r["accepted"] for r in files.collect()}


def test_no_record_ends_the_job(spark):
    deep = '{"id": 1, "name": ' + "[" * 100_000 + "]" * 100_000 + "}"
    docs = landed(spark, "rooms", [(0, "a", ['{"id": 1, "name": "x\\ud83d", "k\\ud83d": 1}', deep, '{"id": 3, "name": "ok"}'])])
    parsed = v.parse_records(docs, ROOMS)
    rows = {r["line_no"]: r for r in parsed.collect()}
    assert (rows[0]["parsed"], rows[0]["name"]) == (True, "x\ufffd") and not rows[1]["parsed"] and rows[2]["id_value"] == 3
    summary = v.validation_summary(v.record_reasons(parsed, v.parse_records(landed(spark, "students", []), v.STUDENTS),
                                                    spark.createDataFrame([], ROOMS.schema), spark.createDataFrame([], v.STUDENTS.schema)))
    lines = {(r["target"], r["rule"]): (r["records"], r["total"]) for r in summary.collect()}
    assert len(lines) == 15 and lines["rooms", "malformed"] == (1, 3) and lines["students", "orphan"] == (0, 0)


def test_few_rows_are_numbered_in_few_tasks(spark):
    numbered = with_position(spark.range(100, numPartitions=1), [F.col("id").desc()])
    assert numbered.rdd.getNumPartitions() == 1
    assert {r["id"]: r["position"] for r in numbered.collect()} == {i: 100 - i for i in range(100)}
