"""JSON files read as landed records, and the whole report run from them. All files are made up for the tests."""

import datetime as dt
import json
import os
import re
import xml.etree.ElementTree as ET

import pytest

from dormkit.functions.records import integer_value, timestamp_value
from dormkit.sources.json_files import read_json_file
from pyspark.sql import functions as F
from tests import brute
from tests.test_repeated_loads import landed


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_records_keep_their_text_and_order(spark, tmp_dir):
    records = ['{"id": 7.0,  "name": "a, ]é"}', '{"id": "8"}', '{"id":9,"name":null}']
    array = write(tmp_dir, "array.json", "﻿ [\n " + " ,\r\n".join(records) + "\t]\n")
    lines = write(tmp_dir, "lines.json", "\n".join([records[0], "", *records[1:]]) + "\n")
    for path, layout in ((array, "array"), (lines, "lines")):
        got = read_json_file(spark, path, "rooms", layout).orderBy("line_no").collect()
        assert [(r["line_no"], r["doc"], r["file_path"]) for r in got] == [(n, d, "rooms.json") for n, d in enumerate(records)]
    assert read_json_file(spark, write(tmp_dir, "none.json", " [ ] "), "rooms").isEmpty()
    with pytest.raises(ValueError, match="layout"):
        read_json_file(spark, array, "rooms", "csv")


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_files_read_in_pieces_are_numbered_without_moving_their_records(spark, tmp_dir, layout):
    docs = [json.dumps({"id": n, "name": "x" * (n % 7)}) for n in range(300)]
    for part, at in enumerate((0, 120, 120, 130)):  # the second file has no record
        own = docs[at:(120, 120, 130, 300)[part]]
        write(tmp_dir, f"part-{part}.json", "[" + ",".join(own) + "]" if layout == "array" else "\n".join(own))
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = read_json_file(spark, tmp_dir, "rooms", layout)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [r["doc"] for r in got.orderBy("line_no").collect()] == docs
    assert sorted(r["line_no"] for r in got.collect()) == list(range(300))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert got.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("text", ['[{"id":1} {"id":2}]', '[{"id":1},,{"id":2}]', '[{"id":1},]', '[{"id":1}', '[{"id":1},', "[", '[,{"id":1}]',
                                  '[{"id":1}] {"id":2}', '[{"id":1}]]', '[{"id":1},{"id":2]'])
def test_broken_arrays_are_refused(spark, tmp_dir, text):
    docs = [r["doc"] for r in read_json_file(spark, write(tmp_dir, "rooms.json", text), "rooms").collect()]
    assert any(brute.parse(d) is None for d in docs)


def test_numbers_and_times_are_judged_as_written(spark):
    numbers = ["7", "7\n", "0.4999999999999999999", "0.5", "-0.5", "-0.49", "1e2", "1.25e1", "149e-2", "150e-2", "5e-1", "4e-1", "9223372036854775807.4",
               "9223372036854775807.5", "-9223372036854775808.4", "-9223372036854775809", "0e99999999999", "1e99999999999", "1e-99999999999",
               "0.00000000000000000000000000000000000000000012e44", "000000000000000000000000000012", "+3", "+3.5", "1.", ".5", "", " 7", "1e30", "12345678901234567890123456789012345678901"]
    rows = [(n, kind) for n in numbers for kind in ("number", "string", "boolean")]
    got = spark.createDataFrame(rows, "t string, k string").select("t", "k", integer_value(F.col("t"), F.col("k")).alias("v")).collect()
    for r in got:
        if r["k"] == "number" and not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?(e-?[0-9]+)?", r["t"]):
            continue  # no JSON number is written so
        want = brute.exact_int(r["t"]) if r["k"] == "number" or (r["k"] == "string" and brute.DEC_RE.fullmatch(r["t"])) else None
        assert r["v"] == want, tuple(r)
    times = ["2001-02-03", "2001-02-03\n", "2001-02-03T04:05:06.5Z", "2001-02-03 04:05:06+01:00", "2001-02-30", "2001-02-03T24:00:00"]
    for r in spark.createDataFrame([(t,) for t in times], "t string").select("t", timestamp_value(F.col("t"), F.lit("string")).alias("v")).collect():
        assert r["v"] == brute.to_ts(r["t"])


def test_filters_on_whole_numbers_stay_compiled(spark):
    rows = spark.range(3).selectExpr("string(id) AS t", "'number' AS k")
    twice = rows.withColumn("a", integer_value(F.col("t"), F.col("k"))).filter(F.col("a") + F.col("a") * F.col("a") > 1)
    plan = twice._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 60_000  # code for much more than this outgrows what a Java method can hold
    assert [r["a"] for r in twice.collect()] == [1, 2]
