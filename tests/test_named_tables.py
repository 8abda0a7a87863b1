"""Tables without declared columns, on the landed files and on made-up ones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dormkit.plans.named_loads import discover_tables, load_named_files, with_columns_found
from dormkit.sources.named_tables import NamedTables, exact_names
from dormkit.sources.tables import DOCS_SCHEMA, read_docs
from tests import brute_named


def feeds_of(spark, data_dir):
    return {"room_docs": read_docs(spark, data_dir, "rooms"), "student_docs": read_docs(spark, data_dir, "students")}


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Files whose columns are hard to tell: mixed kinds, names that differ by case, odd keys and broken records."""
    t = lambda n: dt.datetime(2024, 1, 1, 0, n)
    rooms = [
        ("in/plan.json", t(1), ['{"a": 1', '{"a": 1}']), ("in/plan.json", t(2), ["{}", "{}"]),
        ("in/plan.json", t(3), ['{"a": 7.0, "A": "x", "b": 1.5, "c": true, "d": null, "e": {"k": [1,  2]}}', '{"a": -1e2, "b": 2, "e": "7"}', "{}"]),
        ("in/plan.json", t(4), ['{"a": "7", "b": "-0.50", "d": 5, "A": false, "e": 1.50}']), ("in/plan.json", t(5), ['{"a": "seven"}']),
        ("in/plan.json", t(6), ['{"f": null}']), ("in/plan.json", t(7), ['{"c": "true"}']), ("in/plan.json", t(8), ['{"a": 2.5, "a": -2.5}']),
        ("in/PLAN.json", t(3), ['{"big": 9223372036854775807}', '{"big": 9223372036854775808}', '{"big": -0.0}', '{"big": 0}']),
        ("in/123.json", t(3), ['{"": 1, "x y;": "é", "q\\"\\u0041`.": 3}']), ("in/.json", t(3), ['{"a": 1}']), ("in/none.json", t(3), ["[1]", ""]),
    ]
    students = [("in/plan.json", t(3), ['{"a": 1, "b": 0}']), ("in/plan.json", t(4), ['{"a": 99999999999999999999}'])]
    root = str(tmp_path_factory.mktemp("landed"))
    for feed, files in (("room_docs", rooms), ("student_docs", students)):
        lines = [(path, n, at, doc) for path, at, docs in files for n, doc in enumerate(docs)]
        spark.createDataFrame(lines + lines[:2], DOCS_SCHEMA).coalesce(1).write.parquet(f"{root}/{feed}.parquet")
    return root


@pytest.fixture(params=["odd", "sf0.001", "made up"])
def landed(request, data_root, made_up):
    return made_up if request.param == "made up" else os.path.join(data_root, request.param)


def as_sets(rows):
    return sorted(str(sorted(r.items())) for r in rows)


def test_discovered_columns(spark, landed, tmp_dir):
    want = brute_named.discover(landed)
    tables = NamedTables(spark, tmp_dir)
    found = discover_tables(spark, tables, feeds_of(spark, landed)).collect()
    assert {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in found} == want
    with exact_names(spark):
        for name in {t for t, _ in want}:
            table = tables.read(name)
            assert {c: k for c, k in table.dtypes} == {c: k for (t, c), (k, *_) in want.items() if t == name}
            assert table.count() == next(n for (t, _), (_, n, *_) in want.items() if t == name)


def test_files_are_appended_as_if_one_by_one(spark, landed, tmp_dir):
    files, rows = brute_named.load(landed)
    tables = NamedTables(spark, tmp_dir)
    got = load_named_files(spark, tables, feeds_of(spark, landed)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, files))
    with exact_names(spark):
        for name, want in rows.items():
            assert as_sets(r.asDict() for r in tables.read(name).collect()) == as_sets(want)


def test_later_loads_append_to_the_same_tables(spark, tmp_dir):
    def feed(*files):
        return {"docs": spark.createDataFrame([(f"{name}.json", n, dt.datetime(2024, 1, day), doc) for name, day, docs in files
                                               for n, doc in enumerate(docs)], DOCS_SCHEMA)}
    tables = NamedTables(spark, tmp_dir)
    load_named_files(spark, tables, feed(("pets", 1, ['{"id": 1, "name": "Made Up"}'])))
    got = load_named_files(spark, tables, feed(("pets", 2, ['{"id": "2"}', '{"id": 3.0}']), ("pets", 3, ['{"age": 3}']), ("toys", 3, ['{"id": "x"}'])))
    assert sorted((r["file_path"], r["accepted"], r["created"], r["table_rows"]) for r in got.collect()) == [
        ("pets.json", False, False, 3), ("pets.json", True, False, 3), ("toys.json", True, True, 1)]
    assert sorted((r["id"], r["name"]) for r in tables.read("pets").collect()) == [(1, "Made Up"), (2, None), (3, None)]
    assert load_named_files(spark, tables, feed(("pets", 1, []))).isEmpty()


def test_values_of_one_column_stay_spread(spark):
    member = "struct<key: string, kind: string, text: string, whole: long>"
    values = spark.createDataFrame([("t", ("a", "number", str(i), i)) for i in range(400)], f"table_name string, m {member}").repartition(8)
    found = spark.createDataFrame([("t", "a", "bigint")], "table_name string, column_name string, type string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a list whose size Spark does not know
    try:
        tasks = with_columns_found(values, found).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tasks == 8
