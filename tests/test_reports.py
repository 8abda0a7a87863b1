import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from dormkit.operators import constraints, reports
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.frames(spark)


def _ids_by_name(rows):
    return [r["room_id"] for r in rows]


def test_occupancy_golden(tables):
    rooms, students = tables
    rows = reports.room_occupancy(rooms, students).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 8))
    names = dict(golden.ROOMS)
    assert [r["name"] for r in rows] == [names[i] for i in golden.EXPECTED_REPORTS["query1"]]
    assert [r["students_amount"] for r in rows] == [2, 2, 2, 2, 3, 2, 1]


def test_ranked_reports_golden(tables):
    rooms, students = tables
    young = reports.youngest_rooms(rooms, students, 5, golden.AS_OF).orderBy("position").collect()
    assert _ids_by_name(young) == golden.EXPECTED_REPORTS["query2"]
    wide = reports.widest_age_spread_rooms(rooms, students, 5, golden.AS_OF).orderBy("position").collect()
    assert _ids_by_name(wide) == golden.EXPECTED_REPORTS["query3"]
    wide6 = reports.widest_age_spread_rooms(rooms, students, 6, golden.AS_OF).orderBy("position").collect()
    assert _ids_by_name(wide6) == golden.EXPECTED_REPORTS["query3"] + [2]


def test_mixed_and_empty_golden(tables):
    rooms, students = tables
    assert sorted(r["room_id"] for r in reports.mixed_sex_rooms(rooms, students).collect()) == [1, 3, 7]
    assert [r["room_id"] for r in reports.empty_rooms(rooms, students).collect()] == [6]
    mix = {r["room_id"]: r["distinct_sex"] for r in reports.room_sex_mix(rooms, students).collect()}
    assert mix == {1: 2, 2: 1, 3: 2, 4: 1, 5: 3, 7: 2, 10: 1}


def test_four_reports_golden(tables):
    rooms, students = tables
    rows = reports.four_reports(rooms, students, 5, golden.AS_OF).collect()
    names = dict(golden.ROOMS)
    for report, ids in golden.EXPECTED_REPORTS.items():
        got = [r for r in rows if r["report"] == report]
        if report == "query4":
            assert sorted(r["name"] for r in got) == sorted(names[i] for i in ids)
            assert all(r["position"] is None for r in got)
        else:
            got.sort(key=lambda r: r["position"])
            assert [r["name"] for r in got] == [names[i] for i in ids]
            assert [r["position"] for r in got] == list(range(1, len(ids) + 1))


def test_stored_checks_find_each_rule(spark):
    rooms = spark.createDataFrame([(1, "a"), (1, "b"), (2, "x" * 51), (3, "y" * 50 + "   ")], "id long, name string")
    students = spark.createDataFrame(
        [(10, None, "n", 1, "M"), (11, None, "m", 99, None), (11, None, "k", None, "F")],
        "id long, birthday timestamp_ntz, name string, room long, sex string")
    got = sorted(tuple(r) for r in constraints.stored_constraint_violations(rooms, students).collect())
    assert ("rooms", "primary_key", 1, "id") in got and got.count(("rooms", "primary_key", 1, "id")) == 2
    assert ("rooms", "length", 2, "name") in got
    assert not any(r[1] == "length" and r[2] == 3 for r in got)
    assert ("students", "foreign_key", 11, "room") in got
    assert ("students", "not_null", 11, "room") in got
    assert got.count(("students", "primary_key", 11, "id")) == 2
    assert sum(1 for r in got if r[1] == "not_null" and r[3] == "birthday") == 3


ORACLES = {
    "student_ages": ("student_ages", reports.STUDENT_AGES_SQL),
    "room_occupancy": ("room_occupancy", reports.ROOM_OCCUPANCY_SQL),
    "youngest_rooms": ("youngest_rooms", reports.YOUNGEST_ROOMS_SQL),
    "widest_age_spread_rooms": ("widest_age_spread_rooms", reports.WIDEST_AGE_SPREAD_ROOMS_SQL),
    "mixed_sex_rooms": ("mixed_sex_rooms", reports.MIXED_SEX_ROOMS_SQL),
    "room_age_stats": ("room_age_stats", reports.ROOM_AGE_STATS_SQL),
    "room_sex_mix": ("room_sex_mix", reports.ROOM_SEX_MIX_SQL),
    "students_with_rooms": ("students_with_rooms", reports.STUDENTS_WITH_ROOMS_SQL),
    "empty_rooms": ("empty_rooms", reports.EMPTY_ROOMS_SQL),
    "four_reports": ("four_reports", reports.FOUR_REPORTS_SQL),
    "stored_constraint_violations": ("stored_constraint_violations", constraints.STORED_CONSTRAINT_VIOLATIONS_SQL),
}


def _duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    from dormkit import queries
    data_dir = os.path.join(data_root, folder)
    job, sql = ORACLES[name]
    got = getattr(queries, job)(spark, data_dir).collect()
    want = _duck(data_dir).execute(sql).fetchall()
    assert _norm(got) == _norm(want)


def test_reports_have_no_python_udf(spark, sf001):
    from dormkit import queries
    for job in ("room_age_stats", "mixed_sex_rooms", "youngest_rooms"):
        plan = getattr(queries, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_top_k_avoids_global_sort(spark, sf001):
    from dormkit import queries
    plan = queries.youngest_rooms(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_quantiles_within_rank_bounds(spark, sf001):
    from dormkit import queries
    from dormkit.sources.tables import read_rooms, read_students
    counts = sorted(r["students_amount"] for r in reports.room_counts(read_students(spark, sf001))
                    .join(read_rooms(spark, sf001).select(F.col("id").alias("room_id")), "room_id", "left_semi").collect())
    n = len(counts)
    for row in queries.approx_occupancy_quantiles(spark, sf001).collect():
        q, v = row["q"], row["value"]
        if q == 1.0:
            assert v == counts[-1]
            continue
        target = -(-q * n // 1)
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
