"""Loads of tables in the order of their references; the small tables are made up."""

import os

import duckdb
import pytest

from dormkit import queries
from dormkit.plans.linked_loads import load_linked_tables, reference_levels
from dormkit.sources.tables import TableSpec


def spec(name, references=None, key="id", schema=None):
    references = references or {}
    return TableSpec(name, schema, primary_key=key, required=(*([key] if key else []), *references), references=references)


def test_levels_follow_references_however_declared():
    specs = [spec("c", {"b": "b", "a": "a"}), spec("b", {"a": "a", "twin": "b"}), spec("d"), spec("a")]
    assert reference_levels(specs) == reference_levels(specs[::-1]) == {"a": 1, "d": 1, "b": 2, "c": 3}
    with pytest.raises(ValueError, match="circle"):
        reference_levels([spec("a", {"b": "b"}), spec("b", {"a": "a"})])
    with pytest.raises(ValueError, match="undeclared"):
        reference_levels([spec("a", {"b": "b"})])


def test_rejected_parents_orphan_their_children(spark, tmp_dir):
    tables = {
        "towns": spark.createDataFrame([(1,), (2,)], "id long"),
        "streets": spark.createDataFrame([(10, 1), (11, 2), (11, 3), (None, 9), (12, None)], "id long, town long"),
        "houses": spark.createDataFrame([(5, 10, 1), (6, None, 1)], "id long, street long, town long"),
        "people": spark.createDataFrame([(1, None), (2, 1), (3, 2)], "id long, friend long"),
        "pets": spark.createDataFrame([], "id long, owner long"),
    }
    specs = [spec("pets", {"owner": "people"}), spec("houses", {"street": "streets", "town": "towns"}), spec("streets", {"town": "towns"}), spec("towns"),
             TableSpec("people", None, required=("id",), references={"friend": "people"})]
    got = {r["table_name"]: tuple(r)[1:] for r in load_linked_tables(spark, tables, specs, tmp_dir).collect()}
    assert got == {"towns": (1, 2, 0, 0, 0, True), "streets": (2, 5, 2, 2, 2, False), "houses": (3, 2, 1, 0, 1, False),
                   "people": (1, 3, 0, 0, 0, True), "pets": (2, 0, 0, 0, 0, True)}
    sizes = {name: spark.read.parquet(f"{tmp_dir}/{name}").count() for name in tables}
    assert sizes == {"towns": 2, "streets": 0, "houses": 0, "people": 3, "pets": 0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_tables_against_sql(spark, data_root, folder):
    data_dir, con = os.path.join(data_root, folder), duckdb.connect()
    for name in queries.LINKED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    want, loaded = {}, {}
    for name in ["region", "part", "events", "rooms", "nation", "students", "customer", "supplier", "orders", "lineitem"]:
        key, references = queries.LINKED[name]
        count = lambda where: con.execute(f"SELECT count(*) FROM {name} t WHERE {where}").fetchone()[0]
        missing = count(" OR ".join(f"{c} IS NULL" for c in [*([key] if key else []), *references]))
        repeated = count(f"{key} IN (SELECT {key} FROM {name} GROUP BY 1 HAVING count(*) > 1)") if key else 0
        lost = [f"{c} IS NOT NULL AND " + (f"{c} NOT IN (SELECT {queries.LINKED[p][0]} FROM {p})" if loaded[p] else "true") for c, p in references.items()]
        orphans = count(" OR ".join(f"({x})" for x in lost)) if lost else 0
        loaded[name] = not (missing or repeated or orphans)
        want[name] = (count("true"), missing, repeated, orphans, loaded[name])
    got = {r["table_name"]: tuple(r)[2:] for r in queries.linked_tables_load(spark, data_dir).collect()}
    assert got == want
