"""Corrections and record layouts against a plain walk over the landed records."""

import collections
import json

from pyspark.sql import functions as F

from dormkit import queries
from dormkit.operators import validation as v
from dormkit.sources.tables import read_rooms, read_students
from tests import brute

FAULTS = {"malformed", "type", "required", "unknown_key", "length"}


def _sound(data_dir, target):
    recs, _ = brute.records(data_dir, target)
    return [r for r in recs if not FAULTS & set(r["rules"]) and r["values"]["id"] is not None
            and r["file_path"].rsplit("/", 1)[-1].removesuffix(".json") == target]


def test_newest_sound_version_wins(spark, odd_dir):
    rooms = {r.id for r in read_rooms(spark, odd_dir).collect()} | {r["values"]["id"] for r in _sound(odd_dir, "rooms")}
    fields = ["birthday", "name", "room", "sex"]
    stored = {r.id: tuple(r[f] for f in fields) for r in read_students(spark, odd_dir).collect()}
    versions = collections.defaultdict(list)
    for r in _sound(odd_dir, "students"):
        if r["values"]["room"] in rooms:
            versions[r["values"]["id"]].append(
                ((r["arrived_at"], r["file_path"], r["line_no"]), tuple(r["values"][f] for f in fields)))
    want = {}
    for i in stored.keys() | versions.keys():
        now = max(versions[i])[1] if versions.get(i) else stored[i]
        change = "inserted" if i not in stored else "unchanged" if now == stored[i] else "updated"
        want[i] = (*now, len(versions.get(i, ())), change)
    got = queries.student_corrections(spark, odd_dir).collect()
    assert {r.id: tuple(r)[1:] for r in got} == want
    assert any(n for *_, n, _ in want.values())


def test_layouts_of_odd_records(spark):
    # Records made up for the test.
    texts = ['{"id": 1, "name": "a"}', '{"name":"b","id":2.5}', '{"id": "7", "name": null}', "{}", "[1]", '{"id": 1',
             '{"a": [1], "a": true, "\\u0062": {}}', '{"id": NaN}', '{"\\ud83d": 1}', '{"id": ' + "9" * 5_000 + ', "name": ""}']
    rows = [(f"f{i % 2}", i, t) for i, t in enumerate(texts)] + [("f0", 0, texts[0])]
    docs = spark.createDataFrame(rows, "file_path string, line_no int, doc string").withColumn(
        "arrived_at", F.lit("2024-01-02").cast("timestamp_ntz"))
    got = {json.dumps(r.layout): (r.records, r.files) for r in v.record_layouts(docs, "rooms").collect()}
    assert got == {'["id:number", "name:string"]': (3, 2), '["id:string", "name:null"]': (1, 1), "[]": (1, 1), "null": (3, 2),
                   '["a:boolean", "b:object"]': (1, 1), '["\\ufffd:number"]': (1, 1)}
