import datetime as dt
import os

import pytest

from dormkit.operators import validation as v
from dormkit.sources.tables import ROOMS, STUDENTS, read_docs
from tests import brute


@pytest.fixture(scope="module")
def odd(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    parsed = {t: v.parse_records(read_docs(spark, data_dir, t), spec).checkpoint()
              for t, spec in (("rooms", ROOMS), ("students", STUDENTS))}
    return data_dir, parsed


def _brute(data_dir, target):
    recs, _ = brute.records(data_dir, target)
    return {(r["file_path"], r["arrived_at"], r["line_no"]): r for r in recs}


def test_typed_records_match(spark, odd):
    data_dir, parsed = odd
    for target, spec in (("rooms", ROOMS), ("students", STUDENTS)):
        want = _brute(data_dir, target)
        got = v.typed_records(parsed[target], spec).collect()
        assert len(got) == sum(1 for r in want.values() if r["obj"] is not None)
        for row in got:
            exp = want[(row["file_path"], row["arrived_at"], row["line_no"])]["values"]
            assert {c: row[c] for c in spec.columns} == exp


def test_rule_flags_match(spark, odd):
    data_dir, parsed = odd
    for target in ("rooms", "students"):
        want = _brute(data_dir, target)
        rows = v.with_file_ids(parsed[target]).collect()
        for row in rows:
            exp = want[(row["file_path"], row["arrived_at"], row["line_no"])]["rules"]
            got = set()
            if not row["parsed"]:
                got.add("malformed")
            else:
                if row["type_cols"]:
                    got.add("type")
                if row["required_cols"]:
                    got.add("required")
                if row["extra_keys"]:
                    got.add("unknown_key")
                if row["name_length"] is not None:
                    got.add("length")
            assert got == exp, row["doc"]


def test_scan_keeps_text_as_written(spark):
    # Made-up records for the test, covering number forms, escapes, nesting and broken text.
    docs = [
        ("landing/2024-01-05/batch-1/rooms.json", 0, '{"id": 600000012.0, "name": "a\\u00e9 \\"q\\"  "}'),
        ("landing/2024-01-05/batch-1/rooms.json", 1, '{"id": "7", "name": null, "floor": 3}'),
        ("landing/2024-01-05/batch-1/rooms.json", 2, '{"id": 1e2, "name": {"x": [1.50]}}'),
        ("landing/2024-01-05/batch-1/rooms.json", 3, '{"id": 9, "name'),
        ("landing/2024-01-05/batch-1/rooms.json", 3, '{"id": 9, "name'),
        ("landing/2024-01-05/batch-1/rooms.json", 4, '[1, 2]'),
    ]
    df = spark.createDataFrame([(p, n, __import__("datetime").datetime(2024, 1, 5), d) for p, n, d in docs],
                               "file_path string, line_no int, arrived_at timestamp_ntz, doc string")
    rows = {r["line_no"]: r for r in v.scan_records(df, ROOMS).collect()}
    assert len(rows) == 5
    assert rows[0]["id"] == "600000012.0" and rows[0]["name"] == 'aé "q"  '
    assert rows[1]["id"] == "7" and rows[1]["name"] is None and list(rows[1]["extra_keys"]) == ["floor"]
    assert rows[2]["id"] == "1e2" and rows[2]["name"] == '{"x":[1.50]}'
    assert rows[3]["parsed"] is False and rows[3]["missing_keys"] is None
    assert rows[4]["parsed"] is False
    typed = {r["line_no"]: r for r in v.typed_records(v.parse_records(df, ROOMS), ROOMS).collect()}
    assert typed[0]["id"] == 600000012 and typed[1]["id"] == 7 and typed[2]["id"] == 100
