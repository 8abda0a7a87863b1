"""Every query over landed records against a plain walk over the same records."""

import collections
import json
import re

import duckdb
import pytest

from dormkit import queries
from dormkit.sources.tables import read_rooms, read_students
from tests import brute

FIELDS = {"rooms": ["id", "name"], "students": ["id", "birthday", "name", "room", "sex"]}


@pytest.fixture(scope="module")
def walked(spark, data_root):
    """Each feed's records with their rules, those between records included, and the stored ids."""
    data_dir = f"{data_root}/odd"
    stored = {"rooms": {r.id for r in read_rooms(spark, data_dir).collect()}, "students": {r.id for r in read_students(spark, data_dir).collect()}}
    records = {t: brute.records(data_dir, t)[0] for t in FIELDS}
    for target, rows in records.items():
        uses = collections.Counter(r["values"]["id"] for r in rows if r["values"])
        for r in rows:
            r["key"] = (r["file_path"], r["arrived_at"], r["line_no"])
            own = r["values"] and r["values"]["id"]
            r["stored"] = own in stored[target]
            if own is not None and (r["stored"] or uses[own] > 1):
                r["rules"].add("duplicate")
    known = stored["rooms"] | {r["values"]["id"] for r in records["rooms"] if not r["rules"]}
    for r in records["students"]:
        if r["values"] and r["values"]["room"] is not None and r["values"]["room"] not in known:
            r["rules"].add("orphan")
    return data_dir, stored, records


def text(value):
    return value if isinstance(value, str) else json.dumps(value)


def expected(name, stored, records):
    every = [(t, r) for t, rows in records.items() for r in rows]
    objects = [(t, r) for t, r in every if r["obj"] is not None]
    if name == "malformed_records":
        return [(t, *r["key"]) for t, r in every if r["obj"] is None]
    if name == "type_violations":
        return [(t, *r["key"], f, text(r["obj"][f])) for t, r in objects for f in FIELDS[t]
                if r["obj"].get(f) is not None and brute.typed(t, f, r["obj"][f]) is None]
    if name == "required_field_violations":
        return [(t, *r["key"], f) for t, r in objects for f in brute.REQUIRED[t]
                if r["obj"].get(f) is None and (f != "id" or r["file_has_id"])]
    if name == "unknown_key_violations":
        return [(t, *r["key"], k) for t, r in objects for k in r["obj"] if k not in FIELDS[t]]
    if name == "name_length_violations":
        return [(t, *r["key"], len(r["obj"]["name"].rstrip(" "))) for t, r in objects if "length" in r["rules"]]
    if name == "duplicate_id_violations":
        return [(t, *r["key"], r["values"]["id"], r["stored"]) for t, r in objects if "duplicate" in r["rules"]]
    if name == "orphan_room_violations":
        return [(*r["key"], r["values"]["room"]) for t, r in objects if "orphan" in r["rules"]]
    if name == "record_quarantine":
        rules = lambda t, r: sorted(r["rules"] | ({"stem"} if brute.stem(r["file_path"]) != t else set()))
        return [(t, *r["key"], r["doc"], not rules(t, r), rules(t, r)) for t, r in every]
    out = []
    for target, rows in records.items():  # serial ids
        top = max(stored[target] | {r["values"]["id"] or 0 for r in rows if r["values"]}, default=0)
        pending = sorted((r["arrived_at"], r["file_path"], r["line_no"]) for r in rows if not r["file_has_id"])
        out += [(target, path, at, line, max(top, 0) + n) for n, (at, path, line) in enumerate(pending, 1)]
    return out


@pytest.mark.parametrize("name", ["malformed_records", "type_violations", "required_field_violations", "unknown_key_violations",
                                  "name_length_violations", "duplicate_id_violations", "orphan_room_violations", "record_quarantine",
                                  "serial_id_assignment"])
def test_query_matches_walk(spark, walked, name):
    data_dir, stored, records = walked
    want = expected(name, stored, records)
    assert (want or name == "malformed_records") and sorted(map(str, map(tuple, getattr(queries, name)(spark, data_dir).collect()))) == sorted(map(str, want))


def test_file_inventory(spark, walked):
    data_dir, want = walked[0], []
    for target, feed in (("rooms", "room_docs"), ("students", "student_docs")):
        files = collections.defaultdict(list)
        for path, at, line in duckdb.sql(f"SELECT file_path, arrived_at, line_no FROM '{data_dir}/{feed}.parquet'").fetchall():
            files[path, at].append(line)
        for (path, at), lines in files.items():
            found = re.search(r"(?:^|/)(\d{4}-\d\d-\d\d)(?:/|$)", path)
            day = brute.to_ts(found[1]).date() if found else None
            want.append((target, path, at, brute.stem(path), len(lines), len(set(lines)), len(lines) - len(set(lines)),
                         sum(p == path and a <= at for p, a in files), day, (at.date() - day).days if day else None))
    assert sorted(map(str, map(tuple, queries.landing_file_inventory(spark, data_dir).collect()))) == sorted(map(str, want))


def test_sql_file_of_a_user(spark, walked, tmp_dir):
    path = f"{tmp_dir}/made_up.sql"
    with open(path, "w") as f:
        f.write("-- rooms by number of students\nSELECT room, count(*) AS n FROM students GROUP BY room HAVING count(*) > 2 ORDER BY n DESC, room;\n")
    want = duckdb.sql(f"SELECT room, count(*) n FROM '{walked[0]}/students.parquet' GROUP BY 1 HAVING n > 2 ORDER BY 2 DESC, 1").fetchall()
    assert [tuple(r) for r in queries.arbitrary_sql_file(spark, walked[0], path).collect()] == want
