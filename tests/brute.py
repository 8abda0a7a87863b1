"""Plain-Python statements of the landing rules and of the sequential file-by-file load.

These walk files one at a time exactly as the rules read, with no attempt at scale, and serve as
the check for the distributed Spark jobs on small tables.
"""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

FIELDS = {"rooms": ["id", "name"], "students": ["id", "birthday", "name", "room", "sex"]}
REQUIRED = {"rooms": ["id"], "students": ["id", "birthday", "name", "room", "sex"]}
INTS = {"id", "room"}
TS_RE = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?", re.ASCII)
DEC_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


class Num(str):
    pass


def _const(_):
    raise ValueError


def load_docs(data_dir, feed):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT ON (file_path, arrived_at, line_no) file_path, arrived_at, line_no, doc "
        f"FROM read_parquet('{data_dir}/{feed}.parquet')").fetchall()
    return rows


def parse(doc):
    try:
        obj = json.loads(doc, parse_int=Num, parse_float=Num, parse_constant=_const)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def exact_int(text):
    """The number rounded half away from zero, if it fits 64 bits."""
    try:
        d = Decimal(text)
    except InvalidOperation:  # an exponent beyond what decimals hold
        return None if "e-" not in text.lower() and text[0] != "0" else 0
    d = d.to_integral_value(ROUND_HALF_UP) if d.copy_abs() < 2**64 else d
    return int(d) if -(2 ** 63) <= d <= 2 ** 63 - 1 else None


def to_int(v):
    if isinstance(v, Num) or (isinstance(v, str) and DEC_RE.fullmatch(v)):
        return exact_int(str(v))
    return None


def to_ts(v):
    if not isinstance(v, str) or isinstance(v, Num):
        return None
    m = TS_RE.fullmatch(v)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2) or '00:00:00'}.{frac}")
    except ValueError:
        return None


def typed(target, field, v):
    if v is None:
        return None
    if field in INTS:
        return to_int(v)
    if field == "birthday":
        return to_ts(v)
    return v if isinstance(v, str) and not isinstance(v, Num) else None


def cut(name):
    if name is not None and len(name) > 50 and len(name.rstrip(" ")) <= 50:
        return name[:50]
    return name


def records(data_dir, target):
    feed = {"rooms": "room_docs", "students": "student_docs"}[target]
    out = []
    for fp, at, ln, doc in load_docs(data_dir, feed):
        obj = parse(doc)
        out.append({"file_path": fp, "arrived_at": at, "line_no": ln, "doc": doc, "obj": obj})
    files = {}
    for r in out:
        files.setdefault((r["file_path"], r["arrived_at"]), []).append(r)
    for recs in files.values():
        has_id = any(r["obj"] is not None and "id" in r["obj"] for r in recs)
        for r in recs:
            r["file_has_id"] = has_id
            r.update(static_rules(target, r))
    return out, files


def static_rules(target, r):
    obj = r["obj"]
    if obj is None:
        return {"rules": {"malformed"}, "values": None}
    rules = set()
    values = {}
    for f in FIELDS[target]:
        v = obj.get(f)
        t = typed(target, f, v)
        if v is not None and t is None:
            rules.add("type")
        values[f] = cut(t) if f == "name" else t
    for f in REQUIRED[target]:
        if obj.get(f) is None and not (f == "id" and not r["file_has_id"]):
            rules.add("required")
    if set(obj) - set(FIELDS[target]):
        rules.add("unknown_key")
    name = obj.get("name")
    if isinstance(name, str) and not isinstance(name, Num) and len(name.rstrip(" ")) > 50:
        rules.add("length")
    return {"rules": rules, "values": values}


def stem(path):
    last = path.split("/")[-1]
    return last[:-5] if last.endswith(".json") else last


def sequential_load(data_dir, start_rooms=None, start_students=None, append_mode=False, interleave=False):
    """Walk files in load order; return (file rows, rooms, students, rejected reasons)."""
    tables = {"rooms": dict(start_rooms or {}), "students": dict(start_students or {})}
    accepted_paths = {"rooms": set(), "students": set()}
    file_rows, rejected = [], []
    feeds = {t: records(data_dir, t)[1] for t in ("rooms", "students")}
    rank = {"rooms": 0, "students": 1}
    order = [(t, k) for t in ("rooms", "students") for k in feeds[t]]
    if interleave:
        order.sort(key=lambda tk: (tk[1][1], rank[tk[0]], tk[1][0]))
    else:
        order.sort(key=lambda tk: (rank[tk[0]], tk[1][1], tk[1][0]))
    if True:
        for target, key in order:
            files = feeds[target]
            recs = sorted(files[key], key=lambda r: r["line_no"])
            table = tables[target]
            reasons, bad = set(), 0
            if stem(key[0]) != target:
                reasons.add("stem")
            explicit = recs[0]["file_has_id"]
            current_max = max(table, default=0)
            ids = []
            for i, r in enumerate(recs):
                rr = set(r["rules"])
                if r["values"] is not None:
                    rid = r["values"]["id"] if explicit else current_max + i + 1
                    ids.append(rid)
                    if rid is not None and (rid in table or [x for x in (
                            rr2["values"]["id"] if (rr2["values"] and explicit) else None for rr2 in recs) if x == rid].__len__() > 1):
                        rr.add("duplicate")
                    if target == "students":
                        room = r["values"]["room"]
                        if room is not None and room not in tables["rooms"]:
                            rr.add("orphan")
                if rr:
                    bad += 1
                reasons |= rr
            if append_mode and not explicit and key[0] in accepted_paths[target]:
                reasons.add("duplicate")
            ok = not reasons
            file_rows.append((target, key[0], key[1], len(recs), ok))
            if ok:
                accepted_paths[target].add(key[0])
                for r, rid in zip(recs, ids):
                    table[rid] = dict(r["values"], id=rid)
            else:
                rejected.append((target, key[0], key[1], sorted(reasons), bad))
    return file_rows, tables["rooms"], tables["students"], rejected
