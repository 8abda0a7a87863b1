"""Plain-Python statements of how undeclared JSON tables are discovered and loaded, file by file."""

import json
from decimal import Decimal

from tests.brute import DEC_RE, Num, load_docs, parse, stem, to_int


class Raw(str):
    """An object or array as written."""


def members(doc):
    """Top-level values of a record; objects and arrays as the text between their ends."""
    obj = parse(doc)
    if obj is None:
        return None
    decoder, out = json.JSONDecoder(), {}
    at = doc.index("{") + 1
    for _ in range(len(json.loads(doc, object_pairs_hook=lambda p: p))):
        at = doc.index('"', at)
        key, at = decoder.raw_decode(doc, at)
        at = doc.index(":", at) + 1
        at += len(doc[at:]) - len(doc[at:].lstrip())
        end = decoder.raw_decode(doc, at)[1]
        out[key] = Raw(doc[at:end]) if isinstance(obj[key], (dict, list)) else obj[key]
        at = end
    return out


def is_whole(value):
    return isinstance(value, Num) and Decimal(value) == Decimal(value).to_integral_value() and -2**63 <= Decimal(value) < 2**63


def kind_of(values):
    values = [v for v in values if v is not None]
    for kind, test in (("boolean", lambda v: isinstance(v, bool)), ("bigint", is_whole), ("double", lambda v: isinstance(v, Num))):
        if values and all(map(test, values)):
            return kind
    return "string"


def convert(value, kind):
    if value is None:
        return None
    if kind == "bigint":
        return to_int(value)
    if kind == "double":
        return float(value) if isinstance(value, Num) or (type(value) is str and DEC_RE.fullmatch(value)) else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    return str(value).lower() if isinstance(value, bool) else str(value)


def records(data_dir):
    return [(feed, path, at, stem(path), members(doc)) for feed in ("room_docs", "student_docs") for path, at, _, doc in load_docs(data_dir, feed)]


def discover(data_dir):
    tables = {}
    for _, _, _, name, found in records(data_dir):
        if found is not None:
            tables.setdefault(name, []).append(found)
    out = {}
    for name, rows in tables.items():
        for column in {k for r in rows for k in r}:
            values = [r.get(column) for r in rows]
            kind = kind_of(values)
            filled = [convert(v, kind) for v in values if v is not None]
            out[name, column] = (kind, len(rows), len(filled), len(set(filled)))
    return out


def load(data_dir):
    """The fate of each file, and the tables as lists of rows."""
    files = {}
    for feed, path, at, name, found in records(data_dir):
        files.setdefault((at, feed, path, name), []).append(found)
    columns, tables, out = {}, {}, []
    for (at, feed, path, name), rows in sorted(files.items(), key=lambda f: f[0][:3]):
        good = None not in rows and any(rows)
        created = good and name not in columns
        if created:
            columns[name] = {k: kind_of([r.get(k) for r in rows]) for k in {k for r in rows for k in r}}
        own = columns.get(name)
        good = good and all(k in own and (v is None or convert(v, own[k]) is not None) for r in rows for k, v in r.items())
        if good:
            tables.setdefault(name, []).extend({k: convert(r.get(k), t) for k, t in own.items()} for r in rows)
        out.append((feed, path, at, name, good, created, own and sorted(f"{k}:{t}" for k, t in own.items()), len(tables.get(name, []))))
    return out, tables
