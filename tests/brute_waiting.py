"""Plain-Python statement of loading feeds file by file while student files wait for their rooms."""

from tests.brute import records, stem


def faults(target, key, recs, tables, accepted_paths):
    """Rules that a file breaks against the tables as they stand, and the ids its records would get."""
    table, explicit = tables[target], recs[0]["file_has_id"]
    found = set() if stem(key[0]) == target else {"stem"}
    if key[0] in accepted_paths[target]:
        found.add("duplicate")
    ids = []
    for place, record in enumerate(recs, 1):
        found |= record["rules"]
        if record["values"] is None:
            continue
        ids.append(record["values"]["id"] if explicit else max(table, default=0) + place)
        room = record["values"].get("room")
        if target == "students" and room is not None and room not in tables["rooms"]:
            found.add("orphan")
    known = [i for i in ids if i is not None]
    if len(set(known)) < len(known) or any(i in table for i in known) or max(known, default=0) >= 2**63:
        found.add("duplicate")
    return found, ids


def waiting_load(data_dir, start_rooms, start_students):
    """``({(target, path, arrival): (records, status, loaded_at)}, rooms, students)``."""
    tables = {"rooms": dict(start_rooms), "students": dict(start_students)}
    paths = {"rooms": set(), "students": set()}
    feeds = {t: {k: sorted(r, key=lambda x: x["line_no"]) for k, r in records(data_dir, t)[1].items()} for t in tables}
    status, waiting = {}, []

    def judge(target, key, at):
        recs = feeds[target][key]
        found, ids = faults(target, key, recs, tables, paths)
        result = "accepted" if not found else "waiting" if found == {"orphan"} else "rejected"
        status[(target, *key)] = (len(recs), result, at if result == "accepted" else None)
        if result == "accepted":
            paths[target].add(key[0])
            tables[target] |= {i: dict(r["values"], id=i) for i, r in zip(ids, recs)}
        return result

    for at, target, path in sorted((k[1], t, k[0]) for t in feeds for k in feeds[t]):
        result = judge(target, (path, at), at)
        if result == "waiting":
            waiting.append((path, at))
        if target == "rooms" and result == "accepted":
            waiting = [k for k in sorted(waiting, key=lambda k: (k[1], k[0])) if judge("students", k, at) == "waiting"]
    return status, tables["rooms"], tables["students"]
