"""Plain-Python statements of what the training-data operators return, for small tables."""

import hashlib
import math
import re


def hard_negatives(rows, asks, positives=5, negatives=5, least=80):
    """``rows``: (vec_id, label, vector). Every pair is scored."""
    good = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows
            if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, lab, v in good:
        if not asks(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good if j != i)
        for minus, positive, _ in [s for s in scored if s[2] == lab][:positives]:
            fits = [(j, -s) for s, j, other in scored if other != lab and 80 * -minus <= 100 * -s <= 100 * -minus]
            out += [(i, positive, rank, j, -minus, s) for rank, (j, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(docs, items, window=10):
    """``docs`` and ``items``: (id, text). Per document: words, numbers of the words hit, sorted items."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    held = {}
    for item, text in items:
        words = pattern.findall(low(text))
        for at in range(max(1, len(words) - window + 1) if words else 0):
            held.setdefault(tuple(words[at:at + window]), set()).add(str(item))
    sizes = sorted({len(w) for w in held})
    out = []
    for doc, text in docs:
        words, hit, found = pattern.findall(low(text)), set(), set()
        for at in range(len(words)):
            for size in sizes:
                names = held.get(tuple(words[at:at + size])) if at + size <= len(words) else None
                if names:
                    hit.update(range(at, at + size))
                    found |= names
        out.append((doc, len(words), sorted(hit), sorted(found)))
    return out


def runs(words, repeats=4, least=6):
    """``(start, length, period)`` of every run, trying each period at each place."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(least, repeats * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def run_summary(doc_id, text):
    """The summary row of one document."""
    words = [w.decode() for w in (text or "").encode().split()]
    found = runs(words)
    dropped = {i for s, n, q in found for i in range(s + q, s + n)}
    best = None
    for s, n, q in found:
        if best is None or n * best[2] > best[1] * q:
            best = (s, n, q)
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    return (doc_id, len(found), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            digest("".join(f"{s},{n},{q}\n" for s, n, q in found)), digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))
