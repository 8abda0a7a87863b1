"""Secret scans in plain column expressions: known credential shapes, then high-entropy strings.

Known shapes are found by pattern. Other candidate strings are scored by the Shannon entropy of a
window that slides over them, with a threshold for each character class. Moving the window by one
place changes the count of two characters only, so the entropy is updated from those two counts.
Strings that are known to look random without being secret are left out.

Everything runs row by row inside Spark, with no shuffle, on whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import packed, table, unpacked

# Credential shapes: kind, pattern, the group that is measured and its least length.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHAPES = (
    ("assign", ASSIGN, 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
ENTROPY_KIND = "entropy"
KINDS = (*(shape[0] for shape in SHAPES), ENTROPY_KIND)

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# A candidate that is not random as a whole may still hold a random run, as in a path or 'k=<key>'.
RUN = r"[A-Za-z0-9]{20,}"
# Character classes of a candidate or run, first match wins: pattern of the whole string and the entropy
# in bits from which a window of 20 characters counts as random. The classes without a separator leave
# ordinary long words and names below their thresholds. Joined words have more entropy than single ones,
# so letters need more of it than letters with digits, unless their case changes as it does in no name.
CLASSES = (
    (r"^[0-9]+$", None),
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.8),
    (r"^(?=.*[0-9])([a-z0-9]+|[A-Z0-9]+)$", 3.5),
    (r"^(?=.*[A-Z][a-z][A-Z])[A-Za-z]+$", 3.7),
    (r"^([a-z]+|[A-Z]+)$", 3.9),
    (r"^[A-Za-z]+$", 4.1),
)
# Addresses, paths and joined names mix both cases and digits too, but consist mostly of words. About a third of a
# random string looks like words; one is left alone if less than this share of it remains without them.
MIXED, WORDS, LEAST_OTHER = CLASSES[2][0], r"[A-Z]?[a-z]{2,}", 0.35
# Random-looking strings that are no secrets: checksums of page resources, embedded data, UUIDs.
HARMLESS = (r"sha(?:256|384|512)-[A-Za-z0-9+/_=-]+|;base64,[A-Za-z0-9+/_=-]+"
            r"|(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])")
# Alphabets and placeholders, matched against the string that is scored and nothing around it.
PLACEHOLDER = r"(?i)abcdefghijklm|0123456789abcdef|example"

# Matches in one text that are walked together.
WALKED = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` made once: inside a lambda it would be made again for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walked(items: Column, first: int, onward: Callable[[Column, Column], Column]) -> Column:
    """Blocks of ``(before, item)``, where ``onward(before, item)`` is the next item's ``before``.

    ``items`` is not empty. Growing one list item by item would copy it each time, so items are walked in blocks: once for what
    each block leads to, then inside all blocks.
    """

    def walk(blocks: Column) -> Column:
        ends = F.aggregate(
            blocks, F.array(F.lit(first)),
            lambda acc, b: F.concat(acc, F.array(F.aggregate(b, F.element_at(acc, -1), onward))))
        def none(b: Column) -> Column:  # an empty list of the result's type
            return F.slice(F.transform(b, lambda x: F.struct(F.lit(first).alias("before"), x.alias("item"))), F.lit(1), F.lit(0))

        return _once(ends, lambda e: F.transform(blocks, lambda b, i: F.aggregate(
            b, F.struct(F.get(e, i).alias("at"), none(b).alias("found")),
            lambda acc, x: F.struct(onward(acc["at"], x).alias("at"), F.concat(
                acc["found"], F.array(F.struct(acc["at"].alias("before"), x.alias("item")))).alias("found")),
            lambda acc: acc["found"])))

    return _once(items, lambda every: _once(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(every) - 1) / WALKED).cast("int")),
        lambda n: F.slice(every, n * WALKED + 1, F.lit(WALKED))), walk))


def _located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern`` as an array of (start, end, value), in code points, end exclusive.

    Splitting at the pattern gives the text between matches, whose lengths give the positions.
    """
    p = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    hits = F.regexp_extract_all(text, p, F.lit(0))
    values = hits if group == 0 else F.regexp_extract_all(text, p, F.lit(group))
    steps = _once(hits, lambda h: F.arrays_zip(F.slice(gaps, F.lit(1), F.size(h)).alias("gap"),
                                               F.transform(h, lambda s: F.length(s)).alias("size"), values.alias("value")))
    walked = F.flatten(_walked(steps, 0, lambda at, s: at + s["gap"] + s["size"]))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.transform(walked, lambda w: F.struct(
        (w["before"] + w["item"]["gap"]).alias("start"), (w["before"] + w["item"]["gap"] + w["item"]["size"]).alias("end"),
        w["item"]["value"].alias("value")))).otherwise(none)


def _replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``by(before, span)`` for each of ``spans``, which are sorted by start.

    ``before`` is where the spans so far end, and may lie inside or beyond an overlapping span. Each block of spans first
    takes its own part of the text, because finding a place in a text means counting characters from its beginning.
    """

    def block(spans_in: Column) -> Column:
        start, last = F.get(spans_in, 0)["before"], F.element_at(spans_in, -1)
        end = F.greatest(last["before"], last["item"]["end"])
        return _once(F.substring(text, start + 1, end - start), lambda part: F.array_join(F.transform(spans_in, lambda s: F.concat(
            F.substring(part, s["before"] - start + 1, F.greatest(s["item"]["start"] - s["before"], F.lit(0))), by(s["before"], s["item"]))), ""))

    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    whole = F.concat(F.array_join(F.transform(_walked(spans, 0, lambda at, s: F.greatest(at, s["end"])), block), ""),
                     F.substring(text, end + 1, F.length(text)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters of ``value``.

    The entropy of a window is log2(w) - sum(c * log2(c)) / w over its character counts c. Zero for
    strings shorter than the window.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    w = F.lit(window)

    def best(chars: Column) -> Column:
        def step(place: Column, start: Column, size: Column) -> Column:
            """What one character adds to the sum, by its count in the window that holds it."""
            near = F.slice(chars, start, size)
            count = F.size(near) - F.size(F.array_remove(near, F.get(chars, place - 1)))
            return F.get(weights, count) - F.get(weights, count - 1)

        return F.aggregate(
            F.sequence(F.lit(1), F.size(chars)), F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")),
            lambda acc, i: _scored(
                acc, i,
                acc["sum"] + step(i, F.greatest(i - w + 1, F.lit(1)), F.least(i, w))
                - F.when(i > w, step(i - w, i - w, w)).otherwise(0.0), window),
            lambda acc: acc["best"])

    # As the argument of a lambda, the characters are split once, not again for every place.
    split = F.array(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)))
    return F.when(F.length(value) >= window, F.get(F.transform(split, best), F.lit(0))).otherwise(0.0)


def _scored(acc: Column, place: Column, total: Column, window: int) -> Column:
    entropy = F.when(place >= window, F.lit(math.log2(window)) - total / window).otherwise(0.0)
    return F.struct(total.alias("sum"), F.greatest(acc["best"], entropy).alias("best"))


def _looks_random(value: Column) -> Column:
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(value.rlike(pattern), F.lit(bits).cast("double")).otherwise(threshold)
    joined = value.rlike(MIXED) & (F.length(F.regexp_replace(value, WORDS, "")) < LEAST_OTHER * F.length(value))
    scored = threshold.isNotNull() & ~value.rlike(PLACEHOLDER) & ~joined
    return F.coalesce(F.when(scored, window_entropy(value) >= threshold), F.lit(False))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with a space for each character inside ``spans``, so that all positions stay."""
    return _once(F.array_sort(spans), lambda found: _replaced(
        text, found, lambda before, s: F.repeat(F.lit(" "), s["end"] - F.greatest(before, s["start"]))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, rank, end, kind), by start, then kind.

    ``rank`` is the kind's place in ``KINDS``. Positions count code points of the whole ``text``.
    Credential shapes are cut out of the text before it is searched for random strings, so what
    adjoins one is still found if it is as long as a window. Null and empty texts have no secrets; a column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def spans(found: Column, rank: int) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(KINDS[rank]).alias("kind")))

    def long_enough(least: int):
        return lambda s: F.length(s["value"]) >= least

    shaped = [spans(F.filter(_located(text, pattern, group), long_enough(least)), rank)
              for rank, (_, pattern, group, least) in enumerate(SHAPES)]
    docs = docs.withColumn("secrets", F.concat(*shaped))
    known = F.col("secrets")

    def random_parts(span: Column) -> Column:
        """The whole candidate if it looks random, otherwise its runs that do."""
        runs = F.transform(_located(span["value"], RUN), lambda r: F.struct(
            (span["start"] + r["start"]).alias("start"), (span["start"] + r["end"]).alias("end"), r["value"].alias("value")))
        broken = span["value"].rlike("[^A-Za-z0-9]")
        return F.when(_looks_random(span["value"]), F.array(span)).otherwise(
            F.filter(runs, lambda r: broken & _looks_random(r["value"])))

    harmless = _located(text, HARMLESS)
    taken = F.concat(*[F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
                       for found in (known, harmless)])
    # As the argument of a lambda, the remaining text is made once, not again for every use.
    rest = F.array(_blanked(text, taken))
    random = F.flatten(F.flatten(F.transform(rest, lambda t: F.transform(_located(t, CANDIDATE), random_parts))))
    return docs.withColumn("secrets", F.array_sort(F.concat(known, spans(random, len(SHAPES)))))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; ``n_chars`` follows the new text.

    Overlapping spans become one replacement, named for the first. All rows stay, and texts without
    secrets are unchanged.
    """
    cut = _replaced(F.col("text"), F.col("secrets"), lambda before, s: F.when(
        s["start"] < before, "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))
    used = ("text", "n_chars") if "n_chars" in docs.columns else ("text",)
    clean = find_secrets(packed(docs, *used)).withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return unpacked(clean, docs.columns, *used)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the count of each credential shape, a digest of their places, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    shaped = F.filter("secrets", lambda s: s["rank"] < len(SHAPES))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:-1]],
                        F.sha2(listed(shaped), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count(ENTROPY_KIND).alias("n_entropy"))
