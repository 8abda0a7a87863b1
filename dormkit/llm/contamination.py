"""Benchmark decontamination: passages of test items inside training texts, found word by word.

Every run of ten consecutive words of a benchmark item is a window. The windows' hashes are sent to all
tasks, which slide over the words of each training text and look every position up. A hit is verified by
its words, so equal hashes alone never count. Marked words, or whole documents, can then be removed.

All of it is column expressions and joins. Texts are known by their digest: however many copies of one are
scanned, its hits are folded to one row before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import join_split, staged, table

WINDOW = 10
# ASCII letters and digits and everything beyond ASCII make up words. Splitting at all else takes an eighth of the
# time that matching words does.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UNIT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Up to this many windows (about 200 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
ADDED = ("n_words", "hit_words", "items", "n_items", "items_sha256")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BREAK), "")


def _lower_words() -> Column:
    """The words of ``text``, with A-Z in lower case; none for a null text."""
    return _words(F.translate(_text(), UPPER, LOWER))


def _digest() -> Column:
    return F.sha2(_text(), 256)


def _places(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``texts`` (with ``words`` and ``digest``) once for each place and window length, with ``hash`` and ``window``."""
    # The digest is named in the generator so that it is made once for each text, not again at every place.
    at = F.when(F.length("digest") > 0, F.sequence(F.lit(1), F.size("words")))
    spread = texts.filter(F.size("words") >= min(lengths)).withColumn("at", F.explode(at))
    size = F.lit(lengths[0])
    if len(lengths) > 1:
        spread, size = spread.withColumn("length", F.explode(F.array(*[F.lit(n) for n in lengths]))), F.col("length")
    else:
        spread = spread.withColumn("length", size)
    part = F.slice("words", F.col("at"), size)
    return (spread.filter(F.col("at") + size - 1 <= F.size("words"))
            .select("digest", "at", "length", F.xxhash64(size, part).alias("hash"), F.array_join(part, " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The distinct windows of ``benchmark`` (``item_id``, ``text``) and the lists of items that hold them.

    Windows are ``(hash, length, known, list_id)`` and lists ``(list_id, items)``, the item ids as sorted
    strings. An item of fewer than ``window`` words is one window; one without words is none. Windows
    that the same items hold share one list.
    """
    split = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _lower_words().alias("words")).filter(F.size("words") > 0)
    last = F.greatest(F.size("words") - window + 1, F.lit(1))
    part = F.slice("words", F.col("at"), F.least(F.lit(window), F.size("words")))
    cut = split.withColumn("at", F.explode(F.sequence(F.lit(1), last))).select("item_id", part.alias("part"))
    held = (cut.groupBy("part").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
            .select(F.size("part").alias("length"), F.xxhash64(F.size("part"), "part").alias("hash"),
                    F.array_join("part", " ").alias("known"), F.xxhash64("items").alias("list_id"), "items"))
    held = staged(held, "benchmark-windows")
    return held.drop("items"), held.select("list_id", "items").dropDuplicates(["list_id"])


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with what each ``text`` shares with the ``benchmark`` items.

    Added are ``n_words``; ``hit_words``, the sorted numbers (from 0) of words inside any occurrence of a window;
    ``items``, the ids of the items whose windows occur, sorted as strings; their number ``n_items`` and the
    SHA-256 of the comma-joined list. Columns of these names are replaced, all others are kept. Clean, empty and null
    texts have empty lists. Every row is kept, also repeated ones. Items without an id mark words but are not listed.
    """
    windows, lists = benchmark_windows(benchmark, window)
    lengths = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # at most ``window`` rows
    kept = [c for c in docs.columns if c not in ADDED]
    empty = F.array().cast("array<string>")
    if lengths:
        texts = docs.select(_lower_words().alias("words"), _digest().alias("digest"))
        known = windows.withColumnRenamed("length", "_length")
        known = F.broadcast(known) if sum(lengths.values()) <= BROADCAST_WINDOWS else known
        # Written as a range, the comparison of words stays a check of hits and does not become a join key.
        hits = _places(texts, sorted(lengths)).join(known, "hash").filter(F.col("window").between(F.col("known"), F.col("known")))
        found = hits.groupBy("digest").agg(F.collect_set(F.struct("at", "length")).alias("places"),
                                           F.array_sort(F.collect_set("list_id")).alias("lists"))
        covered = F.flatten(F.transform("places", lambda p: F.sequence(p["at"] - 1, p["at"] + p["length"] - 2)))
        found = staged(found.select("digest", F.array_sort(F.array_distinct(covered)).alias("hit_words"), "lists"), "passages")
        # Texts with the same lists share the same items, which are put together once.
        items = (found.select("lists").distinct().withColumn("list_id", F.explode("lists")).join(lists, "list_id")
                 .groupBy("lists").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
        items = items.withColumn("n_items", F.size("items").cast("long")).withColumn(
            "items_sha256", F.sha2(F.array_join("items", ","), 256))
        found = found.join(items, "lists").drop("lists")
    else:
        found = docs.sparkSession.createDataFrame(
            [], "digest string, hit_words array<int>, items array<string>, n_items long, items_sha256 string")
    # The digest goes into a struct with the row, so that no column of ``docs`` can clash with it.
    rows = docs.select(F.struct(*kept).alias("row"), F.size(_words(_text())).cast("long").alias("n_words"), _digest().alias("digest"))
    return join_split(rows, found, "digest").select(
        "row.*", "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", empty).alias("items"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, whole: bool = False) -> DataFrame:
    """``docs`` without the words shared with the benchmark, or with ``whole`` without the documents that have any.

    What follows a removed word up to the next one goes with it. Other texts and all other columns are unchanged.
    """
    hidden = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    marked = mark_passages(hidden, benchmark, window)
    if whole:
        return marked.filter(F.size("hit_words") == 0).select("row.*")
    # Each word with what follows it, after what stands before the first one.
    units = F.regexp_extract_all(_text(), F.lit(UNIT), F.lit(0))
    lead = F.regexp_extract(_text(), f"^{BREAK}", 0)
    hit = F.col("hit_words")
    # Stretches between removed words: after the end of one up to the next that does not adjoin it.
    edges = F.zip_with(F.concat(F.array(F.lit(-1)), hit), F.concat(hit, F.array(F.size(units))),
                       lambda before, after: F.struct((before + 2).alias("start"), (after - before - 1).alias("size")))
    kept = F.filter(edges, lambda e: e["size"] > 0)
    # As the argument of a lambda, the units are made once, not again for every stretch.
    parts = F.flatten(F.transform(F.array(units), lambda u: F.transform(kept, lambda e: F.array_join(F.slice(u, e["start"], e["size"]), ""))))
    clean = F.when(F.size(hit) > 0, F.concat(lead, F.array_join(parts, ""))).otherwise(F.col("text"))
    return marked.withColumn("_clean", clean).select(
        *[F.col("_clean").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items they come from."""
    marked = mark_passages(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), "n_items", "items_sha256", (n_hit > 0).alias("contaminated"))
