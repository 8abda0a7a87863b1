"""Mixing sources to target weights by repeating their documents.

Words are summed per source, each source's share of the mix gives a repetition rate, and every
document is emitted floor(rate) times, plus once more with a probability equal to the fraction.
That draw is seeded by the document, so reruns agree and no order or partitioning matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import WORD, join_split, packed, staged, table, uniform, unpacked
from dormkit.operators.ordering import with_position

# Weights of the sources in code-point order, repeating; the mix takes 150 % of all words, and no
# source more than twice its own size.
WEIGHTS = (3, 1, 2)
MIX_PERCENT = 150
MAX_REPEATS = 2
SEED = 20_240
# Source tables up to this many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = MIX_PERCENT,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, rate)`` for ``(source, size)`` rows, one row per source.

    The mix is shared by weight. What a source would get beyond ``max_repeats`` times its size is
    shared anew among the others, until no source is above. ``rate`` is target over size. A null
    source comes last; a source without words has target and rate zero.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = with_position(totals, [F.col("source").asc_nulls_last()], "_place")
    weight = F.get(F.array(*[F.lit(w) for w in weights]), ((F.col("_place") - 1) % len(weights)).cast("int"))
    sources = staged(place.withColumn("weight", weight).drop("_place"), "mix-sources")
    most = F.col("source_size") * max_repeats
    all_words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full_before = 0.0, None
    while True:  # each pass fills at least one more source, or ends
        is_full = F.col("weight") * F.lit(level) >= most
        full, taken, open_weight = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if full == full_before or not open_weight:
            break
        full_before = full
        level = (all_words * percent / 100 - (taken or 0)) / open_weight
    # Full sources get exactly ``max_repeats``, free of rounding.
    rate = F.when(F.col("source_size") == 0, 0.0).when(is_full, float(max_repeats)).otherwise(
        F.col("weight") * F.lit(level) / F.col("source_size"))
    return sources.select("source", "source_size", (rate * F.col("source_size")).alias("target"), rate.alias("rate"))


def with_copies(docs: DataFrame, **shares) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times each row is taken.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A null text has size zero. Other columns are
    kept; ones with the names of new columns are replaced.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(staged(sized.select("source", "size"), "mix-sizes"), **shares)
    targets = staged(targets, "mix-targets")
    sized = sized.drop("source_size", "target", "copies", "rate")
    if targets.count() <= BROADCAST_SOURCES:
        both = sized.join(F.broadcast(targets.withColumnRenamed("source", "_source")),
                          F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    else:
        both = join_split(sized, targets, "source", "inner")
    whole = F.floor("rate")
    extra = (uniform(SEED, "doc_id", "text") < F.col("rate") - whole).cast("int")
    return both.withColumn("copies", (whole + extra).cast("int")).drop("rate")


def mix_sources(docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated or left out, with unchanged columns."""
    used = ("doc_id", "text", "source")
    mixed = with_copies(packed(docs, *used), **shares)
    return unpacked(mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs.columns, *used)


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
