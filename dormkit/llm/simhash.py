"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in at most three bits.

A fingerprint is cut into two 32-bit halves. Of three differing bits, one half holds at most one,
so two linked fingerprints agree on a whole half, or on a half with the one differing bit deleted.
Every fingerprint is indexed under both halves and under each half's 32 deletion variants; linked
fingerprints meet under an equal key, and meeting pairs are verified by counting their bits.

Equal fingerprints are one entry of the index, however many documents share them. Entries under
one key become at most one edge each, never all their pairs. A key with more than ``MAX_BLOCK``
entries is indexed again by the quarters of its other half, found the same way, which bounds each
block by the bits left free and loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import join_split, packed, staged, table, unpacked
from dormkit.llm.components import connected_components, near_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Largest block of fingerprints under one key that is compared directly.
MAX_BLOCK = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text, unsigned; zero when it has no word.

    A-Z are lower-cased; words are split at ASCII white space. A bit is set when more than half
    of the shingles, repeats included, have it in their XXH64.
    """
    # On bytes, lower() and split() know only ASCII letters and the six ASCII spaces.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1:])] or [
        digest(joined, HASH_SEED)]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at:at + 65_536], dtype=">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``, one row per document; ``fp`` holds the fingerprint's bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def _half_keys(fps: DataFrame) -> DataFrame:
    """``(key, fp)``: 66 keys per fingerprint, a whole half (variant 32) or a half without one bit."""
    return (fps.select("fp", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("i"))
            .withColumn("half", F.expr("CASE WHEN i < 33 THEN shiftrightunsigned(fp, 32) ELSE fp & 4294967295L END"))
            .withColumn("bit", F.expr("CASE WHEN i % 33 < 32 THEN shiftleft(1L, i % 33) ELSE 0L END"))
            .select(F.expr("shiftleft(CAST(i AS BIGINT), 32) | (half & ~bit)").alias("key"), "fp"))


def _quarter_keys(rows: DataFrame) -> DataFrame:
    """New keys for the entries of overfull keys: the old key plus a quarter of the other half.

    At most three bits differ in that half too, so one of its quarters differs in at most one.
    A block under such a key has 16 free bits and two deleted ones: at most 2**18 entries.
    """
    return (rows.select("key", "fp", F.explode(F.sequence(F.lit(0), F.lit(33))).alias("j"))
            .withColumn("half", F.expr("CASE WHEN shiftright(key, 32) < 33 THEN fp & 4294967295L ELSE shiftrightunsigned(fp, 32) END"))
            .withColumn("quarter", F.expr("CASE WHEN j < 17 THEN shiftright(half, 16) ELSE half & 65535L END"))
            .withColumn("bit", F.expr("CASE WHEN j % 17 < 16 THEN shiftleft(1L, j % 17) ELSE 0L END"))
            # A hash of the parts: if two keys ever share one, verification still tells them apart.
            .select(F.xxhash64("key", "j", F.expr("quarter & ~bit")).alias("key"), "fp"))


def _block_edges(max_bits: int, max_block: int | None):
    """Arrow function over rows sorted by key: edges inside each key's block, or its rows if overfull.

    An edge row has ``key`` null and ``a``, ``b`` two linked fingerprints. A row of an overfull
    block has its key and the fingerprint in ``a``.
    """

    def edges_of(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fps = np.unique(fps)
        root = near_groups(len(fps), lambda i, rest: np.bitwise_count(fps[rest] ^ fps[i]) <= max_bits)
        linked = np.flatnonzero(root != np.arange(len(fps)))
        return fps[linked], fps[root[linked]]

    def result(key, a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.nulls(len(a), pa.int64()) if key is None else pa.array(key), pa.array(a.view(np.int64)),
            pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))], ["key", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        overfull = None
        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            fps = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            if overfull is not None:
                more = int(np.searchsorted(keys, overfull, "right"))
                yield result(keys[:more], fps[:more], None)
                keys, fps = keys[more:], fps[more:]
                overfull = overfull if not len(keys) else None
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
            last = starts[-1] if len(starts) else 0  # this block may go on in the next batch
            yield from blocks(fps[:last], starts)
            held_keys, held = keys[last:], fps[last:]
            if max_block and len(held) > max_block:
                overfull = held_keys[0]
                yield result(held_keys, held, None)
                held_keys, held = held_keys[:0], held[:0]
        if len(held) > 1:
            yield result(None, *edges_of(held))

    def blocks(fps: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(starts)
        pairs = starts[:-1][sizes == 2]
        a, b = fps[pairs], fps[pairs + 1]
        near = np.bitwise_count(a ^ b) <= max_bits
        found = [(a[near], b[near])]
        found += [edges_of(fps[s:s + n]) for s, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2])]
        yield result(None, np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]))

    return run


def fingerprint_edges(fps: DataFrame, max_bits: int = MAX_BITS, max_block: int = MAX_BLOCK) -> DataFrame:
    """Edges ``(a, b)`` that join all distinct fingerprints within ``max_bits`` (three at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find at most three differing bits")

    def compare(keyed: DataFrame, limit: int | None) -> DataFrame:
        parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (keyed.repartition(parts, "key").sortWithinPartitions("key")
                .mapInArrow(_block_edges(max_bits, limit), "key long, a long, b long"))

    first = staged(compare(_half_keys(fps), max_block), "simhash-edges")
    again = compare(_quarter_keys(first.filter("key IS NOT NULL").select("key", F.col("a").alias("fp"))), None)
    return first.filter("key IS NULL").select("a", "b").unionByName(again.select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          max_block: int = MAX_BLOCK) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and empty texts have
    fingerprint zero and are linked like any other. A repeated ``doc_id`` gives a row each time; a
    null one takes part in links but never names a group unless it has no other member. An empty
    table gives an empty result; other columns are ignored.
    """
    marked = staged(fingerprints(docs, shingle_words), "simhash-fingerprints")
    classes = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    grouped = connected_components(fingerprint_edges(classes, max_bits, max_block)).withColumnRenamed("node", "fp")
    members = classes.join(grouped, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(join_split(members.select("fp", "component"), lowest, "component", "inner").select("fp", "component_id"),
                   "simhash-groups")
    return join_split(marked, named, "fp", "inner").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so different texts that share a ``doc_id`` are judged
    separately. A row without a ``doc_id`` is kept only if no row of its group has one.
    """
    # Written once with their keys, which would differ if they were made again.
    rows = staged(packed(docs, "doc_id", "text").withColumn("_row", F.monotonically_increasing_id()), "simhash-rows")
    grouped = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = grouped.select(F.col("doc_id").alias("_row"), "component_id").join(
        rows.select("_row", F.col("doc_id").alias("id")), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first"))
    return unpacked(rows.join(first.select("first._row"), "_row", "left_semi"), docs.columns, "doc_id", "text")
