"""Near-duplicate vectors: all links of high cosine, found by p-stable hashing and checked exactly.

Vectors are scaled to length one, projected on random Gaussian directions and quantised. Vectors close
in Euclidean distance then often share a bucket, the tuple of several quantised projections; several
tables of such buckets make it near certain. Pairs that share a bucket are checked by their cosine in
double precision.

Buckets are first filled with short codes instead of vectors: the sides of random planes on which a vector lies.
Near vectors differ on few planes and unrelated ones on about half, so the codes show which vectors have
a likely partner in which bucket. Only those are sent there whole.

Equal vectors are one entry, however many rows hold them. A bucket's entries become link counts and at
most one edge each, never a row for each pair. A pair that meets in several tables is counted in the
first alone. Buckets with more than ``MAX_BLOCK`` entries are compared block by block in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import join_split, staged, table
from dormkit.llm.components import connected_components, near_groups

MIN_COSINE = 0.95
# Bucket width, and the chance at least to find a pair of exactly the least cosine.
WIDTH = 2.0
MIN_FOUND = 0.995
# Unrelated vectors that a vector may expect to meet in one bucket.
STRANGERS = 32
MAX_BLOCK = 2_048
# Planes of a vector's code, and how far above its mean, in standard deviations, the number of planes may be that
# part a pair of the least cosine. Fewer than one such pair in a million is missed by it.
PLANES, DEVIATIONS = 128, 5.5
SEED = 60_013


def chance(distance: float, width: float = WIDTH) -> float:
    """Chance that two vectors at this Euclidean distance get equal values from one projection."""
    r = width / distance
    normal = 0.5 * (1 + math.erf(-r / math.sqrt(2)))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(count: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Projections per bucket and number of tables for ``count`` vectors.

    Projections grow with the logarithm of the count, so that buckets stay small; tables follow from
    the chance to keep.
    """
    per_bucket = max(8, math.ceil(math.log(max(1, count / STRANGERS)) / -math.log(chance(math.sqrt(2)))))
    together = chance(math.sqrt(2 - 2 * min_cosine)) ** per_bucket
    return per_bucket, math.ceil(math.log(1 - MIN_FOUND) / math.log(1 - together))


def most_parted(min_cosine: float = MIN_COSINE) -> int:
    """Planes of a code that may part two vectors of at least this cosine."""
    share = math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi
    return min(PLANES, math.ceil(PLANES * share + DEVIATIONS * math.sqrt(PLANES * share * (1 - share))))


def usable(vector: str = "embedding") -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(v, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column of equal lengths as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


ENTRY = pa.schema([("bucket", pa.int64()), ("id", pa.int64()), ("copies", pa.int64()), ("table", pa.int32()),
                   ("buckets", pa.list_(pa.int64())), ("vector", pa.binary())])
ENTRY_DDL = "bucket long, id long, copies long, table int, buckets array<long>, vector binary"


class _Buckets:
    """The random projections of all tables and planes, for vectors of one length."""

    def __init__(self, size: int, per_bucket: int, tables: int, width: float):
        rng = np.random.default_rng(SEED + size)
        self.size, self.tables, self.per_bucket, self.width = size, tables, per_bucket, width
        self.directions, self.shifts = rng.standard_normal((size, per_bucket * tables)), rng.random(per_bucket * tables) * width
        self.mixers = rng.integers(1, 1 << 62, (tables, per_bucket)) | 1
        self.planes = rng.standard_normal((size, PLANES))

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        cells = np.floor((unit @ self.directions + self.shifts) / self.width).astype(np.int64).reshape(-1, self.tables, self.per_bucket)
        return (cells * self.mixers).sum(axis=2) + np.arange(self.tables) * 0x5851F42D4C957F2D % (1 << 62) + self.size

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """The sides of all planes as two 64-bit numbers."""
        return np.packbits(unit @ self.planes > 0, axis=1).view(np.int64)


def _by_length(per_bucket: int, tables: int, width: float, work):
    """Arrow function that hands ``work`` the rows of each vector length apart; the vectors are the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, _Buckets] = {}
        for batch in batches:
            vectors = batch.column(batch.num_columns - 1)
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in map(int, np.unique(sizes)):  # vectors of different lengths never meet
                part = batch.filter(pa.array(sizes == size))
                if size not in drawn:
                    drawn[size] = _Buckets(size, per_bucket, tables, width)
                yield from work(part, unit_rows(part.column(part.num_columns - 1)), drawn[size])

    return run


SKETCH_DDL = "bucket long, id long, table short, left long, right long"


def _sketched(part: pa.RecordBatch, unit: np.ndarray, drawn: _Buckets) -> Iterator[pa.RecordBatch]:
    """One short row for each bucket of each vector."""
    keys, codes = drawn.keys(unit), drawn.codes(unit)
    for t in range(drawn.tables):
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[:, t]), part.column("id"), pa.array(np.full(len(unit), t, np.int16)), pa.array(codes[:, 0]), pa.array(codes[:, 1])],
            ["bucket", "id", "table", "left", "right"])


def _into_buckets(part: pa.RecordBatch, unit: np.ndarray, drawn: _Buckets) -> Iterator[pa.RecordBatch]:
    """One whole row for each bucket of a vector that its ``tables`` name."""
    keys = drawn.keys(unit)
    packed = pa.array([row.tobytes() for row in unit], pa.binary())
    listed = pa.ListArray.from_arrays(np.arange(len(unit) + 1, dtype=np.int32) * drawn.tables, keys.ravel())
    wanted = part.column("tables")
    row, table = np.repeat(np.arange(len(unit)), np.diff(wanted.offsets.to_numpy())), wanted.flatten().to_numpy().astype(np.int32)
    for t in np.unique(table):
        of = pa.array(row[table == t])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[of.to_numpy(), t]), part.column("id").take(of), part.column("copies").take(of),
             pa.array(np.full(len(of), t, np.int32)), listed.take(of), packed.take(of)], schema=ENTRY)


def _with_partner(most: int, max_block: int):
    """Arrow function over short rows sorted by bucket: ``(id, table)`` of those with a likely partner there.

    Rows of buckets above ``max_block`` all pass.
    """

    def likely(rows: pa.Table) -> np.ndarray:
        keys = rows["bucket"].to_numpy()
        left, right = (rows[c].to_numpy().view(np.uint64) for c in ("left", "right"))  # bits of signed numbers are counted without sign
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        sizes = np.diff(starts, append=len(keys))
        marked = np.repeat(sizes > max_block, sizes)
        ahead = np.repeat(starts + sizes, sizes) - np.arange(len(keys))  # rows from here to the bucket's end
        at = np.flatnonzero(~marked & (ahead > 1))
        for step in range(1, max_block):  # each row with the one so many places on, in all buckets at once
            at = at[ahead[at] > step]
            if not len(at):
                break
            parted = np.bitwise_count(left[at] ^ left[at + step]) + np.bitwise_count(right[at] ^ right[at + step])
            near = at[parted <= most]
            marked[near] = marked[near + step] = True
        return marked

    def told(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from rows.select(["id", "table"]).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, overfull = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if overfull is not None:
                more = np.equal(rows["bucket"].to_numpy(), overfull)
                yield from told(rows.filter(pa.array(more)))
                rows = rows.filter(pa.array(~more))
            if held is not None:
                rows = pa.concat_tables([held, rows])
            if not len(rows):
                continue
            keys = rows["bucket"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
            if last:
                yield from told(rows.slice(0, last).filter(pa.array(likely(rows.slice(0, last)))))
            held = rows.slice(last)
            if len(held) > max_block:
                overfull = keys[-1]
                yield from told(held)
                held = None
        if held is not None and len(held):
            yield from told(held.filter(pa.array(likely(held))))

    return run


def _links(min_cosine: float, max_block: int | None):
    """Arrow function over entries sorted by bucket (and block pair): links and edges inside each.

    Result rows: ``id``, ``links`` (weighted by copies) and ``linked_to``, the smallest id of its group in
    this bucket. Buckets above ``max_block`` are returned as they are, in ``entry``.
    """
    out = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("linked_to", pa.int64()), ("entry", pa.struct(ENTRY))])

    def compare(block: pa.Table) -> pa.RecordBatch | None:
        block = block.sort_by("id")
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        unit = np.frombuffer(b"".join(block["vector"].to_pylist())).reshape(len(ids), -1)
        t = block["table"][0].as_py()
        buckets = block["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :t]
        side = block["side"].to_numpy() if "side" in block.column_names else None
        near = unit @ unit.T >= min_cosine
        np.fill_diagonal(near, False)
        if side is not None and side.any() and not side.all():
            near &= side[:, None] != side[None, :]  # each side is compared with itself elsewhere
        if not near.any():
            return None
        a, b = np.nonzero(near)
        first = np.ones(len(a), bool)
        for at in range(0, len(a), 65_536):
            part = slice(at, at + 65_536)
            first[part] = ~(buckets[a[part]] == buckets[b[part]]).any(axis=1)
        links = np.bincount(a[first], weights=copies[b[first]], minlength=len(ids)).astype(np.int64)
        root = near_groups(len(ids), lambda i, rest: near[i, rest])
        told = np.flatnonzero(near.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(links[told]), pa.array(ids[root[told]]),
                                           pa.nulls(len(told), out.field("entry").type)], schema=out)

    def passed_on(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in rows.select(ENTRY.names).combine_chunks().to_batches():
            n = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([n, n, n, batch.cast(ENTRY).to_struct_array()], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, overfull = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            keys = rows["bucket"].to_numpy()
            if "pair" in rows.column_names:
                keys = np.rec.fromarrays([keys, rows["pair"].to_numpy()])
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(1, int)
            for start, end in zip(starts[:-1], starts[1:]):  # the last bucket may go on in the next batch
                if overfull is not None and keys[start] == overfull:
                    yield from passed_on(rows.slice(start, end - start))
                elif end - start > 1 and (found := compare(rows.slice(start, end - start))):
                    yield found
            held = rows.slice(starts[-1])
            if len(held) and max_block and (len(held) > max_block or keys[starts[-1]] == overfull):
                overfull = keys[starts[-1]]
                yield from passed_on(held)
                held = None
        if held is not None and len(held) > 1 and (found := compare(held)):
            yield found

    return run


def _in_block_pairs(entries: DataFrame, max_block: int) -> DataFrame:
    """Entries of overfull buckets, once for each pair of blocks that their block belongs to."""
    sizes = entries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / (max_block / 2)).cast("int").alias("blocks"))
    dealt = join_split(entries, sizes, "bucket", "inner").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("pair", (F.least("block", "other").cast("long") * F.col("blocks") + F.greatest("block", "other")))
            .withColumn("side", F.col("block") > F.col("other")).drop("blocks", "block", "other"))


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, max_block: int = MAX_BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows within ``min_cosine``, equal ones included; ``component_id`` is the
    smallest ``vec_id`` reachable over links; ``kept`` marks the row that has it. Null vectors, zero
    vectors and ones with null or non-finite components link with nothing. Rows that repeat a
    ``vec_id`` count as separate vectors. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    fine = rows.filter(usable())
    print_ = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))  # 128 bits
    classes = staged(fine.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("print", print_), "vectors")
    per_bucket, tables = plan_tables(classes.count(), min_cosine)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found_ddl = f"id long, links long, linked_to long, entry struct<{ENTRY_DDL}>"

    sketches = classes.select("id", "embedding").mapInArrow(_by_length(per_bucket, tables, WIDTH, _sketched), SKETCH_DDL)
    likely = (sketches.repartition(parts, "bucket").sortWithinPartitions("bucket")
              .mapInArrow(_with_partner(most_parted(min_cosine), max_block), "id long, table short")
              .groupBy("id").agg(F.collect_list("table").alias("tables")))  # at most one entry for each table
    buckets = (classes.select("id", "copies", "embedding").join(likely, "id").select("id", "copies", "tables", "embedding")
               .mapInArrow(_by_length(per_bucket, tables, WIDTH, _into_buckets), ENTRY_DDL))
    found = staged(buckets.repartition(parts, "bucket").sortWithinPartitions("bucket")
                   .mapInArrow(_links(min_cosine, max_block), found_ddl), "vector-links")
    overfull = found.filter("entry IS NOT NULL").select("entry.*")
    again = (_in_block_pairs(overfull, max_block).repartition(parts, "bucket", "pair").sortWithinPartitions("bucket", "pair")
             .mapInArrow(_links(min_cosine, None), found_ddl))
    links = staged(found.filter("entry IS NULL").unionByName(again).select("id", "links", "linked_to"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    per_class = (classes.select("print", "id", "copies").join(counts, "id", "left")
                 .join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .select("print", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    named = rows.select("vec_id", F.when(usable(), print_).alias("print"))
    return (join_split(named, staged(per_class, "vector-groups"), "print")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_vectors(table(spark, data_dir, "embeddings"))
