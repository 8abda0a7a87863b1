"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

The graph links every vector to its nearest known others. It starts from blocks of vectors that lie
close in some random ordering. Each round then joins every vector with the neighbours of its
neighbours, who are likely neighbours too, and keeps the best. A query walks the graph: the neighbours
of the best vectors found so far are scored until none of the best is left unexplored.

Both parts are Spark joins over the whole table, with one pass for all vectors or all queries at a
time. They score vectors rounded to one byte per component; the best are scored again exactly, in
double precision on the original vectors. Equal vectors are one node, so a value that a third of all
rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dormkit.llm.common import staged, table
from dormkit.llm.vector_dedup import unit_rows, usable

NEIGHBOURS = 24
STARTS, BLOCK, ROUNDS = 6, 256, 3
# Vectors that a query keeps in view. More find more of the true neighbours and cost more.
BEAM = 256
# The best of the view that are scored exactly.
RESCORED = 32
TOP = 5
SEED = 4_242

EDGE = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("score", pa.float32())])
EDGE_DDL = "a long, b long, score float"


def _round_to_bytes(vectors: pa.Array) -> np.ndarray:
    """Directions with components from -127 to 127; products are comparable across vectors after scaling."""
    unit = unit_rows(vectors)
    return np.rint(unit / np.abs(unit).max(axis=1, keepdims=True) * 127).astype(np.int8)


def _directions(codes: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_group(work: Callable[[pa.Table], pa.Table | None], limit: int | None = None):
    """Arrow function over rows sorted by their first column that hands ``work`` whole groups.

    Groups above ``limit`` rows are handed over in parts of that size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def done(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(rows), limit or max(1, len(rows))):
                result = work(rows.slice(at, limit))
                if result is not None and len(result):
                    yield from result.combine_chunks().to_batches()

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            keys = rows[0].to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.zeros(1, int)
            for a, b in zip(starts[:-1], starts[1:]):
                yield from done(rows.slice(a, b - a))
            held = rows.slice(starts[-1])
        if held is not None and len(held):
            yield from done(held)

    return run


def _nearest_in_block(k: int):
    """For rows (group, id, code, worst): each member's ``k`` nearest others of the block above its ``worst``."""

    def work(rows: pa.Table) -> pa.Table | None:
        if len(rows) < 2:
            return None
        ids, worst = rows["id"].to_numpy(), rows["worst"].to_numpy()
        unit = _directions(rows["code"].to_pylist())
        scores = unit @ unit.T
        scores[ids[:, None] == ids[None, :]] = -2
        count = min(k, len(ids) - 1)
        best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(scores, best, axis=1)
        a, b = np.nonzero(value > np.maximum(worst, -1.5)[:, None])
        return pa.table([pa.array(ids[a]), pa.array(ids[best[a, b]]), pa.array(value[a, b])], schema=EDGE)

    return work


def _best_edges(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest of each ``a``, every ``b`` once."""
    once = edges.groupBy("a", "b").agg(F.max("score").alias("score"))
    order = Window.partitionBy("a").orderBy(F.col("score").desc(), "b")
    return once.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k).drop("_n")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def neighbour_graph(nodes: DataFrame, k: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """Edges ``(a, b, score)`` from each of ``nodes`` (``id``, ``code``, ``place``) to its ``k`` nearest known."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sorted blocks instead of buckets: a dense region is cut into as many blocks as it needs.
    spread = nodes.select("id", "code", F.posexplode("place").alias("start", "at"))
    ordered = (spread.repartitionByRange(parts, "start", "at").sortWithinPartitions("start", "at")
               .select("start", "id", "code", F.lit(-2.0).cast("float").alias("worst")))
    edges = staged(_best_edges(ordered.mapInArrow(_by_group(_nearest_in_block(k), BLOCK), EDGE_DDL), k), "graph")
    for _ in range(rounds):
        worst = edges.groupBy("a").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(-2.0).cast("float").alias("worst"))
        known = nodes.select("id", "code").join(worst.withColumnRenamed("a", "id"), "id", "left").withColumn(
            "worst", F.coalesce("worst", F.lit(-2.0).cast("float")))
        circles = (_both_ways(edges).withColumnRenamed("b", "id").join(known, "id").select("a", "id", "code", "worst")
                   .unionByName(known.select(F.col("id").alias("a"), "id", "code", "worst")))
        found = (circles.repartition(parts, "a").sortWithinPartitions("a")
                 .mapInArrow(_by_group(_nearest_in_block(k // 2), 4 * BLOCK), EDGE_DDL))
        edges = staged(_best_edges(edges.unionByName(found), k), "graph")
    return edges


def search_graph(queries: DataFrame, nodes: DataFrame, edges: DataFrame, beam: int = BEAM) -> DataFrame:
    """``(query, id, score)``: the best ``beam`` nodes found for each of ``queries`` (``query``, ``code``, ``start``).

    All queries take a step together: the unexplored nodes in view are joined with their neighbours,
    these are scored, and the best ``beam`` stay in view.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each node with its neighbours' codes, laid out once by node, so that a step moves only the queries.
    near = (_both_ways(edges).withColumnRenamed("b", "id").join(nodes.select("id", "code"), "id").groupBy("a")
            .agg(F.collect_list(F.struct("id", "code")).alias("near")).repartition(parts, "a").persist())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, codes, worst, around = batch.columns
            members = around.flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(around.offsets.to_numpy()))
            if not len(row):
                continue
            values = np.einsum("ij,ij->i", _directions(codes.to_pylist())[row], _directions(members.field("code").to_pylist()))
            better = np.flatnonzero(values > worst.to_numpy()[row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(query.to_numpy()[row[better]]), members.field("id").take(pa.array(better)),
                 pa.array(values[better].astype(np.float32))], ["query", "id", "score"])

    view = staged(queries.select("query", F.col("start").alias("id"), F.lit(1.0).cast("float").alias("score"),
                                 F.lit(True).alias("open")), "graph-view")
    while not view.filter("open").isEmpty():
        full = view.groupBy("query").agg(F.when(F.count(F.lit(1)) >= beam, F.min("score")).otherwise(-2.0).cast("float").alias("worst"))
        asking = view.filter("open").join(queries.select("query", "code").join(full, "query"), "query")
        found = (asking.select("query", "code", "worst", F.col("id").alias("a")).join(near, "a")
                 .select("query", "code", "worst", "near").mapInArrow(score, "query long, id long, score float"))
        merged = (view.withColumn("open", F.lit(False)).unionByName(found.withColumn("open", F.lit(True)))
                  .groupBy("query", "id").agg(F.max("score").alias("score"), F.min("open").alias("open")))
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
        view = staged(merged.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= beam).drop("_n"), "graph-view")
    near.unpersist()
    return view.drop("open")


def nearest_rows(vectors: DataFrame, asks: F.Column, top: int = TOP, beam: int = BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``asks`` holds, the ``top`` nearest others found.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length. ``score`` is the cosine in double
    precision; ties go to the smaller ``vec_id``. Vectors that are null, zero or hold null or
    non-finite components take no part, neither as queries nor as neighbours. An empty table, or one without
    a usable query, gives an empty result.
    """
    rows = (vectors.filter(usable()).withColumn("embedding", F.col("embedding").cast("array<double>"))
            .select(F.col("vec_id").cast("long"), "embedding", F.coalesce(asks, F.lit(False)).alias("asks"))
            .withColumn("print", F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))))
    distinct = staged(rows.groupBy("embedding", "print").agg(F.min("vec_id").alias("id")), "distinct-vectors")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not len(batch):
                continue
            codes = _round_to_bytes(batch.column(1))
            if planes is None:
                planes = np.random.default_rng(SEED).standard_normal((codes.shape[1], STARTS * 16))
            side = (codes @ planes).reshape(len(codes), STARTS, 16)
            # Sides of 15 random planes, then the distance to one more, order the vectors of each start.
            place = (side[:, :, :15] > 0) @ (2.0 ** np.arange(15)) + 1 / (1 + np.exp(-side[:, :, 15] / 127))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * STARTS, place.ravel())], ["id", "code", "place"])

    nodes = staged(distinct.select("id", "embedding").mapInArrow(prepare, "id long, code binary, place array<double>"), "nodes")
    edges = neighbour_graph(nodes)
    # Of equal vectors, a query needs at most the first few and itself.
    order = Window.partitionBy("print").orderBy("vec_id")
    members = staged(rows.select("print", "vec_id").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= top + 1)
                     .join(distinct.select("print", "id"), "print").select("id", "vec_id"), "members")
    asked = staged(rows.filter("asks").join(distinct.select("print", "id"), "print")
                   .select(F.col("vec_id").alias("query"), F.col("id").alias("start"), "embedding"), "queries")
    starts = asked.select(F.col("start").alias("query"), "start").distinct().join(
        nodes.select(F.col("id").alias("query"), "code"), "query")
    found = search_graph(starts, nodes, edges, beam)
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    likely = (found.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= max(RESCORED, 2 * top))
              .select(F.col("query").alias("start"), "id"))
    pairs = (likely.join(distinct.select("id", F.col("embedding").alias("other")), "id").join(asked, "start")
             .select("query", "id", "embedding", "other"))

    def dot(x: str, y: str) -> F.Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    scored = pairs.select("query", "id", (dot("embedding", "other") / F.sqrt(dot("embedding", "embedding"))
                                          / F.sqrt(dot("other", "other"))).alias("score"))
    final = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return (scored.join(members, "id").filter(F.col("vec_id") != F.col("query"))
            .withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= top)
            .select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return nearest_rows(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
