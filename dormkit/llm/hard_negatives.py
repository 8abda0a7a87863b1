"""Hard negatives: for an anchor and a row of its label, the best rows of other labels that score nearly as high.

All rows are packed into an R-tree by sort-tile-recursive: Spark deals them out by label and first
coordinate, then every part is cut into tiles, coordinate by coordinate, and each tile is a leaf. The box around
a node bounds every coordinate, so it gives an interval for each term of the inner product with an anchor, and their
sums bound the score of all rows below. A best-first queue opens nodes by their highest possible score
and passes over boxes outside the window of scores asked for, or strictly below the kth result found.

The packed rows are written once and searched where they lie. Anchors go to them in groups of bounded size, so no
task or driver holds more than one group, and a table with more anchors takes more passes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormkit.llm.common import staged

POSITIVES, NEGATIVES = 5, 5
# A hard negative scores from this percentage of the positive's score up to all of it.
LEAST_PERCENT = 80
SCALE = 256
LEAF, FANOUT = 512, 8
# Rows of one tree, and of one part that a task packs.
TREE_ROWS = 65_536
# Anchors sent to all tasks at once.
ANCHORS_PER_PASS = 10_000
# Inner products stay exact in double precision below this size of a component, up to 8,192 of them.
MOST = 1 << 20
PACKED = "leaf long, vec_id long, label long, code binary"
FOUND = "anchor int, win int, id long, score long"


def quantised(rows: DataFrame) -> DataFrame:
    """``(vec_id, label, code)`` of usable rows, ``code`` holding floor(256 * x) for each component x.

    Left out are rows whose id, label or vector is null, or with a component that is null, not finite or, once
    quantised, ``MOST`` or more in size. Shorter vectors count as ending in zeros.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < MOST / SCALE))
    good = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return good.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                       F.transform(x, lambda v: F.floor(v * SCALE).cast("int")).alias("code"))


def _tiles(codes: np.ndarray, rows: np.ndarray, axis: int) -> Iterator[np.ndarray]:
    """``rows`` in leaves: sorted by one coordinate, cut into equal slices, each cut again by the next."""
    if len(rows) <= LEAF:
        yield rows
        return
    left = codes.shape[1] - axis
    leaves = -(-len(rows) // LEAF)
    slices = leaves if left <= 1 else max(2, round(leaves ** (1 / left)))
    ordered = rows[np.argsort(codes[rows, axis % codes.shape[1]], kind="stable")]
    for part in np.array_split(ordered, slices):
        yield from _tiles(codes, part, axis + 1)


def pack(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows of ``quantised`` in leaf order, written once, and their number of components."""
    total, width = rows.agg(F.count(F.lit(1)), F.max(F.size("code"))).first()
    width = max(1, width or 0)
    parts = max(1, -(-total // TREE_ROWS))
    # By id at last, so that any number of equal vectors is spread over parts.
    dealt = rows.repartitionByRange(parts, "label", F.get("code", F.lit(0)), "vec_id").sortWithinPartitions("label")
    padded = F.concat("code", F.array_repeat(F.lit(0), F.lit(width) - F.size("code")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        leaf = 0
        for batch in [*batches, None]:  # a part holds about TREE_ROWS rows
            if batch is not None:
                held.append(batch)
                continue
            if not held:
                return
            part = pa.Table.from_batches(held).combine_chunks()
            codes = part["code"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            labels = part["label"].to_numpy()
            for same in np.split(np.arange(len(part)), np.flatnonzero(np.diff(labels)) + 1):
                for tile in _tiles(codes, same, 0):
                    if len(tile):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(tile), leaf)), pa.array(part["vec_id"].to_numpy()[tile]), pa.array(labels[tile]),
                             pa.array([c.tobytes() for c in codes[tile].astype("<i4")], pa.binary())], ["leaf", "vec_id", "label", "code"])
                        leaf += 1

    return staged(dealt.select("vec_id", "label", padded.alias("code")).mapInArrow(run, PACKED), "packed-vectors"), width


class Tree:
    """An R-tree over rows that come leaf by leaf."""

    def __init__(self, leaf: np.ndarray, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray):
        self.ids, self.labels, self.codes = ids, labels, codes
        starts = np.flatnonzero(np.diff(leaf, prepend=leaf[0] - 1))
        first, last = starts, np.append(starts[1:], len(ids))
        low, high = np.minimum.reduceat(codes, starts), np.maximum.reduceat(codes, starts)
        self.leaves, self.first, self.last, lows, highs, at = len(starts), [first], [last], [low], [high], 0
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            self.first.append(starts + at)
            self.last.append(np.minimum(starts + FANOUT, len(low)) + at)
            at += len(low)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            lows.append(low)
            highs.append(high)
        self.first, self.last = np.concatenate(self.first).tolist(), np.concatenate(self.last).tolist()
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and highest inner product of each anchor with anything inside each node's box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, anchor: np.ndarray, wanted, least: np.ndarray, most: np.ndarray, best: list, windows: np.ndarray, k: int) -> None:
        """Merge this tree's rows into ``best``: for each window of scores, the ``k`` first (scores, ids).

        ``wanted`` tells which of a leaf's rows count. Higher scores come first, then smaller ids.
        """
        need = np.array([max(low, s[-1]) if len(s) == k else low for (low, _), (s, _) in zip(windows, best)])
        root = len(self.first) - 1
        queue = [(-most[root], root)]
        while queue:
            top, node = heapq.heappop(queue)
            if -top < need.min():
                return  # and so is all that is left
            if not ((need <= -top) & (windows[:, 1] >= least[node])).any():
                continue
            a, b = self.first[node], self.last[node]
            if node >= self.leaves:
                for child in range(a, b):
                    heapq.heappush(queue, (-most[child], child))
                continue
            rows = wanted(a, b)
            if not len(rows):
                continue
            scores = self.codes[a:b] @ anchor
            scores = scores[rows]
            for w, high in enumerate(windows[:, 1]):
                fits = np.flatnonzero((scores >= need[w]) & (scores <= high))
                if len(fits):
                    all_scores = np.concatenate([best[w][0], scores[fits]])
                    all_ids = np.concatenate([best[w][1], self.ids[a:b][rows[fits]]])
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    best[w] = all_scores[order], all_ids[order]
                    if len(order) == k:
                        need[w] = max(need[w], best[w][0][-1])


def first_in_windows(packed: DataFrame, width: int, anchors: list[tuple[int, int, bytes, list[tuple[float, float]]]], same_label: bool,
                     k: int) -> DataFrame:
    """``(anchor, win, id, score)``: for each anchor and window of scores, the ``k`` first rows of its label or of others.

    ``anchors`` holds (vec_id, label, code, windows) for one group; ``anchor`` and ``win`` are places in these lists.
    """
    own = np.array([a[0] for a in anchors])
    own_label = np.array([a[1] for a in anchors])
    vectors = np.frombuffer(b"".join(a[2] for a in anchors), dtype="<i4").reshape(-1, width)
    windows = [np.array(a[3], dtype=float).reshape(-1, 2) for a in anchors]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = vectors.astype(float)
        best = [[(np.empty(0), np.empty(0, dtype=np.int64)) for _ in w] for w in windows]

        def visit(held: list[pa.RecordBatch]) -> None:
            part = pa.Table.from_batches(held)
            codes = np.frombuffer(b"".join(part["code"].to_pylist()), dtype="<i4").reshape(-1, width).astype(float)
            tree = Tree(part["leaf"].to_numpy(), part["vec_id"].to_numpy(), part["label"].to_numpy(), codes)
            for at in range(0, len(exact), 1_024):
                least, most = tree.bounds(exact[at:at + 1_024])
                for i in range(at, min(at + 1_024, len(exact))):
                    def wanted(a: int, b: int) -> np.ndarray:
                        return np.flatnonzero(((tree.labels[a:b] == own_label[i]) == same_label) & (tree.ids[a:b] != own[i]))
                    if len(windows[i]):
                        tree.search(exact[i], wanted, least[i - at], most[i - at], best[i], windows[i], k)

        held, count = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                count += len(batch)
            if count >= TREE_ROWS:
                visit(held)
                held, count = [], 0
        if held:
            visit(held)
        lines = [(i, w, ids, scores) for i, found in enumerate(best) for w, (scores, ids) in enumerate(found) if len(ids)]
        if lines:
            sizes = [len(ids) for _, _, ids, _ in lines]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([x[0] for x in lines], sizes), pa.int32()), pa.array(np.repeat([x[1] for x in lines], sizes), pa.int32()),
                pa.array(np.concatenate([x[2] for x in lines])), pa.array(np.concatenate([x[3] for x in lines]).astype(np.int64))],
                ["anchor", "win", "id", "score"])

    order = Window.partitionBy("anchor", "win").orderBy(F.col("score").desc(), "id")
    return packed.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(rows: DataFrame, asks: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
         anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, exact.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Anchors are the rows where
    ``asks``, a condition on ``vec_id`` and ``label``, holds. A score is the integer inner product of quantised vectors (see ``quantised`` for rows
    that take no part); higher ones come first, ties by smaller id. An anchor's positives are the first
    ``positives`` other rows of its label. For each, the first ``negatives`` rows of other labels follow whose score is
    at most the positive's and at least ``least_percent`` of it. Ids are taken as unique; a row that
    repeats the anchor's id is never its partner. Pairs without such rows, and empty tables, give none.
    """
    packed, width = pack(quantised(rows))
    spark = rows.sparkSession
    chosen = packed.filter(F.coalesce(asks, F.lit(False)))
    groups = max(1, -(-chosen.count() // anchors_per_pass))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    results = []
    for g in range(groups):
        anchors = [tuple(r) for r in chosen.filter(group == g).select("vec_id", "label", "code").collect()]  # about anchors_per_pass
        if not anchors:
            continue
        near = first_in_windows(packed, width, [(*a, [(-np.inf, np.inf)]) for a in anchors], True, positives).collect()
        pairs = sorted((r["anchor"], r["rank"], r["id"], r["score"]) for r in near)  # at most ``positives`` for each anchor
        windows: list[list[tuple[float, float]]] = [[] for _ in anchors]
        lines = []
        for a, _, positive, score in pairs:
            lines.append((a, len(windows[a]), anchors[a][0], positive, score))
            windows[a].append((-(-least_percent * score // 100), score))
        found = first_in_windows(packed, width, [(*a, w) for a, w in zip(anchors, windows)], False, negatives)
        named = spark.createDataFrame(lines, "anchor int, win int, anchor_id long, positive_id long, positive_score long")
        results.append(staged(found.join(F.broadcast(named), ["anchor", "win"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results)
