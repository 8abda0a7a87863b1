"""Periodic runs in texts: stretches in which the same words come round again at least four times.

The search is online. For every power of two b, each completed block of b words becomes a catcher for the
repetitions that follow it at a distance from b to 2b - 1. Every appended word completes one suffix of each
length b, which is compared, by hash, with the one catcher at that distance. Two catches in a row are a square;
it is compared word by word in both directions and so merges into the run that holds it. A text of n words
takes about n log n steps, whatever it repeats.

Each text is searched by itself inside a task. Spark deals out the texts and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# A run repeats its period at least so often and has at least so many words.
REPEATS, LEAST_WORDS = 4, 6
SPAN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
ADDED = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(SPAN)), StructField("collapsed", StringType())])


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of 64-bit hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0xBF58476D1CE4E5B9)


class RunFinder:
    """The runs of a sequence of word numbers that grows by ``append``."""

    def __init__(self, repeats: int = REPEATS, least: int = LEAST_WORDS):
        if repeats < 4:
            raise ValueError("runs of fewer than four repetitions need not hold two catches in a row")
        self.repeats, self.least = repeats, least
        self.words = np.empty(0, dtype=np.int64)
        self.ends: dict[tuple[int, int], int] = {}  # (start, period) of each stretch: its end
        self.reach: dict[int, np.ndarray] = {}  # for each length of period in bits, each word's furthest end of a run
        self.suffixes: list[tuple[int, np.ndarray]] = []  # for each b: hashes of b words, and where the first one starts

    def append(self, words: np.ndarray) -> None:
        """Add words and follow every catcher past them."""
        old, self.words = len(self.words), np.concatenate([self.words, words])
        n = len(self.words)
        self.reach = {bits: np.concatenate([r, np.zeros(len(words), dtype=np.int64)]) for bits, r in self.reach.items()}
        for (start, period), end in sorted(self.ends.items(), key=lambda e: e[0][1]):
            if end == old:  # may go on
                self._note(start, self._alike(end - period, period, 1) + period, period)
        level, b = 0, 1
        while b <= n:
            if level == len(self.suffixes):
                self.suffixes.append((0, np.empty(0, dtype=np.uint64)))
            base, held = self.suffixes[level]
            done = base + len(held)
            if level:
                below, halves = self.suffixes[level - 1]
                new = _mixed(halves[done - below:n - b + 1 - below], halves[done - below + b // 2:n - b + 1 - below + b // 2])
            else:
                new = _mixed(self.words[done:].astype(np.uint64), self.words[done:].astype(np.uint64))
            held = np.concatenate([held, new])
            self.suffixes[level] = (base, held)
            # The suffix at i meets the block that starts at (i // b - 1) * b.
            caught = held[b:] == np.repeat(held[::b], b)[:max(0, len(held) - b)]
            twice = np.flatnonzero(caught[b:] & caught[:-b]) + base + 2 * b if len(caught) > b else np.empty(0, dtype=np.int64)
            twice = twice[twice >= done]
            if len(twice):
                first = (twice // b - 2) * b
                # Inside a run of a smaller period, catches only tell its multiples.
                inner = [r for bits, r in self.reach.items() if bits <= level + 1]
                fresh = np.all([r[first] < twice + b for r in inner], axis=0) if inner else np.ones(len(twice), dtype=bool)
                for i, block in zip(twice[fresh].tolist(), first[fresh].tolist()):
                    own = self.reach.get(level + 1)
                    if own is None or own[block] < i + b:
                        self._merge(block, i - block - b)
            level, b = level + 1, 2 * b
        for level, (base, held) in enumerate(self.suffixes):  # later suffixes look back three blocks at most
            keep = max(base, ((n + 1) // 2**level - 4) * 2**level)
            self.suffixes[level] = (keep, held[keep - base:].copy())

    def _alike(self, at: int, period: int, step: int) -> int:
        """The first place from ``at`` on, going by ``step``, whose word differs from the one a period later."""
        size = 64
        while True:
            stop = min(at + size, len(self.words) - period) if step > 0 else max(at - size, -1)
            left, right = (at, stop) if step > 0 else (stop + 1, at + 1)
            differ = np.flatnonzero(self.words[left:right] != self.words[left + period:right + period])
            if len(differ):
                return left + int(differ[0] if step > 0 else differ[-1])
            if stop in (-1, len(self.words) - period):
                return stop
            at, size = stop, 2 * size

    def _merge(self, block: int, period: int) -> None:
        end = self._alike(block, period, 1) + period
        if end > block + period:
            self._note(self._alike(block, period, -1) + 1, end, period)

    def _note(self, start: int, end: int, period: int) -> None:
        if self._is_run(start, end, period):
            reach = self.reach.setdefault(period.bit_length(), np.zeros(len(self.words), dtype=np.int64))
            reach[start:end] = np.maximum(reach[start:end], end)
        elif end < len(self.words):
            self.ends.pop((start, period), None)
            return
        self.ends[start, period] = end

    def _is_run(self, start: int, end: int, period: int) -> bool:
        return end - start >= max(self.least, self.repeats * period)

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run so far, by start, then period."""
        best: dict[tuple[int, int], int] = {}  # a run also repeats at multiples of its period
        for (start, period), end in self.ends.items():
            if self._is_run(start, end, period):
                best[start, end] = min(period, best.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in best.items())


def runs_of(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """Words, runs and collapsed text of one whole text; see ``mark_runs``."""
    words = (text or "").encode("utf-8", "replace").split()  # bytes split at the six ASCII spaces only
    numbers: dict[bytes, int] = {}
    finder = RunFinder()
    if len(words) >= LEAST_WORDS:
        finder.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
    runs = finder.runs()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        collapsed = [words[i] for i in np.flatnonzero(kept)]
    else:
        collapsed = words
    return len(words), runs, b" ".join(collapsed).decode("utf-8")


def mark_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``; columns of these names are replaced.

    ``runs`` lists (start, length, period) in words from 0: every stretch of at least six words that repeats
    its smallest period at least four times and cannot be extended. ``collapsed`` is the text with one period
    left of each run, its words joined by single spaces. Null, empty and short texts have no runs. Every row is
    kept, also repeated ones.
    """
    kept = docs.select(*[c for c in docs.columns if c not in ADDED.names], F.col("text").cast("string").alias("_searched"))
    schema = StructType([*kept.schema.fields[:-1], *ADDED.fields])
    span = pa.struct([(name, pa.int64()) for name in SPAN.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs_of(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            runs = [[dict(zip(SPAN.names, r)) for r in runs] for _, runs, _ in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([n for n, _, _ in found], pa.int64()), pa.array(runs, pa.list_(span)),
                 pa.array([text for _, _, text in found], pa.string())], schema.names)

    return kept.mapInArrow(run, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one of highest exponent, and digests of runs and collapsed text.

    The exponent is length over period, compared exactly; ties go to the smaller start, then the smaller period.
    """
    marked = mark_runs(docs.select("doc_id", "text"))
    # Fractions of 64-bit lengths, compared by cross-multiplication.
    higher = lambda a, b: a["length"].cast("decimal(19,0)") * b["period"] > b["length"].cast("decimal(19,0)") * a["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(higher(r, best), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return marked.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
