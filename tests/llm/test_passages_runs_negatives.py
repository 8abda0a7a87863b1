"""Benchmark passages, periodic runs and hard negatives against plain-Python versions.

All texts, vectors and labels here are made up for the tests.
"""

import random

import numpy as np
from pyspark.sql import functions as F

from dormkit.llm import contamination, hard_negatives, repetition
from tests.llm import brute


def words(rng, n, kinds=50):
    return " ".join(rng.choice(["w", "Wort", "мир", "x9", "ÉtÉ"]) + str(rng.randrange(kinds)) for _ in range(n))


def test_passages_match_every_window(spark):
    rng = random.Random(5)
    shared = words(rng, 12)
    items = [(i, words(rng, rng.randrange(8, 30))) for i in range(12)]
    items += [(12, f"{shared} end a"), (13, f"start {shared}"), (14, "Two words"), (15, ""), (16, None), (17, "..."), (13, words(rng, 11)), (None, words(rng, 12))]
    texts = [words(rng, 40), items[0][1].upper(), f"Before! {items[1][1]}; after {items[1][1]}", shared, f"a {items[2][1]} b {shared} c",
             "say two, words two-words", None, "", "\x00 ,", items[3][1] + " " + items[4][1], items[-1][1], " ".join(items[5][1].split()[:9])]
    texts += [texts[2]] * 3 + [" ".join([items[6][1]] * 400)]
    docs = spark.createDataFrame([(i, t, f"keep {i}", "mine") for i, t in enumerate(texts)] + [(None, shared, None, None)],
                                 "id long, text string, digest string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = contamination.mark_passages(docs, benchmark).collect()
    want = brute.contamination([(r["id"], r["text"]) for r in docs.collect()], [(i, t) for i, t in items])
    for row, (doc, n, hit, found) in zip(sorted(marked, key=lambda r: (r["id"] is None, r["id"])), want):
        assert (row["id"], row["n_words"], row["hit_words"], row["items"]) == (doc, n, hit, [i for i in found if i != "None"])
        assert row["digest"] == (None if doc is None else f"keep {doc}") and row["n_items"] == len(row["items"])
    assert contamination.mark_passages(docs, benchmark.limit(0)).filter("size(hit_words) > 0 OR n_items > 0").isEmpty()
    assert contamination.mark_passages(docs.limit(0), benchmark).isEmpty()


def test_windows_too_many_to_broadcast_give_the_same(spark, monkeypatch):
    rng = random.Random(6)
    items = [(i, words(rng, 20)) for i in range(5)]
    docs = spark.createDataFrame([(i, words(rng, 5) + " " + items[i % 5][1]) for i in range(20)], "id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    sent = sorted(map(str, contamination.mark_passages(docs, benchmark).collect()))
    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", 0)
    assert sorted(map(str, contamination.mark_passages(docs, benchmark).collect())) == sent


def test_removed_passages_leave_the_rest_as_it_was(spark):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"(Intro)  {item.title()}! And\tthen. {item}"), (2, "  Clean, text. "), (3, None), (4, item)]
    docs = spark.createDataFrame(rows, "row long, text string")
    got = dict(map(tuple, contamination.remove_passages(docs, benchmark).collect()))
    assert got == {1: "(Intro)  And\tthen. ", 2: "  Clean, text. ", 3: None, 4: ""}
    assert sorted(r["row"] for r in contamination.remove_passages(docs, benchmark, whole=True).collect()) == [2, 3]


def test_runs_do_not_depend_on_how_words_arrive():
    rng = random.Random(1)
    for _ in range(400):
        size, kinds, text = rng.randrange(120), rng.choice([1, 2, 3, 5]), []
        while len(text) < size:
            part = [rng.randrange(kinds) for _ in range(rng.randrange(1, 14))]
            text += (part * 9)[:rng.randrange(1, 9 * len(part) + 1)] if rng.random() < 0.5 else part
        want = brute.runs(text)
        for piece in (1, rng.randrange(2, 40), len(text) + 1):
            finder = repetition.RunFinder()
            for at in range(0, len(text), piece):
                finder.append(np.array(text[at:at + piece], dtype=np.int64))
            assert finder.runs() == want


def test_run_summaries(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "a b " * 4, "x " + "a b c " * 5 + "a y y y y y y y", "  " * 8, "1 2 3 4 " * 3,
             "A a " * 6 + "\x0b" + "a\x0ca " * 9]
    texts += [" ".join(str(rng.randrange(2)) for _ in range(300)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(3, "q " * 9, 0), (None, "z " * 7, 0)], "doc_id long, text string, runs int")
    got = repetition.run_summary(docs).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=str) == sorted((brute.run_summary(r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert repetition.mark_runs(docs.limit(0)).isEmpty()


def test_hard_negatives_match_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)  # several levels of boxes on few rows
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=5) / 4).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, [0.5, 0.5, 0.5, 0.5, 0.5]) for i in range(60)]  # equal vectors: ties by id
    rows += [(700, None, [0.1] * 5), (710, 1, None), (720, 1, [0.1, None, 0.1, 0.1, 0.1]), (730, 1, [float("nan")] * 5),
             (740, 1, [float("inf")] * 5), (750, 2, [0.0] * 5), (760, 9, [0.3] * 5), (770, 2, [-0.5] * 5)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    want = brute.hard_negatives(rows, lambda i: i % 10 == 0)
    for group in (1_000, 25):  # in one pass and in several
        got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, anchors_per_pass=group)
        assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
    assert hard_negatives.mine(df, F.col("vec_id") < 0).isEmpty()
