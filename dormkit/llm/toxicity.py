"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only some toxic documents are known, and the unlabelled rest holds more of them. Treating the rest
as clean would teach the classifier to excuse those. Positive-unlabelled learning instead estimates
the risk on clean texts as the risk on unlabelled ones minus the share, given by the class prior,
that toxic texts contribute. That difference can turn negative once a model fits the known texts too
closely; the non-negative estimator then steps back instead of following it.

Several small numpy classifiers are trained in parallel tasks, each on its own bounded sample, and
their scores are averaged. Every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import table, uniform

MODELS = 4
# Each model sees about this many toxic and unlabelled texts; the sample is the same on every run.
TOXIC_PER_MODEL, UNLABELLED_PER_MODEL = 2_000, 6_000
# Words kept as features, the least number of sampled toxic texts that hold one, and the least z score.
FEATURES, MIN_TEXTS, MIN_Z = 1_024, 5, 6
STEPS, RATE, DECAY = 300, 0.1, 1e-5
THRESHOLD = 0.7
SEED = 7_919

# ASCII punctuation separates words; other bytes are kept, so accented words stay whole.
_BREAKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> set[bytes]:
    """The distinct words of a whole text, with ASCII letters in lower case, and their stems.

    Insults are inflected and compounded in many languages, so the first four and six bytes of longer
    words count as features too, marked by a star.
    """
    words = set((text or "").encode("utf-8", "replace").lower().translate(_BREAKS).split())
    return words.union([w[:4] + b"*" for w in words if len(w) > 4], [w[:6] + b"*" for w in words if len(w) > 6])


def fit(known: list[str | None], unlabelled: list[str | None], prior: float) -> dict[bytes, float]:
    """Weights of a logistic word model by the non-negative risk; the key ``b""`` is the intercept.

    Features are the words most over-represented among toxic texts, by a two-proportion z score, that
    by the class prior are found in toxic texts at least half of the time.
    """
    def counts(texts):
        seen: dict[bytes, int] = {}
        for text in texts:
            for word in words_of(text):
                seen[word] = seen.get(word, 0) + 1
        return seen

    toxic, rest = counts(known), counts(unlabelled)
    n, m = len(known), max(1, len(unlabelled))

    def z(word: bytes) -> float:
        a, b = toxic[word], rest.get(word, 0)
        share = (a + b) / (n + m)
        return (a / n - b / m) / np.sqrt(max(share * (1 - share), 1e-9) * (1 / n + 1 / m))

    scored = sorted(((-z(w), w) for w, c in toxic.items()
                     if c >= MIN_TEXTS and prior * c / n >= 0.5 * rest.get(w, 0) / m))
    chosen = [w for s, w in scored[:FEATURES] if s < -MIN_Z]
    place = {w: i for i, w in enumerate(chosen)}

    def matrix(texts):
        out = np.zeros((len(texts), len(chosen) + 1), dtype=np.float32)
        out[:, -1] = 1
        for row, text in enumerate(texts):  # split again: the word sets of all texts would not fit beside the JVM
            out[row, [place[w] for w in words_of(text) & place.keys()]] = 1
        return out

    x_known, x_rest = matrix(known), matrix(unlabelled)
    weights = np.zeros(len(chosen) + 1, dtype=np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda g: 1 / (1 + np.exp(-np.clip(g, -30, 30)))
    for step in range(1, STEPS + 1):
        g_known, g_rest = x_known @ weights, x_rest @ weights
        # Logistic losses: log(1 + exp(-g)) for toxic, log(1 + exp(g)) for clean.
        clean_risk = np.logaddexp(0, g_rest).mean() - prior * np.logaddexp(0, g_known).mean()
        to_toxic = -prior * x_known.T @ (1 - sigmoid(g_known)) / n
        to_clean = x_rest.T @ sigmoid(g_rest) / m - prior * x_known.T @ sigmoid(g_known) / n
        gradient = to_toxic + to_clean if clean_risk >= 0 else -to_clean
        gradient[:-1] += DECAY * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return {**dict(zip(chosen, weights[:-1].tolist())), b"": float(weights[-1])}


def train(docs: DataFrame, labels: DataFrame, models: int = MODELS) -> list[dict[bytes, float]]:
    """Fit ``models`` classifiers on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Known toxic texts are the positive examples. The unlabelled ones are drawn from all of ``docs``,
    whatever their label, and the class prior is the toxic share of the labelled rows. Null texts count as
    empty ones. Without any toxic example the list is empty.
    """
    marked = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, labelled = marked.agg(F.count_if(F.col("toxic") == 1), F.count(F.lit(1))).first()
    total = docs.count()
    if not toxic or not total:
        return []
    prior = min(max(toxic / labelled, 1e-3), 1 - 1e-3)

    def drawn(rows: DataFrame, known: bool, share: float) -> DataFrame:
        """Each model's own draw of about ``share`` of the rows, by ``doc_id`` alone."""
        chosen = [F.when(uniform(SEED + k, "doc_id", F.lit(known)) < share, F.lit(k)) for k in range(models)]
        return rows.withColumn("model", F.explode(F.array_compact(F.array(*chosen)))).withColumn("known", F.lit(known))

    # Drawn before their texts are looked up: about TOXIC_PER_MODEL ids a model, few enough to broadcast.
    confirmed = drawn(marked.filter("toxic = 1").select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)), True, TOXIC_PER_MODEL / toxic)
    sample = docs.join(F.broadcast(confirmed), "doc_id").unionByName(drawn(docs, False, UNLABELLED_PER_MODEL / total))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        # Exact copies would count as many independent examples.
        group = group.drop_duplicates(["known", "text"]).sort_values(["doc_id", "known"])
        texts = {k: group["text"][group["known"] == k].tolist() for k in (True, False)}
        weights = fit(texts[True], texts[False], prior) if texts[True] else {}
        return pd.DataFrame({"model": group["model"].iloc[0], "word": list(weights), "weight": list(weights.values())})

    fitted = (sample.select("doc_id", "text", "known", "model").groupBy("model")
              .applyInPandas(run, "model long, word binary, weight double"))
    found: dict[int, dict[bytes, float]] = {}
    for row in fitted.collect():  # at most FEATURES + 1 weights for each model
        found.setdefault(row["model"], {})[bytes(row["word"])] = row["weight"]
    return [found[k] for k in sorted(found)]


def _scorer(models: list[dict[bytes, float]]) -> Callable[[pa.Array], list[float]]:
    """Scores of texts: the mean of the models' probabilities, 0 without models."""
    words = sorted({w for m in models for w in m if w})
    place = {w: i for i, w in enumerate(words)}
    table_ = np.array([[m.get(w, 0.0) for m in models] for w in words]).reshape(len(words), len(models))
    base = np.array([m[b""] for m in models])

    def scores(texts: pa.Array) -> list[float]:
        out = []
        for text in texts:
            found = [place[w] for w in words_of(text.as_py()) & place.keys()]
            g = base + table_[sorted(found)].sum(axis=0)
            out.append(float((1 / (1 + np.exp(-np.clip(g, -30, 30)))).mean()) if len(base) else 0.0)
        return out

    return scores


def score(docs: DataFrame, models: list[dict[bytes, float]]) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``; the mean of the models' probabilities, 0 without models."""
    scores = _scorer(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1)), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def held_out() -> Column:
    """Whether a document is kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learnt(docs: DataFrame, labels: DataFrame) -> list[dict[bytes, float]]:
    """Models trained on all of ``docs`` and ``labels`` that are not held out."""
    return train(docs.filter(~held_out()).select("doc_id", "text"), labels.filter(~held_out()).select("doc_id", "toxic"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``, learnt from ``labels``.

    A third of the documents, chosen by id, takes no part in training. ``predicted`` is 1 from a score of
    ``THRESHOLD`` on. Null and empty texts get the score of a text without telling words.
    """
    return score(docs, learnt(docs, labels)).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted toxic. Each row's own text decides, whatever its ``doc_id``."""
    scores, at = _scorer(learnt(docs, labels)), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([s < THRESHOLD for s in scores(batch.column(at))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
