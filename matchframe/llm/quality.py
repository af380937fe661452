"""Quality scores learnt from trusted documents and unlabelled web text.

Only good documents are ever marked with confidence, so the classifier is
fitted by positive-unlabelled learning: logistic regression that minimises the
non-negative unbiased risk, with the share of good text among the unlabelled
documents (the class prior) estimated from the data.

What a document is scored on is its style, not its words: how kinds of
characters follow one another and how much it repeats itself. This carries
over between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import first_by_hash, fold, read

# Kinds of characters, one string per kind; letters, digits, line ends and
# bytes beyond ASCII have kinds of their own.
MARKS = (" \t", ".", ",;:", "!", "?", "'\"", "()[]{}", "-", "|", "#*", "$%&", "@/\\_=<>+~^`")
N_KINDS = len(MARKS) + 5
N_FEATURES = N_KINDS * N_KINDS + 7


def _kinds() -> np.ndarray:
    """The kind of each byte value."""
    kinds = np.full(256, len(MARKS) + 4, dtype=np.int64)
    for k, marks in enumerate(MARKS):
        kinds[list(marks.encode())] = k
    kinds[ord("a") : ord("z") + 1] = len(MARKS)
    kinds[128:] = len(MARKS)
    kinds[ord("A") : ord("Z") + 1] = len(MARKS) + 1
    kinds[ord("0") : ord("9") + 1] = len(MARKS) + 2
    kinds[ord("\n")] = len(MARKS) + 3
    return kinds


KINDS = _kinds()
CHUNK = 1 << 22


def style(text: str | None) -> np.ndarray:
    """Style features of a whole text; null and empty texts give zeros."""
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if not text:
        return out
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    pairs = np.zeros(N_KINDS * N_KINDS)
    for at in range(0, len(raw), CHUNK):  # bounds the memory of very long texts
        kinds = KINDS[raw[at : at + CHUNK + 1]]
        pairs += np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=len(pairs))
    out[: len(pairs)] = np.sqrt(pairs / max(1, len(raw) - 1))
    words = text.split()
    lines = text.split("\n")
    n = max(1, len(words))
    out[len(pairs) :] = (
        1.0,
        np.log1p(len(words)) / 10,
        np.log1p(len(set(words))) / np.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        min(len(text) / n, 50) / 10,
        min(len(text) / len(lines), 2000) / 1000,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised style features; ``prior`` is the estimated share of good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(gradient, n: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam from zero weights."""
    w, m, v = np.zeros(n), np.zeros(n), np.zeros(n)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray, floor: float = 0.2) -> float:
    """Share of positives among the unlabelled, from scores that rank positives higher.

    Above any threshold the unlabelled rows hold at least the prior's share of
    the positives there, so the smallest ratio of the two tails bounds the
    prior from above. Tails under ``floor`` of the positives are too noisy.
    """
    cuts = np.quantile(trusted, np.linspace(0, 1 - floor, 60))
    tail = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    return float(np.clip(np.min(tail(unlabelled) / np.maximum(tail(trusted), 1e-9)), 0.01, 0.99))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, steps: int = 400, ridge: float = 1e-3) -> QualityModel:
    """Fit by the non-negative unbiased risk.

    The risk of the negatives is that of the unlabelled less the positives'
    share of it. Where that estimate falls below zero the fit has begun to
    learn single rows; the step then undoes it instead of following it.
    """
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    ready = lambda x: np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))])
    p, u = ready(trusted), ready(unlabelled)
    # A plain classifier of trusted against unlabelled rows ranks them for the prior;
    # each half is ranked by a fit on the other half.
    ranks = [[], []]
    for half in (0, 1):
        a, b = p[half::2], u[half::2]
        w = _descend(lambda w: a.T @ (_sigmoid(a @ w) - 1) / len(a) + b.T @ _sigmoid(b @ w) / len(b) + 0.01 * w, p.shape[1], 150)
        ranks[0].append(_sigmoid(p[1 - half :: 2] @ w))
        ranks[1].append(_sigmoid(u[1 - half :: 2] @ w))
    prior = float(np.mean([estimate_prior(*pair) for pair in zip(*ranks)]))

    def gradient(w: np.ndarray) -> np.ndarray:
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        negative = np.mean(np.log1p(np.exp(np.clip(u @ w, -30, 30)))) - prior * np.mean(np.log1p(np.exp(np.clip(p @ w, -30, 30))))
        down = u.T @ su / len(u) - prior * p.T @ sp / len(p)
        if negative < 0:
            return -down
        return prior * p.T @ (sp - 1) / len(p) + down + ridge * w

    return QualityModel(mean, scale, _descend(gradient, p.shape[1], steps), prior)


def train(docs: DataFrame, trusted: DataFrame, max_trusted: int = 4000, max_unlabelled: int = 8000) -> QualityModel | None:
    """Fit on a bounded sample: at most ``max_trusted`` documents whose ``doc_id``
    is in ``trusted`` and ``max_unlabelled`` of all ``docs``, lowest id hashes first.

    Only the sample's features reach the driver, one row per id however many rows share it.
    None when fewer than two documents of either kind exist.
    """
    picked = F.broadcast(  # bounded by the two limits
        first_by_hash(trusted.select("doc_id").distinct(), "doc_id", max_trusted)
        .select("doc_id", F.lit(True).alias("good"))
        .unionAll(first_by_hash(docs.select("doc_id").distinct(), "doc_id", max_unlabelled).select("doc_id", F.lit(False).alias("good")))
    )
    features = F.pandas_udf(lambda texts: pd.Series([style(t) for t in texts]), "array<float>")
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "good", features("text").alias("x"))
    rows = rows.groupBy("doc_id", "good").agg(F.min("x").alias("x")).toPandas()
    rows = rows.sort_values(["good", "doc_id"], kind="stable")  # the same fit whatever order the tasks end in
    good, rest = (np.array(rows.x[rows.good == side].tolist(), dtype=np.float64) for side in (True, False))
    return fit(good, rest) if min(len(good), len(rest)) > 1 else None


def quality(text: Column, model: QualityModel | None) -> Column:
    """Probability that each text is good; null texts score as empty ones.

    Without a model (nothing to learn from) every score is 0.5.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(np.full(len(texts), 0.5))
            else:
                yield pd.Series(model.score(np.stack([style(t) for t in texts])))

    return F.pandas_udf(score, "double")(text)


LEARN_FOLDS = 5
ACCEPTED = 0.3


def trained_on(spark: SparkSession, docs: DataFrame, root: str) -> QualityModel | None:
    """The model for ``docs``, learnt from the labels outside the held-out fold."""
    learn = fold(F.col("doc_id"), LEARN_FOLDS) != 0
    labels = read(spark, root, "labels")
    return train(docs.where(learn), labels.where((F.col("quality") == 1) & learn))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one in five is held out from learning."""
    docs = read(spark, root, "documents")
    scored = docs.select("doc_id", (fold(F.col("doc_id"), LEARN_FOLDS) == 0).alias("held_out"), quality(F.col("text"), trained_on(spark, docs, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
