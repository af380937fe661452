"""Language identification from the characters of a text.

A sparse multinomial logistic regression on TF-IDF weighted character n-grams
(one to three characters), trained by follow-the-regularised-leader with an
elastic-net penalty; a temperature fitted on rows kept aside makes its
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import fold, read

SLOTS = 1 << 15
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
CHUNK = 1 << 20
IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)] + [True])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a whole text and how often each occurs, as (slots, counts).

    Case is ignored, and each run of other characters between letters counts as one space.
    """
    counts = np.zeros(SLOTS, dtype=np.int64)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    tail = np.array([32], dtype=np.uint32)
    for at in range(0, len(codes), CHUNK):  # bounds the memory of very long texts
        part = codes[at : at + CHUNK]
        letter = IS_LETTER[np.minimum(part, 1 << 16)]
        part = np.where(letter, part, np.uint32(32))
        new = letter | np.concatenate([[tail[-1] != 32], letter[:-1]])
        part = np.concatenate([tail, part[new]])
        one = part * np.uint32(0x9E3779B1)
        two = one[:-1] + part[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + part[2:] * np.uint32(0x27D4EB2F)
        for hashed in (one[len(tail) :], two[len(tail) - 1 :], three[max(0, len(tail) - 2) :]):
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(17), minlength=SLOTS)
        tail = part[-2:]
    slots = np.flatnonzero(counts)
    return slots, counts[slots]


@dataclass(frozen=True)
class LanguageModel:
    """Weights by n-gram slot and language; ``idf`` is 0 where no training text had the slot."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def features(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf[slots]
        return x / max(np.sqrt(x @ x), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        slots, counts = ngrams(text)
        p = softmax(self.features(slots, counts) @ self.weights[slots] / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(
    languages: list[str],
    idf: np.ndarray,
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Follow the regularised leader over ``rows`` of (language, slots, counts).

    Every tenth row is kept aside to fit the temperature. ``l1`` keeps weights at
    exactly zero until their gradients insist.
    """
    model = LanguageModel(languages, idf, np.zeros((SLOTS, len(languages))), 1.0)
    z, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leader(slots: np.ndarray) -> np.ndarray:
        zs = z[slots]
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(squares[slots])) / alpha + l2)

    kept = [(y, s, model.features(s, c)) for y, s, c in rows]
    learn, aside = [r for k, r in enumerate(kept) if k % 10], kept[::10]
    for _ in range(epochs):
        for y, slots, x in learn:
            w = leader(slots)
            error = softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            more = squares[slots] + g * g
            z[slots] += g - (np.sqrt(more) - np.sqrt(squares[slots])) * alpha**-1 * w
            squares[slots] = more
    weights = leader(np.arange(SLOTS)).astype(np.float32)
    logits = np.array([x @ weights[s] for _, s, x in aside])
    truth = np.array([y for y, _, _ in aside])
    heat = np.geomspace(0.02, 20, 120)
    losses = [-np.mean(np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12)) for t in heat]
    return LanguageModel(languages, idf, weights, float(heat[int(np.argmin(losses))]))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each slot occurs; tasks add up their own before the shuffle."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for text in batch.text:
                n[ngrams(text)[0]] += 1
        slots = np.flatnonzero(n)
        yield pd.DataFrame({"slot": slots, "n": n[slots]})

    total = docs.select("text").mapInPandas(seen, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SLOTS)
    out[total.slot.to_numpy(int)] = total.n
    return out


def last_hash(wanted: int, count: int) -> int:
    """The signed 64-bit hash up to which about ``wanted`` of ``count`` rows lie."""
    return min(1 << 64, (wanted << 64) // count) - (1 << 63) - 1


def train(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows lacking either are left out.

    Document frequencies cover all rows. The weights are fitted on a bounded
    sample of about ``per_language`` documents of each language, chosen by
    the hash of ``doc_id``; only their n-gram counts reach the driver.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(SLOTS), np.zeros((SLOTS, 0)), 1.0)
    n = sum(sizes.values())
    df = document_frequencies(docs)
    idf = np.where(df > 0, np.log((1 + n) / (1 + df)) + 1, 0)
    last = F.element_at(F.create_map(*[x for k, v in sizes.items() for x in (F.lit(k), F.lit(last_hash(per_language, v)).cast("bigint"))]), F.col("lang"))
    sample = docs.where(F.xxhash64("doc_id") <= last)
    counted = F.pandas_udf(lambda texts: pd.DataFrame([ngrams(t) for t in texts], columns=["slots", "counts"]), "slots array<int>, counts array<int>")
    rows = sample.select("doc_id", "lang", counted("text").alias("x")).select("doc_id", "lang", "x.*").toPandas()
    order = pd.util.hash_array(rows.doc_id.to_numpy()).argsort(kind="stable")
    return fit(languages, idf, [(languages.index(rows.lang[k]), rows.slots[k], rows.counts[k]) for k in order])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``, from its whole text alone.

    Null texts and texts without letters are ``und`` with score 0. Other columns
    are left out and repeated rows come back repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS weights per language, whatever the corpus
    guess = F.pandas_udf(lambda texts: pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"]), "lang_pred string, score double")
    return docs.select("doc_id", guess("text").alias("guess")).select("doc_id", "guess.*")


LEARN_FOLDS, HELD_OUT = 4, 2


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one in four is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = fold(F.col("doc_id"), LEARN_FOLDS) == HELD_OUT
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
