"""Find passages of evaluation benchmarks in training documents and take them out.

Every window of ten consecutive benchmark words goes into a hash set that all
tasks hold; document windows are looked up there and hits are verified word by word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import read, stage

# ASCII digits and letters and everything beyond ASCII make up words; A-Z are lower-cased first.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(LOWERED).split()


FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Windows:
    """The benchmark's word windows by length, each with the items that hold it."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            n = min(size, len(ids))
            for at in range(len(ids) - n + 1 if n else 0):
                self.items[n][tuple(ids[at : at + n])].update([] if item is None else [item])
        self.items = {n: dict(found) for n, found in self.items.items()}
        self.hashes = {n: np.unique(self.rolled(np.array(list(found), dtype=np.uint64).ravel(), n)[::n]) for n, found in self.items.items()}

    @staticmethod
    def rolled(ids: np.ndarray, n: int) -> np.ndarray:
        """A hash of each run of ``n`` ids."""
        out = np.zeros(len(ids) - n + 1, dtype=np.uint64)
        for k in range(n):
            out = out * FACTOR + ids[k : len(ids) - n + 1 + k]
        return out

    def find(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Positions of the words inside any benchmark window, and the items hit."""
        known = self.vocabulary
        ids = np.array([known[w] if w in known else 0 for w in words], dtype=np.uint64)
        at: set[int] = set()
        items: set[str] = set()
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            rolled = self.rolled(ids, n)
            slot = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            for k in np.flatnonzero(hashes[slot] == rolled).tolist():
                held = self.items[n].get(tuple(ids[k : k + n].tolist()))
                if held is not None:
                    at.update(range(k, k + n))
                    items |= held
        return at, items


FOUND = "n_words bigint, hit_words array<int>, items array<string>"


def scanner(windows: Broadcast):
    """Looks whole texts up in ``windows`` and adds to what earlier blocks have found."""

    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            out = []
            for text, old_at, old_items in zip(texts, before.hit_words, before["items"]):
                words = split_words(text)
                at, items = windows.value.find(words)
                out.append((len(words), sorted(at.union(old_at)), sorted(items.union(old_items))))
            yield pd.DataFrame(out, columns=["n_words", "hit_words", "items"])

    return F.pandas_udf(scan, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_chars: int = 50_000_000) -> DataFrame:
    """``doc_id``, ``text`` and ``found`` of every row of ``docs``.

    ``found`` holds the number of words, the sorted positions of the words inside a
    benchmark window and the ids of the items hit, sorted as strings. An item of
    fewer than ``size`` words is one window; null texts have no words. An item
    without an id marks words but is not listed. Repeated rows come back repeated.

    The hash set travels to every task, so its size is checked first: a
    benchmark of over ``block_chars`` characters is split into blocks of that
    size, each looked up in a pass of its own.
    """
    total = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_chars) or 1
    nothing = F.struct(F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    found = docs.select("doc_id", "text", nothing.alias("found"))
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        rows = block.select(F.col("item_id").cast("string"), "text").distinct().collect()
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in rows], size))
        if k:
            found = stage(found, "passages")  # one block in a worker's memory at a time
        found = found.withColumn("found", scanner(windows)("text", "found"))
    return found


def clean(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` cuts the
    hit words out and leaves the rest of the text as it is.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be documents or spans, not {remove!r}")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text")
    found = find_passages(row, benchmark)
    if remove == "documents":
        return found.where(F.size("found.hit_words") == 0).select("doc_id.*")

    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_words(t, set(at)) for t, at in zip(texts, hits)], dtype=object)

    kept = found.withColumn("text", F.pandas_udf(cut, "string")("text", "found.hit_words"))
    return kept.select(*["text" if c == "text" else F.col(f"doc_id.`{c}`") for c in docs.columns])


def without_words(text: str, at: set[int]) -> str:
    """``text`` without its words at the given positions; what stands between two of them goes too."""
    if not at:
        return text
    out, end, cutting = [], 0, False
    for k, word in enumerate(WORD.finditer(text)):
        if k in at:
            if not cutting:
                out.append(text[end : word.start()])
            cutting, end = True, word.end()
        else:
            cutting = False
            out.append(text[end : word.end()])
            end = word.end()
    return "".join(out) + text[end:]


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark hits of every document."""
    found = find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hit_words").cast("bigint").alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hit_words") > 0).alias("contaminated"),
    )
