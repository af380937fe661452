"""Near duplicates by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2r`` bits share at least one variant:
some 64-bit word that lies within ``r`` bits of both. So every fingerprint puts
out all words within half the allowed distance, and those that meet in one word
are verified. The variants are dealt out by their leading bits, and only the
fingerprint travels: the task that owns a prefix works out the variants under
it, which keeps the shuffle some fifty times smaller than the variants are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import read, stage

BITS = 64
# Bit b of every byte value, for counting set bits by byte.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of a whole text's word shingles.

    A-Z count as a-z and white space divides the words. A text of fewer words
    than ``shingle`` is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), ends[-last:].tolist())]
    raw = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    by_byte = np.bincount((raw + np.arange(8) * 256).ravel(), minlength=2048).reshape(8, 256)
    over_half = (by_byte @ BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and signed 64-bit ``fp`` of every row; null texts count as empty."""
    hashed = F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="int64"), "bigint")
    return docs.select(*keep, hashed("text").alias("fp"))


def _flips(width: int, most: int) -> np.ndarray:
    """Every word with at most ``most`` of its low ``width`` bits set."""
    return np.array([sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(width), k)], dtype=np.uint64)


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the edges a-b."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _meetings(own: np.ndarray, variant: np.ndarray, left: np.ndarray, width: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that share a variant.

    ``variant`` holds each fingerprint with its leading bits set to the prefix
    in hand, ``left`` how many of the low ``width`` bits may still be flipped.
    While they make more than ``most`` variants, the next bit divides them. All that
    meet in one variant lie within the radius of each other, so linking each
    to the first of them loses nothing.
    """
    each = [sum(math.comb(width, k) for k in range(j + 1)) for j in range(int(left.max(initial=0)) + 1)]
    if len(own) > 1 and width and np.take(each, left).sum() > most:
        bit = np.uint64(1 << (width - 1))
        for side in (np.uint64(0), bit):
            stays = (variant & bit) == side
            keep = stays | (left > 0)
            yield from _meetings(own[keep], np.where(stays, variant, variant ^ bit)[keep], (left - ~stays)[keep], width - 1, most)
        return
    if len(own) < 2:
        return
    words, who = [], []
    for k in range(len(each)):
        some = left == k
        words.append((variant[some][:, None] ^ _flips(width, k)[None, :]).ravel())
        who.append(np.repeat(own[some], each[k]))
    words, who = np.concatenate(words), np.concatenate(who)
    order = np.argsort(words, kind="stable")
    words, who = words[order], who[order]
    same = np.flatnonzero(words[1:] == words[:-1]) + 1
    if len(same):
        new = np.concatenate([[True], words[1:] != words[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(words)), 0))
        yield who[first[same]], who[same]


def links(prints: DataFrame, distance: int = 4, task_variants: int = 2_000_000) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` holds each ``fp`` once. Each task reduces the pairs it has verified
    to a forest, so a large group of near copies gives about as many edges as
    it has members for each prefix, never all its pairs.
    """
    half = (distance + 1) // 2
    n = max(1, prints.count())
    variants = n * sum(math.comb(BITS, k) for k in range(half + 1))
    bits = min(24, max(4, math.ceil(math.log2(variants / task_variants))))
    flips = F.array(*[F.lit(int(x)) for x in _flips(bits, half)])
    sent = prints.select("fp", F.explode(flips).alias("flip")).select(
        F.shiftrightunsigned("fp", BITS - bits).bitwiseXOR(F.col("flip")).alias("prefix"), "fp"
    )

    def verified(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        fp = np.sort(rows.fp.to_numpy()).view(np.uint64)
        low = np.uint64(BITS - bits)
        prefix = np.uint64(key[0])
        left = half - np.bitwise_count((fp >> low) ^ prefix).astype(np.int64)
        variant = (fp & np.uint64((1 << (BITS - bits)) - 1)) | (prefix << low)
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        for x, y in _meetings(np.arange(len(fp)), variant, left, BITS - bits, task_variants):
            near = np.bitwise_count(fp[x] ^ fp[y]) <= distance
            pairs = np.unique(x[near] * len(fp) + y[near])
            a.append(pairs // len(fp))
            b.append(pairs % len(fp))
        root = _groups(len(fp), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(fp)))
        signed = fp.view(np.int64)
        return pd.DataFrame({"a": signed[root[linked]], "b": signed[linked]})

    return sent.groupBy("prefix").applyInPandas(verified, "a bigint, b bigint").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches (``label``), for every node of the edges a-b.

    Each pass takes the lowest label among the neighbours, then that label's own
    label, so long chains shrink fast. Passes are staged; only a count
    reaches the driver.
    """
    both = stage(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("low"))
        hooked = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "low").alias("low"))
        up = labels.select(F.col("node").alias("low"), F.col("label").alias("up"))
        moved = stage(hooked.join(up, "low", "left").select("node", "old", F.least("low", "up").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels


def _least_of_groups(prints: DataFrame, value: Column, distance: int) -> DataFrame:
    """Each distinct ``fp`` and the ``least`` value of all rows in its near-duplicate group."""
    nodes = stage(prints.groupBy("fp").agg(F.min(value).alias("first")), "nodes")
    reached = components(links(nodes.select("fp"), distance)).withColumnRenamed("node", "fp")
    labelled = nodes.join(reached, "fp", "left").select("fp", "first", F.coalesce("label", "fp").alias("label"))
    named = labelled.groupBy("label").agg(F.min("first").alias("least"))
    return stage(labelled.join(named, "label").select("fp", "least"), "classes")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``distance`` differing bits, the document's own included. Exact copies
    share a fingerprint and meet as one node. Null and empty texts share
    fingerprint 0. Repeated rows come back repeated; a null ``doc_id`` joins a
    group without naming it. Other columns are left out.
    """
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    classes = _least_of_groups(prints, F.col("doc_id"), distance)
    return prints.join(classes, "fp").select("doc_id", "fp", F.col("least").alias("component_id"))


def first_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group; all columns are kept.

    It is the one with the lowest ``doc_id``, or any where none has a ``doc_id``. Rows equal
    in id and text are one document and stay together; rows without a ``doc_id`` are
    documents of their own, so one of those with equal texts stays at most.
    """
    known = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = stage(fingerprints(known, shingle, ("doc_id", "text_hash")), "fingerprints")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    others = prints.join(_least_of_groups(prints, place, distance), "fp").where(place != F.col("least")).select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    unnamed = rows.where("own_id is null").groupBy("own_hash").agg(F.first("row").alias("row")).select("row", F.col("row.doc_id").alias("own_id"), "own_hash")
    rows = rows.where("own_id is not null").unionAll(unnamed)
    left = rows.join(others, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left_anti")
    return left.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
