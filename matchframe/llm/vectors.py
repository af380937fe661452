"""Near-duplicate embeddings, found with spherical-cap filters.

Random product codes give a large set of directions: each direction joins one code word
from every block of dimensions. A vector belongs to all directions that lie nearly as close as
its best one, and list decoding finds these without looking at the others. Vectors that
share a direction are compared exactly, so no pair below the threshold is ever linked.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import read, stage
from matchframe.llm.simhash import _groups, components

BLOCKS = 3  # blocks of dimensions in each code


@lru_cache(maxsize=8)
def codes(dims: int, words: int, n_codes: int = 4) -> list[list[np.ndarray]]:
    """``n_codes`` random product codes of ``words`` code words in each block, the same ones in every task."""
    rng = np.random.default_rng([dims, words])
    made = []
    for _ in range(n_codes):
        turned = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        blocks = [turned[:, part] for part in np.array_split(np.arange(dims), BLOCKS)]
        drawn = [rng.normal(size=(part.shape[1], words)) for part in blocks]
        made.append([part @ (x / np.maximum(np.linalg.norm(x, axis=0), 1e-300)) / math.sqrt(BLOCKS) for part, x in zip(blocks, drawn)])
    return made


def decode(units: np.ndarray, words: int, cap: float = 0.16) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``units`` and the directions they belong to, as two columns sorted by row.

    A direction counts if its inner product with the vector falls short of the best one by at most ``cap``
    over the root of the dimensions. Block after block, only beginnings that can still do so are kept.
    """
    most = cap / math.sqrt(units.shape[1])
    rows, directions = [], []
    for number, code in enumerate(codes(units.shape[1], words)):
        row, short, direction = np.arange(len(units)), np.zeros(len(units)), np.full(len(units), number)
        for block in code:
            near = units @ block
            total = short[:, None] + (near.max(axis=1, keepdims=True) - near)[row]
            i, word = np.nonzero(total <= most)
            row, short, direction = row[i], total[i, word], direction[i] * words + word
        rows.append(row)
        directions.append(direction)
    row, direction = np.concatenate(rows), np.concatenate(directions)
    order = np.lexsort([direction, row])
    return row[order], direction[order]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny and huge components stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def met_before(a: np.ndarray, b: np.ndarray, direction: int, words: int) -> np.ndarray:
    """Which pairs of a row of ``a`` and one of ``b`` share a direction of a lower number as well."""
    (row_a, dir_a), (row_b, dir_b) = (decode(x, words) for x in (a, b))
    both = np.intersect1d(dir_a, dir_b)
    both = both[both < direction]
    seen = np.zeros((len(a), len(b)), dtype=bool)
    for start in range(0, len(both), 2048):
        part = both[start : start + 2048]
        marks = []
        for rows, dirs, n in ((row_a, dir_a, len(a)), (row_b, dir_b, len(b))):
            slot = np.minimum(np.searchsorted(part, dirs), len(part) - 1)
            held = part[slot] == dirs
            mark = np.zeros((n, len(part)), dtype=np.float32)
            mark[rows[held], slot[held]] = 1
            marks.append(mark)
        seen |= marks[0] @ marks[1].T > 0
    return seen


def compare(rows: pd.DataFrame, words: int, least: float) -> pd.DataFrame:
    """Links inside one bucket: each linked ``node``, its links ``n`` here and the lowest node it reaches (``root``)."""
    units = unit_rows(rows.embedding)
    part, node, copies = (rows[c].to_numpy() for c in ("part", "node", "copies"))
    low, high = rows.low.iloc[0], rows.high.iloc[0]
    a = np.flatnonzero(part == low)
    b = a if low == high else np.flatnonzero(part == high)
    near = units[a] @ units[b].T >= least
    if a is b:
        np.fill_diagonal(near, False)
    if near.any():
        # A pair that shares several directions counts in the first one alone.
        near &= ~met_before(units[a], units[b], rows.direction.iloc[0], words)
    x, y = np.nonzero(near)
    order = np.argsort(node)
    place = np.empty(len(node), int)
    place[order] = np.arange(len(node))
    root = node[order][_groups(len(node), place[a[x]], place[b[y]])][place]
    n = np.zeros(len(node), np.int64)
    n[a] += near @ copies[b]
    if a is not b:
        n[b] += copies[a] @ near
    return pd.DataFrame({"node": node, "n": n, "root": root})[n > 0]


def links(nodes: DataFrame, least: float, bucket: int = 1000, task_rows: int = 20_000) -> DataFrame:
    """``node``, ``n`` and ``root`` for every place where a node was linked (see :func:`compare`).

    ``nodes`` holds distinct vectors with their number of ``copies``. Buckets of one vector go before any vector
    travels; large ones are split into parts, and every two parts are compared in a bucket of their own.
    """
    words = max(32, math.ceil((10 * nodes.count()) ** (1 / BLOCKS)))
    kind = ["label", "dims"]

    def directions(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            row, direction = decode(unit_rows(same), words)
            parts = np.split(direction, np.searchsorted(row, np.arange(1, len(same))))
            for k, part in zip(same.index, parts):
                out[k] = part
        return out

    member = nodes.select("node", *kind, F.explode(F.pandas_udf(directions, "array<bigint>")("embedding")).alias("direction"))
    member = stage(member, "directions")
    sizes = member.groupBy(*kind, "direction").count().where("count > 1")
    parts = F.ceil(F.col("count") / bucket).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    sent = member.join(sizes, [*kind, "direction"]).select("node", *kind, "direction", own.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    sent = stage(sent.select("node", *kind, "direction", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")), "buckets")
    slots = sent.count() // task_rows + 1
    key = [*kind, "direction", "low", "high"]
    rows = sent.join(nodes.select("node", "embedding", "copies"), "node").withColumn("slot", F.pmod(F.xxhash64(*key), F.lit(slots)))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = [compare(bucket, words, least) for _, bucket in rows.groupby(key) if len(bucket) > 1]
        return pd.concat(found) if found else pd.DataFrame({"node": [], "n": [], "root": []}, dtype="int64")

    return rows.groupBy("slot").applyInPandas(compared, "node bigint, n bigint, root bigint")


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null, not zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    Rows are linked if they have the same ``label`` and number of dimensions and the cosine of their
    ``embedding`` is at least ``least``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable. Equal vectors are compared once and count as often as they come. A pair at the
    threshold itself is missed about once in a hundred times, closer ones hardly ever.

    Rows without a label and vectors that are null, zero or not finite link with nothing. Repeated rows are
    linked with each other; a null ``vec_id`` joins a group without naming it. Other columns are left out.
    """
    usable = F.col("label").isNotNull() & comparable(F.col("embedding"))
    # Two hashes of 96 bits in all stand for label and vector, so vectors travel once only.
    keyed = rows.select("vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("h1"), F.hash("embedding", "label").alias("h2"))
    nodes = keyed.where(usable).groupBy("h1", "h2").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"))
    nodes = stage(nodes.select(F.monotonically_increasing_id().alias("node"), "*", F.size("embedding").alias("dims")), "vectors")
    found = stage(links(nodes, least), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    reached = components(found.where("root <> node").select(F.col("root").alias("a"), F.col("node").alias("b")).distinct())
    known = nodes.select("node", "h1", "h2", "copies", "first").join(counts, "node", "left").join(reached, "node", "left")
    known = stage(known.select("h1", "h2", "first", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("label", "node").alias("group")), "vector-groups")
    named = known.groupBy("group").agg(F.min("first").alias("component_id"))
    known = known.join(named, "group").select("h1", "h2", "n_links", "component_id")
    return keyed.select("vec_id", "h1", "h2").join(known, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    found = near_vectors(read(spark, root, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
