"""Ranked search, vector links and collocations against brute force; all texts and vectors are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.llm import phrases, ranking, vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_ranking_equals_brute_force(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdeé1", k=3)) for _ in range(60)]
    made = [" ".join(rng.choices(names, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 60))) for _ in range(400)]
    made += [made[0], made[0], made[1].upper(), None, "", "...", "x" * 3000, " ".join(names * 50)]
    asked = {k: " ".join(rng.sample(names, rng.randint(1, 20))) for k in range(15)} | {15: made[0], 16: None, 17: "", 18: "nowhere"}
    bags = [Counter(TERM.findall(lowered(t))) for t in made]
    n_docs, n_words = sum(map(bool, bags)), sum(sum(b.values()) for b in bags)
    df = Counter(w for b in bags for w in b)
    want = {}
    for item, text in asked.items():
        scores = []
        for k, bag in enumerate(bags):
            m = 50 + 50 * sum(bag.values()) * n_docs // n_words
            gains = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m)) for w in set(TERM.findall(lowered(text))) if w in bag]
            scores.append((-sum(gains), k))
        want |= {(item, place + 1): (k, -s) for place, (s, k) in enumerate(sorted(x for x in scores if x[0])[:50])}
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").withColumn("score", F.lit("mine")).repartition(3)
    queries = spark.createDataFrame(list(asked.items()), "item_id bigint, text string").withColumn("rank", F.lit("mine"))
    for block_chars in (10**6, 300):
        found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranking.rank(docs, queries, block_chars=block_chars).collect()}
        assert found == want


@pytest.mark.parametrize("short, width", [(0, 7), (40, 16), (10**6, 64)])
def test_search_skips_nothing_that_counts(short, width):
    rng = np.random.default_rng(4)
    for _ in range(30):
        lists = [(np.flatnonzero(rng.random(200) < share), 0) for share in rng.random(8) ** 3]
        lists = [(places, rng.integers(1, 50, len(places))) for places, _ in lists]
        total = np.zeros(200, int)
        for places, scores in lists:
            total[places] += scores
        best = ranking.Best(10)
        ranking.search(lists, 200, best, short, width)
        want = sorted((-s, k) for k, s in enumerate(total) if s)[:10]
        assert [(-s, k) for s, k in zip(best.scores, best.places)] == want


def test_ranking_of_odd_rows(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b"), (2**60 + 1, "a b"), (1, "c")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(None, "a"), (None, "zz b"), (None, "a"), (5, "c c")], "item_id bigint, text string")
    found = sorted((r.item_id or 0, r["rank"], r.doc_id) for r in ranking.rank(docs, queries).collect())
    assert [x[2] for x in found] == [7, 7, 2**60 + 1, None, 1]
    assert ranking.rank(docs.limit(0), queries).count() == ranking.rank(docs, queries.limit(0)).count() == 0


def near(rng, base, cosine):
    """A unit vector at the given cosine to ``base``."""
    other = rng.normal(size=len(base))
    other -= other @ base * base
    return cosine * base + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def brute_links(rows, least=0.93):
    """Number of links and lowest id reachable for every row."""
    ok = [label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, label, v in rows]
    linked = {k: set() for k in range(len(rows))}
    for a in range(len(rows)):
        for b in range(a):
            if ok[a] and ok[b] and rows[a][1] == rows[b][1] and len(rows[a][2]) == len(rows[b][2]):
                x, y = np.array(rows[a][2]), np.array(rows[b][2])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    linked[a].add(b)
                    linked[b].add(a)
    group = {k: row[0] for k, row in enumerate(rows)}
    while True:
        new = {k: min([group[k], *(group[x] for x in linked[k])]) for k in group}
        if new == group:
            return {rows[k][0]: (len(linked[k]), group[k]) for k in group}
        group = new


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    unit = lambda n: (lambda x: x / np.linalg.norm(x))(rng.normal(size=n))
    made = [(k % 3, unit(64)) for k in range(150)]
    made += [(k % 3, near(rng, made[k][1], c) * 7) for k in range(60) for c in (0.9, 0.96, 0.99)]
    made += [(1, made[1][1])] * 5 + [(2, made[1][1])]
    made += [(0, near(rng, made[0][1], 0.985)) for _ in range(80)]
    made += [(0, unit(3)), (0, np.zeros(64)), (None, made[0][1])]
    rows = [(k, label, v.tolist()) for k, (label, v) in enumerate(made)]
    rows += [(len(rows) + k, 0, v) for k, v in enumerate([None, [], [math.nan] * 64, [None, *made[0][1][1:].tolist()], [math.inf, *made[0][1][1:].tolist()]])]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumn("node", F.lit("mine"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert found == brute_links(rows)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_split_buckets_count_each_pair_once(spark):
    rng = np.random.default_rng(2)
    base = near(rng, np.eye(32)[0], 0.5)
    rows = [(k, 1, near(rng, base, 0.99).tolist()) for k in range(90)]
    nodes = spark.createDataFrame([(k, label, v, 1 + k % 2, 32) for k, label, v in rows], "node bigint, label int, embedding array<double>, copies bigint, dims int")
    found = vectors.links(nodes, 0.93, bucket=20).groupBy("node").agg(F.sum("n").alias("n")).collect()
    assert {r.node: r.n for r in found} == {k: 135 - (1 + k % 2) for k in range(90)}


def test_recall_at_the_threshold():
    rng = np.random.default_rng(5)
    for dims in (64, 300):
        a = rng.normal(size=(500, dims))
        a /= np.linalg.norm(a, axis=1)[:, None]
        for cosine, least in ((0.93, 0.9), (0.97, 0.98)):
            b = np.array([near(rng, x, cosine) for x in a])
            held = [set(zip(*map(np.ndarray.tolist, vectors.decode(x, 100)))) for x in (a, b)]
            assert len({row for row, _ in held[0] & held[1]}) >= least * len(a)


def slow_collocations(rows, longest, least, absorbed):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = {}
    for lang, counts in f.items():
        wanted = [p for p, a in counts.items() if len(p) > 1 and a >= least]
        for p in wanted:
            a = counts[p]
            inside = (q for q in wanted if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q))))
            if all(100 * counts[q] < absorbed * a for q in inside):
                score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                out[lang, " ".join(p)] = (a, counts[p[:k]], counts[p[k:]], n[lang], score)
    return out


@pytest.mark.parametrize("longest, most_bits", [(3, 2**28), (4, 32768)])
def test_collocations_equal_brute_force(spark, longest, most_bits):
    rng = random.Random(8)
    draw = lambda: "".join(rng.choice(["ab", "Ab", "c", "É", "d\x1ce", "f", "g-h", "i", "j"]) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\r\n", " : "]) for _ in range(rng.randint(1, 60)))
    rows = [(rng.choice(["en", "fr", None]), draw()) for _ in range(120)]
    rows += [rows[0]] * 12 + [("en", None), (None, ""), ("xx", " . "), ("en", "long " * 4000), ("en", "c"), ("en", "f")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("mine"))
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(docs, longest=longest).collect()}
    assert found == slow_collocations(rows, longest, 10, 50)
    counts, _ = phrases.count_phrases(docs, longest, most_bits=most_bits)
    assert counts.where("f < 10").isEmpty()
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_first_phrases_of_each_language(spark):
    rows = [(lang, f"p{k}", k % 7, k % 3) for lang in ("en", "fr") for k in range(200)]
    best = phrases.best_of_each(spark.createDataFrame(rows, "lang string, phrase string, score bigint, a bigint"), 20)
    want = sorted(rows[:200], key=lambda r: (-r[2], -r[3], r[1]))[:20]
    assert [tuple(r)[:4] for r in best.where("lang = 'en'").orderBy("rank").collect()] == want
