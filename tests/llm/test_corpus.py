"""The corpus jobs against brute force, exact round trips and held-out accuracy.

All texts, ids, names and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matchframe.llm import decontaminate, fingerprint, language, licences, lines, packing, private, quality, simhash, tokencount

SCHEMA = "doc_id bigint, text string, samples string, found string, lang string"


def docs(spark, texts, start=0):
    """Documents with columns whose names clash with those the jobs use themselves."""
    return spark.createDataFrame([(start + k, t, "mine", "mine", None) for k, t in enumerate(texts)], SCHEMA)


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts with exact and near copies, a shared passage, and null, empty and odd ones."""
    rng = random.Random(5)
    shared = "\n".join(" ".join(words(rng, 9)) for _ in range(4))
    out = ["\n".join(" ".join(words(rng, rng.randint(3, 12))) for _ in range(rng.randint(1, 9))) for _ in range(30)]
    out += [out[3], out[3], out[4] + " end", f"{out[5]}\n{shared}", f"{shared}\n{out[6]}", f"x\n{shared}\ny"]
    return out + [None, "", " \n\t ", "a", "É ñ!", "x" * 5000, " ".join(["same"] * 3000), "q\n" * 12]


def test_simhash_groups_equal_brute_force(spark, texts):
    def slow(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [slow(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if bin(prints[a] ^ prints[b]).count("1") <= 4:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert [found[k].fp % 2**64 for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == group


def test_near_copies_go_by_row(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(words(rng, 80)) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, b.upper()), (None, a), (None, c), (None, c), (None, c.upper())]
    left = simhash.first_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.text.lower()) for r in left) == Counter([(1, a), (2, b), (None, c)])


@pytest.mark.parametrize("most", [50, 3000, 10**7])
def test_ball_hashing_finds_every_link(most):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(x) for x in rng.choice(64, k, replace=False))) for b in base[:20] for k in (1, 3, 4, 5)]
    fp = np.unique(np.concatenate([base, np.array(near, dtype=np.uint64)]))
    pairs = [p for x, y in simhash._meetings(np.arange(len(fp)), fp, np.full(len(fp), 2), 64, most * 100) for p in zip(x, y)]
    a, b = np.array(pairs).T
    everyone = np.argwhere(np.triu(np.bitwise_count(fp[:, None] ^ fp[None, :]) <= 4, 1)).T
    assert (simhash._groups(len(fp), a, b) == simhash._groups(len(fp), *everyone)).all()


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a bigint, b bigint")
    assert {r.node: r.label for r in simhash.components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(2)
    items = [" ".join(words(rng, n, "abc")) for n in (14, 25, 3, 1)] + ["", None, "Ünï 1x " * 6]
    made = [" ".join(words(rng, 30, "abc")) for _ in range(20)]
    made += [f"{made[0]}, {items[0].upper()}! {made[1]}", items[1][10:], items[6], None, "", items[2]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    cut = lambda t: decontaminate.WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    for block in (10**6, 40):  # in one block and in several
        found = {r.doc_id: r.found for r in decontaminate.find_passages(docs(spark, made), bench, block_chars=block).collect()}
        for k, text in enumerate(made):
            w, at, hit = cut(text), set(), set()
            for item, t in enumerate(items):
                i = cut(t)
                n = min(10, len(i))
                for a in range(len(i) - n + 1 if n else 0):
                    for b in range(len(w) - n + 1):
                        if w[b : b + n] == i[a : a + n]:
                            at.update(range(b, b + n))
                            hit.add(str(item))
            assert (found[k].n_words, found[k].hit_words, found[k]["items"]) == (len(w), sorted(at), sorted(hit))
    clean = decontaminate.clean(docs(spark, made), bench)
    assert clean.columns == SCHEMA.replace(",", "").split()[::2]
    assert {r.doc_id for r in clean.collect()} == {k for k in found if not found[k].hit_words}
    spans = decontaminate.clean(docs(spark, made), bench, "spans")
    assert all(not r.found.hit_words or len(r.found["items"]) for r in decontaminate.find_passages(spans, bench).collect())
    assert decontaminate.without_words("One, two; three. Four", {1, 2}) == "One, . Four"


def test_repeated_lines_equal_brute_force(spark, texts):
    # Copies that hold an older passage between lines of their own.
    passage = [f"passage {k}" for k in range(6)]
    texts = texts + ["\n".join(passage), *["\n".join(["before", *passage, "after"])] * 2]
    first, later = {}, defaultdict(set)
    for k, text in enumerate(texts):
        rows = [x.strip(" ") for x in text.split("\n")] if text is not None else []
        filled = [i for i, x in enumerate(rows) if x]
        for at in zip(filled, filled[1:], filled[2:]):
            if first.setdefault(tuple(rows[i] for i in at), (k, at)) != (k, at):
                later[k].update(at)
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs(spark, texts)).collect()}
    for k, text in enumerate(texts):
        assert found[k].text == (text if not later[k] else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in later[k]))
    assert [found[len(texts) - k].text for k in (3, 2, 1)] == [texts[-3], "before\nafter", ""]
    left = lambda some: {x.strip(" ") for t in some if t for x in t.split("\n")} - {""}
    assert left(r.text for r in found.values()) == left(texts)
    assert found[30].text == found[31].text == "" or len(texts[3].split("\n")) < 3
    assert found[0].samples == "mine"


def test_repeated_lines_ignore_outer_white_space(spark):
    made = ["item 1\nitem 2\nitem 3", "own\n item 1\t\r\n\t\r\nitem 2\r\nitem 3\r", "row 0\nrow 1\nrow 2\nrow 3\nrow 4"]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs(spark, made)).collect()}
    assert found == {0: made[0], 1: "own\n\t\r", 2: made[2]}


def test_packing_round_trip(spark, texts):
    file = packing.default_tokenizer()
    encoder = packing.Encoder(open(file, encoding="utf-8").read())
    ids = {k: encoder.ids(t or "") + b"\1\0\0\0" for k, t in enumerate(texts)}
    for size in (64, 2048):
        rows = packing.pack(docs(spark, texts), file, size=size).collect()
        pieces, rooms = defaultdict(list), defaultdict(list)
        for r in rows:
            raw = np.array(r.ids, dtype="<u4").tobytes()
            assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(raw) and r.doc_tokens == len(ids[r.doc_id]) // 4
            pieces[r.doc_id].append((r.start, raw))
            rooms[r.sequence_id].append((r.offset, r.length))
        assert {k: b"".join(x for _, x in sorted(p)) for k, p in pieces.items()} == ids
        for held in rooms.values():
            end = 0
            for offset, n in sorted(held):
                assert offset == end
                end += n
            assert end <= size and end & (end - 1) == 0


def test_encoder_equals_tokenizer():
    encoder = packing.Encoder(open(packing.default_tokenizer(), encoding="utf-8").read())
    for text in ("don't it's", "ÉTÉ İstanbul ẞ ΑΣ", "x\x1cy\x85z\xa0w", "<|endoftext|>a", "한국어 漢字123!!4a5", "ǅ ﬁ ² Ⅷ a_b", "é! ñoño, «Él»—foo…bar", "Ünïcødé ÿ"):
        assert encoder.encode(text) == encoder.ids(text)


def test_fingerprints_estimate_generalised_jaccard(spark):
    rng = random.Random(9)
    made = [" ".join(words(rng, 400, "abcdef")) for _ in range(40)]
    made = [x for t in made for x in (t, t[: len(t) * 3 // 4])] + [None, "", "one", "one"]
    rows = {r.doc_id: r for r in fingerprint.compare_edits(docs(spark, made)).collect()}
    bag = lambda t: Counter((t or "").lower().split())
    wrong = []
    for k, text in enumerate(made):
        text, after = text or "", made[(k + 1) % len(made)] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[k].n_chars == len(text)
        a, b = bag(text), bag(after)
        wrong.append(rows[k].near_next - (sum((a & b).values()) / sum((a | b).values()) if a or b else 1))
    assert abs(np.mean(wrong)) < 0.04 and np.sqrt(np.mean(np.square(wrong))) < 0.09
    assert rows[82].near_next == 1 and rows[82].fingerprint == rows[83].fingerprint != rows[81].fingerprint == ""


def test_fingerprints_weigh_frequent_words(spark):
    rare = [" ".join(f"{c}{k}" for k in range(500)) for c in "abc"]
    pairs = [(f"{'the ' * 500}{rare[0]}", f"{'the ' * 500}{rare[1]}"), (f"{'one ' * 1000}{rare[2]}", f"{'two ' * 1000}{rare[2]}")]
    made = fingerprint.fingerprints(docs(spark, [t for pair in pairs for t in pair]), ["doc_id"], "text")
    one, two = made.withColumnRenamed("samples", "a"), made.select((F.col("doc_id") - 1).alias("doc_id"), F.col("samples").alias("b"))
    found = {r.doc_id: r.near for r in one.join(two, "doc_id").select("doc_id", fingerprint.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert abs(found[0] - 1 / 3) < 0.15 and abs(found[2] - 1 / 5) < 0.15


def test_fingerprints_count_words_within_each_text(spark, texts):
    table = docs(spark, texts)
    counted = table.select("doc_id", F.inline(fingerprint.word_counts(F.col("text")))).collect()
    found = Counter({(r.doc_id, r.word): r.n for r in counted})
    hashed = lambda w: int.from_bytes(xxhash.xxh64_digest(w.encode(), 42), "big", signed=True)
    # Only these separate words, other than in str.split.
    parted = lambda t: (t or "").lower().translate(str.maketrans("\n\t\r", "   ")).split(" ")
    assert len(counted) == len(found) and found == Counter((k, hashed(w)) for k, t in enumerate(texts) for w in parted(t) if w)
    # No task collects the words of all its texts: rows are only ever grouped by document.
    plan = fingerprint.fingerprints(table, ["doc_id"], "text")._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"Aggregate\(keys?=\[([^]]*)\]", plan)
    assert grouped and all(re.fullmatch(r"doc_id#\d+L?", keys) for keys in grouped)


def test_token_counts_equal_best_segmentation(spark):
    vocabulary = {"▁": -3.0, "▁ab": -2.0, "a": -2.5, "b": -2.5, "ab": -3.0, "abc": -9.0, "c": -2.0}

    def slow(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + n * (-9.0 - 10), best[end - 1][1] - n)]
            ways += [(best[at][0] + vocabulary[word[at:end]], best[at][1] - 1) for at in range(end) if word[at:end] in vocabulary]
            best.append(max(ways))
        return -best[-1][1]

    trie, rng = tokencount.TrieCounter(vocabulary), random.Random(1)
    for word in words(rng, 500, "abcé") + ["abc" * 200]:
        assert trie[word] == trie[word] == slow("▁" + word)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert [(r.n_words, r.n_tokens > 0) for r in tokencount.count_tokens(docs(spark, ["the cat", None, ""]), model).collect()] == [(2, True), (0, False), (0, False)]


def test_licence_notices(spark):
    made = ["Text. Released under the MIT License. More", "licensed under the Apache License,\nVersion 2.0", "Licensed under CC BY-NC 4.0.", "He lost his driving licence.", "Licensed under the Foo License, Version 9.", None, ""]
    found = {(r.doc_id, r.licence) for r in licences.find_licences(docs(spark, made)).collect()}
    assert found == {(0, "MIT"), (1, "Apache-2.0"), (2, "CC-BY-NC-4.0")}


def test_licence_spellings(spark):
    made = ["Licensed under the Apache License 2.0.", "Released under the MIT Licence.", "Licenced under the Apache Licence, Version 2.0", "Licensed under the Apache License 1.1.", "This work is licensed under the GNU General Public Licence 3."]
    found = {(r.doc_id, r.licence) for r in licences.find_licences(docs(spark, made)).collect()}
    assert found == {(0, "Apache-2.0"), (1, "MIT"), (2, "Apache-2.0"), (4, "GPL-3.0")}


def test_surrogates(spark):
    mail, secret = "ann.lee@mail1.example.com", "0123456789abcdef" * 2
    made = [f"Write to {mail}, or +1 (202) 555-0143!", f"{mail.upper()} 10.0.0.7 key {secret}", "Mrs. Anna Smith met Госпожа Иванова.", "card 4111 1111 1111 1111", "nothing 1234 here", None, ""]
    made += [f"host 10.1.{k}.1" for k in range(200)]
    out = {r.doc_id: r.text for r in private.replace_private(docs(spark, made), "key").collect()}
    assert (out[4], out[5], out[6]) == (made[4], None, "")
    new = out[0].split()[2].rstrip(",")
    assert new != mail and "@" in new and new.upper() == out[1].split()[0].upper()
    assert secret not in out[1] and "10.0.0.7" not in out[1] and "4111" not in out[3] and len(out[3]) == len(made[3])
    assert out[2].startswith("Mrs. ") and "Smith" not in out[2] and "Иванова" not in out[2] and "Госпожа " in out[2]
    assert len({out[k] for k in range(7, 207)}) == 200
    again = {r.doc_id: r.text for r in private.replace_private(docs(spark, made), "key").collect()}
    assert again == out


def test_surrogates_link_mentions(spark):
    # Card and phone numbers and all names are made up for the test.
    made = ["4111 1111 1111 1111|4111111111111111|4111-1111-1111-1111", "+44 (20) 5555-0143|+44 20 5555 0143|+442055550143"]
    made += ["Mrs. Anna Smith|Mrs. Smith|Mr. Smith|Ms. Anna Jones", "|".join(f"Mr. {a}{b} Smith" for a in "BCDFGHKL" for b in ("a", "e", "i", "o", "u"))]
    out = {r.doc_id: r.text.split("|") for r in private.replace_private(docs(spark, made), "key").collect()}
    for k in (0, 1):
        digits = {"".join(c for c in x if c.isdigit()) for x in out[k]}
        assert len(digits) == 1 and digits != {"".join(c for c in made[k].split("|")[0] if c.isdigit())}
        assert ["".join("0" if c.isdigit() else c for c in x) for x in out[k]] == ["".join("0" if c.isdigit() else c for c in x) for x in made[k].split("|")]
    assert all(x.startswith("+44") for x in out[1])
    (_, anna, smith), jones = out[2][0].split(), out[2][3].split()
    assert out[2][1:3] == [f"Mrs. {smith}", f"Mr. {smith}"] and jones[1] == anna != "Anna" and jones[2] != smith != "Smith"
    assert len(set(out[3])) == 40 and all(x.endswith(f" {smith}") for x in out[3])


def test_language_sample_of_any_size():
    kept = lambda count: (language.last_hash(1000, count) + 2**63 + 1) / 2**64 * count
    assert [round(kept(n)) for n in (10, 1000, 10**6, 10**10, 10**13)] == [10, 1000, 1000, 1000, 1000]


def test_quality_and_language_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    marked = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    scored = [r for r in quality.score_documents(spark, root).collect() if r.held_out and r.doc_id in marked]
    assert np.mean([r.predicted == marked[r.doc_id] for r in scored]) > 0.93
    spoken = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = [r for r in language.identify_documents(spark, root).collect() if r.held_out]
    assert np.mean([r.lang_pred == spoken[r.doc_id] for r in found]) > 0.97


def test_empty_tables(spark):
    none = docs(spark, [])
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert quality.train(none, none) is None
    assert [r[0] for r in docs(spark, ["a", None]).select(quality.quality(F.col("text"), None)).collect()] == [0.5, 0.5]
    for job in (
        simhash.near_duplicates(none),
        simhash.first_of_each(none),
        lines.remove_repeated_lines(none),
        decontaminate.clean(none, bench),
        packing.pack(none, packing.default_tokenizer()),
        fingerprint.compare_edits(none),
        private.replace_private(none, "k"),
        licences.find_licences(none),
        language.identify(none, language.train(none)),
    ):
        assert job.count() == 0
    assert language.identify(docs(spark, ["a", "1", None]), language.train(none)).select("lang_pred").distinct().first()[0] == "und"
    assert decontaminate.clean(docs(spark, ["a b", None]), bench).count() == 2


def test_repeated_rows_stay(spark):
    twice = docs(spark, ["a b c d e", "f\ng\nh"]).unionAll(docs(spark, ["a b c d e", "f\ng\nh"]))
    assert simhash.first_of_each(twice).count() == 4
    assert {r.text for r in lines.remove_repeated_lines(twice).collect()} == {"a b c d e", "f\ng\nh"}
    assert private.replace_private(twice, "k").count() == decontaminate.find_passages(twice, spark.createDataFrame([(1, "z")], "item_id bigint, text string")).count() == 4


def test_prior_of_separable_scores():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(2, 1, 4000), rng.normal(-2, 1, 1000)
    assert math.isclose(quality.estimate_prior(good[:2000], np.concatenate([good[2000:], bad])), 2 / 3, abs_tol=0.06)
