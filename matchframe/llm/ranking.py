"""Ranked lexical search: the best documents for every query, exactly.

Documents are indexed once for the words that queries use. Each task then answers all
queries over its share of the index. The short posting lists of a query are added up first,
list by list. Their sums act as one more list with a known bound, and this list and the
long ones are walked in document order, skipping documents that cannot reach the best found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import read, stage
from matchframe.llm.decontaminate import split_words


def index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of words ``n``, and the ``terms`` of the vocabulary with their ``counts``.

    The vocabulary is that of one block of queries, whose size is checked before.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            n, ends, terms, counts = [], [0], [], []
            for text in batch["text"].to_pylist():
                words = split_words(text)
                held = Counter(map(get, words))
                held.pop(None, None)
                n.append(len(words))
                terms += held.keys()
                counts += held.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(indexed, f"doc_id {kind}, n bigint, terms array<int>, counts array<int>")


class Best:
    """The best ``k`` documents of one query so far; of equal scores, lower places come first."""

    def __init__(self, k: int):
        self.k, self.scores, self.places = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        """The least score that may still get in."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def offer(self, places: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bar
        places, scores = np.concatenate([self.places, places[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort([places, -scores])[: self.k]
        self.places, self.scores = places[order], scores[order]


def search(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, best: Best, short: int, width: int) -> None:
    """Offer ``best`` every document of a query's posting lists that can still get in.

    Each list holds ascending places and what its term adds there. Lists of up to ``short``
    postings in all are summed at once; the rest is walked in windows of ``width`` places.
    """
    lists = sorted((x for x in lists if len(x[0])), key=lambda x: len(x[0]))
    summed = int(np.searchsorted(np.cumsum([len(p) for p, _ in lists]), short, side="right"))
    if summed > 1:
        places, where = np.unique(np.concatenate([p for p, _ in lists[:summed]]), return_inverse=True)
        sums = np.zeros(len(places), np.int64)
        np.add.at(sums, where, np.concatenate([s for _, s in lists[:summed]]))
        lists = [(places, sums), *lists[summed:]]
    # Lists whose bounds together stay below the bar bring up no document of their own.
    lists.sort(key=lambda x: x[1].max())
    bounds = np.cumsum([s.max() for _, s in lists])
    total = np.zeros(width, np.int64)
    for start in range(0, n_docs, width):
        leading = int(np.searchsorted(bounds, best.bar))
        if leading == len(lists):
            return
        total[:] = 0
        for places, scores in lists[leading:]:
            a, b = np.searchsorted(places, (start, start + width))
            total[places[a:b] - start] += scores[a:b]
        # The others are only looked up for documents that they can still lift over the bar.
        found = np.flatnonzero(total)
        for k in range(leading - 1, -1, -1):
            found = found[total[found] + bounds[k] >= best.bar]
            if not len(found):
                break
            places, scores = lists[k]
            slot = np.minimum(np.searchsorted(places, found + start), len(places) - 1)
            total[found] += np.where(places[slot] == found + start, scores[slot], 0)
        best.offer(found + start, total[found])


def rank(docs: DataFrame, queries: DataFrame, k: int = 50, block_chars: int = 5_000_000) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    The score is BM25 in whole numbers: each distinct query word adds its weight, floor(1000 ln((2N+2)/(2df+1))),
    times a saturated count, with longer documents discounted. Only rows that share a word of some weight
    with the query count. Equal scores are ranked by ``doc_id``, rows without one last.

    Query rows that share an ``item_id``, null included, are one query with all their words. Null texts have
    no words. Repeated rows are ranked as often as they come; other columns are left out.

    Query words travel to every task, so their size is checked: queries of over ``block_chars``
    characters are split into blocks, each answered over all documents.
    """
    queries = stage(queries.select("item_id", "text").distinct(), "queries")
    blocks = math.ceil((queries.agg(F.sum(F.char_length("text"))).first()[0] or 0) / block_chars) or 1
    found = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        part = answer(docs, some, k)
        found = part if found is None else found.unionAll(part)
    return found


def answer(docs: DataFrame, queries: DataFrame, k: int, short_share: int = 16, width: int = 4096, chunk: int = 4_000_000) -> DataFrame:
    """The ranking of one block of queries. A task holds at most about ``chunk`` postings at a time."""
    context = docs.sparkSession.sparkContext
    vocabulary: dict[bytes, int] = {}
    words: dict = {}
    for item, text in queries.collect():
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in split_words(text)]
        words[item] = sorted({*words.get(item, []), *ids})
    items = list(words)
    held = stage(index(docs, vocabulary), "index")
    all_docs, all_words = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each word of the block of queries.
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * all_docs + 2) / (2 * df + 1)))
    asked = context.broadcast((weights, [words[item] for item in items]))

    def postings(batches: list[pa.RecordBatch], weights: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Ids in order, then postings sorted by term and place: where each term begins, places, gains."""
        table = pa.Table.from_batches(batches).combine_chunks()
        table = table.take(pc.sort_indices(table["doc_id"]))
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        place = np.repeat(np.arange(len(table)), pc.list_value_length(terms).to_numpy())
        length = np.array([50 + 50 * n * all_docs // all_words for n in table["n"].to_pylist()], np.int64)
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[place]))
        order = np.argsort(term, kind="stable")
        return table["doc_id"].combine_chunks(), np.searchsorted(term[order], np.arange(len(weights) + 1)), place[order], gain[order]

    def results(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        weights, queries = asked.value
        ids, begins, places, gains = postings(waiting, weights)
        found = []
        for number, terms in enumerate(queries):
            best = Best(k)
            lists = [(places[begins[t] : begins[t + 1]], gains[begins[t] : begins[t + 1]]) for t in terms if weights[t]]
            search(lists, len(ids), best, len(ids) // short_share, width)
            found.append((np.full(len(best.places), number), best.places, best.scores))
        item, place, score = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), ids.take(pa.array(place)), pa.array(score)], ["item", "doc_id", "score"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch["terms"].flatten()) + len(batch)
            if size >= chunk:
                yield results(waiting)
                waiting, size = [], 0
        if waiting:
            yield results(waiting)

    kind = docs.schema["doc_id"].dataType.simpleString()
    local = held.where(F.size("terms") > 0).mapInArrow(answered, f"item int, doc_id {kind}, score bigint")
    # Shares are ranked first, so the last ranking of a query sees a bounded number of rows.
    for keys in ("item, pmod(xxhash64(doc_id), 64)", "item"):
        local = local.withColumn("rank", F.expr(f"row_number() over (partition by {keys} order by score desc, doc_id asc nulls last)")).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(n, item) for n, item in enumerate(items)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return local.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return rank(read(spark, root, "documents"), read(spark, root, "benchmark"))
