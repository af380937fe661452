"""Mine phrases whose words belong together, by set-oriented relational mining.

The relation of occurrences is kept sorted by piece and position. Groups that are too rare
are taken out of it before it is merge-joined with itself at the next position, which
gives the occurrences of the next length. Occurrences never travel: only group counts do,
added up in each task first.

In storage the sorted relation is plain text: a row holds a text's words in order, and a full stop
stands wherever the words beside it are no neighbours. Joining neighbours is then one pass over it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import read, stage

BETWEEN_PIECES = r"[.,;:!?\n-\r]+"
BUCKET = 32768  # bits in each value of Spark's bitmap functions
OCCURRENCES = "lang string, words string"


def portions(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows with about ``most_bytes`` of text, which bounds the memory of a task."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def occurrences(docs: DataFrame) -> DataFrame:
    """Word occurrences of every text, as ``words`` with a full stop after each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            text = pc.replace_substring_regex(pc.ascii_lower(batch["text"]), pattern=BETWEEN_PIECES, replacement=" . ")
            yield pa.RecordBatch.from_arrays([batch["lang"], pc.binary_join_element_wise(text, ".", " ")], ["lang", "words"])

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, OCCURRENCES)


class Groups:
    """The phrases of ``size`` words in a batch of the relation, grouped by language and words."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch["words"]))
        self.ends, self.words = words.offsets.to_numpy(), words.flatten()
        coded = self.words.dictionary_encode()
        ids, n_words = coded.indices.to_numpy(), len(coded.dictionary)
        stop = coded.dictionary.index(".").as_py()
        # Every text ends with a full stop, so no phrase reaches into the next one.
        inside = ids != stop
        for k in range(1, size):
            inside[:-k] &= ids[k:] != stop
        self.at = np.flatnonzero(inside)
        text = np.repeat(np.arange(len(batch)), np.diff(self.ends))[self.at]
        lang = batch["lang"].dictionary_encode()
        code, n = lang.indices.to_numpy().astype(np.int64)[text], len(lang.dictionary)
        for k in range(size):
            if n * n_words >= 2**62:  # number the groups so far anew
                _, code = np.unique(code, return_inverse=True)
                n = len(code)
            code, n = code * n_words + ids[self.at + k], n * n_words
        _, first, self.group, self.counts = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        self.lang = batch["lang"].take(pa.array(text[first]))
        parts = [self.words.take(pa.array(self.at[first] + k)) for k in range(size)]
        self.phrases = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]


def count_groups(found: DataFrame, size: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, the occurrences of each phrase of ``size`` words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "words"):
            g = Groups(batch, size)
            yield pa.RecordBatch.from_arrays([g.lang, g.phrases, pa.array(g.counts, pa.int64())], ["lang", "phrase", "f"])

    return found.mapInArrow(counted, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def marks(groups: DataFrame, most_bits: int) -> Broadcast:
    """A bitmap in which every one of ``groups`` has its bit set.

    It has sixteen bits for each group and never more than ``most_bits`` (a power of two), so its size is bounded. Where
    bits are shared, some rare groups stay in the relation; they are counted and then left out.
    """
    bits = min(most_bits, BUCKET << max(0, math.ceil(math.log2((16 * groups.count() + 1) / BUCKET))))
    place = F.pmod(F.xxhash64(F.concat_ws("\0", "lang", "phrase")), F.lit(bits)) + 1
    rows = groups.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((bits // BUCKET, BUCKET // 8), dtype=np.uint8)
    for row in rows:
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return groups.sparkSession.sparkContext.broadcast(bitmap.ravel())


def extend(found: DataFrame, size: int, frequent: Broadcast) -> DataFrame:
    """The relation for phrases of one word more than ``size``: runs in which every phrase of ``size`` words is marked."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = frequent.value
        for batch in portions(batches, "words"):
            g = Groups(batch, size)
            keys = pc.binary_join_element_wise(g.lang, g.phrases, "\0").cast(pa.binary()).to_pylist()
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, keys, repeat(42)), np.uint64, len(keys))
            place = hashes % np.uint64(len(bitmap) * 8)
            marked = (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = g.at[marked[g.group]]
            # Marked phrases at successive positions join into one run; those alone have no neighbour to join.
            first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            n = np.diff(first, append=len(at))
            start, length = at[first[n > 1]], n[n > 1] + size - 1
            ends = np.cumsum(length + 1)
            # Each run is followed by a full stop: the last word of its text's own row is one.
            order = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length - 1, length + 1) + np.repeat(start, length + 1)
            text = np.searchsorted(g.ends, start, side="right") - 1
            order[ends - 1] = g.ends[text + 1] - 1
            per_text = np.bincount(text, weights=length + 1, minlength=len(batch)).astype(np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32())
            runs = pc.binary_join(pa.ListArray.from_arrays(offsets, g.words.take(pa.array(order))), " ")
            held = pa.array(per_text > 0)
            yield pa.RecordBatch.from_arrays([batch["lang"].filter(held), runs.filter(held)], ["lang", "words"])

    return found.mapInArrow(joined, OCCURRENCES)


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, most_bits: int = 2**28) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and the word totals.

    The first table has ``lang``, ``phrase``, ``size`` and ``f``, the second ``lang`` and ``n``.
    """
    found = stage(occurrences(docs), "occurrences")
    words = stage(count_groups(found, 1), "words")
    counts = [words.where(F.col("f") >= least)]
    for size in range(2, longest + 1):
        found = stage(extend(found, size - 1, marks(counts[-1], most_bits)), "occurrences")
        counts.append(stage(count_groups(found, size).where(F.col("f") >= least), "phrases"))
    sized = [c.select("lang", "phrase", F.lit(k + 1).alias("size"), "f") for k, c in enumerate(counts)]
    return reduce(DataFrame.unionAll, sized), words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50) -> DataFrame:
    """Phrases of two to ``longest`` words with their association score, by language.

    ``lang``, ``phrase``, ``size``, its occurrences ``a``, those of its two parts ``l`` and ``r``, all word
    occurrences ``n`` and ``score``, a million times a*a / (l*r). The cut with the lowest score counts, the first of
    equal ones. A phrase goes where a longer one of at least ``least`` occurrences holds it and has
    ``absorbed`` percent of its occurrences or more.

    A-Z count as a-z. Null texts are empty and have no words; a null language is ``und``. Repeated rows count
    as often as they come; other columns are left out, and an empty table gives an empty one.
    """
    counts, totals = count_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    part = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    several = counts.where("size > 1").withColumnRenamed("f", "a")

    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", part(1, F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("size") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    held = several.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = best.join(held, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * absorbed, F.lit(True)))
    return alone.join(totals, "lang").select("lang", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def best_of_each(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` collocations of each language, with their ``rank``.

    Shares of a language are ranked first, so no task ever sorts a whole language.
    """
    order = "order by score desc, a desc, phrase"
    share = f"row_number() over (partition by lang, pmod(xxhash64(phrase), 64) {order})"
    first = found.withColumn("place", F.expr(share)).where(F.col("place") <= most).drop("place")
    return first.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})")).where(F.col("rank") <= most)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    best = best_of_each(collocations(read(spark, root, "documents")), 2000)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
