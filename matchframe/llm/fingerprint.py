"""Fingerprints of documents by consistent weighted sampling.

A document is a bag of words weighted by how often they occur. As the weights are
whole numbers, the first, second and every later occurrence of a word count as
elements of their own. Each element draws a value for each sample from its hash, and
the one with the least value is the document's sample. Two documents agree on a sample
with a probability equal to their generalised Jaccard similarity (the sum of the lower
weights over the sum of the higher ones), so the share of equal samples estimates it,
however unequal the weights are. All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.common import let, read, stage

SAMPLES = 64
MARK_BITS = 24


def word_counts(text: Column) -> Column:
    """The hash of each distinct word of a text (``word``) and how often it occurs (``n``).

    Words are counted within their own text, so a task holds the words of one text at a time
    and never those of all its texts together.
    """
    words = F.array_remove(F.split(F.translate(F.lower(text), "\n\t\r", "   "), " "), "")

    def runs(hashes: Column) -> Column:
        """Equal hashes stand side by side: each run of them is one word."""
        size = F.size(hashes)
        starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (hashes[i] != F.get(hashes, i - 1)))
        return let(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            hashes[i].alias("word"), (F.coalesce(F.get(at, k + 1), size) - i).cast("bigint").alias("n"))))

    return let(F.sort_array(F.transform(words, lambda word: F.xxhash64(word))), lambda hashes: F.when(F.size(hashes) > 0, runs(hashes)))


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the ``samples`` (array of int) of each text that has a word.

    Words are divided by white space and case is ignored. ``keys`` must tell the rows
    apart; rows already partitioned by some of them are not shuffled.
    """
    counts = texts.select(*keys, F.inline(word_counts(F.col(text))))
    each = counts.select(*keys, "word", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("nth")).select(*keys, F.xxhash64("word", "nth").alias("element"))
    drawn = [F.xxhash64(F.col("element").bitwiseXOR(F.xxhash64(F.lit(k)))) for k in range(SAMPLES)]
    least = each.groupBy(*keys).agg(*[F.min(value).alias(f"s{k}") for k, value in enumerate(drawn)])
    marks = F.array(*[F.col(f"s{k}").bitwiseAND(F.lit((1 << MARK_BITS) - 1)).cast("int") for k in range(SAMPLES)])
    return least.select(*keys, marks.alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; two texts without words are alike, one such text is like no other."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(float(SAMPLES))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(same)


def as_text(samples: Column) -> Column:
    """Six hex digits per sample; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(samples, lambda x: F.lower(F.lpad(F.hex(x), MARK_BITS // 4, "0"))), ""), F.lit(""))


def following(docs: DataFrame) -> DataFrame:
    """Each distinct ``doc_id`` with the next one in ascending order (``next_id``) and its text's length ``n``.

    The last meets the first. Only ids and lengths move: they are range-partitioned and
    looked up within each part; the parts' ends meet through a table of one row per part.
    """
    ids = docs.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n"))
    parts = stage(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    firsts = parts.groupBy("part").agg(F.min("doc_id").alias("first"))
    onward = F.lead("first").over(Window.partitionBy(F.lit(0)).orderBy("part"))  # as many rows as partitions
    firsts = firsts.select("part", onward.alias("after"), F.min("first").over(Window.partitionBy(F.lit(0))).alias("lowest"))
    later = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    found = parts.select("doc_id", "n", "part", later.alias("later")).join(F.broadcast(firsts), "part")
    return stage(found.select("doc_id", "n", F.coalesce("later", "after", "lowest").alias("next_id")), "order")


def with_edits(docs: DataFrame) -> DataFrame:
    """Each document beside an edited text: its second half gives way to the start of the next document.

    Returns ``doc_id``, ``next_id``, ``text`` and ``edited``. The texts are shuffled once; only
    the part that another document takes over travels again.
    """
    order = following(docs)
    texts = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    takers = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("taker"), F.floor(F.col("n") / 2).cast("int").alias("half"))
    heads = texts.join(takers, "doc_id").select(F.col("taker").alias("doc_id"), F.expr("substring(text, 1, half)").alias("head"))
    both = texts.join(heads, "doc_id").join(order.select("doc_id", "next_id"), "doc_id").withColumn("half", F.floor(F.char_length("text") / 2).cast("int"))
    edited = F.expr("concat(substring(text, 1, char_length(text) - half), substring(head, 1, half))")
    return both.select("doc_id", "next_id", "text", edited.alias("edited"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are to each other and to the next document.

    Null texts count as empty. A ``doc_id`` that occurs more than once is one document with
    the greatest of its texts; rows without a ``doc_id`` are left out, as are other columns.
    """
    pairs = with_edits(docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    facts = pairs.select("doc_id", "next_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    sides = F.explode(F.array(*[F.struct(F.lit(k).alias("side"), F.col(c).alias("words")) for k, c in enumerate(("text", "edited"))]))
    drawn = fingerprints(pairs.select("doc_id", sides.alias("s")).select("doc_id", "s.*"), ["doc_id", "side"], "words")
    by_doc = drawn.groupBy("doc_id").agg(*[F.max(F.when(F.col("side") == k, F.col("samples"))).alias(c) for k, c in enumerate(("own", "edited"))])
    prints = stage(facts.join(by_doc, "doc_id", "left"), "fingerprints")
    after = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return prints.join(after, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return compare_edits(read(spark, root, "documents"))
