"""Remove passages that were seen before, by overlapping three-line windows.

Every run of three consecutive lines is hashed. Where a run occurs more than once
in the corpus, its first occurrence stays and the lines of the later ones go.
All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import let, read, stage


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_windows(docs: DataFrame, size: int = 3) -> DataFrame:
    """One row per run of ``size`` non-blank lines: the row's key, the line numbers and two hashes.

    The key is ``doc_id`` with a hash of the text, so a ``doc_id`` that occurs with
    different texts does no harm. Spaces, tabs and carriage returns round a line are ignored.
    """

    def hashed(lines: Column, at: Column) -> Column:
        # Two independent 64-bit hashes: among very many runs one alone would meet by chance.
        run = F.array_join(F.transform(at, lambda i: F.get(lines, i)), "\n")
        return let(run, lambda r: F.struct(at.alias("at"), F.xxhash64(r).alias("h1"), F.xxhash64(F.lit(1), r).alias("h2")))

    def runs(lines: Column, filled: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(filled) - (size - 1))
        return F.when(F.size(filled) >= size, F.transform(starts, lambda k: let(F.slice(filled, k, size), lambda at: hashed(lines, at))))

    def found(lines: Column) -> Column:
        return let(F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i) != ""), lambda filled: runs(lines, filled))

    each = F.explode(let(F.transform(_lines(F.col("text")), lambda line: F.trim(line, F.lit(" \t\r"))), found))
    return docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), each.alias("run")).select("doc_id", "text_hash", "run.*")


def repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """Numbers of the lines to remove (``gone``) for each document that has any.

    First means lowest ``doc_id``, then earliest line. Every line that a later occurrence
    of a run holds goes, also where another run has its first occurrence. The earliest
    occurrence of a line is never among them, as each run that holds it there is new, so
    no distinct line is lost.
    """
    place = F.struct("doc_id", "text_hash", "at")
    windows = stage(line_windows(docs, size), "line-windows")
    seen = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    again = stage(seen.where("n > 1").select("h1", "h2", "first"), "repeated-lines")
    later = windows.join(again, ["h1", "h2"]).where(place != F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("gone"))


def remove_repeated_lines(docs: DataFrame, size: int = 3, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with the lines of repeated runs taken out of ``text``; all columns are kept.

    Texts of fewer than ``size`` non-blank lines, null texts and blank lines stay as
    they are. Rows equal in id and text count as one occurrence and share its
    result. ``keep_emptied=False`` drops documents of which nothing but white space is left
    because every line was seen before.
    """
    gone = repeated_lines(docs, size).select(F.col("doc_id").alias("id"), "text_hash", "gone")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    both = rows.join(gone, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(let(_lines(F.col("row.text")), rest))
    cut = both.select("row", "gone", text.alias("text"))
    if not keep_emptied:
        cut = cut.where(F.col("gone").isNull() | (F.trim(F.translate("text", "\n\r\t", "   ")) != ""))
    return cut.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that an earlier document already has."""
    return remove_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
