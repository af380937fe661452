"""Validation as table-wide rules, and the quarantine table.

Each rule is a ``(broken, name)`` pair. A rule whose input is null evaluates to
null and so counts as kept; required fields carry their own null rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARANTINE_COLUMNS = ["entity", "record_key", "errors"]


def errors_of(*rules: tuple[Column, str]) -> Column:
    """Sorted distinct names of the broken rules (empty when the row is valid)."""
    return F.array_sort(F.array_distinct(F.array_compact(
        F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for bad, name in rules])
    )))


def rejects(df: DataFrame, entity: str, key: Column, path: Column | None = None) -> DataFrame:
    """Rows of ``df`` with errors, as quarantine rows of one stage; ``path`` is the file of a rejected body."""
    return df.where(F.size("errors") > 0).select(
        F.lit(entity).alias("entity"), key.cast("string").alias("record_key"), "errors",
        (F.lit(None) if path is None else path).cast("string").alias("path"),
    )


def key_text(*cols: str) -> Column:
    """A record key as text: the key columns joined by ``_``."""
    return F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def newest_verdicts(log: DataFrame) -> DataFrame:
    """The records that are rejected now: those whose newest verdict names a broken rule."""
    last = log.groupBy("entity", "record_key").agg(F.max_by("errors", "load").alias("errors"), F.max_by("path", "load").alias("path"))
    return last.where(F.size("errors") > 0)


def quarantine(parts: list[DataFrame]) -> DataFrame:
    """One row per rejected record and stage, with every rule it broke."""
    allrows = reduce(DataFrame.unionByName, parts)
    return allrows.groupBy("entity", "record_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("errors")))).alias("errors"), F.min("path").alias("path")
    )
