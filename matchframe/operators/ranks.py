"""Ranks over a whole table, however long it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.sinks.tables import stage


def numbered(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with every row's place in ``order``, from 1.

    A window over the whole table would sort it in one task. Here each task sorts one range of
    the order, and a row's place is its place in the range after the sizes of the ranges before it.
    ``order`` has to tell all rows apart; rows that tie share a range and are numbered in any order.
    The sorted rows are written once, as ranges drawn anew might have other bounds.
    """
    # The id of a row is its task's number, shifted by 33 bits, plus its place in the task.
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranges = stage(ranges, "ranges").withColumn("_range", F.shiftright("_at", 33))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))  # one row per task
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, place).drop("_range", "_at", "_before")


def top(df: DataFrame, order: list[Column], limit: int | None, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` with their ranks, or all rows (the rank is a bigint then)."""
    if not limit:
        return numbered(df, order, name)
    return df.orderBy(*order).limit(limit).withColumn(name, F.row_number().over(Window.orderBy(*order)))
