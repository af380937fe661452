"""Helpers shared by the corpus jobs: reading, staging, bounded samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import new_work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A corpus table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    The copy survives a lost executor, cuts the lineage of loops and gives
    later joins the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fold(key: Column, n: int) -> Column:
    """Which of ``n`` folds a row belongs to: crc32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % n


def first_by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, the same ones for the same table: lowest key hashes first."""
    return df.orderBy(F.xxhash64(key), key).limit(n)
