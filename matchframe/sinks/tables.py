"""Reading and rewriting stored Parquet tables.

Stored tables are plain Parquet folders. A keyed merge never rewrites a whole
fact table: it rewrites only the partitions that the merged keys touch, using
Spark's dynamic partition overwrite. That overwrite goes partition by partition, so
the new contents are first written whole beside the table and a mark names the swap
until it is over: whoever opens the table after a stop finishes the swap first.
One job at a time may write to a table.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from matchframe.session import new_work_dir

# Large groups of partition values are divided by a hash of the row key. A part is numbered
# n + k: the k-th of n parts, n being a power of two, so parts of different divisions never mix.
PART = "part"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty table when absent.

    The schema is always given, so a partition value such as ``2024`` is never
    re-typed as an integer.
    """
    restore(spark, path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write of a table folder was committed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace a small unpartitioned table without ever being without a whole copy.

    The new rows are staged, then written beside the table, then over it. A write
    that stops halfway leaves either the old table or the copy beside it whole;
    :func:`restore` takes up the copy.
    """
    staged = stage(df, "overwrite")
    staged.write.mode("overwrite").parquet(f"{path}.next")
    staged.write.mode("overwrite").parquet(path)
    return staged


def restore(spark: SparkSession, path: str) -> None:
    """Finish what a stopped write has left undone, be it a replaced table or swapped partitions."""
    swap = read_mark(spark, path)
    if swap:
        swap_in(spark, path, json.loads(swap))
    elif not is_complete(spark, path) and is_complete(spark, f"{path}.next"):
        spark.read.parquet(f"{path}.next").write.mode("overwrite").parquet(path)


# --- partitioned tables ----------------------------------------------------


def _mark(spark: SparkSession, path: str):
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.swap")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()), mark


def read_mark(spark: SparkSession, path: str) -> str:
    """What the swap mark of a table says; nothing when no swap is under way."""
    fs, mark = _mark(spark, path)
    if not fs.exists(mark):
        return ""
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(fs.open(mark), "UTF-8")
    # A mark cut short was being written: its swap had either not begun or just ended.
    return text if text.endswith("}") else ""


def write_mark(spark: SparkSession, path: str, text: str) -> None:
    fs, mark = _mark(spark, path)
    out = fs.create(mark, True)
    out.write(bytearray(text.encode()))
    out.close()


def swap_in(spark: SparkSession, path: str, swap: dict) -> None:
    """Overwrite the partitions of a table that are ready beside it. Doing so again changes nothing."""
    ready = spark.read.schema(StructType.fromJson(swap["schema"])).parquet(f"{path}.ready")
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*swap["columns"]).parquet(path)
    write_mark(spark, path, "")


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table of :func:`rewrite_partitions` with its ``part`` numbers, empty when absent."""
    return read_or_empty(spark, path, StructType([*schema.fields, StructField(PART, IntegerType())]))


def locate(old: DataFrame, keys: DataFrame, key: str, group: list[str]) -> list[tuple]:
    """The partitions of a stored table that hold any of ``keys``.

    This reads the key column alone: partition values come from folder names. Only they come to the
    driver, where Spark keeps the folder list of the table anyway.
    """
    return [tuple(r) for r in old.join(keys.select(key), key, "left_semi").select(*group, PART).distinct().collect()]


def holding(old: DataFrame, keys: DataFrame, key: str, group: list[str], parts: list[tuple]) -> DataFrame:
    """The rows of ``keys``, read from the partitions that :func:`locate` found."""
    return old.where(in_partitions([*group, PART], parts)).join(keys.select(key), key, "left_semi")


def rewrite_partitions(path: str, old: DataFrame, new_rows: DataFrame, keys: DataFrame, key: str, group: list[str],
                       held: list[tuple], part_rows: int) -> None:
    """Replace the rows of ``keys`` in a partitioned table by ``new_rows``.

    ``old`` is the stored table with its parts, ``held`` the partitions in which any of the keys live now. A key may
    move to another partition. The table is partitioned by the columns of ``group`` and then in parts of
    about ``part_rows`` rows, so a small batch rewrites one part of a large group, not all of it. A group
    that has outgrown its parts is divided anew. A partition that loses all its rows keeps a single one
    without a key, which readers leave out.
    """
    spark = new_rows.sparkSession
    arriving = {tuple(r)[:-1]: r["count"] for r in new_rows.groupBy(*group).count().collect()}
    groups = list({*arriving, *(values[:-1] for values in held)})
    # Counting rows by partition values reads no column at all.
    stored = {tuple(r)[:-1]: r["count"] for r in old.where(in_partitions(group, groups)).groupBy(*group, PART).count().collect()}
    rows = dict(arriving)
    divided = dict.fromkeys(groups, 1)
    for (*values, part), n in stored.items():
        rows[tuple(values)] = rows.get(tuple(values), 0) + n
        divided[tuple(values)] = max(divided[tuple(values)], 1 << (part.bit_length() - 1))
    wanted = {values: max(n, 1 << ((rows.get(values, 1) - 1) // part_rows).bit_length()) for values, n in divided.items()}
    outgrown = {values for values, n in wanted.items() if n > divided[values]}

    several = spark.createDataFrame([(group_text(values), n) for values, n in wanted.items() if n > 1], "_group string, _parts int")

    def parted(df: DataFrame) -> DataFrame:
        sized = df.withColumn("_group", group_key(group)).join(F.broadcast(several), "_group", "left")
        n = F.coalesce("_parts", F.lit(1))
        return sized.withColumn(PART, (n + F.pmod(F.xxhash64(key), n)).cast("int")).drop("_group", "_parts")

    columns = [*group, PART]
    added = parted(new_rows.select(*[c for c in old.columns if c != PART]))
    into = {tuple(r) for r in added.select(*columns).distinct().collect()}
    touched = [values for values in stored if values in into or values in held or values[:-1] in outgrown]
    kept = old.where(in_partitions(columns, touched)).join(keys.select(key), key, "left_anti").drop(PART)
    # Rebalanced on the partition columns, a partition is written by few tasks and a large one by several.
    content = parted(kept).unionByName(added).select(*old.columns).hint("rebalance", *columns)
    content.write.mode("overwrite").partitionBy(*columns).parquet(f"{path}.ready")
    ready = spark.read.schema(old.schema).parquet(f"{path}.ready")
    filled = {tuple(r) for r in ready.select(*columns).distinct().collect()}
    emptied = [dict(zip(columns, values)) for values in touched if values not in filled]
    if emptied:
        spark.createDataFrame(emptied, StructType([f for f in old.schema.fields if f.name in columns])).select(
            *[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in old.schema.fields]
        ).write.mode("append").partitionBy(*columns).parquet(f"{path}.ready")
    swap = {"columns": columns, "schema": old.schema.jsonValue()}
    write_mark(spark, path, json.dumps(swap))
    swap_in(spark, path, swap)


ABSENT, BETWEEN = "\x00", "\x1f"


def group_text(values: tuple) -> str:
    """Partition values as one text, as :func:`group_key` makes it of columns."""
    return BETWEEN.join(ABSENT if v is None else str(v) for v in values)


def group_key(cols: list[str]) -> Column:
    return F.concat_ws(BETWEEN, *[F.coalesce(F.col(c).cast("string"), F.lit(ABSENT)) for c in cols])


def in_partitions(cols: list[str], parts: list[tuple]) -> Column:
    """True for rows whose partition values are one of ``parts`` (nulls equal).

    One flat set lookup, however many partitions there are; it uses partition columns
    alone, so Spark applies it to folder names.
    """
    return group_key(cols).isin([group_text(values) for values in parts])
