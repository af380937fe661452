"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, root): it takes what the stage before has
kept and returns what it keeps itself. ``run`` applies them in order and stages
every result as a table, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import decontaminate, lines, packing, quality, simhash
from matchframe.llm.common import read, stage


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return docs.where(quality.quality(F.col("text"), quality.trained_on(spark, docs, root)) >= quality.ACCEPTED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without passages that stand in an earlier document; documents of nothing else go."""
    return lines.remove_repeated_lines(docs, keep_emptied=False).withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group whose fingerprints are linked."""
    return simhash.first_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontaminate.clean(docs, read(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder ``root``."""
    docs = read(spark, root, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
