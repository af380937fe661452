"""JSON copies of landed payloads and JSON Lines exports of stored matches.

Both write with dynamic partition overwrite, so a rerun replaces the folders
it writes and never duplicates records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.matches import MATCH_CTES_SQL
from matchframe.sinks.store import union_all

NULL_FOLDER = "__null__"


def archive_payloads(leagues: DataFrame, catalog_seq: int, catalog_fetched_at, parsed_seasons: DataFrame,
                     parsed_listings: DataFrame, out: str) -> DataFrame:
    """Write cleaned catalog rows and raw season and listing bodies as JSON copies.

    Folders: ``kind=catalog/folder=YYYYMMDD`` (the newest catalog's fetch
    date), ``kind=season/folder={league}_{season}`` and
    ``kind=listing/folder=YYYYMMDD``. Unparsable bodies are not archived.
    Returns ``(kind, folder, seq)`` per record as read back from ``out``.
    """
    def nz(c):
        return F.coalesce(c.cast("string"), F.lit(NULL_FOLDER))

    catalog_rows = leagues.select(
        F.lit("catalog").alias("kind"),
        F.date_format(F.lit(catalog_fetched_at).cast("timestamp"), "yyyyMMdd").alias("folder"),
        F.lit(catalog_seq).cast("bigint").alias("seq"),
        F.to_json(F.struct(*leagues.columns)).alias("record"),
    )
    season_rows = parsed_seasons.where(F.size("errors") == 0).select(
        F.lit("season").alias("kind"), F.concat(nz(F.col("league_id")), F.lit("_"), nz(F.col("season_id"))).alias("folder"),
        "seq", F.col("body").alias("record"),
    )
    listing_rows = parsed_listings.where(F.size("errors") == 0).select(
        F.lit("listing").alias("kind"), nz(F.date_format("listing_date", "yyyyMMdd")).alias("folder"),
        "seq", F.col("body").alias("record"),
    )
    rows = union_all([catalog_rows, season_rows, listing_rows])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind", "folder").json(out)
    spark = rows.sparkSession
    return spark.read.schema("seq bigint, record string, kind string, folder string").json(out).select("kind", "folder", "seq")


def export_matches(matches: DataFrame, out: str) -> DataFrame:
    """Write every match as one JSON line under ``league_id=L/season_id=S``.

    Null parts are written as ``__null__``. Rows are brought together by folder first, so each folder
    gets one file or a few, not one from every task. Returns the number of matches
    per league and season as read back from ``out``.
    """
    rows = matches.withColumn("league_id", F.coalesce(F.col("league_id").cast("string"), F.lit(NULL_FOLDER))).withColumn(
        "season_id", F.coalesce("season_id", F.lit(NULL_FOLDER)))
    together = rows.hint("rebalance", "league_id", "season_id")
    together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("league_id", "season_id").json(out)
    back = matches.sparkSession.read.schema("match_id bigint, league_id string, season_id string").json(out)
    return back.groupBy("league_id", "season_id").agg(F.count("*").alias("n_matches")).select(
        F.nullif("league_id", F.lit(NULL_FOLDER)).cast("bigint").alias("league_id"),
        F.nullif("season_id", F.lit(NULL_FOLDER)).alias("season_id"),
        "n_matches",
    )


# DuckDB statement that states the counts export_matches writes per folder.
EXPORT_MATCHES_SQL = MATCH_CTES_SQL + r"""
SELECT league_id, season_id, count(*) AS n_matches FROM stored_matches GROUP BY ALL
"""
