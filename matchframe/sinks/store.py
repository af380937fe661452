"""The stored tables of one store folder, and the keyed merge of snapshot batches.

A store holds the tables a loader keeps current:

* ``matches``: one merge state per match (valid or not), partitioned by
  ``league_id`` and ``season_id`` and, in large seasons, by a hash of the match, appearances embedded;
* ``player_stats``: the winning appearance per player and match, with the
  ``seq`` and ``pos`` it came from, partitioned the same way;
* ``teams``, ``leagues``, ``seasons``, ``players``: small tables, overwritten;
* ``quarantine``: a log of verdicts on records, with the rules they broke; the newest one counts.

Leagues, seasons, matches and teams carry ``created_at`` and ``updated_at``, their first and last write;
appearances and players carry ``created_at``, their last write.

Every stored row keeps the arrival order (``seq``) of the payload it came
from, and merging takes the highest, so a replayed or late batch can never undo
a newer row; merging the same batch twice changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from matchframe.operators import matches as M
from matchframe.operators import quality
from matchframe.operators.matches import MATCH_CTES_SQL
from matchframe.sinks.tables import PART, holding, locate, overwrite, read_or_empty, read_parts, restore, rewrite_partitions, stage
from matchframe.sources import landed
from matchframe.sources.schemas import LANDED_PAGE, LANDED_PAYLOAD

PARTITION = ["league_id", "season_id"]
FACTS = {"matches": 1_000, "player_stats": 40_000}  # rows in each part of a large season
TEAM_STATE = ["team_id", "name", "seq", "side", "created_at", "updated_at"]
VERDICTS = StructType().add("entity", StringType()).add("record_key", StringType()).add("errors", ArrayType(StringType())).add("path", StringType()).add("load", LongType())


class Store:
    """Stored tables under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    # --- reads ---

    def state(self, table: str, like: DataFrame) -> DataFrame:
        """A stored table read with the schema of ``like`` (empty when absent)."""
        return read_or_empty(self.spark, self.path(table), like.schema)

    def parts(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """``matches`` or ``player_stats`` with the part of its season that each row lies in."""
        schema = (like if like is not None else empty_facts(self.spark)[table]).schema
        return read_parts(self.spark, self.path(table), schema).where("match_id is not null")

    def table(self, table: str) -> DataFrame:
        """A stored table as written; an absent one of matches or appearances is empty."""
        if table in FACTS:
            return self.parts(table).drop(PART)
        if table == "quarantine":
            return self.rejected()
        restore(self.spark, self.path(table))
        return self.spark.read.parquet(self.path(table))

    def matches(self, like: DataFrame | None = None) -> DataFrame:
        """Valid stored matches, appearances embedded."""
        return self.parts("matches", like).where(F.size("errors") == 0).select(*M.MATCH_COLUMNS, "player_stats")

    def player_stats(self, like: DataFrame | None = None) -> DataFrame:
        return self.parts("player_stats", like).select(*M.PLAYER_STAT_COLUMNS)

    # --- snapshot merge ---

    def merge_snapshots(self, snaps: DataFrame, context: DataFrame, as_of: Column, guard: bool = True,
                        appearances: bool = True, now: Column | None = None) -> DataFrame:
        """Merge a batch of accepted snapshots into matches, player_stats and teams.

        ``context`` is the fixture context (``match_id, ctx_league_id,
        ctx_season_id``); ``as_of`` dates matches with no kickoff. Only the
        partitions holding the batch's matches are rewritten. Without ``appearances``
        the flat appearances table is left alone. ``now`` is the audit time of the rows written, by default ``as_of``. Returns one row
        per match of the batch: the merged flags, appearance count, whether
        the empty-payload guard kept earlier appearances and how many
        (``skipped``), and the validation errors.
        """
        # Parse once: the batch's headers and appearance candidates are staged
        # together and every later step reads them back.
        entries = stage(M.snapshot_entries(snaps), "entries")
        headers = stage(M.entry_headers(entries).dropDuplicates(["seq"]), "headers")
        cands = M.entry_candidates(entries)
        affected = headers.select("match_id").distinct()
        # One fixed time, however often a part of the load is worked out.
        now = F.lit(self.spark.range(1).select((as_of if now is None else now).alias("t")).first().t)

        def replace(table: str, like: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> DataFrame:
            """Merge the stored rows of the batch's matches with the batch and put the result in their place."""
            old = self.parts(table, like)
            held = locate(old, affected, "match_id", PARTITION)
            new = stage(merged(holding(old, affected, "match_id", PARTITION, held)), table)
            rewrite_partitions(self.path(table), old, new, affected, "match_id", PARTITION, held, FACTS[table])
            return new

        batch_states = M.snapshot_states(headers, M.snapshot_appearances(cands)).withColumns({"created_at": now, "updated_at": now})

        def finish(states: DataFrame) -> DataFrame:
            merged = M.combine_states(states, guard)
            return M.stored_matches(M.with_context(merged, context, as_of))

        new_matches = replace("matches", finish(batch_states), lambda old: finish(old.select(*M.STATE_COLUMNS, *M.AUDIT).unionByName(batch_states)))

        # Appearances: every row of an affected match is re-derived, so its
        # context follows the match when the match moves to another season.
        valid = cands.where(F.size("errors") == 0).select("match_id", "player_id", "seq", "pos", *M.APPEARANCE_FIELDS)

        def placed(rows: DataFrame) -> DataFrame:
            return M.appearance_rows(M.combine_appearances(rows), new_matches).withColumn("created_at", now)

        if appearances:
            replace("player_stats", placed(valid), lambda old: placed(old.select(*valid.columns).unionByName(valid)))

        # Teams: a dimension of tens of thousands of rows, rewritten whole.
        batch_teams = M.team_states(headers).withColumns({"created_at": now, "updated_at": now})
        old_teams = self.state("teams", batch_teams)
        overwrite(M.combine_teams(old_teams.unionByName(batch_teams)).select(*TEAM_STATE), self.path("teams"))

        # What this batch has judged anew replaces earlier verdicts, so a repaired record leaves the quarantine.
        judged = [
            affected.select(F.lit("build_matches").alias("entity"), F.col("match_id").cast("string").alias("record_key")),
            cands.where(F.size("errors") == 0).select(F.lit("build_player_stats").alias("entity"), quality.key_text("player_id", "match_id").alias("record_key")),
            batch_teams.select(F.lit("derive_teams").alias("entity"), F.col("team_id").cast("string").alias("record_key")),
        ]
        self.add_rejects([
            quality.rejects(new_matches, "build_matches", F.col("match_id")),
            quality.rejects(cands, "build_player_stats", quality.key_text("player_id", "match_id")),
            quality.rejects(M.team_candidates(headers), "derive_teams", F.col("team_id")),
        ], union_all(judged))

        return new_matches.select(
            "match_id", "guarded",
            F.when(F.col("guarded"), F.col("n_valid")).otherwise(F.lit(0)).cast("bigint").alias("skipped"),
            "n_appearances", "started", "finished", "errors",
        )

    # --- rejected records ---

    def rejected(self) -> DataFrame:
        """Every stored record that broke a rule when it was last judged, with the rules."""
        return quality.newest_verdicts(read_or_empty(self.spark, self.path("quarantine"), VERDICTS))

    def add_rejects(self, parts: list[DataFrame], judged: DataFrame | None = None) -> None:
        """Append the verdicts of one load to the quarantine log, so far as they are news.

        ``judged`` names records (``entity``, ``record_key``) that were judged as well. Those of them
        that are rejected in the log but not now get a verdict without errors, and so leave the quarantine.
        """
        key = ["entity", "record_key"]
        new = stage(quality.quarantine(parts), "verdicts")
        before = self.rejected()
        news = new.join(before, [*key, "errors"], "left_anti")
        if judged is not None:
            cleared = before.join(judged, key, "left_semi").join(new, key, "left_anti")
            news = news.unionByName(cleared.withColumn("errors", F.array().cast("array<string>")))
        last = read_or_empty(self.spark, self.path("quarantine"), VERDICTS).agg(F.max("load")).first()[0]
        news.withColumn("load", F.lit((last or 0) + 1).cast("bigint")).write.mode("append").parquet(self.path("quarantine"))

    def write_facts(self, table: str, rows: DataFrame) -> DataFrame:
        """First write of a table partitioned by league and season, read back."""
        rows.withColumn(PART, F.lit(1)).hint("rebalance", *PARTITION).write.partitionBy(*PARTITION, PART).parquet(self.path(table))
        return self.parts(table, rows).drop(PART)

    def write_small(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a small table (leagues, seasons, players)."""
        return overwrite(df, self.path(table))


def empty_facts(spark: SparkSession) -> dict[str, DataFrame]:
    """Empty ``matches`` and ``player_stats``, which carry the stored columns; nothing is read for them."""
    none = landed.snapshots(spark.createDataFrame([], LANDED_PAYLOAD), spark.createDataFrame([], LANDED_PAGE))
    cands = M.appearance_candidates(none)
    context = spark.createDataFrame([], "match_id bigint, ctx_league_id bigint, ctx_season_id string")
    now = F.current_timestamp()
    states = M.snapshot_states(M.snapshot_headers(none), M.snapshot_appearances(cands)).withColumns({"created_at": now, "updated_at": now})
    matches = M.stored_matches(M.with_context(M.combine_states(states), context, now))
    return {"matches": matches, "player_stats": M.appearance_rows(M.combine_appearances(cands), matches).withColumn("created_at", now)}


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements that state what one full load into an empty store leaves:
# the stored appearances (upsert_player_stats) and, per stored match, what the
# empty-payload guard kept (safe_merge_matches).
UPSERT_PLAYER_STATS_SQL = MATCH_CTES_SQL + r"""
SELECT player_id, match_id, goals, minutes_played, rating FROM ps
"""

SAFE_MERGE_MATCHES_SQL = MATCH_CTES_SQL + r""",
flag_has AS (
  SELECT a.match_id, arg_max(coalesce(n.n, 0) > 0, a.seq) AS has
  FROM accepted a LEFT JOIN n_valid n ON n.match_id = a.match_id AND n.seq = a.seq GROUP BY a.match_id)
SELECT s.match_id, NOT f.has AND b.has AS guarded,
  CAST(CASE WHEN NOT f.has AND b.has THEN s.n_appearances ELSE 0 END AS BIGINT) AS skipped,
  s.n_appearances, s.started, s.finished
FROM stored_matches s JOIN flag_has f ON f.match_id = s.match_id JOIN body b ON b.match_id = s.match_id
"""

# Without the guard the body comes from the newest snapshot; otherwise the
# statement is the guarded one.
_FORCE_MATCH_CTES_SQL = MATCH_CTES_SQL.replace(
    "ORDER BY coalesce(n.n, 0) > 0 DESC, h.seq DESC", "ORDER BY h.seq DESC")

UPSERT_MATCHES_SQL = _FORCE_MATCH_CTES_SQL + r"""
SELECT match_id, league_season_key, started, finished, n_appearances, total_goals FROM stored_matches
"""
