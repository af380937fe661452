"""Lists and pages over the stored leagues, seasons and matches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.ids import strict_id
from matchframe.operators.catalog import BUILD_SEASONS_SQL, CATALOG_CTES_SQL
from matchframe.operators.matches import MATCH_CTES_SQL
from matchframe.operators.players import _ranked
from matchframe.operators.ranks import top


def list_leagues(leagues: DataFrame, category: str | None = None) -> DataFrame:
    """Leagues by name (binary order), then id, optionally in one category."""
    rows = leagues if category is None else leagues.where(F.col("category") == category)
    r = rows.withColumn("rank", F.row_number().over(Window.orderBy("name", "league_id")))
    return r.select("rank", "league_id", "name", "category")


def league_seasons(seasons: DataFrame, league_id=None) -> DataFrame:
    """Each league's stored seasons, newest label first."""
    rows = seasons if league_id is None else seasons.where(F.col("league_id") == strict_id(F.lit(str(league_id))))
    r = _ranked(rows, ["league_id"], [F.desc("season_id")], None)
    return r.select("league_id", "rank", "season_id", "league_season_key")


def recent_matches(matches: DataFrame, as_of: Column, days: int = 7, until: dt.datetime | None = None,
                   league_id=None, limit: int | None = 20) -> DataFrame:
    """Matches kicked off since ``as_of - days``, newest first.

    Without ``until`` future fixtures qualify too. A league id that is not an
    integer drops the league filter.
    """
    since = as_of - F.make_dt_interval(F.lit(days))
    rows = matches.where(F.col("match_datetime_utc") >= since)
    if until is not None:
        rows = rows.where(F.col("match_datetime_utc") <= F.lit(until))
    if league_id is not None:
        lid = strict_id(F.lit(str(league_id)))
        rows = rows.where(lid.isNull() | (F.col("league_id") == lid))
    r = top(rows, [F.desc("match_datetime_utc"), F.desc("match_id")], limit)
    return r.select("rank", "match_id", "match_datetime_utc", "league_id", "match_name", "finished")


def season_matches(matches: DataFrame, league_id, season_id: str, finished_only: bool = False,
                   skip: int = 0, limit: int | None = 100) -> DataFrame:
    """One page of a league season's matches, newest first, without appearances."""
    keys = matches.sparkSession.createDataFrame([(str(league_id), season_id)], "raw string, season_id string").select(
        strict_id(F.col("raw")).alias("league_id"), "season_id"
    )
    return season_pages(matches, keys, finished_only, skip, limit).drop("league_id", "season_id")


def matches_with_player(matches: DataFrame, player_id) -> DataFrame:
    """Matches whose current embedded appearances include the player."""
    pid = strict_id(F.lit(str(player_id)))
    return matches.where(F.exists("player_stats", lambda a: a["player_id"] == pid)).select("match_id")


def league_by_id(leagues: DataFrame, league_id) -> DataFrame:
    """One league; an id that is not an integer finds nothing."""
    return leagues.where(F.col("league_id") == strict_id(F.lit(str(league_id))))


def match_by_id(matches: DataFrame, match_id, include_player_stats: bool = True) -> DataFrame:
    """One match, with or without its embedded appearances."""
    rows = matches.where(F.col("match_id") == strict_id(F.lit(str(match_id))))
    return rows if include_player_stats else rows.drop("player_stats")


def team_by_id(teams: DataFrame, team_id) -> DataFrame:
    """One team."""
    return teams.where(F.col("team_id") == strict_id(F.lit(str(team_id))))


def player_profile(profiles: DataFrame, player_id) -> DataFrame:
    """One stored profile."""
    return profiles.where(F.col("player_id") == strict_id(F.lit(str(player_id))))


def season_match_ids(seasons: DataFrame, league_id, season_id: str) -> DataFrame:
    """A stored season's match ids, one per row."""
    rows = seasons.where((F.col("league_id") == strict_id(F.lit(str(league_id)))) & (F.col("season_id") == season_id))
    return rows.select("league_id", "season_id", F.explode("match_ids").alias("match_id"))


def season_pages(matches: DataFrame, keys: DataFrame, finished_only: bool = False, skip: int = 0,
                 limit: int | None = 100) -> DataFrame:
    """One page of matches for each ``(league_id, season_id)`` in ``keys``, newest first."""
    rows = matches.join(keys.select("league_id", "season_id"), ["league_id", "season_id"], "left_semi")
    if finished_only:
        rows = rows.where(F.col("finished"))
    order = [F.desc_nulls_last("match_datetime_utc"), F.desc("match_id")]
    ranked = _ranked(rows, ["league_id", "season_id"], order, None, "_n")
    page = ranked.where(F.col("_n") > skip)
    if limit:
        page = page.where(F.col("_n") <= skip + limit)
    return page.select("league_id", "season_id", (F.col("_n") - skip).alias("rank"), "match_id",
                       "match_datetime_utc", "match_name", "finished")


def busiest_season(matches: DataFrame) -> DataFrame:
    """The one league season holding most stored matches (ties: lowest key)."""
    counts = matches.where(F.col("league_id").isNotNull()).groupBy("league_id", "season_id").count()
    return counts.orderBy(F.desc("count"), "league_id", "season_id").limit(1).drop("count")


def matches_with_players(matches: DataFrame, player_ids: DataFrame) -> DataFrame:
    """``(player_id, match_id)`` for each player of ``player_ids`` in a current appearance list."""
    held = matches.select("match_id", F.explode(F.transform("player_stats", lambda a: a["player_id"])).alias("player_id"))
    return held.join(player_ids.select("player_id"), "player_id", "left_semi").distinct()


def leagues_by(leagues: DataFrame, country_code: str | None = None, name_query: str | None = None) -> DataFrame:
    """Leagues by country code and by a name search."""
    from matchframe.operators.search import match_columns

    rows = leagues
    if country_code is not None:
        rows = rows.where(F.col("country_code") == country_code.strip().upper())
    if name_query:
        ok, _ = match_columns(F.col("name"), name_query)
        rows = rows.where(ok)
    return rows


def seasons_across_leagues(seasons: DataFrame, season_id: str) -> DataFrame:
    """The same season label in every league that has it."""
    return seasons.where(F.col("season_id") == season_id.replace("/", "-"))


# DuckDB statement that states the same result as list_leagues over the
# validated leagues of the newest catalog.
LIST_LEAGUES_SQL = CATALOG_CTES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY name, league_id) AS INTEGER) AS rank, league_id, name, category FROM valid
"""


# DuckDB statements that state the same results as league_seasons,
# recent_matches (seven days before the newest fetch, top twenty) and
# season_matches (first page of the league season holding most matches).
LEAGUE_SEASONS_SQL = "WITH seasons AS (" + BUILD_SEASONS_SQL + r""")
SELECT league_id, CAST(row_number() OVER (PARTITION BY league_id ORDER BY season_id DESC) AS INTEGER) AS rank, season_id, league_season_key
FROM seasons
"""

RECENT_MATCHES_SQL = MATCH_CTES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY match_datetime_utc DESC, match_id DESC) AS INTEGER) AS rank,
  match_id, match_datetime_utc, league_id, match_name, finished
FROM stored_matches, as_of
WHERE match_datetime_utc >= as_of.t - INTERVAL 7 DAY
ORDER BY match_datetime_utc DESC, match_id DESC LIMIT 20
"""

SEASON_MATCHES_SQL = MATCH_CTES_SQL + r""",
busiest AS (
  SELECT league_id, season_id FROM stored_matches WHERE league_id IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, league_id, season_id LIMIT 1)
SELECT CAST(rank AS INTEGER) AS rank, match_id, match_datetime_utc, match_name, finished FROM (
  SELECT m.*, row_number() OVER (ORDER BY m.match_datetime_utc DESC NULLS LAST, m.match_id DESC) AS rank
  FROM stored_matches m JOIN busiest b ON b.league_id = m.league_id AND b.season_id = m.season_id)
WHERE rank <= 100
"""

# DuckDB statement that states the same result as matches_with_player for the
# player with most stored appearances.
MATCHES_WITH_PLAYER_SQL = MATCH_CTES_SQL + r""",
busiest AS (SELECT player_id FROM ps GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1)
SELECT DISTINCT v.match_id
FROM valid v JOIN body b ON b.match_id = v.match_id AND b.seq = v.seq
JOIN busiest p ON p.player_id = v.player_id
JOIN stored_matches s ON s.match_id = v.match_id
"""
