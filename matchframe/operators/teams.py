"""Team records, standings, squads and schedules over the stored matches and appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.rounding import mean2
from matchframe.operators.catalog import FLATTEN_LEAGUES_SQL
from matchframe.operators.matches import APPEARANCE_CTES_SQL, DERIVE_TEAMS_SQL, MATCH_CTES_SQL
from matchframe.operators.players import TOP_SCORERS_SQL, _ranked, first, top_scorers, total


def team_players(ps: DataFrame) -> DataFrame:
    """Each team's squad usage per league season, most minutes first."""
    t = ps.groupBy("team_id", "league_season_key", "player_id").agg(
        first("name").alias("name"),
        first("is_goalkeeper").alias("is_goalkeeper"),
        F.count("*").alias("matches_played"),
        total("goals").alias("total_goals"),
        total("assists").alias("total_assists"),
        total("minutes_played").alias("total_minutes"),
        mean2(F.col("rating")).alias("avg_rating"),
    )
    r = _ranked(t, ["team_id", "league_season_key"], [F.desc("total_minutes"), F.asc("player_id")], None)
    return r.select("team_id", "league_season_key", "rank", "player_id", "name", "is_goalkeeper", "matches_played",
                    "total_goals", "total_assists", "total_minutes", "avg_rating")


def team_views(matches: DataFrame) -> DataFrame:
    """Each match once from the home side and once from the away side."""
    home = F.struct(
        F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home"),
        F.coalesce("home_score", F.lit(0)).alias("goals_for"), F.coalesce("away_score", F.lit(0)).alias("goals_against"),
    )
    away = F.struct(
        F.col("away_team_id").alias("team_id"), F.lit(False).alias("is_home"),
        F.coalesce("away_score", F.lit(0)).alias("goals_for"), F.coalesce("home_score", F.lit(0)).alias("goals_against"),
    )
    return matches.select(
        "match_id", "league_id", "season_id", "league_season_key", "match_datetime_utc", "finished", F.inline(F.array(home, away))
    ).where(F.col("team_id").isNotNull())


def team_season_stats(matches: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Win, draw and loss record per team and league season over finished matches.

    ``requested`` is an optional table of ``(team_id, league_season_key)``
    pairs; a requested pair with no finished match gives a row of zeros.
    """
    v = team_views(matches.where(F.col("finished")))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    stats = v.groupBy("team_id", "league_season_key").agg(
        F.count("*").alias("matches_played"),
        F.count_if(gf > ga).alias("wins"),
        F.count_if(gf == ga).alias("draws"),
        F.count_if(gf < ga).alias("losses"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
    )
    if requested is not None:
        stats = requested.select("team_id", "league_season_key").distinct().join(stats, ["team_id", "league_season_key"], "left")
        stats = stats.fillna(0, ["matches_played", "wins", "draws", "losses", "goals_for", "goals_against"])
    return stats.select(
        "team_id", "league_season_key", "matches_played", "wins", "draws", "losses", "goals_for", "goals_against",
        (F.col("wins") * 3 + F.col("draws")).alias("points"),
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
    )


def home_away_split(matches: DataFrame) -> DataFrame:
    """Each team's record at home and away per league season over finished matches.

    A row without ``team_id`` sums the league season's teams; ``home_points_share`` is the part of
    all points that was won at home.
    """
    v = team_views(matches.where(F.col("finished") & (F.col("league_season_key") != "")))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    sums = []
    for side, here in (("home", F.col("is_home")), ("away", ~F.col("is_home"))):
        points = F.when(here & (gf > ga), 3).when(here & (gf == ga), 1).otherwise(0)
        sums += [
            F.count_if(here).alias(f"{side}_played"),
            F.count_if(here & (gf > ga)).alias(f"{side}_wins"),
            F.count_if(here & (gf == ga)).alias(f"{side}_draws"),
            F.count_if(here & (gf < ga)).alias(f"{side}_losses"),
            F.sum(F.when(here, gf).otherwise(0)).cast("bigint").alias(f"{side}_goals_for"),
            F.sum(F.when(here, ga).otherwise(0)).cast("bigint").alias(f"{side}_goals_against"),
            F.sum(points).cast("bigint").alias(f"{side}_points"),
        ]
    rows = v.groupingSets([["league_season_key", "team_id"], ["league_season_key"]], "league_season_key", "team_id").agg(*sums)
    return rows.withColumn("home_points_share", F.try_divide(F.col("home_points").cast("double"), F.col("home_points") + F.col("away_points")))


def league_standings(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Full league table per league season, with team names from the teams table."""
    s = team_season_stats(matches)
    named = s.join(teams.select("team_id", F.col("name").alias("team_name")), "team_id", "left")
    r = _ranked(
        named, ["league_season_key"],
        [F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team_id")], None, "position",
    )
    return r.select(
        "league_season_key", "position", "team_id", F.coalesce("team_name", F.lit("Unknown Team")).alias("team_name"),
        "matches_played", "points", "goal_difference", "goals_for",
    )


def team_matches(matches: DataFrame, league_season_key: str | None = None, finished_only: bool = False,
                 limit: int | None = 20) -> DataFrame:
    """Each team's latest matches, home or away, newest first."""
    v = team_views(matches)
    if league_season_key is not None:
        v = v.where(F.col("league_season_key") == league_season_key)
    if finished_only:
        v = v.where(F.col("finished"))
    r = _ranked(v, ["team_id"], [F.desc_nulls_last("match_datetime_utc"), F.desc("match_id")], limit)
    return r.select("team_id", "rank", "match_id", "match_datetime_utc", "is_home", "finished", "goals_for", "goals_against")


def team_recent_results(matches: DataFrame, n: int = 10) -> DataFrame:
    """Each team's last ``n`` finished matches with the result from its side."""
    r = team_matches(matches, finished_only=True, limit=n)
    result = F.when(F.col("goals_for") > F.col("goals_against"), "W").when(F.col("goals_for") == F.col("goals_against"), "D").otherwise("L")
    return r.select("team_id", "rank", "match_id", result.alias("result"))


def team_leagues(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Competitions each team has played in, with the catalog's league name.

    The catalog holds a few hundred leagues, so its names are broadcast.
    """
    pairs = team_views(matches).where(F.col("league_id").isNotNull()).select("team_id", "league_id").distinct()
    names = F.broadcast(leagues.select("league_id", F.col("name").alias("league_name")))
    return pairs.join(names, "league_id", "left").select("team_id", "league_id", "league_name")


def season_totals(matches: DataFrame, ps: DataFrame) -> DataFrame:
    """Per league season: goals from the final scores and the top scorer."""
    keyed = matches.where(F.col("league_season_key") != "")
    goals = keyed.groupBy("league_season_key").agg(
        F.coalesce(F.sum(F.when(F.col("finished"), F.coalesce("home_score", F.lit(0)) + F.coalesce("away_score", F.lit(0)))), F.lit(0)).cast("bigint").alias("total_goals")
    )
    top = top_scorers(ps, 1).select("league_season_key", F.col("player_id").alias("top_player_id"), F.col("total_goals").alias("top_goals"))
    return goals.join(top, "league_season_key", "left")


def team_form(matches: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last ``n`` finished results, oldest first, as a W/D/L string with their points."""
    recent = team_recent_results(matches, n)
    return recent.groupBy("team_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("result")))).alias("r"),
    ).select(
        "team_id",
        F.array_join(F.reverse(F.transform("r", lambda x: x["result"])), "").alias("form"),
        F.aggregate(F.transform("r", lambda x: F.when(x["result"] == "W", 3).when(x["result"] == "D", 1).otherwise(0)),
                    F.lit(0), lambda a, b: a + b).cast("bigint").alias("points"),
        F.size("r").alias("matches"),
    )


def head_to_head(matches: DataFrame, teams: DataFrame, one: int | None = None, other: int | None = None) -> DataFrame:
    """Each pair of teams' finished matches against each other, at either ground and in any competition.

    ``team_a_id`` is the smaller id; a null score counts as 0. Two ids, in either order, ask for one pair alone.
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    played = matches.where(F.col("finished") & (home != away))
    if one is not None and other is not None:
        played = played.where(home.isin(one, other) & away.isin(one, other))
    scores = {c: F.coalesce(c, F.lit(0)) for c in ("home_score", "away_score")}
    at_home = home < away
    rows = played.withColumns(scores).select(
        F.least(home, away).alias("team_a_id"), F.greatest(home, away).alias("team_b_id"),
        F.when(at_home, F.col("home_score")).otherwise(F.col("away_score")).alias("a"),
        F.when(at_home, F.col("away_score")).otherwise(F.col("home_score")).alias("b"),
        # Sorted downwards: the latest kickoff first, none last.
        F.struct("match_datetime_utc", "match_id", "league_id", "home_team_id", "home_score", "away_team_id", "away_score").alias("r"),
    )
    pairs = rows.groupBy("team_a_id", "team_b_id").agg(
        F.count("*").alias("matches_played"),
        F.count_if(F.col("a") > F.col("b")).alias("wins_a"), F.count_if(F.col("a") == F.col("b")).alias("draws"), F.count_if(F.col("a") < F.col("b")).alias("wins_b"),
        F.sum("a").alias("goals_a"), F.sum("b").alias("goals_b"), F.sort_array(F.collect_list("r"), asc=False).alias("results"))
    for side in ("a", "b"):
        names = teams.select(F.col("team_id").alias(f"team_{side}_id"), F.col("name").alias(f"team_{side}_name"))
        pairs = pairs.join(names, f"team_{side}_id", "left")
    unknown = F.lit("Unknown Team")
    fields = ["match_id", "match_datetime_utc", "league_id", "home_team_id", "home_score", "away_team_id", "away_score"]
    return pairs.select(
        "team_a_id", F.coalesce("team_a_name", unknown).alias("team_a_name"), "team_b_id", F.coalesce("team_b_name", unknown).alias("team_b_name"),
        "matches_played", "wins_a", "draws", "wins_b", "goals_a", "goals_b",
        F.transform("results", lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias("results"))


# DuckDB statement over the landed tables that states the same result as
# team_players (see APPEARANCE_CTES_SQL for how appearances are derived).
TEAM_PLAYERS_SQL = APPEARANCE_CTES_SQL + r""",
squad AS (
  SELECT team_id, league_season_key, player_id, arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_min(is_goalkeeper, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS is_goalkeeper,
    count(*) AS matches_played, CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists,
    CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n
  FROM ps GROUP BY ALL)
SELECT team_id, league_season_key,
  CAST(row_number() OVER (PARTITION BY team_id, league_season_key ORDER BY total_minutes DESC, player_id) AS INTEGER) AS rank,
  player_id, name, is_goalkeeper, matches_played, total_goals, total_assists, total_minutes,
  CAST(CASE WHEN r_n = 0 THEN NULL ELSE
    (r_sum // (r_n * 10000)
      + CASE WHEN 2 * (r_sum % (r_n * 10000)) > r_n * 10000 THEN 1
             WHEN 2 * (r_sum % (r_n * 10000)) = r_n * 10000 THEN (r_sum // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END AS DOUBLE) AS avg_rating
FROM squad
"""


# DuckDB statements over the landed tables that state the same results as
# the team jobs: each stored match seen from both sides (MATCH_CTES_SQL).
_TEAM_VIEWS_SQL = MATCH_CTES_SQL + r""",
team_views AS (
  SELECT match_id, league_season_key, match_datetime_utc, finished, home_team_id AS team_id, true AS is_home,
         coalesce(home_score, 0) AS goals_for, coalesce(away_score, 0) AS goals_against FROM stored_matches WHERE home_team_id IS NOT NULL
  UNION ALL
  SELECT match_id, league_season_key, match_datetime_utc, finished, away_team_id, false,
         coalesce(away_score, 0), coalesce(home_score, 0) FROM stored_matches WHERE away_team_id IS NOT NULL),
records AS (
  SELECT team_id, league_season_key, count(*) AS matches_played,
    count(*) FILTER (WHERE goals_for > goals_against) AS wins, count(*) FILTER (WHERE goals_for = goals_against) AS draws,
    count(*) FILTER (WHERE goals_for < goals_against) AS losses,
    CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM team_views WHERE finished GROUP BY ALL)"""

TEAM_SEASON_STATS_SQL = _TEAM_VIEWS_SQL + r"""
SELECT team_id, league_season_key, matches_played, wins, draws, losses, goals_for, goals_against,
  wins * 3 + draws AS points, goals_for - goals_against AS goal_difference
FROM records
"""

LEAGUE_STANDINGS_SQL = _TEAM_VIEWS_SQL + r""",
team_names AS (""" + DERIVE_TEAMS_SQL + r""")
SELECT r.league_season_key,
  CAST(row_number() OVER (PARTITION BY r.league_season_key ORDER BY r.wins * 3 + r.draws DESC, r.goals_for - r.goals_against DESC,
                                                                      r.goals_for DESC, r.team_id) AS INTEGER) AS position,
  r.team_id, coalesce(n.name, 'Unknown Team') AS team_name, r.matches_played, r.wins * 3 + r.draws AS points,
  r.goals_for - r.goals_against AS goal_difference, r.goals_for
FROM records r LEFT JOIN team_names n ON n.team_id = r.team_id
"""

TEAM_MATCHES_SQL = _TEAM_VIEWS_SQL + r"""
SELECT team_id, CAST(rank AS INTEGER) AS rank, match_id, match_datetime_utc, is_home, finished FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_datetime_utc DESC NULLS LAST, match_id DESC) AS rank FROM team_views)
WHERE rank <= 20
"""

TEAM_RECENT_RESULTS_SQL = _TEAM_VIEWS_SQL + r"""
SELECT team_id, CAST(rank AS INTEGER) AS rank, match_id,
  CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_datetime_utc DESC NULLS LAST, match_id DESC) AS rank
  FROM team_views WHERE finished)
WHERE rank <= 10
"""

SEASON_TOTALS_SQL = MATCH_CTES_SQL + r""",
top1 AS (SELECT league_season_key, player_id, total_goals FROM (""" + TOP_SCORERS_SQL + r""") WHERE rank = 1),
goals AS (
  SELECT league_season_key, CAST(coalesce(sum(CASE WHEN finished THEN coalesce(home_score, 0) + coalesce(away_score, 0) END), 0) AS BIGINT) AS total_goals
  FROM stored_matches WHERE league_season_key <> '' GROUP BY ALL)
SELECT g.league_season_key, g.total_goals, t.player_id AS top_player_id, t.total_goals AS top_goals
FROM goals g LEFT JOIN top1 t ON t.league_season_key = g.league_season_key
"""

TEAM_LEAGUES_SQL = MATCH_CTES_SQL + r""",
names AS (""" + FLATTEN_LEAGUES_SQL + r"""),
pairs AS (
  SELECT DISTINCT team_id, league_id FROM (
    SELECT home_team_id AS team_id, league_id FROM stored_matches UNION ALL SELECT away_team_id, league_id FROM stored_matches)
  WHERE team_id IS NOT NULL AND league_id IS NOT NULL)
SELECT p.team_id, p.league_id, n.name AS league_name FROM pairs p LEFT JOIN names n ON n.league_id = p.league_id
"""

# DuckDB statement that states the same result as team_form.
TEAM_FORM_SQL = _TEAM_VIEWS_SQL + r""",
recent AS (
  SELECT team_id, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result,
    row_number() OVER (PARTITION BY team_id ORDER BY match_datetime_utc DESC NULLS LAST, match_id DESC) AS rank
  FROM team_views WHERE finished)
SELECT team_id, string_agg(result, '' ORDER BY rank DESC) AS form,
  CAST(sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS BIGINT) AS points, CAST(count(*) AS INTEGER) AS matches
FROM recent WHERE rank <= 5 GROUP BY team_id
"""
