"""Player leaderboards, summaries, careers and profiles over the appearances table.

Every job computes all groups at once (all league seasons, all players); an id
is an optional filter, never a loop. First and last values follow the order of
kickoff (nulls first) then match id, so they never depend on scan order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.ids import strict_id
from matchframe.functions.rounding import mean2, round2_ratio
from matchframe.operators.matches import APPEARANCE_CTES_SQL, MATCH_CTES_SQL
from matchframe.operators.quality import errors_of
from matchframe.operators.ranks import top

def order_key() -> Column:
    """A row's place in a player's history: kickoff (nulls first), then match id."""
    return F.struct(F.col("match_datetime_utc"), F.col("match_id"))


def first(col: str) -> Column:
    return F.min_by(F.col(col), order_key())


def last(col: str) -> Column:
    return F.max_by(F.col(col), order_key())


def total(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _ranked(df: DataFrame, part: list[str], order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    return out.where(F.col(name) <= k) if k else out


def _season_totals(ps: DataFrame) -> DataFrame:
    return ps.where(F.col("league_season_key") != "").groupBy("league_season_key", "player_id").agg(
        first("name").alias("name"),
        last("team_id").alias("team_id"),
        last("team_name").alias("team_name"),
        total("goals").alias("total_goals"),
        total("assists").alias("total_assists"),
        F.count("*").alias("matches_played"),
        total("minutes_played").alias("total_minutes"),
        mean2(F.col("rating")).alias("avg_rating"),
        F.sum(F.col("rating").cast("decimal(12,6)")).alias("_rating_sum"),
    )


def top_scorers(ps: DataFrame, k: int | None = 20) -> DataFrame:
    """Per league season: rank by goals, then assists, then player id."""
    t = _season_totals(ps)
    r = _ranked(t, ["league_season_key"], [F.desc("total_goals"), F.desc("total_assists"), F.asc("player_id")], k)
    return r.select("league_season_key", "rank", "player_id", "name", "team_id", "team_name", "total_goals",
                    "total_assists", "matches_played", "total_minutes", "avg_rating")


def top_assists(ps: DataFrame, k: int | None = 20) -> DataFrame:
    """Per league season: rank by assists, then goals, then player id."""
    t = _season_totals(ps)
    r = _ranked(t, ["league_season_key"], [F.desc("total_assists"), F.desc("total_goals"), F.asc("player_id")], k)
    return r.select("league_season_key", "rank", "player_id", "name", "team_id", "team_name", "total_goals",
                    "total_assists", "matches_played", "avg_rating")


def top_rated(ps: DataFrame, min_matches: int = 5, k: int | None = 20) -> DataFrame:
    """Per league season, over rated appearances only: rank by the unrounded mean rating."""
    rated = ps.where(F.col("rating").isNotNull())
    t = _season_totals(rated).where(F.col("matches_played") >= min_matches)
    t = t.withColumn("_exact", F.col("_rating_sum") / F.col("matches_played"))
    r = _ranked(t, ["league_season_key"], [F.desc("_exact"), F.asc("player_id")], k)
    return r.select("league_season_key", "rank", "player_id", "name", "team_id", "team_name", "total_goals",
                    "total_assists", "matches_played", "avg_rating")


def _summary_aggs() -> list[Column]:
    return [
        first("name").alias("name"),
        last("team_name").alias("team_name"),
        F.count("*").alias("matches_played"),
        total("goals").alias("total_goals"),
        total("assists").alias("total_assists"),
        total("minutes_played").alias("total_minutes"),
        mean2(F.col("rating")).alias("avg_rating"),
        F.count_if(F.coalesce("yellow_card", F.lit(False))).alias("yellow_cards"),
        F.count_if(F.coalesce("red_card", F.lit(False))).alias("red_cards"),
    ]


def player_season_summary(ps: DataFrame, player_id=None, league_season_key: str | None = None) -> DataFrame:
    """One row per player and league season (empty keys included), with card counts."""
    rows = ps
    if player_id is not None:
        rows = rows.where(F.col("player_id") == strict_id(F.lit(str(player_id))))
    if league_season_key is not None:
        rows = rows.where(F.col("league_season_key") == league_season_key)
    return rows.groupBy("player_id", "league_season_key").agg(*_summary_aggs())


def compare_players(ps: DataFrame, player_ids, league_season_key: str | None = None) -> DataFrame:
    """Season or all-time figures for a list of players, with per-90 rates.

    Ids may be numeric text; bad ones are dropped. The list lives on the
    driver, so its size is known and the id table is broadcast.
    """
    ids = ps.sparkSession.createDataFrame([(str(x),) for x in player_ids], "raw string").select(
        strict_id(F.col("raw")).alias("player_id")
    ).where(F.col("player_id").isNotNull()).distinct()
    return compare_players_table(ps, F.broadcast(ids), league_season_key)


def compare_players_table(ps: DataFrame, ids: DataFrame, league_season_key: str | None = None) -> DataFrame:
    """As :func:`compare_players` for a table of ``player_id`` of any size."""
    rows = ps.join(ids.select("player_id"), "player_id", "left_semi")
    if league_season_key is not None:
        rows = rows.where(F.col("league_season_key") == league_season_key)
    t = rows.groupBy("player_id").agg(*_summary_aggs())

    def per90(c: str) -> Column:
        return round2_ratio(F.col(c), F.greatest(F.col("total_minutes"), F.lit(1)), 90)

    return t.withColumn("goals_per_90", per90("total_goals")).withColumn("assists_per_90", per90("total_assists"))


def player_career(ps: DataFrame) -> DataFrame:
    """One career row per player over all competitions."""
    return ps.groupBy("player_id").agg(
        first("name").alias("name"),
        F.count("*").alias("total_matches"),
        total("goals").alias("total_goals"),
        total("assists").alias("total_assists"),
        total("minutes_played").alias("total_minutes"),
        mean2(F.col("rating")).alias("avg_rating"),
        F.count_distinct(F.when(F.col("league_season_key") != "", F.col("league_season_key"))).alias("seasons_count"),
        F.array_sort(F.collect_set("team_name")).alias("teams_played_for"),
    )


def player_form(ps: DataFrame, n: int = 5) -> DataFrame:
    """Each player's last ``n`` appearances in any competition."""
    r = _ranked(ps, ["player_id"], [F.desc_nulls_last("match_datetime_utc"), F.desc("match_id")], n)
    return r.select("player_id", "rank", "match_id", "match_datetime_utc", "opponent_team_name", "is_home",
                    "goals", "assists", "rating", "minutes_played", "yellow_card", "red_card")


def player_match_log(ps: DataFrame, league_season_key: str | None = None, limit: int | None = 50) -> DataFrame:
    """Each player's appearances newest first, optionally in one league season."""
    rows = ps if league_season_key is None else ps.where(F.col("league_season_key") == league_season_key)
    r = _ranked(rows, ["player_id"], [F.desc_nulls_last("match_datetime_utc"), F.desc("match_id")], limit)
    return r.select("player_id", "rank", "match_id", "league_season_key", "goals", "rating")


def match_player_stats(ps: DataFrame) -> DataFrame:
    """Each match's appearances ordered by team, then player."""
    r = _ranked(ps, ["match_id"], [F.asc("team_id"), F.asc("player_id")], None)
    return r.select("match_id", "rank", "player_id", "team_id", "goals", "minutes_played")


def build_profiles(ps: DataFrame, leagues: DataFrame | None = None, form_n: int = 5) -> DataFrame:
    """The players table: career totals, current team and one nested summary per league season.

    Aggregates first per player and league season, then per player, carrying
    sums and counts (never means) so the career figures are exact. The career
    mean includes ratings of 0 and a mean of 0 is reported as null; a season's
    mean skips nulls and zeros. Rows with an empty key count toward the career
    only. ``recent_form`` holds the last ``form_n`` appearances.
    """
    r = F.col("rating").cast("decimal(12,6)")
    nonzero = F.when(F.col("rating") != 0, F.col("rating"))
    per_season = ps.groupBy("player_id", "league_season_key").agg(
        F.min_by(F.struct("name", "is_goalkeeper", "team_id", "team_name"), order_key()).alias("first_row"),
        F.min(order_key()).alias("first_ord"),
        F.max_by(F.struct("team_id", "team_name"), order_key()).alias("last_row"),
        F.max(order_key()).alias("last_ord"),
        F.first("league_id").alias("league_id"),
        F.first("season_id").alias("season_id"),
        F.count("*").alias("matches"),
        total("goals").alias("goals"),
        total("assists").alias("assists"),
        total("minutes_played").alias("minutes_played"),
        F.sum(r).alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        mean2(nonzero).alias("season_avg"),
    )
    season = F.struct(
        "league_id", "season_id", "league_season_key",
        F.col("first_row.team_id").alias("team_id"), F.col("first_row.team_name").alias("team_name"),
        "matches", "goals", "assists", "minutes_played", F.col("season_avg").alias("avg_rating"),
    )
    prof = per_season.groupBy("player_id").agg(
        F.min_by("first_row", "first_ord").alias("f"),
        F.max_by("last_row", "last_ord").alias("l"),
        F.sum("matches").alias("total_matches"),
        total("goals").alias("total_goals"),
        total("assists").alias("total_assists"),
        total("minutes_played").alias("total_minutes"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
        F.count_if(F.col("league_season_key") != "").cast("int").alias("n_seasons"),
        F.array_sort(F.collect_list(F.when(F.col("league_season_key") != "", season))).alias("seasons"),
    )
    mean = F.bround(F.try_divide(F.col("rating_sum"), F.col("rating_n")), 2).cast("double")
    out = prof.select(
        "player_id",
        F.col("f.name").alias("name"),
        F.col("f.is_goalkeeper").alias("is_goalkeeper"),
        F.col("l.team_id").alias("current_team_id"),
        F.col("l.team_name").alias("current_team_name"),
        "total_matches", "total_goals", "total_assists", "total_minutes",
        F.nullif(mean, F.lit(0.0)).alias("avg_rating"),
        "n_seasons", "seasons",
    )
    if leagues is not None:
        names = F.broadcast(leagues.select("league_id", F.col("name").alias("league_name")))
        out = _with_league_names(out, names)
    form = player_form(ps, form_n).groupBy("player_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "match_id", "goals", "assists", "rating"))).alias("recent_form")
    )
    return out.join(form, "player_id", "left")


def _with_league_names(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Add each nested season's league name (the catalog is small and broadcast)."""
    exploded = profiles.select("player_id", F.posexplode("seasons").alias("i", "s"))
    named_rows = exploded.join(names, exploded["s.league_id"] == names["league_id"], "left").select(
        "player_id", "i", F.col("s").withField("league_name", F.col("league_name")).alias("s")
    )
    nested = named_rows.groupBy("player_id").agg(F.array_sort(F.collect_list(F.struct("i", "s"))).alias("ss"))
    return profiles.drop("seasons").join(nested, "player_id", "left").withColumn(
        "seasons", F.coalesce(F.transform("ss", lambda x: x["s"]), F.array())
    ).drop("ss")


def profile_errors() -> Column:
    """Profile rules (V7): totals are not negative; ratings lie within 0-10, nested ones too."""
    c = F.col
    return errors_of(
        (c("player_id") < 1, "player_id below 1"),
        ((c("total_matches") < 0) | (c("total_goals") < 0) | (c("total_assists") < 0) | (c("total_minutes") < 0), "negative total"),
        (c("avg_rating").isNotNull() & ~c("avg_rating").between(0, 10), "rating outside 0-10"),
        (~F.forall(F.coalesce("seasons", F.array()), lambda s: F.coalesce(s["avg_rating"].between(0, 10), F.lit(True)) & (s["matches"] >= 0) & (s["goals"] >= 0)), "season summary out of range"),
    )


PROFILE_COLUMNS = [
    "player_id", "name", "is_goalkeeper", "current_team_id", "current_team_name", "total_matches",
    "total_goals", "total_assists", "total_minutes", "avg_rating", "n_seasons",
]


def career_leaders(profiles: DataFrame, limit: int | None = 20) -> DataFrame:
    """Players ranked by career goals, then player id."""
    r = top(profiles, [F.desc("total_goals"), F.asc("player_id")], limit)
    return r.select("rank", "player_id", "name", "total_goals")


def valid_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with their rule breaches in ``errors`` (empty when valid)."""
    return profiles.withColumn("errors", profile_errors())


def players_by(profiles: DataFrame, current_team_id=None, name_query: str | None = None) -> DataFrame:
    """Players by current team and by a name search over the players table."""
    from matchframe.operators.search import match_columns

    rows = profiles
    if current_team_id is not None:
        rows = rows.where(F.col("current_team_id") == strict_id(F.lit(str(current_team_id))))
    if name_query:
        ok, _ = match_columns(F.col("name"), name_query)
        rows = rows.where(ok)
    return rows


def fantasy_points(ps: DataFrame, full_game: int = 2, part_game: int = 1, goal: int = 4, assist: int = 3,
                   yellow_card: int = -1, red_card: int = -3) -> DataFrame:
    """Per league season, players by fantasy points.

    An appearance of 60 minutes or more earns ``full_game``, a shorter one ``part_game``
    and one without minutes neither. A red card counts instead of a yellow one.
    """
    minutes = F.col("minutes_played")
    earned = (
        F.when(minutes >= 60, full_game).when(minutes > 0, part_game).otherwise(0)
        + F.col("goals") * goal + F.col("assists") * assist
        + F.when(F.col("red_card"), red_card).when(F.col("yellow_card"), yellow_card).otherwise(0)
    )
    t = ps.where(F.col("league_season_key") != "").groupBy("league_season_key", "player_id").agg(
        first("name").alias("name"), F.count("*").alias("matches_played"), F.sum(earned).cast("bigint").alias("points"))
    r = _ranked(t, ["league_season_key"], [F.desc("points"), F.asc("player_id")], None)
    return r.select("league_season_key", "rank", "player_id", "name", "matches_played", "points")


NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
COUNTED_STAT = rf"\A{NUMBER}(?:/(?:{NUMBER} \([^()]*%\)|N/A))?\z"


def stat_totals(ps: DataFrame) -> DataFrame:
    """Season totals of each player's further stats.

    Plain numbers add to ``total``; of ratios such as ``12/15 (80.0%)`` the first number adds
    to ``total`` and the second to ``attempts``. Stats that are no number are left out.
    """
    def number(group: int) -> Column:
        return F.nullif(F.regexp_extract("text", COUNTED_STAT, group), F.lit("")).cast("double")

    stats = ps.where(F.col("league_season_key") != "").select("league_season_key", "player_id", F.explode("extra_stats").alias("stat_name", "text"))
    return stats.select("league_season_key", "player_id", "stat_name", number(1).alias("v"), number(2).alias("t")).where("v is not null").groupBy(
        "league_season_key", "player_id", "stat_name").agg(F.count("*").alias("matches"), F.sum("v").alias("total"), F.sum("t").alias("attempts"))


def card_leaders(ps: DataFrame, k: int | None = 20) -> DataFrame:
    """Per league season, players by booked matches: yellow flags, then red flags, then player id.

    Counts appearances with each card flag (the stat or the match events set
    it); players never booked are left out.
    """
    t = ps.where(F.col("league_season_key") != "").groupBy("league_season_key", "player_id").agg(
        first("name").alias("name"),
        last("team_name").alias("team_name"),
        F.count_if(F.coalesce("yellow_card", F.lit(False))).alias("yellow_cards"),
        F.count_if(F.coalesce("red_card", F.lit(False))).alias("red_cards"),
        F.count("*").alias("matches_played"),
    ).where((F.col("yellow_cards") > 0) | (F.col("red_cards") > 0))
    r = _ranked(t, ["league_season_key"], [F.desc("yellow_cards"), F.desc("red_cards"), F.asc("player_id")], k)
    return r.select("league_season_key", "rank", "player_id", "name", "team_name", "yellow_cards", "red_cards",
                    "matches_played")


# DuckDB statements over the landed tables that state the same results as
# top_scorers, top_assists, top_rated and player_career. Means are rounded
# half-even on the exact sum of ratings in millionths.

TOP_SCORERS_SQL = APPEARANCE_CTES_SQL + r""",
per_player AS (
  SELECT league_season_key, player_id,
    arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_max(team_id, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_id, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_name,
    sum(goals) AS total_goals, sum(assists) AS total_assists, count(*) AS matches_played, sum(minutes_played) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n
  FROM ps WHERE league_season_key <> '' GROUP BY ALL),
rated AS (
  SELECT *, CASE WHEN r_n = 0 THEN NULL ELSE
    (r_sum // (r_n * 10000)
      + CASE WHEN 2 * (r_sum % (r_n * 10000)) > r_n * 10000 THEN 1
             WHEN 2 * (r_sum % (r_n * 10000)) = r_n * 10000 THEN (r_sum // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END AS avg_rating
  FROM per_player)
SELECT league_season_key, CAST(rank AS INTEGER) AS rank, player_id, name, team_id, team_name, CAST(total_goals AS BIGINT) AS total_goals,
  CAST(total_assists AS BIGINT) AS total_assists, matches_played, CAST(total_minutes AS BIGINT) AS total_minutes, CAST(avg_rating AS DOUBLE) AS avg_rating
FROM (SELECT *, row_number() OVER (PARTITION BY league_season_key ORDER BY total_goals DESC, total_assists DESC, player_id) AS rank FROM rated)
WHERE rank <= 20
"""

TOP_ASSISTS_SQL = APPEARANCE_CTES_SQL + r""",
per_player AS (
  SELECT league_season_key, player_id,
    arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_max(team_id, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_id, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_name,
    sum(goals) AS total_goals, sum(assists) AS total_assists, count(*) AS matches_played, sum(minutes_played) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n
  FROM ps WHERE league_season_key <> '' GROUP BY ALL),
rated AS (
  SELECT *, CASE WHEN r_n = 0 THEN NULL ELSE
    (r_sum // (r_n * 10000)
      + CASE WHEN 2 * (r_sum % (r_n * 10000)) > r_n * 10000 THEN 1
             WHEN 2 * (r_sum % (r_n * 10000)) = r_n * 10000 THEN (r_sum // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END AS avg_rating
  FROM per_player)
SELECT league_season_key, CAST(rank AS INTEGER) AS rank, player_id, name, team_id, team_name, CAST(total_goals AS BIGINT) AS total_goals,
  CAST(total_assists AS BIGINT) AS total_assists, matches_played, CAST(avg_rating AS DOUBLE) AS avg_rating
FROM (SELECT *, row_number() OVER (PARTITION BY league_season_key ORDER BY total_assists DESC, total_goals DESC, player_id) AS rank FROM rated)
WHERE rank <= 20
"""

TOP_RATED_SQL = APPEARANCE_CTES_SQL + r""",
per_player AS (
  SELECT league_season_key, player_id,
    arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_max(team_id, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_id, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_name,
    sum(goals) AS total_goals, sum(assists) AS total_assists, count(*) AS matches_played, sum(minutes_played) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n
  FROM ps WHERE league_season_key <> '' AND rating IS NOT NULL GROUP BY ALL),
rated AS (
  SELECT *, CASE WHEN r_n = 0 THEN NULL ELSE
    (r_sum // (r_n * 10000)
      + CASE WHEN 2 * (r_sum % (r_n * 10000)) > r_n * 10000 THEN 1
             WHEN 2 * (r_sum % (r_n * 10000)) = r_n * 10000 THEN (r_sum // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END AS avg_rating
  FROM per_player)
SELECT league_season_key, CAST(rank AS INTEGER) AS rank, player_id, name, team_id, team_name, CAST(total_goals AS BIGINT) AS total_goals,
  CAST(total_assists AS BIGINT) AS total_assists, matches_played, CAST(avg_rating AS DOUBLE) AS avg_rating
FROM (SELECT *, row_number() OVER (PARTITION BY league_season_key
        ORDER BY CAST(r_sum AS HUGEINT) * 1000000000000 // r_n DESC, player_id) AS rank
      FROM rated WHERE matches_played >= 5)
WHERE rank <= 20
"""

PLAYER_CAREER_SQL = APPEARANCE_CTES_SQL + r""",
career AS (
  SELECT player_id, arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, count(*) AS total_matches,
    CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists, CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n,
    count(DISTINCT CASE WHEN league_season_key <> '' THEN league_season_key END) AS seasons_count,
    list_sort(list_distinct(list(team_name))) AS teams_played_for
  FROM ps GROUP BY player_id)
SELECT player_id, name, total_matches, total_goals, total_assists, total_minutes,
  CAST(CASE WHEN r_n = 0 THEN NULL ELSE
    (r_sum // (r_n * 10000)
      + CASE WHEN 2 * (r_sum % (r_n * 10000)) > r_n * 10000 THEN 1
             WHEN 2 * (r_sum % (r_n * 10000)) = r_n * 10000 THEN (r_sum // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END AS DOUBLE) AS avg_rating,
  seasons_count, teams_played_for
FROM career
"""

PLAYER_MATCH_LOG_SQL = APPEARANCE_CTES_SQL + r"""
SELECT player_id, CAST(rank AS INTEGER) AS rank, match_id, league_season_key, goals, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_datetime_utc DESC NULLS LAST, match_id DESC) AS rank FROM ps)
WHERE rank <= 50
"""

MATCH_PLAYER_STATS_SQL = APPEARANCE_CTES_SQL + r"""
SELECT match_id, CAST(row_number() OVER (PARTITION BY match_id ORDER BY team_id ASC NULLS FIRST, player_id) AS INTEGER) AS rank,
  player_id, team_id, goals, minutes_played
FROM ps
"""

# DuckDB statements that state the same results as player_season_summary and
# compare_players (every player): appearances carry the card flags of
# MATCH_CTES_SQL; per-90 rates are rounded half-even on the exact ratio.
PLAYER_SEASON_SUMMARY_SQL = MATCH_CTES_SQL + r""",
latest_cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq DESC, pos DESC) AS rn FROM valid_cards)
  WHERE rn = 1),
ps_cards AS (
  SELECT l.*, c.kickoff AS match_datetime_utc,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key
  FROM latest_cards l LEFT JOIN ctx c ON c.match_id = l.match_id),
per AS (
  SELECT player_id, league_season_key, arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_name, count(*) AS matches_played,
    CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists, CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n,
    count(*) FILTER (WHERE yellow_card) AS yellow_cards, count(*) FILTER (WHERE red_card) AS red_cards
  FROM ps_cards GROUP BY player_id, league_season_key)
SELECT player_id, league_season_key, name, team_name, matches_played, total_goals, total_assists, total_minutes, CAST(CASE WHEN r_n = 0 THEN NULL ELSE ((r_sum) // (r_n * 10000) + CASE WHEN 2 * ((r_sum) % (r_n * 10000)) > (r_n * 10000) THEN 1
             WHEN 2 * ((r_sum) % (r_n * 10000)) = (r_n * 10000) THEN ((r_sum) // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END AS DOUBLE) AS avg_rating,
  yellow_cards, red_cards
FROM per
"""

COMPARE_PLAYERS_SQL = MATCH_CTES_SQL + r""",
latest_cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq DESC, pos DESC) AS rn FROM valid_cards)
  WHERE rn = 1),
ps_cards AS (
  SELECT l.*, c.kickoff AS match_datetime_utc,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key
  FROM latest_cards l LEFT JOIN ctx c ON c.match_id = l.match_id),
per AS (
  SELECT player_id, arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_name, count(*) AS matches_played,
    CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists, CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n,
    count(*) FILTER (WHERE yellow_card) AS yellow_cards, count(*) FILTER (WHERE red_card) AS red_cards
  FROM ps_cards GROUP BY player_id)
SELECT player_id, name, team_name, matches_played, total_goals, total_assists, total_minutes, CAST(CASE WHEN r_n = 0 THEN NULL ELSE ((r_sum) // (r_n * 10000) + CASE WHEN 2 * ((r_sum) % (r_n * 10000)) > (r_n * 10000) THEN 1
             WHEN 2 * ((r_sum) % (r_n * 10000)) = (r_n * 10000) THEN ((r_sum) // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END AS DOUBLE) AS avg_rating,
  yellow_cards, red_cards,
  CAST(((CAST(total_goals AS HUGEINT) * 9000) // (greatest(total_minutes, 1)) + CASE WHEN 2 * ((CAST(total_goals AS HUGEINT) * 9000) % (greatest(total_minutes, 1))) > (greatest(total_minutes, 1)) THEN 1
             WHEN 2 * ((CAST(total_goals AS HUGEINT) * 9000) % (greatest(total_minutes, 1))) = (greatest(total_minutes, 1)) THEN ((CAST(total_goals AS HUGEINT) * 9000) // (greatest(total_minutes, 1))) % 2 ELSE 0 END) / 100.0 AS DOUBLE) AS goals_per_90,
  CAST(((CAST(total_assists AS HUGEINT) * 9000) // (greatest(total_minutes, 1)) + CASE WHEN 2 * ((CAST(total_assists AS HUGEINT) * 9000) % (greatest(total_minutes, 1))) > (greatest(total_minutes, 1)) THEN 1
             WHEN 2 * ((CAST(total_assists AS HUGEINT) * 9000) % (greatest(total_minutes, 1))) = (greatest(total_minutes, 1)) THEN ((CAST(total_assists AS HUGEINT) * 9000) // (greatest(total_minutes, 1))) % 2 ELSE 0 END) / 100.0 AS DOUBLE) AS assists_per_90
FROM per
"""

# DuckDB statements that state the same results as player_form, build_profiles
# (the profile mean includes ratings of 0 and reads a mean of 0 as null; the
# rating rule of the profile checks is applied) and career_leaders.
PLAYER_FORM_SQL = MATCH_CTES_SQL + r""",
latest_cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq DESC, pos DESC) AS rn FROM valid_cards)
  WHERE rn = 1),
ps_cards AS (
  SELECT l.*, c.kickoff AS match_datetime_utc,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key
  FROM latest_cards l LEFT JOIN ctx c ON c.match_id = l.match_id)
SELECT player_id, CAST(rank AS INTEGER) AS rank, match_id, match_datetime_utc, opponent_team_name, is_home, goals, assists, rating,
  minutes_played, yellow_card, red_card
FROM (SELECT p.*, coalesce(p.team_id = h.home_id, false) AS is_home,
        row_number() OVER (PARTITION BY p.player_id ORDER BY p.match_datetime_utc DESC NULLS LAST, p.match_id DESC) AS rank
      FROM ps_cards p JOIN hdr h ON h.seq = p.seq)
WHERE rank <= 5
"""

BUILD_PROFILES_SQL = MATCH_CTES_SQL + r""",
latest_cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq DESC, pos DESC) AS rn FROM valid_cards)
  WHERE rn = 1),
ps_cards AS (
  SELECT l.*, c.kickoff AS match_datetime_utc,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key
  FROM latest_cards l LEFT JOIN ctx c ON c.match_id = l.match_id),
prof AS (
  SELECT player_id, arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_min(is_goalkeeper, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS is_goalkeeper,
    arg_max(team_id, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS current_team_id, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS current_team_name,
    count(*) AS total_matches, CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists,
    CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n,
    CAST(count(DISTINCT CASE WHEN league_season_key <> '' THEN league_season_key END) AS INTEGER) AS n_seasons
  FROM ps_cards GROUP BY player_id)
SELECT player_id, name, is_goalkeeper, current_team_id, current_team_name, total_matches, total_goals, total_assists, total_minutes,
  CAST(nullif(CASE WHEN r_n = 0 THEN NULL ELSE ((r_sum) // (r_n * 10000) + CASE WHEN 2 * ((r_sum) % (r_n * 10000)) > (r_n * 10000) THEN 1
             WHEN 2 * ((r_sum) % (r_n * 10000)) = (r_n * 10000) THEN ((r_sum) // (r_n * 10000)) % 2 ELSE 0 END) / 100.0 END, 0) AS DOUBLE) AS avg_rating, n_seasons
FROM prof
WHERE r_n = 0 OR CASE WHEN r_n = 0 THEN NULL ELSE r_sum / r_n END BETWEEN 0 AND 10000000
"""

CAREER_LEADERS_SQL = MATCH_CTES_SQL + r""",
latest_cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq DESC, pos DESC) AS rn FROM valid_cards)
  WHERE rn = 1),
ps_cards AS (
  SELECT l.*, c.kickoff AS match_datetime_utc,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key
  FROM latest_cards l LEFT JOIN ctx c ON c.match_id = l.match_id),
prof AS (
  SELECT player_id, arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_min(is_goalkeeper, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS is_goalkeeper,
    arg_max(team_id, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS current_team_id, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS current_team_name,
    count(*) AS total_matches, CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists,
    CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    sum(CAST(round(rating * 1000000) AS BIGINT)) AS r_sum, count(rating) AS r_n,
    CAST(count(DISTINCT CASE WHEN league_season_key <> '' THEN league_season_key END) AS INTEGER) AS n_seasons
  FROM ps_cards GROUP BY player_id)
SELECT CAST(row_number() OVER (ORDER BY total_goals DESC, player_id) AS INTEGER) AS rank, player_id, name, total_goals
FROM prof ORDER BY total_goals DESC, player_id LIMIT 20
"""

# DuckDB statement that states the same result as card_leaders.
CARD_LEADERS_SQL = MATCH_CTES_SQL + r""",
latest_cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq DESC, pos DESC) AS rn FROM valid_cards)
  WHERE rn = 1),
ps_cards AS (
  SELECT l.*, c.kickoff AS match_datetime_utc,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key
  FROM latest_cards l LEFT JOIN ctx c ON c.match_id = l.match_id),
booked AS (
  SELECT league_season_key, player_id, arg_min(name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS name, arg_max(team_name, (match_datetime_utc IS NOT NULL, match_datetime_utc, match_id)) AS team_name,
    count(*) FILTER (WHERE yellow_card) AS yellow_cards, count(*) FILTER (WHERE red_card) AS red_cards, count(*) AS matches_played
  FROM ps_cards WHERE league_season_key <> '' GROUP BY ALL)
SELECT league_season_key, CAST(rank AS INTEGER) AS rank, player_id, name, team_name, yellow_cards, red_cards, matches_played FROM (
  SELECT *, row_number() OVER (PARTITION BY league_season_key ORDER BY yellow_cards DESC, red_cards DESC, player_id) AS rank
  FROM booked WHERE yellow_cards > 0 OR red_cards > 0)
WHERE rank <= 20
"""
