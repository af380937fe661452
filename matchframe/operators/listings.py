"""Daily listings: listed matches, their leagues, status counts and the load plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.ids import strict_id, variant_flag


def listing_entries(parsed: DataFrame, league_ids=()) -> DataFrame:
    """Every match entry under a valid league of every parsed capture, with positions."""
    ok = parsed.where(F.size("errors") == 0)
    lg = ok.select("seq", "listing_date", F.posexplode("l.leagues").alias("lpos", "lg"))
    lg = lg.withColumn("league_id", strict_id(F.col("lg.id"))).where(F.col("league_id") >= 1)
    ids = [int(x) for x in league_ids]
    if ids:
        lg = lg.where(F.col("league_id").isin(*ids))
    m = lg.select("seq", "listing_date", "lpos", "league_id", F.col("lg.name").alias("league_name"),
                  F.posexplode("lg.matches").alias("mpos", "m"))
    return m.select(
        "seq", "listing_date", "lpos", "mpos", "league_id", "league_name",
        strict_id(F.col("m.id")).alias("match_id"),
        strict_id(F.col("m.home.id")).alias("home_team_id"),
        strict_id(F.col("m.away.id")).alias("away_team_id"),
        F.col("m.time").alias("kickoff_text"),
        variant_flag(F.col("m.status.started")).alias("started"),
        variant_flag(F.col("m.status.finished")).alias("finished"),
    ).where(F.col("match_id") >= 1)


LISTING_COLUMNS = [
    "listing_date", "match_id", "league_id", "league_name", "home_team_id", "away_team_id",
    "kickoff_text", "started", "finished",
]


def flatten_listings(parsed: DataFrame, league_ids=()) -> DataFrame:
    """One row per listed match and date: the newest capture's last occurrence wins.

    Keeps ``seq``, ``lpos`` and ``mpos`` of the winning entry for listing order.
    """
    e = listing_entries(parsed, league_ids)
    w = e.groupBy("listing_date", "match_id").agg(
        F.max_by(F.struct(*[c for c in e.columns if c not in ("listing_date", "match_id")]), F.struct("seq", "lpos", "mpos")).alias("w")
    )
    return w.select("listing_date", "match_id", "w.*")


def _newest_capture(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.size("errors") == 0)
    newest = ok.groupBy("listing_date").agg(F.max("seq").alias("seq"))
    return ok.join(newest, ["listing_date", "seq"])


def listing_leagues(parsed: DataFrame) -> DataFrame:
    """Distinct leagues of each date's newest capture; the last entry of a league wins."""
    lg = _newest_capture(parsed).select("seq", "listing_date", F.posexplode("l.leagues").alias("lpos", "lg"))
    lg = lg.withColumn("league_id", strict_id(F.col("lg.id"))).where(F.col("league_id") >= 1)
    last = lg.groupBy("listing_date", "league_id").agg(F.max_by(F.struct("lpos", "lg"), "lpos").alias("w"))
    return last.select(
        "listing_date", "league_id",
        F.coalesce(F.col("w.lg.name"), F.lit("Unknown League")).alias("name"),
        F.col("w.lg.ccode").alias("country_code"),
        F.coalesce(F.size("w.lg.matches"), F.lit(0)).cast("bigint").alias("n_matches"),
        F.col("w.lpos").alias("lpos"),
    )


def daily_status(parsed: DataFrame, league_ids=()) -> DataFrame:
    """Per listing date: leagues, and matches by status."""
    m = flatten_listings(parsed, league_ids).groupBy("listing_date").agg(
        F.count("*").alias("matches"),
        F.count_if("finished").alias("finished"),
        F.count_if(F.col("started") & ~F.col("finished")).alias("in_progress"),
        F.count_if(~F.col("started") & ~F.col("finished")).alias("not_started"),
    )
    lg = listing_leagues(parsed).groupBy("listing_date").agg(F.count("*").alias("leagues"))
    return m.join(lg, "listing_date", "full").select(
        "listing_date", F.coalesce("leagues", F.lit(0)).alias("leagues"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matches", "finished", "in_progress", "not_started")],
    )


def busiest_leagues(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leagues with most listed matches per date; ties keep listing order."""
    per = flatten_listings(parsed).groupBy("listing_date", "league_id").agg(
        F.count("*").alias("matches"),
        F.max_by("league_name", F.struct("seq", "lpos", "mpos")).alias("league_name"),
    )
    lg = _newest_capture(parsed).select("listing_date", F.posexplode("l.leagues").alias("p", "lg")).select(
        "listing_date", strict_id(F.col("lg.id")).alias("league_id"), "p"
    ).groupBy("listing_date", "league_id").agg(F.min("p").alias("first_pos"))
    ranked = per.join(lg, ["listing_date", "league_id"], "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("listing_date").orderBy(F.desc("matches"), F.asc_nulls_last("first_pos"), "league_id"))
    ).where(F.col("rank") <= n)
    return ranked.select("listing_date", "rank", "league_id", "league_name", "matches")


def plan_days(listed: DataFrame, finished_only: bool = False, started_only: bool = False,
              match_limit: int | None = None) -> DataFrame:
    """``listed`` with ``reason``: why a daily run leaves a match out, null for those it loads.

    Filters are tested in order: not finished, then not started; of the rest each date
    keeps the first ``match_limit`` in listing order. A date lists a few hundred matches.
    """
    reason = F.lit(None).cast("string")
    if started_only:
        reason = F.when(~F.col("started"), F.lit("not_started")).otherwise(reason)
    if finished_only:
        reason = F.when(~F.col("finished"), F.lit("not_finished")).otherwise(reason)
    df = listed.withColumn("reason", reason)
    order = Window.partitionBy("listing_date", F.col("reason").isNull()).orderBy("lpos", "mpos", "seq", "match_id")
    df = df.withColumn("_n", F.row_number().over(order))
    if match_limit:
        df = df.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("_n") > match_limit), F.lit("limit")).otherwise(F.col("reason")))
    return df.drop("_n")


def plan_daily(listed: DataFrame, finished_only: bool = False, started_only: bool = False,
               match_limit: int | None = None) -> DataFrame:
    """Which listed matches of one date to load, with a skip reason for the rest (see :func:`plan_days`)."""
    planned = plan_days(listed, finished_only, started_only, match_limit)
    return planned.select("match_id", F.col("reason").isNull().alias("chosen"), "reason")


# DuckDB statements over the landed ``day_listings`` table that state the
# same results as flatten_listings, daily_status, read_listings and
# listing_leagues; the tests compare the
# DataFrame jobs with them. Ids follow the strict rule: JSON integers or digit
# text with outer white space.
_LISTING_CTES = r"""WITH caps AS (
  SELECT seq, CAST(strptime(nullif(regexp_extract(path, 'matches_(\d{8})\.json$', 1), ''), '%Y%m%d') AS DATE) AS listing_date, body
  FROM day_listings
  WHERE json_valid(body) AND json_type(body, '$.leagues') = 'ARRAY'),
lg AS (
  SELECT seq, listing_date, lpos, json_extract(body, '$.leagues[' || lpos || ']') AS lg
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.leagues') AS BIGINT))) AS lpos FROM caps)),
strict_lg AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(lg, '$.id'), '\s*\d+\s*')
                 THEN TRY_CAST(trim(json_extract_string(lg, '$.id'), ' \t\n\r') AS BIGINT) END AS league_id
  FROM lg),
m AS (
  SELECT seq, listing_date, lpos, league_id, json_extract_string(lg, '$.name') AS league_name, mpos,
         json_extract(lg, '$.matches[' || mpos || ']') AS m
  FROM (SELECT *, unnest(range(CASE WHEN json_type(lg, '$.matches') = 'ARRAY' THEN CAST(json_array_length(lg, '$.matches') AS BIGINT) ELSE 0 END)) AS mpos
        FROM strict_lg WHERE league_id >= 1)),
rows AS (
  SELECT seq, listing_date, lpos, mpos, league_id, league_name,
    CASE WHEN regexp_full_match(json_extract_string(m, '$.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(m, '$.id'), ' \t\n\r') AS BIGINT) END AS match_id,
    CASE WHEN regexp_full_match(json_extract_string(m, '$.home.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(m, '$.home.id'), ' \t\n\r') AS BIGINT) END AS home_team_id,
    CASE WHEN regexp_full_match(json_extract_string(m, '$.away.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(m, '$.away.id'), ' \t\n\r') AS BIGINT) END AS away_team_id,
    json_extract_string(m, '$.time') AS kickoff_text,
    coalesce(TRY_CAST(json_extract(m, '$.status.started') AS BOOLEAN), false) AS started,
    coalesce(TRY_CAST(json_extract(m, '$.status.finished') AS BOOLEAN), false) AS finished
  FROM m)"""

_FLAT_CTE = r""",
flat AS (
SELECT listing_date, match_id, league_id, league_name, home_team_id, away_team_id, kickoff_text, started, finished
FROM (SELECT *, row_number() OVER (PARTITION BY listing_date, match_id ORDER BY seq DESC, lpos DESC, mpos DESC) AS rn
      FROM rows WHERE match_id >= 1)
WHERE rn = 1
)"""

FLATTEN_LISTINGS_SQL = _LISTING_CTES + _FLAT_CTE + """
SELECT * FROM flat
"""

DAILY_STATUS_SQL = _LISTING_CTES + _FLAT_CTE + r""",
newest_leagues AS (
  SELECT DISTINCT s.listing_date, s.league_id
  FROM strict_lg s JOIN (SELECT listing_date, max(seq) AS seq FROM caps GROUP BY 1) n
    ON s.listing_date = n.listing_date AND s.seq = n.seq
  WHERE s.league_id >= 1)
SELECT d.listing_date,
  coalesce(l.leagues, 0) AS leagues, coalesce(f.matches, 0) AS matches, coalesce(f.finished, 0) AS finished,
  coalesce(f.in_progress, 0) AS in_progress, coalesce(f.not_started, 0) AS not_started
FROM (SELECT listing_date FROM flat UNION SELECT listing_date FROM newest_leagues) d
LEFT JOIN (
  SELECT listing_date, count(*) AS matches, count(*) FILTER (WHERE finished) AS finished,
         count(*) FILTER (WHERE started AND NOT finished) AS in_progress,
         count(*) FILTER (WHERE NOT started AND NOT finished) AS not_started
  FROM flat GROUP BY 1) f USING (listing_date)
LEFT JOIN (SELECT listing_date, count(*) AS leagues FROM newest_leagues GROUP BY 1) l USING (listing_date)
"""

READ_LISTINGS_SQL = _LISTING_CTES + r"""
SELECT c.seq, c.listing_date, d.fetched_at,
  CAST(json_array_length(c.body, '$.leagues') AS BIGINT) AS n_leagues,
  CAST(coalesce((SELECT sum(CASE WHEN json_type(lg.lg, '$.matches') = 'ARRAY' THEN json_array_length(lg.lg, '$.matches') ELSE 0 END)
                 FROM lg WHERE lg.seq = c.seq), 0) AS BIGINT) AS n_matches
FROM caps c JOIN day_listings d ON d.seq = c.seq
"""

LISTING_LEAGUES_SQL = _LISTING_CTES + r""",
newest AS (
  SELECT s.* FROM strict_lg s JOIN (SELECT listing_date, max(seq) AS seq FROM caps GROUP BY 1) n
    ON s.listing_date = n.listing_date AND s.seq = n.seq
  WHERE s.league_id >= 1),
last_entry AS (
  SELECT *, row_number() OVER (PARTITION BY listing_date, league_id ORDER BY lpos DESC) AS rn FROM newest)
SELECT listing_date, league_id, coalesce(json_extract_string(lg, '$.name'), 'Unknown League') AS name,
  json_extract_string(lg, '$.ccode') AS country_code,
  CAST(CASE WHEN json_type(lg, '$.matches') = 'ARRAY' THEN json_array_length(lg, '$.matches') ELSE 0 END AS BIGINT) AS n_matches
FROM last_entry WHERE rn = 1
"""

# DuckDB statement that states the same result as busiest_leagues.
BUSIEST_LEAGUES_SQL = _LISTING_CTES + r""",
entries AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_date, match_id ORDER BY seq DESC, lpos DESC, mpos DESC) AS rn
  FROM rows WHERE match_id >= 1) WHERE rn = 1),
per AS (
  SELECT listing_date, league_id, count(*) AS matches, arg_max(league_name, (seq, lpos, mpos)) AS league_name
  FROM entries GROUP BY ALL),
newest_pos AS (
  SELECT s.listing_date, s.league_id, min(s.lpos) AS first_pos
  FROM strict_lg s JOIN (SELECT listing_date, max(seq) AS seq FROM caps GROUP BY 1) n ON s.listing_date = n.listing_date AND s.seq = n.seq
  GROUP BY ALL)
SELECT listing_date, CAST(rank AS INTEGER) AS rank, league_id, league_name, matches FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.listing_date ORDER BY p.matches DESC, f.first_pos ASC NULLS LAST, p.league_id) AS rank
  FROM per p LEFT JOIN newest_pos f ON f.listing_date = p.listing_date AND f.league_id = p.league_id)
WHERE rank <= 10
"""

# DuckDB statement that states the same result as plan_daily for the newest
# listing date, finished matches only, at most fifty.
PLAN_DAILY_SQL = _LISTING_CTES + r""",
entries AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_date, match_id ORDER BY seq DESC, lpos DESC, mpos DESC) AS rn
  FROM rows WHERE match_id >= 1) WHERE rn = 1),
day AS (SELECT * FROM entries WHERE listing_date = (SELECT max(listing_date) FROM entries)),
reasoned AS (SELECT *, CASE WHEN NOT finished THEN 'not_finished' END AS reason FROM day),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY reason IS NULL ORDER BY lpos, mpos, seq, match_id) AS n FROM reasoned)
SELECT match_id, reason IS NULL AS chosen,
  reason
FROM numbered
"""
