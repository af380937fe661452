"""League catalog and season payloads: leagues, seasons, fixtures, load selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.ids import strict_id
from matchframe.functions.kickoff import season_key
from matchframe.operators.quality import errors_of

BRANCH_ORDER = {"popular": 0, "international": 1, "domestic": 2}
LIST_OF_BRANCH = {"popular": "popular", "international": "international", "domestic": "countries"}
LIST_ORDER = ("popular", "international", "countries")


def _branch_rank(col: Column) -> Column:
    return F.when(col == "popular", 0).when(col == "international", 1).otherwise(2)


def newest_catalog(entries: DataFrame) -> DataFrame:
    """Entries of the highest-seq parsed catalog snapshot (a handful of rows)."""
    newest = entries.agg(F.max("seq").alias("seq"))
    return entries.join(F.broadcast(newest), "seq")


def league_candidates(entries: DataFrame, base_url: str | None = None) -> DataFrame:
    """One cleaned row per league id of the newest catalog, with its errors.

    A league listed in several branches keeps the first: popular, then
    international, then domestic; then lowest group and position.
    """
    rows = newest_catalog(entries).withColumn("league_id", strict_id(F.col("raw_id"))).where(F.col("league_id") >= 1)
    order = F.struct(_branch_rank(F.col("branch")), F.coalesce("group_pos", F.lit(-1)), F.col("pos"))
    first = rows.groupBy("league_id").agg(F.min_by(F.struct(*[c for c in rows.columns if c != "league_id"]), order).alias("r")).select("league_id", "r.*")
    country = (
        F.when(F.col("branch") == "popular", F.coalesce("ccode", F.lit("")))
        .when(F.col("branch") == "international", F.lit("INT"))
        .otherwise(F.coalesce("parent_ccode", F.lit("")))
    )
    url = F.col("page_url")
    if base_url:
        url = F.when((url != "") & ~url.startswith("http"), F.concat(F.lit(base_url), url)).otherwise(url)
    name = F.trim("name")
    out = first.select(
        "league_id",
        name.alias("name"),
        F.coalesce("localized_name", name).alias("localized_name"),
        F.upper(F.trim(country)).alias("country_code"),
        url.alias("page_url"),
        F.col("branch").alias("category"),
    )
    return out.withColumn("errors", errors_of(
        (F.col("name").isNull() | (F.length("name") < 1) | (F.length("name") > 200), "name not 1-200 characters"),
        (F.length("localized_name") > 200, "localized name over 200 characters"),
        (F.length("country_code") > 10, "country code over 10 characters"),
        (F.length("page_url") > 500, "page url over 500 characters"),
    ))


LEAGUE_COLUMNS = ["league_id", "name", "localized_name", "country_code", "page_url", "category"]


def flatten_leagues(entries: DataFrame, base_url: str | None = None) -> DataFrame:
    """The validated leagues table from the newest catalog."""
    return league_candidates(entries, base_url).where(F.size("errors") == 0).select(*LEAGUE_COLUMNS)


def select_leagues(entries: DataFrame, lists=("all",), skip=(), limit: int | None = None) -> DataFrame:
    """Ordered league ids to load from the chosen catalog lists, minus a skip list."""
    chosen = LIST_ORDER if "all" in lists else tuple(x for x in LIST_ORDER if x in lists)
    branches = [b for b, lst in LIST_OF_BRANCH.items() if lst in chosen]
    rows = newest_catalog(entries).withColumn("league_id", strict_id(F.col("raw_id"))).where(
        (F.col("league_id") >= 1) & F.col("branch").isin(*branches)
    )
    order = F.struct(_branch_rank(F.col("branch")).alias("b"), F.coalesce("group_pos", F.lit(-1)).alias("g"), F.col("pos").alias("p"))
    first = rows.groupBy("league_id").agg(F.min(order).alias("o"))
    skip_ids = [int(s) for s in skip]
    if skip_ids:
        first = first.where(~F.col("league_id").isin(*skip_ids))
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("o", "league_id")))
    if limit:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("rank", "league_id")


# --- seasons ---------------------------------------------------------------


def latest_season_payloads(parsed: DataFrame) -> DataFrame:
    """Per league and season, the parsed payload of the highest seq."""
    ok = parsed.where(F.size("errors") == 0)
    w = ok.groupBy("league_id", "season_id").agg(F.max("seq").alias("seq"))
    return ok.join(w, ["league_id", "season_id", "seq"])


def season_fixtures(parsed: DataFrame) -> DataFrame:
    """Fixture ids of each season's newest payload in source order; bad ids dropped."""
    latest = latest_season_payloads(parsed)
    rows = latest.select("league_id", "season_id", F.col("seq").alias("payload_seq"),
                         F.posexplode("s.fixtures.allMatches").alias("pos", "f"))
    return rows.select(
        "league_id", "season_id", "payload_seq", "pos",
        strict_id(F.col("f.id")).alias("match_id"),
        F.coalesce(F.try_variant_get(F.col("f.status.finished"), "$", "boolean"), F.lit(False)).alias("finished"),
    ).where(F.col("match_id") >= 1)


def season_candidates(parsed: DataFrame) -> DataFrame:
    """One season row per league and season (newest payload) with its errors."""
    return season_rows(latest_season_payloads(parsed))


def season_rows(parsed: DataFrame) -> DataFrame:
    """The season row of every parsed payload with its errors."""
    all_fx = F.coalesce(F.col("s.fixtures.allMatches"), F.array())
    ids = F.filter(F.transform(all_fx, lambda f: strict_id(f["id"])), lambda i: i >= 1)
    sid = F.trim("season_id")
    rows = parsed.where(F.size("errors") == 0).select(
        "league_id",
        "season_id",
        season_key(F.col("league_id"), F.col("season_id")).alias("league_season_key"),
        F.col("s.details.name").alias("league_name"),
        F.col("s.details.ccode").alias("country_code"),
        F.coalesce(F.transform("s.allAvailableSeasons", lambda x: F.replace(x, F.lit("/"), F.lit("-"))), F.array().cast("array<string>")).alias("all_available_seasons"),
        F.array_sort(F.array_distinct(ids)).alias("match_ids"),
        F.size(all_fx).cast("bigint").alias("total_matches"),
        F.size(F.filter(all_fx, lambda f: F.coalesce(F.try_variant_get(f["status"]["finished"], "$", "boolean"), F.lit(False)))).cast("bigint").alias("completed_matches"),
        F.lit(0).cast("bigint").alias("total_goals"),
        "seq",
    )
    return rows.withColumn("errors", errors_of(
        (F.coalesce(F.col("league_id") < 1, F.lit(True)), "league_id missing or below 1"),
        (F.coalesce(~sid.rlike(r"^\d{4}([-/]\d{0,4})?$") | (F.length(sid) < 4) | (F.length(sid) > 20), F.lit(True)), "season_id not a season label"),
        (F.length("league_name") > 200, "league name over 200 characters"),
        (F.length("country_code") > 10, "country code over 10 characters"),
    ))


SEASON_COLUMNS = [
    "league_id", "season_id", "league_season_key", "league_name", "country_code", "all_available_seasons",
    "match_ids", "total_matches", "completed_matches", "total_goals",
]


def build_seasons(parsed: DataFrame) -> DataFrame:
    """The validated seasons table."""
    return season_candidates(parsed).where(F.size("errors") == 0).select(*SEASON_COLUMNS)


def latest_seasons(parsed: DataFrame, n: int = 10) -> DataFrame:
    """Per league, the first ``n`` available seasons of its newest payload; the first is current."""
    ok = parsed.where((F.size("errors") == 0) & F.col("league_id").isNotNull())
    newest = ok.groupBy("league_id").agg(F.max_by("s.allAvailableSeasons", "seq").alias("seasons"))
    return newest.select("league_id", F.posexplode(F.slice(F.coalesce("seasons", F.array().cast("array<string>")), 1, n)).alias("pos", "season_id")).select(
        "league_id", "pos", F.replace("season_id", F.lit("/"), F.lit("-")).alias("season_id"), (F.col("pos") == 0).alias("is_current")
    )


def seasons_from_paths(paths: DataFrame) -> DataFrame:
    """Season label in each path: YYYY-YYYY, else YYYY-YY, else the last four-digit folder."""
    p = F.col("path")

    def hit(rx: str) -> Column:
        return F.nullif(F.regexp_extract(p, rx, 1), F.lit(""))

    return paths.select("path").distinct().select(
        "path", F.coalesce(hit(r"(\d{4}-\d{4})"), hit(r"(\d{4}-\d{2})"), hit(r"^(?:.*/)?(\d{4})/")).alias("season_id")
    )


# DuckDB statement over the landed season and match tables that states the
# same result as seasons_from_paths over their paths.
SEASONS_FROM_PATHS_SQL = r"""
SELECT DISTINCT path,
  coalesce(nullif(regexp_extract(path, '(\d{4}-\d{4})', 1), ''),
           nullif(regexp_extract(path, '(\d{4}-\d{2})', 1), ''),
           nullif(regexp_extract(path, '^(?:.*/)?(\d{4})/', 1), '')) AS season_id
FROM (SELECT path FROM season_payloads UNION ALL SELECT path FROM match_payloads)
"""


# DuckDB statements over the landed ``season_payloads`` table that state the
# same results as read_seasons and season_fixtures. League and season come
# from the path; ids follow the strict rule.
_SEASON_CTES = r"""WITH parsed AS (
  SELECT seq, path, body,
    CASE WHEN regexp_full_match(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1), '\s*\d+\s*')
         THEN TRY_CAST(trim(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1)) AS BIGINT) END AS league_id,
    nullif(replace(regexp_extract(path, '(?:^|/)leagues/[^/]+/([^/]+)/', 1), '/', '-'), '') AS season_id
  FROM season_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.fixtures') = 'OBJECT')"""

READ_SEASONS_SQL = _SEASON_CTES + r"""
SELECT seq, league_id, season_id, json_extract_string(body, '$.details.name') AS league_name,
  json_extract_string(body, '$.details.ccode') AS country_code,
  coalesce(list_transform(json_extract_string(body, '$.allAvailableSeasons[*]'), lambda x: replace(x, '/', '-')), []) AS all_available_seasons,
  CAST(coalesce(json_array_length(body, '$.fixtures.allMatches'), 0) AS BIGINT) AS n_fixtures
FROM parsed
"""

SEASON_FIXTURES_SQL = _SEASON_CTES + r""",
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season_id ORDER BY seq DESC) AS rn FROM parsed)
  WHERE rn = 1),
entries AS (
  SELECT league_id, season_id, pos, json_extract(body, '$.fixtures.allMatches[' || pos || ']') AS f
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.fixtures.allMatches'), 0) AS BIGINT))) AS pos FROM newest))
SELECT league_id, season_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN regexp_full_match(json_extract_string(f, '$.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(f, '$.id'), ' \t\n\r') AS BIGINT) END AS match_id,
  coalesce(TRY_CAST(json_extract(f, '$.status.finished') AS BOOLEAN), false) AS finished
FROM entries
WHERE CASE WHEN regexp_full_match(json_extract_string(f, '$.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(f, '$.id'), ' \t\n\r') AS BIGINT) END >= 1
"""


# DuckDB statement that states the same result as build_seasons: the newest
# payload per league and season, its fixture ids and counts, and only rows
# passing the season rules.
BUILD_SEASONS_SQL = r"""WITH parsed AS (
  SELECT seq, path, body,
    CASE WHEN regexp_full_match(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1), '\s*\d+\s*')
         THEN TRY_CAST(trim(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1)) AS BIGINT) END AS league_id,
    nullif(replace(regexp_extract(path, '(?:^|/)leagues/[^/]+/([^/]+)/', 1), '/', '-'), '') AS season_id
  FROM season_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.fixtures') = 'OBJECT'),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season_id ORDER BY seq DESC) AS rn FROM parsed)
  WHERE rn = 1),
entries AS (
  SELECT league_id, season_id, json_extract(body, '$.fixtures.allMatches[' || pos || ']') AS f
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.fixtures.allMatches'), 0) AS BIGINT))) AS pos FROM newest)),
fixture_ids AS (
  SELECT league_id, season_id,
    CASE WHEN regexp_full_match(json_extract_string(f, '$.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(f, '$.id'), ' \t\n\r') AS BIGINT) END AS match_id,
    coalesce(TRY_CAST(json_extract(f, '$.status.finished') AS BOOLEAN), false) AS finished
  FROM entries),
per_season AS (
  SELECT league_id, season_id, list_sort(list_distinct(list(match_id) FILTER (WHERE match_id >= 1))) AS match_ids,
         count(*) FILTER (WHERE finished) AS completed
  FROM fixture_ids GROUP BY ALL),
rows AS (
  SELECT n.league_id, n.season_id,
    CASE WHEN n.league_id IS NOT NULL AND n.season_id IS NOT NULL THEN CAST(n.league_id AS VARCHAR) || '_' || n.season_id ELSE '' END AS league_season_key,
    json_extract_string(n.body, '$.details.name') AS league_name,
    json_extract_string(n.body, '$.details.ccode') AS country_code,
    coalesce(list_transform(json_extract_string(n.body, '$.allAvailableSeasons[*]'), lambda x: replace(x, '/', '-')), []) AS all_available_seasons,
    coalesce(p.match_ids, []) AS match_ids,
    CAST(coalesce(json_array_length(n.body, '$.fixtures.allMatches'), 0) AS BIGINT) AS total_matches,
    CAST(coalesce(p.completed, 0) AS BIGINT) AS completed_matches,
    CAST(0 AS BIGINT) AS total_goals
  FROM newest n LEFT JOIN per_season p
    ON p.league_id IS NOT DISTINCT FROM n.league_id AND p.season_id IS NOT DISTINCT FROM n.season_id)
SELECT * FROM rows
WHERE league_id >= 1
  AND regexp_full_match(trim(season_id), '\d{4}([-/]\d{0,4})?') AND length(trim(season_id)) BETWEEN 4 AND 20
  AND coalesce(length(league_name) <= 200, true) AND coalesce(length(country_code) <= 10, true)
"""


# DuckDB statements over the landed ``league_catalog`` table that state the
# same results as flatten_leagues and select_leagues: every league object of
# the newest catalog with entries, by branch, group and position; ids under the
# strict rule; the first listing of a league winning.
CATALOG_CTES_SQL = r"""WITH cat AS (
  SELECT seq, body FROM league_catalog WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
popular AS (
  SELECT seq, 'popular' AS branch, 0 AS b, CAST(NULL AS BIGINT) AS group_pos, pos,
         json_extract(body, '$.popular[' || pos || ']') AS e, CAST(NULL AS VARCHAR) AS parent_ccode
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(body, '$.popular') = 'ARRAY' THEN json_array_length(body, '$.popular') ELSE 0 END AS BIGINT))) AS pos FROM cat)),
intl_groups AS (
  SELECT seq, g AS group_pos, json_extract(body, '$.international[' || g || ']') AS grp
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(body, '$.international') = 'ARRAY' THEN json_array_length(body, '$.international') ELSE 0 END AS BIGINT))) AS g FROM cat)),
intl AS (
  SELECT seq, 'international' AS branch, 1 AS b, group_pos, pos, json_extract(grp, '$.leagues[' || pos || ']') AS e,
         CAST(NULL AS VARCHAR) AS parent_ccode
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(grp, '$.leagues') = 'ARRAY' THEN json_array_length(grp, '$.leagues') ELSE 0 END AS BIGINT))) AS pos FROM intl_groups)),
country_groups AS (
  SELECT seq, g AS group_pos, json_extract(body, '$.countries[' || g || ']') AS grp
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(body, '$.countries') = 'ARRAY' THEN json_array_length(body, '$.countries') ELSE 0 END AS BIGINT))) AS g FROM cat)),
domestic AS (
  SELECT seq, 'domestic' AS branch, 2 AS b, group_pos, pos, json_extract(grp, '$.leagues[' || pos || ']') AS e,
         json_extract_string(grp, '$.ccode') AS parent_ccode
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(grp, '$.leagues') = 'ARRAY' THEN json_array_length(grp, '$.leagues') ELSE 0 END AS BIGINT))) AS pos FROM country_groups)),
entries AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(e, '$.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(e, '$.id'), ' \t\n\r') AS BIGINT) END AS league_id
  FROM (SELECT * FROM popular UNION ALL SELECT * FROM intl UNION ALL SELECT * FROM domestic)),
newest AS (SELECT * FROM entries WHERE seq = (SELECT max(seq) FROM entries)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY b, coalesce(group_pos, -1), pos) AS rn
    FROM newest WHERE league_id >= 1) WHERE rn = 1),
leagues AS (
  SELECT league_id, trim(json_extract_string(e, '$.name')) AS name,
    coalesce(json_extract_string(e, '$.localizedName'), trim(json_extract_string(e, '$.name'))) AS localized_name,
    upper(trim(CASE branch WHEN 'popular' THEN coalesce(json_extract_string(e, '$.ccode'), '')
                           WHEN 'international' THEN 'INT' ELSE coalesce(parent_ccode, '') END)) AS country_code,
    json_extract_string(e, '$.pageUrl') AS page_url, branch AS category
  FROM firsts),
valid AS (
  SELECT * FROM leagues
  WHERE name IS NOT NULL AND length(name) BETWEEN 1 AND 200 AND coalesce(length(localized_name) <= 200, true)
    AND coalesce(length(country_code) <= 10, true) AND coalesce(length(page_url) <= 500, true))"""

FLATTEN_LEAGUES_SQL = CATALOG_CTES_SQL + r"""
SELECT * FROM valid
"""

SELECT_LEAGUES_SQL = CATALOG_CTES_SQL + r""",
chosen AS (
  SELECT league_id, min((b, coalesce(group_pos, -1), pos)) AS o FROM newest WHERE league_id >= 1 GROUP BY league_id)
SELECT CAST(row_number() OVER (ORDER BY o, league_id) AS INTEGER) AS rank, league_id FROM chosen
"""


# DuckDB statement that states the same result as latest_seasons.
LATEST_SEASONS_SQL = _SEASON_CTES + r""",
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY seq DESC) AS rn FROM parsed WHERE league_id IS NOT NULL)
  WHERE rn = 1),
listed AS (
  SELECT league_id, coalesce(json_extract_string(body, '$.allAvailableSeasons[*]'), []) AS seasons FROM newest)
SELECT league_id, CAST(pos AS INTEGER) AS pos, replace(seasons[pos + 1], '/', '-') AS season_id, pos = 0 AS is_current
FROM (SELECT *, unnest(range(CAST(least(len(seasons), 10) AS BIGINT))) AS pos FROM listed)
"""
