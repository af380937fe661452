"""Parsers for the landed payload tables.

Every landed table carries ``seq`` (arrival order), ``path`` and
``fetched_at``; the body is JSON text (or an HTML page) with loose types. Each
parser keeps the envelope, adds the parsed body and an ``errors`` array, and
never drops a row itself: callers split on ``size(errors)`` so that rejected
bodies reach the quarantine table instead of vanishing.

Bodies are parsed once with a declared schema; nothing is inferred.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.ids import loose_id, strict_id
from matchframe.sources import schemas as S

TABLES = (
    "league_catalog",
    "season_payloads",
    "day_listings",
    "match_payloads",
    "match_pages",
    "ledger",
)

# The rendered page embeds its snapshot in this script element; the payload is
# the text up to the next closing script tag on the same line. Whole runs of text are
# passed over at once and never tried again.
PAGE_SCRIPT = r'<script id="__NEXT_DATA__" type="application/json">([^\n<]*+(?:<(?!/script>)[^\n<]*+)*+)</script>'


def load(spark: SparkSession, root: str, name: str, parse: bool = True) -> DataFrame:
    """One landed table, stored as ``{root}/{name}.parquet``.

    Landed times are UTC without a zone; they are read as UTC timestamps (the
    jobs run with the session zone set to UTC). Tables whose text is parsed
    may be dealt out first (see :func:`spread`); ``parse=False``
    reads a table as stored, for reads that parse nothing.
    """
    df = as_utc(spark.read.parquet(os.path.join(root, f"{name}.parquet")))
    return spread(df) if parse and name != "ledger" else df


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many tasks as ``spark.matchframe.parsePartitions`` says.

    Landed bodies are packed so well that Spark gives a task far more text than its files suggest, and a
    file of one large row group is read by one task. Parsing a body costs far more than moving it, so for
    such landings the setting pays. Without it, or where the scan has as many tasks anyway, nothing is shuffled.
    """
    n = df.sparkSession.conf.get("spark.matchframe.parsePartitions", None)
    return df.repartition(int(n)) if n and df.rdd.getNumPartitions() < int(n) else df


def as_utc(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns as timestamps, read in the session zone (UTC)."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if f.dataType.simpleString() == "timestamp_ntz" else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _errors(*rules: tuple[Column, str]) -> Column:
    """Array of the names of the rules that are broken (condition true)."""
    return F.array_sort(
        F.array_distinct(F.array_compact(F.array(*[F.when(bad, F.lit(name)) for bad, name in rules])))
    )


def computed_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns through a generator so that they are computed once per row.

    The optimizer pushes filters through projections by copying the projected
    expressions into the condition; for a JSON parse or a stat fold that would
    repeat the expensive work for every rule. A filter on a generator's output
    cannot be pushed below it, so the work is done exactly once.
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[v.alias(k) for k, v in cols.items()]))))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _parse(raw: DataFrame, text: Column, schema: str, alias: str, kept: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add the parsed text, or only what ``kept`` makes of it."""
    parsed = F.from_json(text, schema, S.JSON_OPTIONS)
    return computed_once(raw, **{alias: parsed if kept is None else bound(parsed, kept)})


# Parsing prints numbers anew: 48.10 becomes 48.1, 1e2 becomes 100.0. Where their text counts, it is
# saved before the body is parsed.
#
# From the end of the last match, everything up to a number; strings are passed over whole.
BARE_NUMBER = r'\G((?:[^"\d-]|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# After a field's name: a number that ends its fraction in zero or has an exponent.
REPRINTED = r'(\s*+:\s*+)(-?\d++(?:\.\d*0|(?:\.\d++)?[eE][+-]?\d++))(?=[\s,}])'


def quote_numbers(body: Column) -> Column:
    """JSON text with every number as a string, for bodies of which only texts are read."""
    return F.regexp_replace(body, BARE_NUMBER, '$1"$2"')


def with_number_texts(body: Column) -> Column:
    """JSON text with ``value_text`` and ``total_text`` beside stat numbers that parsing would print otherwise."""
    for name in ("value", "total"):
        # Patterns that begin with plain text are found fastest, so what may not precede it is checked after it.
        body = F.regexp_replace(body, rf'"{name}"(?<!\\"{name}"){REPRINTED}', f'"{name}"$1$2,"{name}_text":"$2"')
    return body


# --- league catalog --------------------------------------------------------


def parse_catalog(raw: DataFrame) -> DataFrame:
    """Catalog snapshots with the parsed body ``c`` and their errors."""
    df = _parse(raw, quote_numbers(F.col("body")), S.CATALOG, "c")
    c = F.col("c")
    unparsable = (
        c.isNull()
        | (c[S.CORRUPT].isNotNull() & c["popular"].isNull() & c["international"].isNull() & c["countries"].isNull())
    )
    return df.withColumn("errors", _errors((unparsable, "body is not a JSON object")))


def catalog_entries(parsed: DataFrame) -> DataFrame:
    """One row per league object in popular, international and domestic lists."""
    entry = "named_struct('branch', {b}, 'group_pos', {g}, 'pos', {p}, 'e', {e}, 'parent_ccode', {pc})"
    popular = "transform(coalesce(c.popular, array()), (e, i) -> " + entry.format(
        b="'popular'", g="cast(null as int)", p="i", e="e", pc="cast(null as string)") + ")"
    intl = "flatten(transform(coalesce(c.international, array()), (g, gi) -> transform(coalesce(g.leagues, array()), (e, i) -> " + entry.format(
        b="'international'", g="gi", p="i", e="e", pc="cast(null as string)") + ")))"
    dom = "flatten(transform(coalesce(c.countries, array()), (g, gi) -> transform(coalesce(g.leagues, array()), (e, i) -> " + entry.format(
        b="'domestic'", g="gi", p="i", e="e", pc="g.ccode") + ")))"
    return (
        parsed.where(F.size("errors") == 0)
        .select("seq", "path", "fetched_at", F.inline(F.expr(f"concat({popular}, {intl}, {dom})")))
        .select(
            "seq", "path", "fetched_at", "branch", "group_pos", "pos",
            F.col("e.id").alias("raw_id"),
            F.col("e.name").alias("name"),
            F.col("e.localizedName").alias("localized_name"),
            F.col("e.pageUrl").alias("page_url"),
            F.col("e.ccode").alias("ccode"),
            "parent_ccode",
        )
    )


def read_catalog(raw: DataFrame) -> DataFrame:
    """Every league entry of every parsed catalog snapshot, with branch and position."""
    return catalog_entries(parse_catalog(raw)).drop("path", "fetched_at")


# --- season payloads -------------------------------------------------------


def parse_seasons(raw: DataFrame) -> DataFrame:
    """Season payloads with league and season from the path, and their errors."""
    df = _parse(raw, F.col("body"), S.SEASON, "s")
    s = F.col("s")
    unparsable = s.isNull() | (s[S.CORRUPT].isNotNull() & s["fixtures"].isNull() & s["details"].isNull() & s["allAvailableSeasons"].isNull())
    return df.select(
        "*",
        strict_id(F.regexp_extract("path", r"(?:^|/)leagues/([^/]+)/", 1)).alias("league_id"),
        F.nullif(F.replace(F.regexp_extract("path", r"(?:^|/)leagues/[^/]+/([^/]+)/", 1), F.lit("/"), F.lit("-")), F.lit("")).alias("season_id"),
        _errors((unparsable, "body is not a JSON object"), (~unparsable & s["fixtures"].isNull(), "no fixtures object")).alias("errors"),
    )


def read_seasons(raw: DataFrame) -> DataFrame:
    """One row per parsed season file; a bad file never affects another."""
    s = F.col("s")
    return parse_seasons(raw).where(F.size("errors") == 0).select(
        "seq", "league_id", "season_id",
        s["details"]["name"].alias("league_name"),
        s["details"]["ccode"].alias("country_code"),
        F.coalesce(
            F.transform(s["allAvailableSeasons"], lambda x: F.replace(x, F.lit("/"), F.lit("-"))),
            F.array().cast("array<string>"),
        ).alias("all_available_seasons"),
        F.coalesce(F.size(s["fixtures"]["allMatches"]), F.lit(0)).cast("bigint").alias("n_fixtures"),
    )


# --- daily listings --------------------------------------------------------


def parse_listings(raw: DataFrame) -> DataFrame:
    """Listing captures with their listing date from the file name, and errors."""
    df = _parse(raw, F.col("body"), S.LISTING, "l")
    l = F.col("l")
    return df.select(
        "*",
        F.try_to_date(F.nullif(F.regexp_extract("path", r"matches_(\d{8})\.json$", 1), F.lit("")), "yyyyMMdd").alias("listing_date"),
        _errors((l.isNull() | l["leagues"].isNull(), "body is not a JSON object with a leagues array")).alias("errors"),
    )


def read_listings(raw: DataFrame) -> DataFrame:
    """One row per parsed capture with its league and match entry counts."""
    leagues = F.col("l.leagues")
    return parse_listings(raw).where(F.size("errors") == 0).select(
        "seq", "listing_date", "fetched_at",
        F.size(leagues).cast("bigint").alias("n_leagues"),
        F.aggregate(leagues, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(F.size(x["matches"]), F.lit(0))).alias("n_matches"),
    )


# --- match snapshots -------------------------------------------------------


def _with_folded(snap: Column, fold: Callable[[Column], Column]) -> Column:
    """A parsed snapshot with its content, where it has any, replaced by what ``fold`` makes of it."""
    content = snap["content"]
    return F.when(snap.isNotNull(), snap.withField("content", F.when(content.isNotNull(), fold(content))))


def parse_match_payloads(raw: DataFrame, content: bool = True, fold: Callable[[Column], Column] | None = None, texts: bool = True) -> DataFrame:
    """API and capture payloads as snapshots ``(general, content)`` with errors.

    ``content=False`` parses the general section alone and leaves ``content`` null. With ``fold`` the content
    is folded while it is parsed, so the whole of it is never written or copied. ``texts=False`` is
    for readers to whom the value of stat numbers matters, not how they were written.
    """
    body = F.col("body")
    df = _parse(raw, with_number_texts(body) if content and texts else body, S.MATCH if content else S.MATCH_HEADER, "m",
                fold and (lambda m: _with_folded(m, fold)))
    m = F.col("m")
    inner = m["content"] if content else F.lit(None)
    match_id = loose_id(m["general"]["matchId"])
    unparsable = m.isNull() | (m[S.CORRUPT].isNotNull() & m["general"].isNull() & inner.isNull())
    return df.select(
        "seq", "source", "path", "fetched_at",
        m["general"].alias("general"),
        inner.alias("content"),
        match_id.alias("match_id"),
        _errors(
            (unparsable, "body is not a JSON object"),
            (~unparsable & m["general"].isNull(), "no general section"),
            (m["general"].isNotNull() & F.coalesce(match_id < 1, F.lit(True)), "match_id missing or below 1"),
        ).alias("errors"),
    )


def parse_match_pages(raw: DataFrame, content: bool = True, fold: Callable[[Column], Column] | None = None, texts: bool = True) -> DataFrame:
    """Rendered pages: the snapshot at ``props.pageProps`` of the data script (see :func:`parse_match_payloads`)."""
    payload = F.regexp_extract("html", PAGE_SCRIPT, 1)
    df = computed_once(raw, payload=F.nullif(payload, F.lit("")))
    text = F.col("payload")
    df = _parse(df.drop("html"), with_number_texts(text) if content and texts else text, S.PAGE if content else S.PAGE_HEADER, "p",
                lambda p: _with_folded(p["props"]["pageProps"], fold) if fold else p["props"]["pageProps"])
    snap = F.col("p")
    general = snap["general"]
    match_id = loose_id(general["matchId"])
    return df.select(
        "seq", F.lit("page").alias("source"), "path", "fetched_at",
        general.alias("general"),
        (snap["content"] if content else F.lit(None)).alias("content"),
        match_id.alias("match_id"),
        _errors(
            (F.col("payload").isNull(), "no data script on one line"),
            (F.col("payload").isNotNull() & general.isNull(), "payload has no pageProps.general"),
            (general.isNotNull() & F.coalesce(match_id < 1, F.lit(True)), "match_id missing or below 1"),
        ).alias("errors"),
    )


def of_matches(raw: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Landed payloads or pages whose snapshot belongs to one of ``match_ids``.

    Bodies are read for the match id alone, so the full parse that follows sees only the chosen ones.
    """
    if "html" in raw.columns:
        found = F.from_json(F.nullif(F.regexp_extract("html", PAGE_SCRIPT, 1), F.lit("")), S.PAGE_ID, S.JSON_OPTIONS)
        general = found["props"]["pageProps"]["general"]
    else:
        general = F.from_json("body", S.MATCH_ID, S.JSON_OPTIONS)["general"]
    return computed_once(raw, match_id=loose_id(general["matchId"])).join(match_ids.select("match_id"), "match_id", "left_semi").drop("match_id")


def table_seq(seq: Column) -> Column:
    """The number a snapshot has in its own landed table (see :func:`snapshots`)."""
    return F.shiftright(seq, 1)


def snapshots(payloads: DataFrame, pages: DataFrame, content: bool = True, fold: Callable[[Column], Column] | None = None) -> DataFrame:
    """All accepted match snapshots, API, capture and page alike (see :func:`judged_snapshots`)."""
    return judged_snapshots(payloads, pages, content, fold).where(F.col("refused").isNull()).drop("refused")


def judged_snapshots(payloads: DataFrame, pages: DataFrame, content: bool = True, fold: Callable[[Column], Column] | None = None,
                     texts: bool = True) -> DataFrame:
    """All match snapshots, API, capture and page alike, accepted or not (options as in :func:`parse_match_payloads`).

    ``refused`` is null for accepted ones. Of other bodies it says which reader refused them, their number
    in their table, their errors and their path; nothing else of them is kept.

    Each landed table counts for itself, so a payload and a page may share a number. Here
    ``seq`` is twice that number, plus one for a page: it tells all snapshots
    apart, and a page follows the payload of its number. :func:`table_seq` gives the number back.

    Copies landing twice under one ``seq`` are not removed here: that would
    shuffle whole bodies. Every consumer keys its output by ``seq`` (or picks a
    winner by ``seq``), so copies collapse on narrow rows downstream.
    """
    both = parse_match_payloads(payloads, content, fold, texts).withColumn("entity", F.lit("read_matches")).unionByName(
        parse_match_pages(pages, content, fold, texts).withColumn("entity", F.lit("extract_page_payloads")))
    accepted = F.size("errors") == 0
    return both.select(
        (F.col("seq") * 2 + (F.col("source") == "page").cast("bigint")).alias("seq"), "source", "path", "fetched_at",
        *[F.when(accepted, F.col(c)).alias(c) for c in ("general", "content", "match_id")],
        F.when(~accepted, F.struct("entity", F.col("seq").cast("string").alias("record_key"), "errors", "path")).alias("refused"),
    )


def read_matches(payloads: DataFrame) -> DataFrame:
    """Accepted API and capture snapshots, one row per seq."""
    return (
        parse_match_payloads(payloads).where(F.size("errors") == 0)
        .select("seq", "source", "match_id", "fetched_at",
                F.coalesce(F.size("content.playerStats"), F.lit(0)).alias("n_players"))
        .dropDuplicates(["seq"])
    )


def extract_page_payloads(pages: DataFrame) -> DataFrame:
    """Snapshots found in rendered pages, one row per seq."""
    return (
        parse_match_pages(pages).where(F.size("errors") == 0)
        .select("seq", "match_id", "fetched_at",
                F.coalesce(F.size("content.playerStats"), F.lit(0)).alias("n_players"))
        .dropDuplicates(["seq"])
    )


# DuckDB statement over the landed ``match_payloads`` table that states the
# same result as read_matches: copies of a seq count once, the body must be a
# JSON object with a general object, and the match id follows the truncating
# rule (numbers truncate, digit text is trimmed, other text is refused).
READ_MATCHES_SQL = r"""
WITH p AS (SELECT DISTINCT seq, source, fetched_at, body FROM match_payloads),
ok AS (
  SELECT * FROM p
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.general') = 'OBJECT'),
ids AS (
  SELECT *, CASE json_type(body, '$.general.matchId')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(body, '$.general.matchId') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(body, '$.general.matchId') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(body, '$.general.matchId') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(body, '$.general.matchId'), ' \t\n\r') AS BIGINT)
    END AS match_id
  FROM ok)
SELECT seq, source, match_id, fetched_at,
  CAST(coalesce(len(json_keys(body, '$.content.playerStats')), 0) AS INTEGER) AS n_players
FROM ids WHERE match_id >= 1
"""


# DuckDB statement over the landed ``match_pages`` table that states the same
# result as extract_page_payloads: the data script's text up to the next
# closing tag on the same line, parsed, with a general object at
# props.pageProps and a match id under the truncating rule.
EXTRACT_PAGE_PAYLOADS_SQL = r"""
WITH pg AS (
  SELECT DISTINCT seq, fetched_at,
    nullif(regexp_extract(html, '<script id="__NEXT_DATA__" type="application/json">([^\n]*?)</script>', 1), '') AS payload
  FROM match_pages),
snap AS (
  SELECT seq, fetched_at, json_extract(payload, '$.props.pageProps') AS j FROM pg
  WHERE json_valid(payload) AND json_type(payload, '$.props.pageProps.general') = 'OBJECT')
SELECT seq, match_id, fetched_at, CAST(coalesce(len(json_keys(j, '$.content.playerStats')), 0) AS INTEGER) AS n_players
FROM (SELECT *, CASE json_type(j, '$.general.matchId')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.matchId') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.matchId') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.matchId') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.matchId'), ' \t\n\r') AS BIGINT)
    END AS match_id FROM snap) WHERE match_id >= 1
"""


# DuckDB statement over the landed ``league_catalog`` table that states the
# same result as read_catalog: every league object of every parsed catalog,
# with its branch and positions and its id as written.
READ_CATALOG_SQL = r"""WITH cat AS (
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
    AND coalesce(length(country_code) <= 10, true) AND coalesce(length(page_url) <= 500, true))
SELECT seq, branch, CAST(group_pos AS INTEGER) AS group_pos, CAST(pos AS INTEGER) AS pos,
  json_extract_string(e, '$.id') AS raw_id, json_extract_string(e, '$.name') AS name,
  json_extract_string(e, '$.localizedName') AS localized_name, json_extract_string(e, '$.pageUrl') AS page_url,
  json_extract_string(e, '$.ccode') AS ccode, parent_ccode
FROM entries
"""
