"""Every question the library answers, as a function of ``(spark, root)``.

``root`` is a landing folder holding the landed tables as
``{root}/{table}.parquet``. Each function derives what it needs from those
tables (through :class:`Landing`) and returns a DataFrame; no rows are
collected. Functions that build a table also write it, with its rejected records, into a fresh
store folder. Parameters keep the defaults of the underlying operators, and the
ids a lookup needs are taken from the data itself, so every function runs over
the whole landing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.ids import strict_id
from matchframe.operators import catalog, events, ledger, listings, lookups, matches, players, quality, search, teams
from matchframe.plans import jobs
from matchframe.plans.landing import Landing
from matchframe.session import new_work_dir
from matchframe.sinks import archive
from matchframe.sinks.store import Store
from matchframe.sinks.tables import stage
from matchframe.sources import landed
from matchframe.streaming import matches as streaming

def _fresh_store(spark: SparkSession, purpose: str) -> str:
    return new_work_dir(spark, purpose)


def _landing(spark: SparkSession, root: str, **options) -> Landing:
    """The landing for questions that read no ``extra_stats`` of appearances."""
    return Landing(spark, root, extra_stats=False, **options)


# --- sources ---------------------------------------------------------------


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every league entry of every parsed catalog snapshot; bodies that can't be parsed go to quarantine."""
    raw = Landing(spark, root).raw("league_catalog")
    rejected = quality.rejects(landed.parse_catalog(raw), "read_catalog", F.col("seq"), F.col("path"))
    Store(spark, _fresh_store(spark, "store")).add_rejects([rejected])
    return landed.read_catalog(raw)


def read_seasons(spark: SparkSession, root: str) -> DataFrame:
    """One row per parsed season payload, league and season from its path."""
    return landed.read_seasons(Landing(spark, root).raw("season_payloads"))


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per parsed listing capture with its listing date."""
    return landed.read_listings(Landing(spark, root).raw("day_listings"))


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """Accepted API and capture snapshots."""
    return landed.read_matches(Landing(spark, root).raw("match_payloads"))


def extract_page_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots embedded in rendered match pages."""
    return landed.extract_page_payloads(Landing(spark, root).raw("match_pages"))


def seasons_from_paths(spark: SparkSession, root: str) -> DataFrame:
    """Season label of every landed season and match file path."""
    L = Landing(spark, root)
    paths = L.raw("season_payloads", parse=False).select("path").unionByName(L.raw("match_payloads", parse=False).select("path"))
    return catalog.seasons_from_paths(paths)


# --- catalog and seasons ---------------------------------------------------


def flatten_leagues(spark: SparkSession, root: str) -> DataFrame:
    """The validated leagues table from the newest catalog."""
    L, store = Landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    store.add_rejects([quality.rejects(catalog.league_candidates(L.catalog_entries, L.base_url), "flatten_leagues", F.col("league_id"))])
    return store.write_small("leagues", L.leagues)


def select_leagues(spark: SparkSession, root: str) -> DataFrame:
    """All catalog lists, in order, with no skip list and no limit."""
    return catalog.select_leagues(Landing(spark, root).catalog_entries)


def list_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Leagues by name."""
    return lookups.list_leagues(Landing(spark, root).leagues)


def build_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The validated seasons table."""
    L, store = Landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    store.add_rejects([quality.rejects(catalog.season_candidates(L.parsed_seasons), "build_seasons", quality.key_text(*ledger.SEASON))])
    return store.write_small("seasons", L.seasons)


def season_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Each season's fixture ids in source order."""
    return Landing(spark, root).fixtures.select("league_id", "season_id", "pos", "match_id", "finished")


def latest_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Per league, the first ten available seasons; the first is current."""
    return catalog.latest_seasons(Landing(spark, root).parsed_seasons)


def league_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each league's stored seasons, newest label first."""
    return lookups.league_seasons(Landing(spark, root).seasons)


# --- listings --------------------------------------------------------------


def _parsed_listings(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_listings(Landing(spark, root).raw("day_listings"))


def flatten_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed match and listing date, newest capture winning."""
    return listings.flatten_listings(_parsed_listings(spark, root)).select(*listings.LISTING_COLUMNS)


def listing_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Distinct leagues of each listing date."""
    return listings.listing_leagues(_parsed_listings(spark, root)).drop("lpos")


def daily_status(spark: SparkSession, root: str) -> DataFrame:
    """Per listing date: leagues and matches by status."""
    return listings.daily_status(_parsed_listings(spark, root))


def busiest_leagues(spark: SparkSession, root: str) -> DataFrame:
    """The ten leagues with most listed matches per date."""
    return listings.busiest_leagues(_parsed_listings(spark, root))


def plan_daily(spark: SparkSession, root: str, match_limit: int | None = None) -> DataFrame:
    """The load plan of the newest listing date, finished matches only."""
    listed = listings.flatten_listings(_parsed_listings(spark, root))
    newest = listed.agg(F.max("listing_date").alias("listing_date"))
    day = listed.join(F.broadcast(newest), "listing_date")
    return listings.plan_daily(day, finished_only=True, match_limit=match_limit)


# --- match snapshots -------------------------------------------------------


def match_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of every accepted snapshot."""
    return matches.match_headers(Landing(spark, root).header_snapshots)


def parse_kickoffs(spark: SparkSession, root: str) -> DataFrame:
    """Kickoff text to UTC timestamps and seasons."""
    L = Landing(spark, root)
    return matches.parse_kickoffs(L.header_snapshots, L.as_of)


def explode_players(spark: SparkSession, root: str) -> DataFrame:
    """One row per player entry of each started snapshot."""
    return matches.explode_players(Landing(spark, root).snapshots)


def simplify_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each player's stat groups folded to name and text."""
    return matches.simplify_stats(Landing(spark, root).snapshots)


def event_stats(spark: SparkSession, root: str) -> DataFrame:
    """Match events folded per snapshot and player."""
    return matches.event_stats(Landing(spark, root).snapshots)


def repair_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Leniently cleaned appearances."""
    return matches.repair_player_stats(Landing(spark, root).snapshots)


def build_matches(spark: SparkSession, root: str) -> DataFrame:
    """The matches table, written with embedded appearances; these are left out of the result."""
    L, store = Landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    written = store.write_facts("matches", L.merged)
    store.add_rejects([quality.rejects(written, "build_matches", F.col("match_id"))])
    return store.matches(written).select(*matches.MATCH_COLUMNS)


def build_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """The flat appearances table."""
    L, store = Landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    store.add_rejects([quality.rejects(L.candidates, "build_player_stats", quality.key_text("player_id", "match_id"))])
    return store.player_stats(store.write_facts("player_stats", L.appearances))


def derive_teams(spark: SparkSession, root: str) -> DataFrame:
    """The teams table."""
    L, store = Landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    L.headers = stage(L.headers, "headers")  # parsed once for the table and its rejected records
    store.add_rejects([quality.rejects(matches.team_candidates(L.headers), "derive_teams", F.col("team_id"))])
    return store.write_small("teams", L.teams)


def resolve_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Best snapshot source for every fixture still to load."""
    L = Landing(spark, root)
    work = ledger.unprocessed_matches(L.fixtures, L.raw("ledger"))
    index = L.headers.select("match_id", "source", "seq")
    return ledger.resolve_payloads(work, index)


# --- players ---------------------------------------------------------------


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty scorers of every league season."""
    return players.top_scorers(_landing(spark, root).player_stats)


def top_assists(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty assist makers of every league season."""
    return players.top_assists(_landing(spark, root).player_stats)


def top_rated(spark: SparkSession, root: str) -> DataFrame:
    """Best mean ratings of every league season among players with five rated matches."""
    return players.top_rated(_landing(spark, root).player_stats)


def player_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary per player and league season."""
    return players.player_season_summary(_landing(spark, root).player_stats)


def compare_players(spark: SparkSession, root: str) -> DataFrame:
    """All-time figures of every player with per-90 rates.

    The comparison set is every player that appears, passed as a table, so
    the job covers the whole appearances table.
    """
    ps = _landing(spark, root).player_stats
    return players.compare_players_table(ps, ps.select("player_id").distinct())


def player_career(spark: SparkSession, root: str) -> DataFrame:
    """One career row per player."""
    return players.player_career(_landing(spark, root).player_stats)


def build_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The players table, written with nested seasons; these are left out of the result."""
    L, store = _landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    return jobs.write_profiles(store, L.player_stats, L.leagues).select(*players.PROFILE_COLUMNS)


def career_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty players by career goals."""
    profiles = players.valid_profiles(players.build_profiles(_landing(spark, root).player_stats))
    return players.career_leaders(profiles.where(F.size("errors") == 0))


def player_form(spark: SparkSession, root: str) -> DataFrame:
    """Every player's last five appearances."""
    return players.player_form(_landing(spark, root).player_stats)


def player_match_log(spark: SparkSession, root: str) -> DataFrame:
    """Every player's last fifty appearances."""
    return players.player_match_log(_landing(spark, root).player_stats)


def match_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every match's appearances by team."""
    return players.match_player_stats(_landing(spark, root).player_stats)


def search_players(spark: SparkSession, root: str) -> DataFrame:
    """Appearances matching the most common first name token among the players."""
    ps = _landing(spark, root).player_stats
    return search.search_players(ps, search.common_first_token(ps, "name"))


def search_teams(spark: SparkSession, root: str) -> DataFrame:
    """Teams matching the most common name token among the teams."""
    t = stage(Landing(spark, root).teams, "teams")
    return search.search_teams(t, search.common_first_token(t, "name"))


# --- teams and matches -----------------------------------------------------


def team_players(spark: SparkSession, root: str) -> DataFrame:
    """Squad usage of every team and league season."""
    return teams.team_players(_landing(spark, root).player_stats)


def team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Record of every team and league season."""
    return teams.team_season_stats(_landing(spark, root).match_rows)


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    """League table of every league season."""
    L = _landing(spark, root)
    return teams.league_standings(L.match_rows, L.teams)


def team_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every team's latest twenty matches."""
    return teams.team_matches(_landing(spark, root).match_rows).drop("goals_for", "goals_against")


def team_recent_results(spark: SparkSession, root: str) -> DataFrame:
    """Every team's last ten finished matches with result."""
    return teams.team_recent_results(_landing(spark, root).match_rows)


def team_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Competitions every team has played in."""
    L = _landing(spark, root)
    return teams.team_leagues(L.match_rows, L.leagues)


def season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Goals and top scorer of every league season."""
    L = _landing(spark, root)
    return teams.season_totals(L.match_rows, L.player_stats)


def recent_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches of the last seven days before the newest fetch."""
    L = _landing(spark, root)
    return lookups.recent_matches(L.match_rows, L.as_of)


def season_matches(spark: SparkSession, root: str) -> DataFrame:
    """First page of the busiest league season's matches, newest first."""
    m = _landing(spark, root).match_rows
    page = lookups.season_pages(m, lookups.busiest_season(m))
    return page.select("rank", "match_id", "match_datetime_utc", "match_name", "finished")


def matches_with_player(spark: SparkSession, root: str) -> DataFrame:
    """Matches holding the player with most stored appearances (ties: lowest id)."""
    L = _landing(spark, root)
    busiest = L.player_stats.groupBy("player_id").count().orderBy(F.desc("count"), "player_id").limit(1)
    return lookups.matches_with_players(L.matches, busiest).select("match_id")


# --- load state ------------------------------------------------------------


def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    """One load state row per league season."""
    return ledger.ledger_state(Landing(spark, root).raw("ledger")).select(*ledger.STATE_COLUMNS)


def progress_summary(spark: SparkSession, root: str) -> DataFrame:
    """Seasons per load status plus the overall row."""
    return ledger.progress_summary(ledger.ledger_state(Landing(spark, root).raw("ledger")))


def failed_matches(spark: SparkSession, root: str) -> DataFrame:
    """Open match failures."""
    return ledger.failed_matches(Landing(spark, root).raw("ledger"))


def unprocessed_matches(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures still to load (resume mode)."""
    L = Landing(spark, root)
    return ledger.unprocessed_matches(L.fixtures, L.raw("ledger"))


def plan_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Backfill decision for every known season."""
    L = Landing(spark, root)
    return ledger.plan_seasons(L.seasons, L.fixtures, L.raw("ledger"))


# --- quality ---------------------------------------------------------------


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected record of every stage."""
    store = Store(spark, _fresh_store(spark, "store"))
    store.add_rejects([_landing(spark, root).quarantine])
    return store.rejected().select(*quality.QUARANTINE_COLUMNS)


# --- loads into a store ----------------------------------------------------
#
# Load queries write into a fresh store folder under the session's checkpoint
# folder and return what the load reports, read back from
# the written tables.


def upsert_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Leagues merged twice into an empty store (the second run changes nothing)."""
    L = Landing(spark, root)
    store = Store(spark, _fresh_store(spark, "store"))
    jobs.upsert_leagues(L, store)
    return jobs.league_summary(jobs.upsert_leagues(L, store))


def upsert_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Every season payload merged into an empty store, with the ``seq`` each season came from."""
    L = Landing(spark, root)
    stored = jobs.upsert_seasons(L, Store(spark, _fresh_store(spark, "store")))
    return stored.select(*[c for c in catalog.SEASON_COLUMNS if c != "total_goals"], "seq")


def upsert_matches(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots merged without the empty-payload guard; stored valid matches."""
    L = Landing(spark, root, guard=False)
    store = Store(spark, _fresh_store(spark, "store"))
    jobs.load_all_matches(L, store, guard=False)
    stored = store.matches()
    return stored.select("match_id", "league_season_key", "started", "finished", "n_appearances", "total_goals")


def safe_merge_matches(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots merged with the empty-payload guard; what the guard kept."""
    L = Landing(spark, root)
    store = Store(spark, _fresh_store(spark, "store"))
    report = jobs.load_all_matches(L, store, guard=True)
    return report.where(F.size("errors") == 0).select("match_id", "guarded", "skipped", "n_appearances", "started", "finished")


def upsert_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots merged into an empty store; the stored appearances."""
    L = Landing(spark, root)
    store = Store(spark, _fresh_store(spark, "store"))
    jobs.load_all_matches(L, store, guard=True)
    return store.player_stats().select("player_id", "match_id", "goals", "minutes_played", "rating")


def merge_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one full load into empty tables."""
    return jobs.merge_report(_landing(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the six stored data tables."""
    return jobs.table_counts(_landing(spark, root))


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per parsed source file."""
    return jobs.source_counts(Landing(spark, root))


def reset_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load state after resetting the season whose load started last."""
    L, store = Landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    started = L.raw("ledger").where(F.col("event") == "season_started")
    jobs.reset_state(L, store, started.orderBy(F.desc("seq")).limit(1))
    return ledger.ledger_state(ledger.since_reset(jobs.ledger_history(L, store))).select(*ledger.STATE_COLUMNS)


def archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """JSON copies of the landing, written twice into one folder."""
    L = Landing(spark, root)
    newest = L.catalog_entries.orderBy(F.desc("seq")).select("seq", "fetched_at").first()
    out = _fresh_store(spark, "archive")
    args = (L.leagues, newest["seq"] if newest else 0, newest["fetched_at"] if newest else None,
            L.parsed_seasons, landed.parse_listings(L.raw("day_listings")))
    archive.archive_payloads(*args, out)
    return archive.archive_payloads(*args, out)


def export_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches exported twice as JSON Lines into one folder."""
    m = _landing(spark, root).matches
    out = _fresh_store(spark, "export")
    archive.export_matches(m, out)
    return archive.export_matches(m, out)


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """The historical load of every catalog league, resumed from the landed ledger."""
    return jobs.backfill(spark, root, _fresh_store(spark, "store"))


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """The guarded load of the newest listing date."""
    return jobs.daily_load(spark, root, _fresh_store(spark, "store"))


def stream_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every landed snapshot and page streamed into an empty store."""
    L = Landing(spark, root)
    store = Store(spark, _fresh_store(spark, "store"))
    query = streaming.stream_matches(spark, root, root, store.root, L.as_of_value)
    query.awaitTermination()
    return store.matches().select("match_id", "started", "finished", "n_appearances")


# --- further questions -----------------------------------------------------


def card_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty booked players of every league season."""
    return players.card_leaders(_landing(spark, root).player_stats)


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Every team's last five finished results."""
    return teams.team_form(_landing(spark, root).match_rows)


def fantasy_points(spark: SparkSession, root: str) -> DataFrame:
    """Every player's fantasy points per league season."""
    return players.fantasy_points(_landing(spark, root).player_stats)


def stat_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals of every further player statistic, such as saves or passes."""
    return players.stat_totals(Landing(spark, root).player_stats)


def partnerships(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of team-mates per league season by the goals one scored from the other's assist."""
    L = _landing(spark, root, events=True)
    used = ["match_id", "seq", "player_id", "team_id", "name", "match_datetime_utc", "league_season_key"]
    return events.partnerships(L.event_snapshots, stage(L.appearances.select(*used), "appearances"))


def goal_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Goals per league season and quarter of an hour of play."""
    L = _landing(spark, root, events=True)
    valid = L.outlines.where(F.size("errors") == 0)
    return events.goal_timeline(L.event_snapshots, valid.select("match_id", F.col("body_seq").alias("seq"), "league_season_key"))


def audit_loads(spark: SparkSession, root: str) -> DataFrame:
    """Matches on which season fixtures, load ledger and stored matches disagree."""
    L = _landing(spark, root)
    return ledger.audit_loads(L.fixtures, L.raw("ledger"), L.match_rows)


def head_to_head(spark: SparkSession, root: str, one: int | None = None, other: int | None = None) -> DataFrame:
    """Each pair of teams' past results against each other, newest first."""
    L = _landing(spark, root)
    return teams.head_to_head(L.match_rows, L.teams, one, other)


def changed_records(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Every stored record after a full load, with its audit times."""
    L, store = Landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    jobs.upsert_leagues(L, store)
    jobs.upsert_seasons(L, store)
    jobs.load_all_matches(L, store, guard=True)
    jobs.write_profiles(store, store.player_stats(), L.leagues)
    return jobs.changed_records(store, since)


# --- stored rows by id or by filter ----------------------------------------


def _with_id(rows: DataFrame, column: str, value) -> DataFrame:
    """Rows of one id; text that is no integer finds nothing, no value keeps every row."""
    return rows if value is None else rows.where(F.col(column) == strict_id(F.lit(str(value))))


def league_by_id(spark: SparkSession, root: str, league_id=None) -> DataFrame:
    """One league, or every league, with its seasons, newest label first."""
    L = Landing(spark, root)
    entries = jobs.league_season_entries(L).groupBy("league_id").agg(
        F.sort_array(F.collect_list(F.struct("season_id", "is_current")), asc=False).alias("seasons"))
    none = F.array().cast("array<struct<season_id:string,is_current:boolean>>")
    rows = _with_id(L.leagues, "league_id", league_id).join(entries, "league_id", "left")
    return rows.withColumn("seasons", F.coalesce("seasons", none)).select(*jobs.LEAGUE_STORE_COLUMNS)


def team_by_id(spark: SparkSession, root: str, team_id=None) -> DataFrame:
    """One team, or every team, with the competitions it plays in."""
    L = _landing(spark, root)
    played = teams.team_leagues(L.match_rows, L.leagues).groupBy("team_id").agg(
        F.sort_array(F.collect_list(F.struct("league_id", "league_name"))).alias("leagues"))
    none = F.array().cast("array<struct<league_id:bigint,league_name:string>>")
    rows = _with_id(L.teams, "team_id", team_id).join(played, "team_id", "left")
    return rows.select("team_id", "name", F.coalesce("leagues", none).alias("leagues"))


def match_by_id(spark: SparkSession, root: str, match_id=None, include_player_stats: bool = True) -> DataFrame:
    """One match, or every match, with its appearances."""
    rows = _with_id(_landing(spark, root).matches, "match_id", match_id)
    columns = [
        "match_id", "league_id", "season_id", "league_season_key", "match_name", "match_datetime_utc", "started", "finished",
        "home_team_id", "home_team_name", "home_score", "away_team_id", "away_team_name", "away_score",
        "total_goals", "total_yellow_cards", "total_red_cards",
    ]
    if not include_player_stats:
        return rows.select(*columns)
    fields = ["player_id", "name", "team_id", "goals", "assists", "minutes_played", "rating", "yellow_card", "red_card"]
    listed = F.transform("player_stats", lambda a: F.struct(*[a[f].alias(f) for f in fields]))
    return rows.select(*columns, F.array_sort(listed).alias("player_stats"))


def player_profile(spark: SparkSession, root: str, player_id=None) -> DataFrame:
    """One player's stored profile, or every player's, with seasons and recent form."""
    L = _landing(spark, root)
    stored = players.valid_profiles(players.build_profiles(_with_id(L.player_stats, "player_id", player_id), L.leagues)).where(F.size("errors") == 0)
    fields = ["league_id", "league_name", "season_id", "team_id", "team_name", "matches", "goals", "assists", "minutes_played", "avg_rating"]

    def newest_first(a: Column, b: Column) -> Column:
        return (
            F.when(a["season_id"] > b["season_id"], -1).when(a["season_id"] < b["season_id"], 1)
            .when(a["league_id"] < b["league_id"], -1).when(a["league_id"] > b["league_id"], 1).otherwise(0)
        )

    seasons = F.transform("seasons", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    form = F.transform("recent_form", lambda a: F.struct(*[a[f].alias(f) for f in ("match_id", "goals", "assists", "rating")]))
    kept = [c for c in players.PROFILE_COLUMNS if c != "n_seasons"]
    return stored.select(*kept, F.array_sort(seasons, newest_first).alias("seasons"), form.alias("recent_form"))


def season_match_ids(spark: SparkSession, root: str, league_id=None, season_id: str | None = None) -> DataFrame:
    """The match ids of one stored season, or of every season."""
    rows = _with_id(Landing(spark, root).seasons, "league_id", league_id)
    if season_id is not None:
        rows = rows.where(F.col("season_id") == season_id)
    return rows.select("league_id", "season_id", F.explode(F.array_distinct("match_ids")).alias("match_id"))


def season_states(spark: SparkSession, root: str, league_id=None, season_id: str | None = None, state: str | None = None) -> DataFrame:
    """Load state of the seasons, all or ``pending`` or ``completed`` ones, with their matches."""
    if state not in (None, "pending", "completed"):
        raise ValueError(f"unknown state {state!r}")
    events = Landing(spark, root).raw("ledger")
    rows = ledger.season_states(ledger.ledger_state(events), ("completed",) if state == "completed" else state)
    if league_id is not None:
        wanted = strict_id(F.lit(str(league_id)))
        # An id that is no integer only counts together with a season.
        rows = rows.where((F.col("league_id") == wanted) | (wanted.isNull() if season_id is None else F.lit(False)))
    if season_id is not None:
        rows = rows.where(F.col("season_id") == season_id)
    failure = F.when(F.col("open_failure"), F.struct("match_id", "error", "failed_at"))
    tried = ledger.match_state(events).groupBy(*ledger.SEASON).agg(
        F.sort_array(F.collect_list(F.when(F.col("processed"), F.col("match_id")))).alias("processed_matches"),
        F.sort_array(F.collect_list(failure)).alias("failed_matches"),
    )
    none = F.array().cast("array<struct<match_id:bigint,error:string,failed_at:timestamp>>")
    return rows.join(tried, ledger.SEASON, "left").select(
        *ledger.SEASON, "status", (F.col("status") != "completed").alias("is_pending"),
        F.coalesce("processed_matches", F.array().cast("array<bigint>")).alias("processed_matches"),
        F.coalesce("failed_matches", none).alias("failed_matches"),
    )


def dimension_filters(spark: SparkSession, root: str, country_code: str | None = None, name: str | None = None,
                      team_id=None, season_id: str | None = None) -> DataFrame:
    """Leagues and players that pass every filter given; without filters, all of them."""
    L = _landing(spark, root)
    labels = L.seasons.groupBy("league_id").agg(F.sort_array(F.collect_set("season_id")).alias("season_ids"))
    league_rows = L.leagues.join(labels, "league_id", "left").select(
        F.lit("league").alias("entity"), F.col("league_id").alias("id"), "name", "country_code",
        F.lit(None).cast("bigint").alias("current_team_id"), F.coalesce("season_ids", F.array().cast("array<string>")).alias("season_ids"))
    profiles = players.valid_profiles(players.build_profiles(L.player_stats)).where(F.size("errors") == 0)
    player_rows = profiles.select(
        F.lit("player").alias("entity"), F.col("player_id").alias("id"), "name", F.lit(None).cast("string").alias("country_code"),
        "current_team_id", F.sort_array(F.array_distinct(F.transform("seasons", lambda s: s["season_id"]))).alias("season_ids"))
    rows = league_rows.unionByName(player_rows)
    if country_code is not None:
        rows = rows.where(F.upper("country_code") == country_code.strip().upper())
    if name is not None:
        rows = rows.where(search.match_columns(F.col("name"), name)[0])
    if team_id is not None:
        rows = _with_id(rows, "current_team_id", team_id)
    if season_id is not None:
        rows = rows.where(F.array_contains("season_ids", season_id))
    return rows


def home_away_split(spark: SparkSession, root: str) -> DataFrame:
    """Every team's record at home and away per league season, and their total over its teams."""
    return teams.home_away_split(_landing(spark, root).match_rows)


def run_report(spark: SparkSession, root: str, league_ids=(), finished_only: bool = True, started_only: bool = False,
               match_limit: int | None = None) -> DataFrame:
    """Counts per outcome of loading each listing date, and whether that run failed.

    The skipped matches per reason and the list of failed ones are written beside the report.
    """
    L, store = _landing(spark, root), Store(spark, _fresh_store(spark, "store"))
    listed = listings.flatten_listings(landed.parse_listings(L.raw("day_listings")), league_ids)
    planned = listings.plan_days(listed, finished_only, started_only, match_limit)
    outcomes = stage(jobs.daily_outcomes(planned, L.outlines), "outcomes")
    store.write_small("run_skips", jobs.skip_counts(outcomes))
    store.write_small("run_failures", jobs.failures(outcomes))
    return store.write_small("run_reports", jobs.run_report(outcomes))
