"""The load-state and path jobs agree with their DuckDB statements over the landed tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from matchframe.operators import catalog, ledger
from matchframe.plans.landing import Landing
from tests.conftest import data_dir


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ledger", "season_payloads", "match_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def v(x):
        return x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x.tzinfo else x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_ledger_jobs_match_sql(spark, scale):
    root = os.path.join(data_dir(), scale)
    if not os.path.exists(root):
        pytest.skip(f"no {scale} landing")
    events = Landing(spark, root).raw("ledger")
    state = ledger.ledger_state(events).select(*ledger.STATE_COLUMNS)
    assert _norm(state.collect()) == _norm(_duck(root, ledger.LEDGER_STATE_SQL))
    assert _norm(ledger.failed_matches(events).collect()) == _norm(_duck(root, ledger.FAILED_MATCHES_SQL))
    summary = ledger.progress_summary(ledger.ledger_state(events))
    assert _norm(summary.collect()) == _norm(_duck(root, ledger.PROGRESS_SUMMARY_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seasons_from_paths_match_sql(spark, scale):
    root = os.path.join(data_dir(), scale)
    L = Landing(spark, root)
    paths = L.raw("season_payloads").select("path").unionByName(L.raw("match_payloads").select("path"))
    assert _norm(catalog.seasons_from_paths(paths).collect()) == _norm(_duck(root, catalog.SEASONS_FROM_PATHS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_jobs_match_sql(spark, scale):
    from matchframe.operators import listings
    from matchframe.sources import landed

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW day_listings AS SELECT * FROM read_parquet('{os.path.join(root, 'day_listings.parquet')}')")
    parsed = landed.parse_listings(Landing(spark, root).raw("day_listings"))
    flat = listings.flatten_listings(parsed).select(*listings.LISTING_COLUMNS)
    assert _norm(flat.collect()) == _norm(con.execute(listings.FLATTEN_LISTINGS_SQL).fetchall())
    assert _norm(listings.daily_status(parsed).collect()) == _norm(con.execute(listings.DAILY_STATUS_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_capture_jobs_match_sql(spark, scale):
    from matchframe.operators import listings
    from matchframe.sources import landed

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW day_listings AS SELECT * FROM read_parquet('{os.path.join(root, 'day_listings.parquet')}')")
    raw = Landing(spark, root).raw("day_listings")
    assert _norm(landed.read_listings(raw).collect()) == _norm(con.execute(listings.READ_LISTINGS_SQL).fetchall())
    leagues = listings.listing_leagues(landed.parse_listings(raw)).drop("lpos")
    assert _norm(leagues.collect()) == _norm(con.execute(listings.LISTING_LEAGUES_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_season_jobs_match_sql(spark, scale):
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW season_payloads AS SELECT * FROM read_parquet('{os.path.join(root, 'season_payloads.parquet')}')")

    def lists_as_tuples(rows):
        return _norm([tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows])

    assert lists_as_tuples(queries.read_seasons(spark, root).collect()) == lists_as_tuples(
        con.execute(catalog.READ_SEASONS_SQL).fetchall())
    assert lists_as_tuples(queries.season_fixtures(spark, root).collect()) == lists_as_tuples(
        con.execute(catalog.SEASON_FIXTURES_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_matches_matches_sql(spark, scale):
    from matchframe.sources import landed

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW match_payloads AS SELECT * FROM read_parquet('{os.path.join(root, 'match_payloads.parquet')}')")
    got = landed.read_matches(Landing(spark, root).raw("match_payloads")).collect()
    assert _norm(got) == _norm(con.execute(landed.READ_MATCHES_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_headers_match_sql(spark, scale):
    from matchframe.operators import matches
    from matchframe.sources import landed

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    L = Landing(spark, root)
    pages = landed.extract_page_payloads(L.raw("match_pages")).collect()
    assert _norm(pages) == _norm(con.execute(landed.EXTRACT_PAGE_PAYLOADS_SQL).fetchall())
    headers = matches.match_headers(L.snapshots).collect()
    assert _norm(headers) == _norm(con.execute(matches.MATCH_HEADERS_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_player_entries_match_sql(spark, scale):
    from matchframe.operators import matches

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for t in ("match_payloads", "match_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    got = matches.explode_players(Landing(spark, root).snapshots).collect()
    assert _norm(got) == _norm(con.execute(matches.EXPLODE_PLAYERS_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_teams_and_seasons_match_sql(spark, scale):
    from matchframe.operators import matches

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for t in ("match_payloads", "match_pages", "season_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    L = Landing(spark, root)
    assert _norm(L.teams.collect()) == _norm(con.execute(matches.DERIVE_TEAMS_SQL).fetchall())

    def lists_as_tuples(rows):
        return _norm([tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows])

    assert lists_as_tuples(L.seasons.collect()) == lists_as_tuples(con.execute(catalog.BUILD_SEASONS_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_work_lists_match_sql(spark, scale):
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for t in ("season_payloads", "ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    assert _norm(queries.unprocessed_matches(spark, root).collect()) == _norm(con.execute(ledger.UNPROCESSED_MATCHES_SQL).fetchall())
    assert _norm(queries.plan_seasons(spark, root).collect()) == _norm(con.execute(ledger.PLAN_SEASONS_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_league_jobs_match_sql(spark, scale):
    from matchframe.operators import lookups
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW league_catalog AS SELECT * FROM read_parquet('{os.path.join(root, 'league_catalog.parquet')}')")
    for job, sql in ((queries.flatten_leagues, catalog.FLATTEN_LEAGUES_SQL), (queries.list_leagues, lookups.LIST_LEAGUES_SQL),
                     (queries.select_leagues, catalog.SELECT_LEAGUES_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_leaderboards_match_sql_from_the_raw_tables(spark, scale):
    from matchframe.operators import players
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages", "season_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")

    def lists_as_tuples(rows):
        return _norm([tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows])

    for job, sql in ((queries.top_scorers, players.TOP_SCORERS_SQL), (queries.top_assists, players.TOP_ASSISTS_SQL),
                     (queries.top_rated, players.TOP_RATED_SQL), (queries.player_career, players.PLAYER_CAREER_SQL)):
        assert lists_as_tuples(job(spark, root).collect()) == lists_as_tuples(con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_appearance_lists_match_sql(spark, scale):
    from matchframe.operators import players, teams
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages", "season_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.player_match_log, players.PLAYER_MATCH_LOG_SQL),
                     (queries.match_player_stats, players.MATCH_PLAYER_STATS_SQL),
                     (queries.team_players, teams.TEAM_PLAYERS_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_match_and_team_jobs_match_sql(spark, scale):
    from matchframe.operators import matches, teams
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages", "season_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.build_matches, matches.BUILD_MATCHES_SQL),
                     (queries.team_season_stats, teams.TEAM_SEASON_STATS_SQL),
                     (queries.league_standings, teams.LEAGUE_STANDINGS_SQL),
                     (queries.season_totals, teams.SEASON_TOTALS_SQL),
                     (queries.team_matches, teams.TEAM_MATCHES_SQL),
                     (queries.team_recent_results, teams.TEAM_RECENT_RESULTS_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall()), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_player_summaries_match_sql(spark, scale):
    from matchframe.operators import players
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for t in ("match_payloads", "match_pages", "season_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.player_season_summary, players.PLAYER_SEASON_SUMMARY_SQL),
                     (queries.compare_players, players.COMPARE_PLAYERS_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall()), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_and_form_match_sql(spark, scale):
    from matchframe.operators import players
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages", "season_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.player_form, players.PLAYER_FORM_SQL), (queries.build_profiles, players.BUILD_PROFILES_SQL),
                     (queries.career_leaders, players.CAREER_LEADERS_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall()), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lists_and_stats_match_sql(spark, scale):
    from matchframe.operators import lookups, matches, teams
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages", "season_payloads", "league_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.latest_seasons, catalog.LATEST_SEASONS_SQL), (queries.league_seasons, lookups.LEAGUE_SEASONS_SQL),
                     (queries.recent_matches, lookups.RECENT_MATCHES_SQL), (queries.season_matches, lookups.SEASON_MATCHES_SQL),
                     (queries.team_leagues, teams.TEAM_LEAGUES_SQL), (queries.simplify_stats, matches.SIMPLIFY_STATS_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall()), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loads_and_small_reports_match_sql(spark, scale):
    from matchframe.operators import lookups, matches, players, teams
    from matchframe.plans import jobs, queries
    from matchframe.sinks import store

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages", "season_payloads", "league_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.parse_kickoffs, matches.PARSE_KICKOFFS_SQL), (queries.upsert_player_stats, store.UPSERT_PLAYER_STATS_SQL),
                     (queries.safe_merge_matches, store.SAFE_MERGE_MATCHES_SQL), (queries.card_leaders, players.CARD_LEADERS_SQL),
                     (queries.team_form, teams.TEAM_FORM_SQL), (queries.matches_with_player, lookups.MATCHES_WITH_PLAYER_SQL),
                     (queries.table_counts, jobs.TABLE_COUNTS_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall()), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_reports_and_busiest_leagues_match_sql(spark, scale):
    from matchframe.operators import listings
    from matchframe.plans import jobs, queries
    from matchframe.sinks import archive, store
    from matchframe.streaming import matches as streaming

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("match_payloads", "match_pages", "season_payloads", "ledger", "day_listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.stream_matches, streaming.STREAM_MATCHES_SQL), (queries.export_matches, archive.EXPORT_MATCHES_SQL),
                     (queries.upsert_matches, store.UPSERT_MATCHES_SQL), (queries.reset_rows, jobs.RESET_ROWS_SQL),
                     (queries.busiest_leagues, listings.BUSIEST_LEAGUES_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall()), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_plans_and_sources_match_sql(spark, scale):
    from matchframe.operators import listings, matches
    from matchframe.plans import queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for t in ("match_payloads", "match_pages", "season_payloads", "ledger", "day_listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for job, sql in ((queries.repair_player_stats, matches.REPAIR_PLAYER_STATS_SQL), (queries.plan_daily, listings.PLAN_DAILY_SQL),
                     (queries.resolve_payloads, ledger.RESOLVE_PAYLOADS_SQL)):
        assert _norm(job(spark, root).collect()) == _norm(con.execute(sql).fetchall()), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_counts_match_sql(spark, scale):
    from matchframe.plans import jobs, queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for t in ("league_catalog", "season_payloads", "day_listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    assert _norm(queries.source_counts(spark, root).collect()) == _norm(con.execute(jobs.SOURCE_COUNTS_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_leagues_matches_sql(spark, scale):
    from matchframe.plans import jobs, queries

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for t in ("league_catalog", "season_payloads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    assert _norm(queries.upsert_leagues(spark, root).collect()) == _norm(con.execute(jobs.UPSERT_LEAGUES_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_catalog_matches_sql(spark, scale):
    from matchframe.sources import landed

    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW league_catalog AS SELECT * FROM read_parquet('{os.path.join(root, 'league_catalog.parquet')}')")
    got = landed.read_catalog(Landing(spark, root).raw("league_catalog")).collect()
    assert _norm(got) == _norm(con.execute(landed.READ_CATALOG_SQL).fetchall())
