"""The backfill resumes without changing stored tables; the daily load reports every listed match."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from matchframe.operators import ledger
from matchframe.plans import jobs
from tests.conftest import body_rows, data_dir, land, payload_rows, player, snapshot


def _table(spark, path):
    return collections.Counter(map(repr, spark.read.parquet(path).drop("seq", "pos").collect()))


def test_backfill_twice_leaves_the_same_tables(spark, workdir):
    root = os.path.join(data_dir(), "sf0.001")
    store = os.path.join(workdir, "store")
    first = {(r.league_id, r.season_id): r for r in jobs.backfill(spark, root, store).collect()}
    tables = {t: _table(spark, os.path.join(store, t)) for t in ("matches", "player_stats", "teams", "seasons", "leagues")}
    events = spark.read.parquet(os.path.join(store, "ledger"))
    last_seq = events.agg(F.max("seq")).first()[0]
    processed = {r.match_id for r in events.where(F.col("event") == "match_processed").collect()}
    second = {(r.league_id, r.season_id): r for r in jobs.backfill(spark, root, store).collect()}
    assert {t: _table(spark, os.path.join(store, t)) for t in tables} == tables
    assert set(second) == set(first)
    new_events = spark.read.parquet(os.path.join(store, "ledger")).where(F.col("seq") > last_seq)
    again = {r.match_id for r in new_events.where(F.col("event") == "match_processed").collect()}
    assert not processed & again


def test_daily_load_reports_every_listed_match(spark, workdir):
    root = os.path.join(data_dir(), "sf0.01")
    report = jobs.daily_load(spark, root, os.path.join(workdir, "store"), finished_only=True, match_limit=1)
    rows = report.collect()
    assert len({r.match_id for r in rows}) == len(rows)
    assert {r.outcome for r in rows} <= {"processed", "skipped", "failed"}
    assert sum(r.outcome != "skipped" for r in rows) <= 1
    for r in rows:
        if r.outcome == "skipped":
            assert r.reason in ("not_finished", "not_started", "limit")
        if r.outcome == "failed":
            assert len(r.reason) <= 100


def test_a_load_stopped_midway_and_rerun_equals_a_clean_load(spark, workdir):
    from matchframe.operators import matches as M
    from matchframe.plans.landing import Landing
    from matchframe.sinks.store import Store

    root = os.path.join(data_dir(), "sf0.001")
    clean = os.path.join(workdir, "clean")
    jobs.backfill(spark, root, clean).collect()
    # The stopped run got as far as merging half of the snapshots: no ledger events yet.
    stopped = os.path.join(workdir, "stopped")
    L = Landing(spark, root, guard=False)
    loaded = spark.read.parquet(os.path.join(clean, "matches")).select("match_id")
    work = L.snapshots.join(loaded, "match_id", "left_semi")
    seqs = sorted(r.seq for r in work.select("seq").distinct().collect())
    half = work.where(F.col("seq") < seqs[len(seqs) // 2])
    Store(spark, stopped).merge_snapshots(half, M.fixture_context(L.fixtures), L.as_of, guard=False).count()
    jobs.backfill(spark, root, stopped).collect()
    for table in ("matches", "player_stats", "teams", "seasons", "leagues", "players"):
        assert _table(spark, os.path.join(stopped, table)) == _table(spark, os.path.join(clean, table)), table


def test_every_player_entry_is_stored_or_quarantined(spark):
    from matchframe.operators import matches as M
    from matchframe.plans.landing import Landing

    L = Landing(spark, os.path.join(data_dir(), "sf0.01"))
    entries = {(r.player_id, r.match_id) for r in M.explode_players(L.snapshots).where(F.col("player_id") >= 1).collect()}
    stored = {(r.player_id, r.match_id) for r in L.player_stats.collect()}
    rejected = {r.record_key for r in L.quarantine.where(F.col("entity") == "build_player_stats").collect()}
    assert stored <= entries
    assert all(k in stored or f"{k[0]}_{k[1]}" in rejected for k in entries)


def test_questions_run_over_stored_tables(spark, workdir):
    from matchframe.operators import players
    from matchframe.plans.landing import Landing
    from matchframe.sinks.store import Store

    root = os.path.join(data_dir(), "sf0.001")
    store = os.path.join(workdir, "store")
    jobs.backfill(spark, root, store).collect()
    stored = Store(spark, store).table("player_stats")
    assert dict(stored.dtypes)["season_id"] == "string" and dict(stored.dtypes)["league_id"] == "bigint"
    got = players.top_scorers(stored).collect()
    keys = {r.league_season_key for r in Landing(spark, root).player_stats.collect() if r.league_season_key}
    assert {r.league_season_key for r in got} <= keys and got


def _small_landing(spark, folder):
    """League 47 with one season of two fixtures, of which only match 100 has a snapshot."""
    league = {"popular": [{"id": 47, "name": "Test League", "pageUrl": "/l/47"}], "international": [], "countries": []}
    fixtures = [{"id": m, "status": {"finished": True}} for m in (100, 101)]
    season = {"allAvailableSeasons": ["2024/2025"], "details": {"id": 47, "name": "Test League", "ccode": "INT"}, "fixtures": {"allMatches": fixtures}}
    games = [{"id": m, "home": {"id": 1, "name": "Home FC"}, "away": {"id": 2, "name": "Away FC"}, "time": "01.09.2024 15:00",
              "status": {"started": True, "finished": True}} for m in (100, 101, 102)]
    return land(
        spark, folder,
        league_catalog=body_rows([(1, league)], lambda seq: "raw/leagues.json"),
        season_payloads=body_rows([(1, season)], lambda seq: "raw/leagues/47/2024-2025/season.json"),
        day_listings=body_rows([(1, {"leagues": [{"id": 47, "name": "Test League", "ccode": "INT", "matches": games}]})], lambda seq: "raw/daily/matches_20240901.json"),
        match_payloads=payload_rows([(1, "api", snapshot(100, [player(10, "Ann", 1)]))]),
    )


def test_season_with_a_missing_match_is_partially_completed_and_retried(spark, workdir):
    root, store = _small_landing(spark, os.path.join(workdir, "landing")), os.path.join(workdir, "store")
    first = jobs.backfill(spark, root, store).first()
    assert (first.processed, first.failed) == (1, 1)
    state = ledger.ledger_state(spark.read.parquet(os.path.join(store, "ledger"))).first()
    assert (state.status, state.n_processed, state.n_failed) == ("partially_completed", 1, 1)
    second = jobs.backfill(spark, root, store).first()
    assert (second.processed, second.failed) == (0, 1)


def test_daily_run_fails_when_most_matches_do(spark, workdir):
    root = _small_landing(spark, os.path.join(workdir, "landing"))
    with pytest.raises(jobs.LoadFailed):
        jobs.daily_load(spark, root, os.path.join(workdir, "store"))
    assert spark.read.parquet(os.path.join(workdir, "store", "matches")).count() == 1
