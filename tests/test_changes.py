"""Past results of two teams, audit times of stored records and the log of verdicts, with hand-worked values.

All teams, matches and players here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from matchframe.operators import matches as M
from matchframe.operators import teams
from matchframe.plans import jobs
from matchframe.plans.landing import Landing
from matchframe.sinks.store import Store
from tests.conftest import body_rows, land, payload_rows, player, snapshot


def test_head_to_head(spark):
    day = lambda n: dt.datetime(2024, 9, n)
    rows = [
        (1, day(1), 47, 5, 2, 9, 1, True), (2, day(3), 48, 9, 3, 5, 3, True), (3, None, 47, 9, 1, 5, None, True),
        (4, day(3), 47, 5, 0, 9, 4, True), (5, day(9), 47, 5, 1, 9, 0, False), (6, day(1), 47, 5, 1, 5, 0, True), (7, day(1), 47, None, 1, 5, 0, True), (8, day(1), 47, 9, 0, 12, 0, True),
    ]
    played = spark.createDataFrame(rows, "match_id bigint, match_datetime_utc timestamp, league_id bigint, home_team_id bigint, home_score bigint, away_team_id bigint, away_score bigint, finished boolean")
    names = spark.createDataFrame([(5, "Five"), (9, "Nine")], "team_id bigint, name string")
    found = {(r.team_a_id, r.team_b_id): tuple(r) for r in teams.head_to_head(played, names).collect()}
    assert found[5, 9][:10] == (5, "Five", 9, "Nine", 4, 1, 1, 2, 5, 9)
    assert [(r.match_id, r.home_score, r.away_score) for r in found[5, 9][10]] == [(4, 0, 4), (2, 3, 3), (1, 2, 1), (3, 1, 0)]
    assert found[9, 12][:10] == (9, "Nine", 12, "Unknown Team", 1, 0, 1, 0, 0, 0) and len(found) == 2
    assert [r.team_b_id for r in teams.head_to_head(played, names, 12, 9).collect()] == [12]


def test_audit_times_and_repaired_records(spark, workdir):
    league = lambda name: {"popular": [{"id": 47, "name": name, "pageUrl": "/l/47"}], "international": [], "countries": []}
    season = {"allAvailableSeasons": ["2024/2025"], "details": {"id": 47, "name": "L"}, "fixtures": {"allMatches": [{"id": 100, "status": {"finished": True}}]}}
    path = lambda seq: "raw/leagues/47/2024-2025/season.json"
    match = lambda goals, name: snapshot(100, [player(10, "Ann", 1, goals=goals)], home=(1, name, 1))
    first = land(spark, os.path.join(workdir, "a"), match_payloads=payload_rows([(1, "api", match(77, " ")), (2, "api", snapshot(101, [player(11, "Ben", 1)]))]),
                 league_catalog=body_rows([(1, league("x" * 201))], path), season_payloads=body_rows([(1, season | {"details": {"name": "x" * 201}})], path))
    second = land(spark, os.path.join(workdir, "b"), match_payloads=payload_rows([(3, "api", match(1, "Home"))]),
                  league_catalog=body_rows([(2, league("Fine"))], path), season_payloads=body_rows([(2, season)], path))
    store, times, rejected, sizes = Store(spark, os.path.join(workdir, "store")), [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)], [], []
    for root, time in zip((first, second), times):
        L, now = Landing(spark, root), F.lit(time)
        jobs.upsert_leagues(L, store, now)
        jobs.upsert_seasons(L, store, now)
        store.merge_snapshots(L.snapshots_of(), M.fixture_context(L.fixtures), L.as_of, now=now)
        rejected.append({(r.entity, r.record_key) for r in store.table("quarantine").collect()})
        sizes.append(spark.read.parquet(store.path("quarantine")).count())
    jobs.write_profiles(store, store.player_stats(), now=F.lit(times[1]))
    # Everything the first load rejected is repaired by the second, which appends just these verdicts.
    assert rejected == [{("flatten_leagues", "47"), ("build_seasons", "47_2024-2025"), ("build_player_stats", "10_100"), ("derive_teams", "1")}, set()]
    assert sizes == [4, 8]
    old, new = times
    found = {(r.table_name, r.record_key): (r.created_at, r.updated_at) for r in jobs.changed_records(store).collect()}
    assert found == {
        ("leagues", "47"): (new, new), ("seasons", "47_2024-2025"): (new, new), ("matches", "100"): (old, new), ("matches", "101"): (old, old),
        ("teams", "1"): (old, new), ("teams", "2"): (old, new), ("player_stats", "10_100"): (new, None), ("player_stats", "11_101"): (old, None),
        ("players", "10"): (new, None), ("players", "11"): (new, None),
    }
    assert {r.record_key for r in jobs.changed_records(store, new).where("table_name in ('matches', 'player_stats')").collect()} == {"100", "10_100"}


def test_rejected_bodies_keep_their_path_and_entries_their_numbers(spark, workdir):
    catalog = '{"popular": [{"id": 48.10, "name": "A"}, {"id": 1e2, "name": "B 1, 2"}, {"id": " 7 "}, {}]}'
    root = land(spark, os.path.join(workdir, "landing"), league_catalog=body_rows([(1, catalog), (2, "[1]"), (3, '{"popular": [')], lambda seq: f"raw/catalog/{seq}.json"))
    L, store = Landing(spark, root), Store(spark, os.path.join(workdir, "store"))
    store.add_rejects(L.source_rejects())
    assert {(r.entity, r.record_key, r.path) for r in store.table("quarantine").collect()} == {
        ("read_catalog", "2", "raw/catalog/2.json"), ("read_catalog", "3", "raw/catalog/3.json")}
    assert [(r.raw_id, r.name) for r in L.catalog_entries.orderBy("pos").collect()] == [("48.10", "A"), ("1e2", "B 1, 2"), (" 7 ", None), (None, None)]
