"""Event, fantasy and stat reports, the load audit and the season merge, with hand-worked values.

All matches, players and seasons here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchframe.plans import jobs, queries
from matchframe.plans.landing import Landing
from matchframe.sinks.store import Store
from tests.conftest import T0, body_rows, land, payload_rows, player, snapshot, stat

KEY = "47_2024-2025"


def event(kind, who, to=None, time=None):
    return {"type": kind, "playerId": who, "assistedPlayerId": to, "time": time}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    extra = {
        "Saves": {"key": "saves", "stat": stat(3)},
        "Passes": {"key": "passes", "stat": stat(8, "fractionWithPercentage", 10)},
        "Tackles": {"key": "tackles", "stat": stat(2, "fractionWithPercentage")},
        "Captain": {"key": "captain", "stat": stat(True, "boolean")},
    }
    card = {"Red card": {"key": "red_card", "stat": stat(1)}, "Yellow card": {"key": "yellow_card", "stat": stat(1)}}
    squad = [player(11, "Ann", 1, goals=1, extra=extra), player(12, "Ben", 1, goals=2, assists=1, minutes=59), player(21, "Cid", 2, minutes=0, extra=card)]
    events = [
        event("Assist", 11, 12), event("Assist", 11, 12), event("Assist", " 12 ", 11.0),
        event("Assist", 11, 21), event("Assist", 11, 11), event("Assist", 11, 99), event("Assist", None, 12),
        event("Goal", 12, time=0), event("Goal", 12, time="15"), event("Goal", 11, time=16), event("Goal", 11, time=16),
        event("Goal", 12, time=91.5), event("Goal", 12, time="soon"), event("Goal", 12, time=-3), event("Goal", 12), event("Goal", None, time=5),
    ]
    full = (2, "api", snapshot(500, squad, events=events))
    # The later empty payload keeps the earlier one's events; an earlier snapshot's events do not count.
    rows = [(1, "api", snapshot(500, squad, events=[event("Goal", 11, time=60)])), full, full, (3, "api", snapshot(500)),
            (4, "api", snapshot(501, [player(11, "Anna", 1, minutes=60, extra=extra)], kickoff="2024-10-01T15:00:00.000Z")), (5, "api", snapshot(502))]
    fixtures = {"details": {"name": "L"}, "fixtures": {"allMatches": [{"id": m, "status": {"finished": True}} for m in (500, 501, 502, 503)]}}
    loads = [(1, "match_failed", 500), (2, "match_processed", 504), (3, "match_processed", 504), (4, "match_processed", 501), (5, "match_failed", 505)]
    return land(
        spark, str(tmp_path_factory.mktemp("landing")), match_payloads=payload_rows(rows),
        season_payloads=body_rows([(1, fixtures)], lambda seq: "raw/leagues/47/2024-2025/season.json"),
        ledger=[(seq, T0, kind, 47, "2024-2025", match, None, None) for seq, kind, match in loads],
    )


def test_partnerships(spark, root):
    assert [tuple(r) for r in queries.partnerships(spark, root).collect()] == [(KEY, 1, 11, "Ann", 12, "Ben", 3, 1, 2)]


def test_goal_timeline(spark, root):
    assert {r.interval_start: r.goals for r in queries.goal_timeline(spark, root).collect()} == {1: 2, 16: 2, 91: 1, None: 3}


def test_fantasy_points(spark, root):
    # Ann: two full games and a goal; Ben: part of a game, two goals and an assist; Cid: sent off without minutes.
    found = [(r["rank"], r.name, r.matches_played, r.points) for r in queries.fantasy_points(spark, root).collect()]
    assert sorted(found) == [(1, "Ben", 1, 12), (2, "Ann", 2, 8), (3, "Cid", 1, -3)]


def test_stat_totals(spark, root):
    found = {(r.player_id, r.stat_name): (r.matches, r.total, r.attempts) for r in queries.stat_totals(spark, root).collect()}
    assert found == {(11, "saves"): (2, 6.0, None), (11, "passes"): (2, 16.0, 20.0), (11, "tackles"): (2, 4.0, None)}


def test_audit_loads(spark, root):
    found = {r.match_id: (r.listed, r.processed, r.failed, r.stored, r.problems) for r in queries.audit_loads(spark, root).collect()}
    assert found == {
        500: (True, False, True, True, ["stale_failure"]),
        502: (True, False, False, True, ["no_appearances"]),
        503: (True, False, False, False, ["missing"]),
        504: (False, True, False, False, ["lost"]),
    }


def test_built_facts_are_written(spark, root):
    for name, ask in (("matches", queries.build_matches), ("player_stats", queries.build_player_stats)):
        built = ask(spark, root)
        folder = built.inputFiles()[0].split(f"/{name}/league_id=47/season_id=2024-2025/")[0]
        stored = Store(spark, folder).table(name)
        assert stored.count() == built.count() and os.path.isdir(os.path.join(folder.removeprefix("file://"), "quarantine"))
        if name == "matches":
            assert stored.where(F.size("player_stats") != F.col("n_appearances")).isEmpty()


def test_season_merge_takes_the_newest_valid_payload(spark, workdir):
    def payload(name, *ids):
        return {"details": {"name": name}, "fixtures": {"allMatches": [{"id": i} for i in ids]}}

    landed = {3: payload("Old", 1), 5: payload(None, 2, "3", "3", "x"), 7: payload("x" * 201, 4)}
    folders = {seq: land(spark, os.path.join(workdir, str(seq)), season_payloads=body_rows([(seq, body)], lambda seq: "raw/leagues/47/2024/season.json")) for seq, body in landed.items()}
    store, created = Store(spark, os.path.join(workdir, "store")), set()
    for seq in (5, 7, 3, 5):
        row, = jobs.upsert_seasons(Landing(spark, folders[seq]), store).collect()
        created.add((row.created_at, row.updated_at))
        assert (row.seq, row.league_name, row.match_ids, row.total_matches) == (5, None, [2, 3], 4)
    assert len(created) == 1
    assert [r.record_key for r in store.table("quarantine").collect()] == ["47_2024"]
