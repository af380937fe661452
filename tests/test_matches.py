"""Snapshot parsing and the match, appearance and team tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from matchframe.operators import matches as M
from matchframe.plans import queries
from matchframe.plans.landing import Landing
from matchframe.sinks import archive
from matchframe.sources import landed
from tests.conftest import body_rows, land, payload_rows, player, snapshot


def _landing(spark, workdir, snaps, pages=(), seasons=(), guard=True):
    root = land(
        spark, workdir, match_payloads=payload_rows(snaps),
        match_pages=[(seq, f"p/{seq}.html", None, html) for seq, html in pages],
        season_payloads=body_rows(seasons, lambda s: "raw/leagues/47/2024-2025/season.json"),
    )
    return Landing(spark, root, guard=guard)


def test_guard_keeps_appearances_when_the_newest_snapshot_is_empty(spark, workdir):
    full = snapshot(100, [player(10, "Ann Berg", 1, goals=2), player(11, "Cid Dorn", 2)])
    empty = snapshot(100, [], finished=False)
    L = _landing(spark, workdir, [(1, "api", full), (2, "api", empty)])
    m = L.merged.collect()[0]
    assert (m.n_valid, m.guarded, m.finished, m.total_goals) == (2, True, False, 2)
    assert L.player_stats.count() == 2


def test_force_lets_the_newest_snapshot_replace_everything(spark, workdir):
    full = snapshot(100, [player(10, "Ann Berg", 1, goals=2)])
    empty = snapshot(100, [])
    L = _landing(spark, workdir, [(1, "api", full), (2, "api", empty)], guard=False)
    m = L.merged.collect()[0]
    assert (m.n_valid, m.guarded) == (0, False)
    # The flat table never deletes: the appearance stays.
    assert L.player_stats.count() == 1


def test_copies_of_one_seq_count_once_and_late_rows_lose(spark, workdir):
    a = snapshot(100, [player(10, "Ann Berg", 1, goals=1)])
    b = snapshot(100, [player(10, "Ann Berg", 1, goals=3)])
    # seq 5 lands twice; seq 3 arrives later but is older.
    L = _landing(spark, workdir, [(5, "api", b), (5, "api", b), (3, "capture", a)])
    assert [r.goals for r in L.player_stats.collect()] == [3]
    assert L.headers.count() == 2


def test_player_id_comes_from_the_entry_and_bad_rows_are_quarantined(spark, workdir):
    good = player(10, "Ann Berg", 1, goals=1)
    too_many = player(11, "Cid Dorn", 2, goals=25)
    no_id = player(None, "No Id", 1)
    snap = snapshot(100, [good, too_many])
    snap["content"]["playerStats"] = {"999": good, "11": too_many, "x": no_id}
    L = _landing(spark, workdir, [(1, "api", snap)])
    assert [r.player_id for r in L.player_stats.collect()] == [10]
    q = {(r.entity, r.record_key): r.errors for r in L.quarantine.collect()}
    assert q[("build_player_stats", "11_100")] == ["goals outside 0-20"]


def test_events_fold_into_cards_goals_and_assists(spark, workdir):
    events = [
        {"type": "Goal", "playerId": 10, "shotmapEvent": '{"x":1}'},
        {"type": "Goal", "playerId": 10},
        {"type": "Card", "playerId": 11, "card": "Yellow"},
        {"type": "Card", "playerId": 11, "card": "YellowRed"},
        {"type": "Assist", "playerId": 12, "assistedPlayerId": 10},
        {"type": "Card", "playerId": 12, "card": "Yellow"},
        {"type": "Assist", "playerId": 12, "assistedPlayerId": "13"},
        {"type": "Injuries", "playerId": 14},
        {"type": "Goal"},
    ]
    snap = snapshot(100, [player(10, "A", 1), player(11, "B", 1), player(12, "C", 2)], events=events)
    L = _landing(spark, workdir, [(1, "api", snap)])
    ev = {r.player_id: r for r in M.event_stats(L.snapshots).collect()}
    assert set(ev) == {10, 11, 12}
    assert ev[10].scores == ['{"x":1}', "{}"]
    assert (ev[11].yellow_cards, ev[11].yellow_red, ev[11].red) == (2, True, True)
    assert ev[12].assisted_player_id == 13
    ps = {r.player_id: r for r in L.player_stats.collect()}
    assert ps[11].red_card and ps[11].yellow_card and ps[12].yellow_card and not ps[10].red_card


def test_repeated_stat_name_keeps_the_later_group(spark, workdir):
    p = player(10, "A", 1, goals=1)
    p["stats"].append({"title": "More", "key": "more", "stats": {
        "Goals": {"key": "goals", "stat": {"type": "integer", "value": 4}},
        "Big chances": {"key": "", "stat": {"type": "fractionWithPercentage", "value": 1, "total": 3}},
    }})
    L = _landing(spark, workdir, [(1, "api", snapshot(100, [p]))])
    stats = {r.stat_name: r.value for r in M.simplify_stats(L.snapshots).collect()}
    assert stats["goals"] == "4" and stats["Big chances"] == "1/3 (33.3%)"
    row = L.player_stats.collect()[0]
    assert row.goals == 4 and row.extra_stats["Big chances"] == "1/3 (33.3%)"


def test_fixture_context_wins_over_the_kickoff_rule(spark, workdir):
    season = {"allAvailableSeasons": ["2024/2025"], "details": {"name": "L", "ccode": "ENG", "id": 47},
              "fixtures": {"allMatches": [{"id": "100", "status": {"finished": True}}]}}
    snaps = [(1, "api", snapshot(100, [player(10, "A", 1)], kickoff="2023-01-05T12:00:00Z", league=99)),
             (2, "api", snapshot(200, [player(11, "B", 1)], kickoff="2023-01-05T12:00:00Z", league=99))]
    L = _landing(spark, workdir, snaps, seasons=[(1, season)])
    keys = {r.match_id: r.league_season_key for r in L.matches.collect()}
    assert keys == {100: "47_2024-2025", 200: "99_2022-2023"}


def test_pages_yield_snapshots_only_from_a_one_line_script(spark, workdir):
    snap = snapshot(300, [player(10, "A", 1)])
    one_line = '<html><script id="__NEXT_DATA__" type="application/json">' + json.dumps(
        {"props": {"pageProps": snap}}) + "</script></html>"
    split = one_line.replace('"pageProps"', '\n"pageProps"')
    L = _landing(spark, workdir, [], pages=[(1, one_line), (2, split), (3, "<html></html>")])
    assert [r.match_id for r in L.headers.collect()] == [300]
    rejected = {r.record_key for r in L.quarantine.where(F.col("entity") == "extract_page_payloads").collect()}
    assert rejected == {"2", "3"}


def test_teams_take_the_newest_name_and_skip_missing_ids(spark, workdir):
    s1 = snapshot(100, [], home=(1, "  Old Name ", 0), away=(0, "Zero", 0))
    s2 = snapshot(101, [], home=(2, "", 0), away=(1, "New Name", 0))
    s3 = snapshot(102, [], home=(3, "   ", 0), away=(4, "x" * 201, 0))
    L = _landing(spark, workdir, [(1, "api", s1), (2, "api", s2), (3, "api", s3)])
    assert {r.team_id: r.name for r in L.teams.collect()} == {1: "New Name", 2: "Unknown Team"}


def test_a_payload_and_a_page_may_share_a_number(spark, workdir):
    page = snapshot(100, [player(10, "Ann Berg", 1, goals=3)])
    html = '<script id="__NEXT_DATA__" type="application/json">' + json.dumps({"props": {"pageProps": page}}) + "</script>"
    L = _landing(spark, workdir, [(7, "api", snapshot(100, [player(10, "Ann Berg", 1, goals=1)])), (8, "api", snapshot(200))], pages=[(7, html)])
    assert {(r.seq, r.source, r.match_id) for r in queries.match_headers(spark, workdir).collect()} == {(7, "api", 100), (7, "page", 100), (8, "api", 200)}
    assert {r.match_id: r.total_goals for r in L.merged.collect()} == {100: 3, 200: 0}
    assert [r.goals for r in L.player_stats.collect()] == [3]


def test_header_questions_parse_no_content_and_player_questions_list_no_appearances(spark, workdir):
    L = _landing(spark, workdir, [(1, "api", snapshot(100, [player(10, "Ann Berg", 1, goals=1)]))])
    plan = lambda df: df._jdf.queryExecution().toString()
    assert "playerStats" not in plan(queries.match_headers(spark, workdir))
    assert "collect_list" not in plan(L.player_stats)
    assert [r.n_appearances for r in L.match_rows.collect()] == [r.n_appearances for r in L.matches.collect()] == [1]


def test_events_fold_once_a_snapshot_and_stats_once_a_player(spark, workdir):
    L = _landing(spark, workdir, [(1, "api", snapshot(100, [player(10, "Ann Berg", 1, goals=1), player(11, "Bo Dahl", 1)]))])
    # Plans list the last step first: players are exploded after their snapshot's events were folded.
    plan = M.player_entries(L.snapshots)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("posexplode") < plan.index("AS events_by_player")
    # Matches and appearances both come from the staged entries, so no stats are folded again.
    assert "playerStats" not in L.player_stats._jdf.queryExecution().optimizedPlan().toString()
    assert {r.player_id: r.goals for r in L.player_stats.collect()} == {10: 1, 11: 0}


def test_an_export_writes_few_files_however_many_tasks_hold_a_season(spark, workdir):
    rows = spark.range(400).select(F.col("id").alias("match_id"), (F.col("id") % 2).alias("league_id"), F.lit("2024-2025").alias("season_id"))
    out = f"{workdir}/export"
    counts = archive.export_matches(rows.repartition(16), out).collect()
    assert {(r.league_id, r.season_id): r.n_matches for r in counts} == {(0, "2024-2025"): 200, (1, "2024-2025"): 200}
    assert len(spark.read.text(out).inputFiles()) == 2


def test_staged_entries_hold_what_the_parsed_bodies_say(spark, workdir):
    goal = {"type": "Goal", "playerId": 10, "shotmapEvent": "{}"}
    saves = {"Saves": {"key": "saves", "stat": {"type": "integer", "value": 3}}}
    full = snapshot(100, [player(10, "Ann Berg", 1, goals=1, extra=saves), player(None, "No Id", 1), player(11, "Cid Dorn", 2)], events=[goal])
    nameless = snapshot(101, [player(None, "No Id", 1)])
    waiting = snapshot(102, [player(12, "Eva Falk", 1)], started=False)
    L = _landing(spark, workdir, [(1, "api", full), (2, "api", nameless), (3, "capture", waiting), (4, "api", snapshot(103)), (5, "api", "no json")])

    def rows(df, *key):
        return [r.asDict(True) for r in df.orderBy(*key).collect()]

    accepted = L.entries.where("refused is null")
    assert "content" not in L.entries.columns
    assert rows(M.entry_headers(accepted), "seq") == rows(M.snapshot_headers(L.snapshots), "seq")
    direct = M.appearance_candidates(L.snapshots)
    assert rows(M.entry_candidates(L.entries).select(direct.columns), "seq", "pos") == rows(direct, "seq", "pos")
    assert [(r.entity, r.record_key) for r in L.entries.where("refused is not null").select("refused.*").collect()] == [("read_matches", "5")]


def test_contents_are_folded_while_bodies_are_parsed(spark, workdir):
    def page(snap):
        return '<script id="__NEXT_DATA__" type="application/json">' + json.dumps({"props": {"pageProps": snap}}) + "</script>"

    # Made-up players; a name may hold what looks like a tag.
    goal = {"type": "Goal", "playerId": 10, "shotmapEvent": "{}"}
    red = {"type": "Card", "playerId": 11, "card": "Red"}
    snap = snapshot(100, [player(10, "Ann <b> Berg", 1, goals=1), player(11, "Bo Dahl", 2)], events=[goal, red])
    written = json.dumps(snap).replace('"value": 90', '"value": 9.0e1')
    L = _landing(spark, workdir, [(1, "api", written), (2, "api", snapshot(102))], pages=[(1, page({**snap, "general": {**snap["general"], "matchId": 101}}))])
    assert L.snapshots_of().schema["content"].dataType.names == ["players"]
    narrow = Landing(spark, workdir, extra_stats=False)
    plan = narrow.snapshots_of()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("from_json")

    def rows(df):
        return [r.asDict(True) for r in df.drop("extra_stats").orderBy("seq", "pos").collect()]

    direct = M.appearance_candidates(L.snapshots)
    for entries in (L.entries, narrow.entries, M.snapshot_entries(L.snapshots_of())):
        got = M.entry_candidates(entries)
        assert rows(got.select(*[c for c in direct.columns if c in got.columns])) == rows(direct)
    assert {(r.match_id, r.player_id): (r.name, r.minutes_played, r.scores) for r in direct.collect() if r.player_id == 10} == {
        (100, 10): ("Ann <b> Berg", 90, ["{}"]), (101, 10): ("Ann <b> Berg", 90, ["{}"])}


def test_small_files_that_share_tasks_are_dealt_out_before_parsing(spark, workdir):
    n = int(spark.conf.get("spark.matchframe.parsePartitions"))
    rows = payload_rows([(i, "api", snapshot(100 + i)) for i in range(n + 1)])
    land(spark, workdir + "/one", match_payloads=rows)
    one = landed.load(spark, workdir + "/one", "match_payloads", parse=False)
    one.write.option("maxRecordsPerFile", 1).parquet(workdir + "/many/match_payloads.parquet")
    many = landed.load(spark, workdir + "/many", "match_payloads", parse=False)
    assert len(many.inputFiles()) > n > many.rdd.getNumPartitions()
    assert landed.load(spark, workdir + "/many", "match_payloads").rdd.getNumPartitions() == n
