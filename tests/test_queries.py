"""Leaderboards, records, load state, listings and search, checked against plain Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from matchframe.operators import ledger, listings, players, search, teams
from matchframe.plans.landing import Landing
from matchframe.sources import landed
from tests.conftest import body_rows, data_dir, land


def _mean2(values):
    vals = [Decimal(str(v)) for v in values if v is not None]
    if not vals:
        return None
    return float((sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


@pytest.fixture(scope="module")
def landing(spark):
    return Landing(spark, os.path.join(data_dir(), "sf0.001"))


@pytest.fixture(scope="module")
def appearances(landing):
    return landing.player_stats.collect()


def _order(r):
    return (r.match_datetime_utc is not None, r.match_datetime_utc or dt.datetime.min, r.match_id)


def test_top_scorers_matches_a_brute_force_ranking(landing, appearances):
    groups = defaultdict(list)
    for r in appearances:
        if r.league_season_key:
            groups[(r.league_season_key, r.player_id)].append(r)
    want = {}
    per_key = defaultdict(list)
    for (key, pid), rows in groups.items():
        rows.sort(key=_order)
        per_key[key].append((
            -sum(r.goals for r in rows), -sum(r.assists for r in rows), pid,
            (pid, rows[0].name, rows[-1].team_id, rows[-1].team_name, sum(r.goals for r in rows),
             sum(r.assists for r in rows), len(rows), sum(r.minutes_played for r in rows),
             _mean2([r.rating for r in rows])),
        ))
    for key, items in per_key.items():
        for rank, item in enumerate(sorted(items)[:20], 1):
            want[(key, rank)] = item[3]
    got = {(r.league_season_key, r.rank): (r.player_id, r.name, r.team_id, r.team_name, r.total_goals, r.total_assists,
                                           r.matches_played, r.total_minutes, r.avg_rating)
           for r in players.top_scorers(landing.player_stats).collect()}
    assert got == want


def test_player_career_matches_a_brute_force_fold(landing, appearances):
    groups = defaultdict(list)
    for r in appearances:
        groups[r.player_id].append(r)
    want = {}
    for pid, rows in groups.items():
        rows.sort(key=_order)
        want[pid] = (rows[0].name, len(rows), sum(r.goals for r in rows), _mean2([r.rating for r in rows]),
                     len({r.league_season_key for r in rows if r.league_season_key}),
                     sorted({r.team_name for r in rows if r.team_name is not None}))
    got = {r.player_id: (r.name, r.total_matches, r.total_goals, r.avg_rating, r.seasons_count, r.teams_played_for)
           for r in players.player_career(landing.player_stats).collect()}
    assert got == want


def test_team_records_balance(landing):
    stats = teams.team_season_stats(landing.matches).groupBy("league_season_key").agg(
        F.sum("wins").alias("w"), F.sum("losses").alias("l"), F.sum("goals_for").alias("gf"),
        F.sum("goals_against").alias("ga")).collect()
    for r in stats:
        assert r.w == r.l and r.gf == r.ga


def test_top_rated_uses_rated_rows_only(landing, appearances):
    got = players.top_rated(landing.player_stats, min_matches=1, k=None).collect()
    rated = defaultdict(list)
    for r in appearances:
        if r.league_season_key and r.rating is not None:
            rated[(r.league_season_key, r.player_id)].append(r.rating)
    assert len(got) == len(rated)
    for r in got:
        assert r.matches_played == len(rated[(r.league_season_key, r.player_id)])


def test_results_do_not_depend_on_partitioning(spark, landing):
    a = players.player_season_summary(landing.player_stats)
    b = players.player_season_summary(landing.player_stats.repartition(7, "player_id"))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


# --- load state ------------------------------------------------------------

T = dt.datetime(2024, 9, 1)


def _ledger(spark, events):
    rows = [(i + 1, T + dt.timedelta(minutes=i), *e) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "seq bigint, event_time timestamp, event string, league_id bigint, "
                                       "season_id string, match_id bigint, total_matches bigint, error string")


def test_ledger_fold(spark):
    ev = _ledger(spark, [
        ("season_started", 1, "2024", None, 3, None),
        ("match_failed", 1, "2024", 10, None, None),
        ("match_processed", 1, "2024", 11, None, None),
        ("match_processed", 1, "2024", 10, None, None),
        ("match_failed", 1, "2024", 12, None, "timeout"),
        ("season_finished", 1, "2024", None, None, None),
        ("season_started", 2, "2024", None, 2, None),
        ("match_processed", 2, "2024", 20, None, None),
        ("season_started", 2, "2024", None, 5, None),
        ("season_started", 3, "2024", None, 1, None),
        ("season_failed", 3, "2024", None, None, None),
        ("season_started", 4, "2024", None, 1, None),
        ("match_processed", 4, "2024", 40, None, None),
        ("match_processed", 4, "2024", 40, None, None),
        ("season_finished", 4, "2024", None, None, None),
    ])
    st = {r.league_id: r for r in ledger.ledger_state(ev).collect()}
    assert (st[1].status, st[1].n_processed, st[1].n_failed, st[1].total_matches) == ("partially_completed", 2, 1, 3)
    assert (st[2].status, st[2].total_matches, st[2].started_at) == ("in_progress", 5, T + dt.timedelta(minutes=6))
    assert (st[3].status, st[4].status, st[4].n_processed) == ("failed", "completed", 1)
    failed = ledger.failed_matches(ev).collect()
    assert [(r.match_id, r.error) for r in failed] == [(12, "timeout")]
    summary = {r.status: (r.seasons, r.processed, r.failed) for r in ledger.progress_summary(ledger.ledger_state(ev)).collect()}
    assert summary[None] == (4, 4, 1)


def test_work_list_modes(spark):
    ev = _ledger(spark, [
        ("match_processed", 1, "2024", 10, None, None),
        ("match_failed", 1, "2024", 11, None, "x"),
    ])
    fx = spark.createDataFrame([(1, "2024", m) for m in (10, 11, 12)], "league_id bigint, season_id string, match_id bigint")
    got = {mode: sorted((r.match_id, r.reason) for r in ledger.unprocessed_matches(fx, ev, mode).collect())
           for mode in ("resume", "retry_only", "force")}
    assert got["resume"] == [(11, "failed"), (12, "untried")]
    assert got["retry_only"] == [(11, "failed")]
    assert got["force"] == [(10, "done"), (11, "failed"), (12, "untried")]


# --- listings --------------------------------------------------------------


def test_listing_newest_capture_wins_and_plan_limits(spark, workdir):
    def body(status_10):
        return {"leagues": [
            {"id": "47", "name": "Premier", "ccode": "ENG", "matches": [
                {"id": 10, "home": {"id": 1}, "away": {"id": 2}, "time": "01.09.2024 15:00", "status": status_10},
                {"id": "11", "home": {"id": 3}, "away": {"id": 4}, "time": "01.09.2024 17:00", "status": {"finished": True, "started": True}},
                {"id": 0, "status": {}},
            ]},
            {"id": "n/a", "matches": [{"id": 99}]},
            {"id": 48, "matches": [{"id": 12, "status": {"started": True}}]},
        ]}
    root = land(spark, workdir, day_listings=body_rows(
        [(1, body({})), (2, body({"started": True, "finished": True})), (3, "")],
        lambda s: "raw/daily/matches_20240901.json"))
    parsed = landed.parse_listings(Landing(spark, root).raw("day_listings"))
    flat = {r.match_id: (r.started, r.finished) for r in listings.flatten_listings(parsed).collect()}
    assert flat == {10: (True, True), 11: (True, True), 12: (True, False)}
    status = listings.daily_status(parsed).collect()[0]
    assert (status.leagues, status.matches, status.finished, status.in_progress) == (2, 3, 2, 1)
    plan = {r.match_id: (r.chosen, r.reason) for r in
            listings.plan_daily(listings.flatten_listings(parsed), finished_only=True, match_limit=1).collect()}
    assert plan == {10: (True, None), 11: (False, "limit"), 12: (False, "not_finished")}


# --- search ----------------------------------------------------------------


def test_search_ignores_case_and_accents_on_whole_tokens(spark):
    names = spark.createDataFrame(
        [(1, 1, "Åsa Söderberg"), (2, 1, "Sven Söder"), (3, 1, "Lars  SÖDER Berg"), (4, 1, "Söd Kim")],
        "player_id bigint, match_id bigint, name string")
    got = [(r.player_id, r.score) for r in search.search_players(names, "soder").collect()]
    assert got == [(2, 0.5), (3, 1 / 3)]
    assert [r.player_id for r in search.search_players(names, '"soder berg"').collect()] == [3]
    assert [r.player_id for r in search.search_players(names, "soder -lars").collect()] == [2]
    assert search.search_players(names, "söd").collect()[0].player_id == 4


# --- plan shape ------------------------------------------------------------


def test_plans_hold_no_python_udf(landing):
    for df in (players.top_scorers(landing.player_stats), teams.league_standings(landing.matches, landing.teams)):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
        assert "HashAggregate" in plan or "SortAggregate" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_card_leaders_match_a_brute_force_count(landing, appearances):
    booked = defaultdict(lambda: [0, 0])
    for r in appearances:
        if r.league_season_key:
            booked[(r.league_season_key, r.player_id)][0] += bool(r.yellow_card)
            booked[(r.league_season_key, r.player_id)][1] += bool(r.red_card)
    want = {k: tuple(v) for k, v in booked.items() if v[0] or v[1]}
    got = {(r.league_season_key, r.player_id): (r.yellow_cards, r.red_cards)
           for r in players.card_leaders(landing.player_stats, k=None).collect()}
    assert got == want


def test_team_form_reads_oldest_to_newest(spark, landing):
    recent = teams.team_recent_results(landing.matches, 5).collect()
    by_team = defaultdict(list)
    for r in recent:
        by_team[r.team_id].append((r.rank, r.result))
    want = {t: "".join(res for _, res in sorted(v, reverse=True)) for t, v in by_team.items()}
    got = {r.team_id: r.form for r in teams.team_form(landing.matches).collect()}
    assert got == want
