"""Stops in the middle of a write, split seasons, chosen bodies, grouped loads and resets.

All matches, players and leagues here are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from matchframe.operators import ledger
from matchframe.plans import jobs, queries
from matchframe.plans.landing import Landing
from matchframe.sinks import tables
from matchframe.sinks.store import Store
from tests.conftest import body_rows, land, payload_rows, player, snapshot

GROUP = ["league_id", "season_id"]
SCHEMA = "match_id bigint, note string, league_id bigint, season_id string"


def merge(spark, path, rows, part_rows=100):
    """Put ``rows`` in place of the stored rows with their match ids."""
    new = spark.createDataFrame(rows, SCHEMA)
    old = tables.read_parts(spark, path, new.schema).where("match_id is not null")
    held = tables.locate(old, new, "match_id", GROUP)
    tables.rewrite_partitions(path, old, new, new, "match_id", GROUP, held, part_rows)


def content(spark, path):
    rows = tables.read_parts(spark, path, spark.createDataFrame([], SCHEMA).schema).where("match_id is not null")
    return sorted(tuple(r)[:4] for r in rows.collect())


def part_files(path, season):
    """Each part of a season with its files."""
    folder = os.path.join(path, season)
    return {part: sorted(f for f in os.listdir(os.path.join(folder, part)) if f.endswith(".parquet")) for part in os.listdir(folder)}


def test_a_swap_stopped_halfway_is_finished_by_the_next_reader(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "matches")
    merge(spark, path, [(1, "old", 47, "2024"), (2, "old", 47, "2024"), (3, "old", 48, "2024-2025"), (4, "old", None, None)])
    before = content(spark, path)
    batch = [(1, "new", 47, "2024"), (3, "new", 48, "2024-2025"), (5, "new", None, None)]
    # The writer stops after it has removed one partition and before it has put the new one there.
    with monkeypatch.context() as patch:
        patch.setattr(tables, "swap_in", lambda *args: None)
        merge(spark, path, batch)
    assert tables.read_mark(spark, path)
    os.rename(os.path.join(path, "league_id=47"), os.path.join(workdir, "removed"))
    after = sorted([r for r in before if r[0] in (2, 4)] + batch)
    assert content(spark, path) == after
    assert not tables.read_mark(spark, path) and content(spark, path) == after


def test_a_mark_cut_short_means_no_swap(spark, workdir):
    path = os.path.join(workdir, "matches")
    merge(spark, path, [(1, "old", 47, "2024")])
    tables.write_mark(spark, path, json.dumps({"columns": GROUP})[:10])
    assert content(spark, path) == [(1, "old", 47, "2024")]


def test_a_small_batch_rewrites_one_part_of_a_large_season(spark, workdir):
    path, season = os.path.join(workdir, "matches"), "league_id=489/season_id=2024"
    merge(spark, path, [(k, "old", 489, "2024") for k in range(90)])
    assert list(part_files(path, season)) == ["part=1"]
    # The season outgrows its only part and is divided.
    merge(spark, path, [(k, "old", 489, "2024") for k in range(90, 350)])
    filled = tables.read_parts(spark, path, spark.createDataFrame([], SCHEMA).schema).where("match_id is not null")
    assert {r["part"] for r in filled.select("part").distinct().collect()} == {4, 5, 6, 7}
    before = part_files(path, season)
    merge(spark, path, [(7, "new", 489, "2024")])
    changed = [part for part, files in part_files(path, season).items() if files != before[part]]
    assert len(changed) == 1
    assert content(spark, path) == sorted([(k, "new" if k == 7 else "old", 489, "2024") for k in range(350)])


def test_an_emptied_partition_holds_no_match(spark, workdir):
    path = os.path.join(workdir, "matches")
    merge(spark, path, [(1, "old", 47, "2024"), (2, "old", 47, "2025")])
    merge(spark, path, [(1, "new", 47, "2025")])
    assert content(spark, path) == [(1, "new", 47, "2025"), (2, "old", 47, "2025")]
    merge(spark, path, [(3, "new", 47, "2024")])
    assert len(content(spark, path)) == 3


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Four seasons of two fixtures each; match 41 has no snapshot, and match 31 is broken."""
    leagues = {"popular": [{"id": k, "name": f"League {k}", "pageUrl": f"/l/{k}"} for k in (1, 2, 3, 4)], "international": [], "countries": []}

    def season(k):
        return {"allAvailableSeasons": ["2024/2025"], "details": {"id": k, "name": f"League {k}"},
                "fixtures": {"allMatches": [{"id": 10 * k + n, "status": {"finished": True}} for n in (0, 1)]}}

    def listed(*ids):
        games = [{"id": m, "home": {"id": 1, "name": "A"}, "away": {"id": 2, "name": "B"}, "time": "01.09.2024 15:00",
                  "status": {"started": m != 99, "finished": m != 99}} for m in ids]
        return {"leagues": [{"id": 4, "name": "League 4", "ccode": "INT", "matches": games}]}

    snaps = [(m, "api", snapshot(m, [player(100 + m, f"P{m}", 1, goals=1)], league=m // 10)) for m in (10, 11, 20, 21, 30, 40)]
    snaps.append((31, "api", snapshot(31, [player(131, "P31", 1)], league=3, home=(1, "Home FC", 77))))
    return land(
        spark, str(tmp_path_factory.mktemp("landing")), match_payloads=payload_rows(snaps),
        league_catalog=body_rows([(1, leagues)], lambda seq: "raw/leagues.json"),
        season_payloads=body_rows([(k, season(k)) for k in (1, 2, 3, 4)], lambda seq: f"raw/leagues/{seq}/2024-2025/season.json"),
        day_listings=body_rows([(1, listed(10, 11, 31, 41, 99)), (2, listed(40, 20, 21))], lambda seq: f"raw/daily/matches_2024090{seq}.json"),
    )


def test_only_chosen_bodies_are_parsed_in_full(spark, root):
    L = Landing(spark, root)
    chosen = spark.createDataFrame([(20,), (99,)], "match_id bigint")
    snaps = L.snapshots_of(chosen)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        snaps.explain()
    plan = out.getvalue()
    assert plan.index("playerStats") < plan.index("LeftSemi") < plan.rindex("from_json")
    assert [r.match_id for r in snaps.collect()] == [20]


def stored(spark, store):
    return {t: sorted(map(repr, Store(spark, store).table(t).drop("seq", "pos").collect())) for t in jobs.DATA_TABLES}


def test_a_backfill_stopped_between_groups_goes_on_with_the_rest(spark, workdir, root):
    clean, stopped = os.path.join(workdir, "clean"), os.path.join(workdir, "stopped")
    whole = {r.league_id: (r.processed, r.failed) for r in jobs.backfill(spark, root, clean).collect()}
    assert whole == {1: (2, 0), 2: (2, 0), 3: (1, 1), 4: (1, 1)}
    first = {r.league_id: r.processed for r in jobs.backfill(spark, root, stopped, group_matches=2, max_groups=2).collect()}
    assert first == {1: 2, 2: 2, 3: 0, 4: 0}
    second = {r.league_id: (r.processed, r.failed) for r in jobs.backfill(spark, root, stopped, group_matches=2).collect()}
    assert second == {1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (1, 1)}
    assert stored(spark, stopped) == stored(spark, clean)

    # A reset season is loaded again, and what happened before stays readable.
    L, store = Landing(spark, root), Store(spark, stopped)
    jobs.reset_state(L, store, spark.createDataFrame([(1, "2024-2025")], "league_id bigint, season_id string"))
    again = {r.league_id: r.processed for r in jobs.backfill(spark, root, stopped).collect()}
    assert again == {1: 2, 2: 0, 3: 0, 4: 0}
    assert jobs.ledger_history(L, store).where("event = 'match_processed' and match_id = 10").count() == 2
    jobs.reset_state(L, store)
    assert ledger.since_reset(jobs.ledger_history(L, store)).isEmpty()
    with pytest.raises(ValueError):
        jobs.clear_data(store)
    jobs.clear_data(store, confirm=True)
    assert all(not rows for rows in stored(spark, stopped).values())


def test_run_report_lists_failures_and_skips(spark, root):
    report = queries.run_report(spark, root, match_limit=3)
    found = {r.listing_date.day: (r.total_matches, r.processed, r.skipped, r.failed, r.run_failed) for r in report.collect()}
    assert found == {1: (5, 2, 2, 1, False), 2: (3, 3, 0, 0, False)}
    planned = jobs.daily_outcomes(
        spark.createDataFrame([(1, None), (2, None), (3, None), (4, "limit")], "match_id bigint, reason string").withColumn("listing_date", F.lit("d")).withColumn("league_name", F.lit("L")),
        spark.createDataFrame([(1, []), (2, ["x" * 200]), (4, [])], "match_id bigint, errors array<string>"))
    assert {(r.match_id, r.error) for r in jobs.failures(planned).collect()} == {(2, f"rejected: {'x' * 90}"), (3, "no accepted snapshot")}
    assert [(r.reason, r.matches) for r in jobs.skip_counts(planned).collect()] == [("limit", 1)]
