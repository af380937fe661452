"""Rows by id and by filter, load-state repairs, and tables that survive a stopped write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchframe.operators import ledger, teams
from matchframe.plans import jobs, queries
from matchframe.sinks.tables import in_partitions, overwrite, read_or_empty
from tests.conftest import T0, data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


LOOKUPS = {
    "league_by_id": ("league_id", "league_id"),
    "team_by_id": ("team_id", "team_id"),
    "match_by_id": ("match_id", "match_id"),
    "player_profile": ("player_id", "player_id"),
    "season_match_ids": ("league_id", "league_id"),
}


@pytest.mark.parametrize("name", LOOKUPS)
def test_lookup_by_id(spark, root, name):
    column, parameter = LOOKUPS[name]
    ask = getattr(queries, name)
    every = ask(spark, root).collect()
    one = every[len(every) // 2]
    key = repr
    assert sorted(map(key, ask(spark, root, **{parameter: f" {one[column]} "}).collect())) == sorted(key(r) for r in every if r[column] == one[column])
    assert ask(spark, root, **{parameter: "x1"}).isEmpty()


def test_lookup_contents(spark, root):
    games = {r.match_id: r for r in queries.match_by_id(spark, root).collect()}
    sizes = {r.match_id: r.n_appearances for r in queries.build_matches(spark, root).collect()}
    assert {k: len(r.player_stats) for k, r in games.items()} == sizes
    profiles = queries.player_profile(spark, root).collect()
    for r in profiles:
        labels = [(s.season_id, -s.league_id) for s in r.seasons]
        assert labels == sorted(labels, reverse=True) and 0 < len(r.recent_form) <= 5
    found = queries.dimension_filters(spark, root).collect()
    assert {r.id for r in found if r.entity == "player"} == {r.player_id for r in profiles}
    code = next(r.country_code for r in found if r.country_code)
    assert {r.id for r in queries.dimension_filters(spark, root, country_code=f" {code.lower()}").collect()} == {r.id for r in found if r.country_code == code}


def event(seq, kind, match=None, season="2024", league=1):
    return (seq, T0, kind, league, season, match, 3 if kind == "season_started" else None, None)


def test_match_that_failed_after_a_success_is_retried(spark):
    rows = [event(1, "season_started"), event(2, "match_processed", 10), event(3, "match_failed", 10), event(4, "match_processed", 11), event(5, "match_failed", 12)]
    events = spark.createDataFrame(rows, jobs.LEDGER_SCHEMA)
    fixtures = spark.createDataFrame([(1, "2024", m) for m in (10, 11, 12, 13)], "league_id bigint, season_id string, match_id bigint")
    plan = ledger.plan_seasons(fixtures.select("league_id", "season_id").distinct(), fixtures, events).first()
    assert (plan.decision, plan.n_work) == ("retry", 3)
    assert {r.match_id for r in ledger.unprocessed_matches(fixtures, events, "retry").collect()} == {10, 12, 13}


def test_home_and_away_add_up_to_the_record(spark, root):
    games = queries.match_by_id(spark, root)
    split = {(r.league_season_key, r.team_id): r for r in teams.home_away_split(games).collect()}
    for r in teams.team_season_stats(games.where("league_season_key != ''")).collect():
        s = split[r.league_season_key, r.team_id]
        assert (s.home_played + s.away_played, s.home_points + s.away_points) == (r.matches_played, r.points)
    for key in {k for k, _ in split}:
        assert split[key, None].home_points == sum(r.home_points for (k, t), r in split.items() if k == key and t is not None)


def test_run_report_adds_up(spark, root):
    for r in queries.run_report(spark, root).collect():
        assert r.processed + r.skipped + r.failed == r.total_matches and r.run_failed == (r.failed > r.processed)


def test_stopped_overwrite_keeps_the_table(spark, workdir):
    path = os.path.join(workdir, "teams")
    overwrite(spark.range(5), path)
    spark.range(9).write.mode("overwrite").parquet(f"{path}.next")
    # As a stop leaves it: the folder is being rewritten and not committed.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    spark.range(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert read_or_empty(spark, path, spark.range(1).schema).count() == 9


def test_partition_filter_takes_thousands_of_partitions(spark, workdir):
    path = os.path.join(workdir, "t")
    rows = spark.range(40).select("id", (F.col("id") % 8).alias("league_id"), F.lit("2024").alias("season_id"))
    rows.write.partitionBy("league_id", "season_id").parquet(path)
    stored = spark.read.schema("id bigint, league_id bigint, season_id string").parquet(path)
    kept = stored.where(in_partitions(["league_id", "season_id"], [(k, "2024") for k in range(4, 6004)]))
    assert kept.count() == 20
    assert len({os.path.dirname(f) for f in kept.select("*").inputFiles()}) <= 8
