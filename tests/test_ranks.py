"""Ranks of whole tables equal those of one sorted list."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from matchframe.operators.players import career_leaders
from matchframe.operators.ranks import numbered
from matchframe.operators.search import search_players, search_teams


def test_ranks_without_a_limit(spark):
    # Most players tie, some have no goals recorded.
    draw = random.Random(5)
    goals = {k: draw.choice([None, 0, 0, 0, 0, 1, 2, 50]) for k in range(3000)}
    players = spark.createDataFrame([(k, f"P{k}", g) for k, g in goals.items()], "player_id bigint, name string, total_goals bigint").repartition(7)
    order = sorted(goals, key=lambda k: (goals[k] is None, -(goals[k] or 0), k))
    ranked = career_leaders(players, limit=None)
    assert {r.player_id: r.rank for r in ranked.collect()} == {k: n for n, k in enumerate(order, 1)}
    assert [r.player_id for r in career_leaders(players, 5).orderBy("rank").collect()] == order[:5]


def test_each_task_sorts_its_own_range(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = numbered(spark.range(1000).repartition(3), [F.desc("id")])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r.id + r.rank == 1000 for r in rows.collect())
    sizes = [spark.read.parquet(f).count() for f in rows.inputFiles()]
    assert len(sizes) == 4 and max(sizes) < 500
    assert numbered(spark.range(0), [F.asc("id")]).count() == 0


def test_name_search_values(spark):
    # Names are made up for the test.
    teams = spark.createDataFrame([(3, "Söder FC"), (1, "FC Norr"), (2, "Soderby"), (4, None)], "team_id bigint, name string")
    assert [tuple(r) for r in search_teams(teams, "soder fc").collect()] == [(1, "FC Norr"), (3, "Söder FC")]
    assert [r.team_id for r in search_teams(teams, "fc -norr").collect()] == [3]
    games = spark.createDataFrame([(1, 9, "Ann Söder"), (1, 8, "Ann Söder"), (2, 9, "Soder"), (3, 9, "Ann")], "player_id bigint, match_id bigint, name string")
    found = search_players(games, "soder", limit=None).orderBy("rank").collect()
    assert [(r.rank, r.player_id, r.match_id, r.score) for r in found] == [(1, 2, 9, 1.0), (2, 1, 8, 0.5), (3, 1, 9, 0.5)]
