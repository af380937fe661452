"""Shared Spark session and helpers that build small landed tables in memory.

Every payload, page, name and id the helpers and tests build is made up for the
tests, including the deliberately broken bodies.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.matchframe.parsePartitions", "4")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 landings."""
    return os.environ["TEST_DATA_DIR"]


T0 = dt.datetime(2024, 9, 1, 12, 0, 0)


def payload_rows(snaps: list[tuple]) -> list[tuple]:
    """``(seq, source, body)`` tuples as landed payload rows; bodies may be dicts or text."""
    rows = []
    for seq, source, body in snaps:
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((seq, source, f"raw/matches/{seq}.json", T0 + dt.timedelta(minutes=seq), text))
    return rows


def payloads(spark, snaps):
    return spark.createDataFrame(payload_rows(snaps), "seq bigint, source string, path string, fetched_at timestamp, body string")


def no_pages(spark):
    return spark.createDataFrame([], "seq bigint, path string, fetched_at timestamp, html string")


def stat(value, type_="integer", total=None):
    s = {"type": type_, "value": value}
    if total is not None:
        s["total"] = total
    return s


def player(pid, name, team, goals=0, assists=0, minutes=90, rating=7.0, extra=None, **kw):
    """A player entry with one stat group holding the core stats."""
    stats = {
        "Goals": {"key": "goals", "stat": stat(goals)},
        "Assists": {"key": "assists", "stat": stat(assists)},
        "Minutes played": {"key": "minutes_played", "stat": stat(minutes)},
        "Rating": {"key": "rating", "stat": stat(rating, "double")},
    }
    stats.update(extra or {})
    p = {"id": pid, "name": name, "teamId": team, "teamName": f"Team {team}", "isGoalkeeper": False,
         "stats": [{"title": "Top stats", "key": "top_stats", "stats": stats}]}
    p.update(kw)
    return p


def snapshot(match_id, players=(), started=True, finished=True, kickoff="2024-09-01T15:00:00.000Z",
             league=47, home=(1, "Home FC", 1), away=(2, "Away FC", 0), events=()):
    """A match snapshot body with the given players and events."""
    return {
        "general": {
            "matchId": match_id, "matchName": f"{home[1]} vs {away[1]}", "parentLeagueId": league,
            "leagueName": "Test League", "matchTimeUTCDate": kickoff, "started": started, "finished": finished,
            "homeTeam": {"id": home[0], "name": home[1], "score": home[2]},
            "awayTeam": {"id": away[0], "name": away[1], "score": away[2]},
        },
        "content": {
            "playerStats": {str(p["id"]): p for p in players} if players else None,
            "matchFacts": {"events": {"events": list(events)}},
        },
    }


LANDED_SCHEMAS = {
    "match_payloads": "seq bigint, source string, path string, fetched_at timestamp, body string",
    "match_pages": "seq bigint, path string, fetched_at timestamp, html string",
    "season_payloads": "seq bigint, path string, fetched_at timestamp, body string",
    "day_listings": "seq bigint, path string, fetched_at timestamp, body string",
    "league_catalog": "seq bigint, path string, fetched_at timestamp, body string",
    "ledger": "seq bigint, event_time timestamp, event string, league_id bigint, season_id string, "
              "match_id bigint, total_matches bigint, error string",
}


def land(spark, folder, **tables):
    """Write a landing folder: every landed table, empty unless given as rows."""
    for name, schema in LANDED_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def body_rows(items, path_of):
    """``(seq, body)`` pairs as landed rows with a path chosen by ``path_of(seq)``."""
    return [(seq, path_of(seq), T0 + dt.timedelta(minutes=seq), b if isinstance(b, str) else json.dumps(b))
            for seq, b in items]
