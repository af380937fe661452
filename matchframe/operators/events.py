"""Reports over single match events: who scores from whose assist, and when goals fall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.ids import loose_id
from matchframe.operators.matches import named
from matchframe.operators.players import first

KEY = "league_season_key"


def player_events(snaps: DataFrame, kind: str) -> DataFrame:
    """One row per event of a ``kind`` with a usable player id: players and minute of play.

    Copies of a snapshot count once, equal events of one snapshot each count.
    """
    events = F.transform(
        F.filter("content.matchFacts.events.events", lambda e: e["type"] == kind),
        lambda e: named(player_id=loose_id(e["playerId"]), assisted_player_id=loose_id(e["assistedPlayerId"]), minute=loose_id(e["time"])),
    )
    once = snaps.select("match_id", "seq", events.alias("events")).dropDuplicates(["seq"])
    return once.select("match_id", "seq", F.inline("events")).where("player_id is not null")


def partnerships(snaps: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per league season, pairs of team-mates by the goals one scored from the other's assist.

    ``appearances`` carry the ``seq`` of the snapshot they come from; every assist of that
    snapshot counts. Both players must appear in the match for the same team.
    """
    rows = appearances.where(F.col(KEY) != "")
    assists = player_events(snaps, "Assist").where("assisted_player_id != player_id")
    counted = assists.groupBy("match_id", "seq", "player_id", "assisted_player_id").agg(F.count(F.lit(1)).alias("n"))
    makers = rows.select("match_id", "seq", "player_id", "team_id", KEY)
    scorers = rows.select("match_id", F.col("player_id").alias("assisted_player_id"), "team_id")
    goals = counted.join(makers, ["match_id", "seq", "player_id"]).join(scorers, ["match_id", "assisted_player_id", "team_id"])
    low = F.least("player_id", "assisted_player_id")
    by_low = F.when(F.col("assisted_player_id") == low, F.col("n")).otherwise(0)
    pairs = goals.groupBy(KEY, low.alias("player_a_id"), F.greatest("player_id", "assisted_player_id").alias("player_b_id")).agg(
        F.sum("n").alias("goals"), F.sum(by_low).alias("goals_a"))
    names = rows.groupBy(KEY, "player_id").agg(first("name").alias("name"))
    for side in "ab":
        pairs = pairs.join(names.select(KEY, F.col("player_id").alias(f"player_{side}_id"), F.col("name").alias(f"name_{side}")), [KEY, f"player_{side}_id"])
    order = Window.partitionBy(KEY).orderBy(F.desc("goals"), "player_a_id", "player_b_id")
    return pairs.select(
        KEY, F.row_number().over(order).alias("rank"), "player_a_id", "name_a", "player_b_id", "name_b",
        "goals", "goals_a", (F.col("goals") - F.col("goals_a")).alias("goals_b"),
    )


def goal_timeline(snaps: DataFrame, matches: DataFrame, length: int = 15) -> DataFrame:
    """Goals per league season and interval of ``length`` minutes.

    ``matches`` carry the ``seq`` of the snapshot they took their fields from. The first interval
    holds minute 0 too; goals without a usable minute have a null interval.
    """
    minute = F.greatest("minute", F.lit(1))
    start = F.when(F.col("minute") >= 0, (minute - 1 - (minute - 1) % length + 1).try_cast("int"))
    goals = player_events(snaps, "Goal").join(matches.where(F.col(KEY) != "").select("match_id", "seq", KEY), ["match_id", "seq"])
    return goals.groupBy(KEY, start.alias("interval_start")).agg(F.count(F.lit(1)).alias("goals"))
