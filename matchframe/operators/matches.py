"""From accepted match snapshots to the stored match, appearance and team tables.

Everything per snapshot (headers, the player entries, the folded stat map and
the event fold) is computed in one narrow pass over the parsed bodies; the
only shuffles are the keyed merges: appearances by ``(player_id, match_id)``
and matches by ``match_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.ids import loose_id, variant_flag
from matchframe.functions.kickoff import parse_kickoff, season_key, season_of
from matchframe.functions.stats import stat_text, text_count, text_flag, text_rating
from matchframe.operators.quality import errors_of
from matchframe.sources.landed import bound, computed_once, table_seq
from matchframe.sources.schemas import EVENT as _EVENT_TYPE
from matchframe.sources.schemas import STAT_GROUP as _GROUP_TYPE

# Stat names the loader reads into typed appearance columns; every other
# folded stat goes to extra_stats.
CORE_STATS = {
    "goals": "goals",
    "assists": "assists",
    "minutes_played": "minutes_played",
    "rating": "rating",
    "yellow_card": "yellow_card",
    "red_card": "red_card",
}

TYPED_STATS = list(CORE_STATS.values())

CARD_EVENTS = ("Card", "Yellow")


def named(**fields: Column) -> Column:
    """A struct with explicit field names (aliases are lost inside lambdas)."""
    args = []
    for name, col in fields.items():
        args += [F.lit(name), col]
    return F.named_struct(*args)


# --- snapshot headers ------------------------------------------------------


def header_columns(general: Column) -> list[Column]:
    home, away = general["homeTeam"], general["awayTeam"]
    return [
        general["matchName"].alias("match_name"),
        loose_id(general["parentLeagueId"]).alias("league_id"),
        general["leagueName"].alias("league_name"),
        general["matchTimeUTCDate"].alias("kickoff_text"),
        parse_kickoff(general["matchTimeUTCDate"]).alias("match_datetime_utc"),
        variant_flag(general["started"]).alias("started"),
        variant_flag(general["finished"]).alias("finished"),
        loose_id(home["id"]).alias("home_team_id"),
        home["name"].alias("home_team_name"),
        loose_id(home["score"]).alias("home_score"),
        loose_id(away["id"]).alias("away_team_id"),
        away["name"].alias("away_team_name"),
        loose_id(away["score"]).alias("away_score"),
        # A team id that is present but not numeric is an error, not a skip.
        (home["id"].isNotNull() & ~F.is_variant_null(home["id"]) & loose_id(home["id"]).isNull()).alias("home_id_bad"),
        (away["id"].isNotNull() & ~F.is_variant_null(away["id"]) & loose_id(away["id"]).isNull()).alias("away_id_bad"),
    ]


HEADER_COLUMNS = [
    "seq", "source", "match_id", "match_name", "league_id", "league_name",
    "match_datetime_utc", "started", "finished", "home_team_id", "home_team_name",
    "home_score", "away_team_id", "away_team_name", "away_score",
]


def snapshot_headers(snaps: DataFrame) -> DataFrame:
    """Header fields of every accepted snapshot (copies of a seq not yet merged)."""
    return snaps.select("seq", "source", "match_id", "fetched_at", *header_columns(F.col("general")))


def match_headers(snaps: DataFrame) -> DataFrame:
    """One header row per accepted snapshot."""
    return snapshot_headers(snaps).select(*HEADER_COLUMNS).dropDuplicates(["seq"]).withColumn("seq", table_seq(F.col("seq")))


def parse_kickoffs(snaps: DataFrame, as_of: Column) -> DataFrame:
    """Kickoff text, its UTC timestamp and its season, per snapshot seq."""
    h = snapshot_headers(snaps).select("seq", "kickoff_text", "match_datetime_utc").dropDuplicates(["seq"])
    return h.withColumn("season_id", season_of(F.col("match_datetime_utc"), as_of)).withColumn("seq", table_seq(F.col("seq")))


# --- events ----------------------------------------------------------------


def _event_fold(events: Column) -> Column:
    """Events folded per player: ``map<player_id, struct>`` for one snapshot."""
    def counted(e: Column) -> Column:
        card_event = e["type"].isin(*CARD_EVENTS) & e["card"].isin("Yellow", "YellowRed", "Red")
        return e["type"].isin("Goal", "Assist") | card_event

    def is_card(e: Column) -> Column:
        return e["type"].isin(*CARD_EVENTS)

    def fold(evs: Column) -> Column:
        return named(
            scores=F.transform(F.filter(evs, lambda e: e["type"] == "Goal"), lambda e: e["shot"]),
            yellow_cards=F.size(F.filter(evs, lambda e: is_card(e) & e["card"].isin("Yellow", "YellowRed"))).cast("bigint"),
            yellow_red=F.exists(evs, lambda e: is_card(e) & (e["card"] == "YellowRed")),
            red=F.exists(evs, lambda e: is_card(e) & e["card"].isin("YellowRed", "Red")),
            assisted_player_id=F.try_element_at(F.filter(evs, lambda e: e["type"] == "Assist"), F.lit(-1))["aid"],
        )

    pids = F.array_distinct(
        F.transform(F.filter(events, lambda e: e["pid"].isNotNull() & counted(e)), lambda e: e["pid"])
    )
    # Each player's events are picked out first: the fold reads them several times.
    picked = F.transform(pids, lambda p: named(key=p, evs=F.filter(events, lambda e: e["pid"] == p)))
    return F.map_from_entries(F.transform(picked, lambda x: named(key=x["key"], value=fold(x["evs"]))))


def _clean_events(content: Column) -> Column:
    raw = F.coalesce(content["matchFacts"]["events"]["events"], F.array().cast(f"array<{_EVENT_TYPE}>"))
    return F.transform(raw, lambda e: named(
        type=e["type"],
        pid=loose_id(e["playerId"]),
        card=e["card"],
        aid=loose_id(e["assistedPlayerId"]),
        shot=F.coalesce(e["shotmapEvent"], F.lit("{}")),
    ))


def event_stats(snaps: DataFrame) -> DataFrame:
    """Per snapshot and player with a counted event: goals' shot records, cards, assist."""
    folded = snaps.withColumn("ev", _clean_events(F.col("content"))).select("seq", F.explode(_event_fold(F.col("ev"))).alias("player_id", "f"))
    return folded.select("seq", "player_id", "f.*").dropDuplicates(["seq", "player_id"]).withColumn("seq", table_seq(F.col("seq")))


# --- player entries and their stats ----------------------------------------


_ENTRY = "array<struct<name: string, value: string>>"


def _folded_stats(groups: Column, names: list[str] | None) -> Column:
    """Stat groups folded to ``(name, text)`` entries in source order, either all or those of some ``names``."""
    def name(e: Column) -> Column:
        return F.when(e["value"]["key"].isNull() | (e["value"]["key"] == ""), e["key"]).otherwise(e["value"]["key"])

    def chosen(stats: Column) -> Column:
        return F.map_entries(stats) if names is None else F.filter(F.map_entries(stats), lambda e: name(e).isin(names))

    per_group = F.transform(
        F.filter(F.coalesce(groups, F.array().cast(f"array<{_GROUP_TYPE}>")), lambda g: g["stats"].isNotNull()),
        lambda g: F.transform(chosen(g["stats"]), lambda e: named(name=name(e), value=stat_text(e["value"]["stat"]))),
    )
    return F.flatten(per_group)


def _last_per_name(entries: Column) -> Column:
    """Keep the last entry of each name (later groups, then later stats, win)."""
    last = F.filter(
        entries,
        lambda x, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda y: y["name"] == x["name"]),
    )
    # Comparing every pair of names is only worth it where one is repeated.
    return F.when(F.size(F.array_distinct(entries["name"])) == F.size(entries), entries).otherwise(last)


def player_entries(snaps: DataFrame) -> DataFrame:
    """One row per ``playerStats`` entry of each started snapshot.

    Carries the snapshot's header sides and its event fold so that later steps
    need no join back to the snapshot. Both are computed before the players are
    exploded: whatever stands beside a generator in one select is computed after it, once per player.
    """
    folded = snaps.where(variant_flag(F.col("general.started"))).withColumn("ev", _clean_events(F.col("content"))).select(
        "seq", "source", "match_id",
        loose_id(F.col("general.homeTeam.id")).alias("home_team_id"),
        F.col("general.homeTeam.name").alias("home_team_name"),
        loose_id(F.col("general.awayTeam.id")).alias("away_team_id"),
        F.col("general.awayTeam.name").alias("away_team_name"),
        _event_fold(F.col("ev")).alias("events_by_player"),
        F.col("content.playerStats").alias("players"),
    )
    with_events = folded.select(*[c for c in folded.columns if c != "players"], F.posexplode("players").alias("pos", "map_key", "p"))
    p = F.col("p")
    return with_events.select(
        "seq", "source", "match_id", "pos", "map_key",
        *_player_columns(p),
        F.coalesce(F.size(p["stats"]), F.lit(0)).alias("n_groups"),
        F.coalesce(_folded_stats(p["stats"], None), F.array().cast(_ENTRY)).alias("stat_entries"),
        "home_team_id", "home_team_name", "away_team_id", "away_team_name", "events_by_player",
    )


def _player_columns(p: Column) -> list[Column]:
    """Who a player entry is about."""
    return [
        loose_id(p["id"]).alias("player_id"),
        p["name"].alias("name"),
        loose_id(p["teamId"]).alias("team_id"),
        p["teamName"].alias("team_name"),
        variant_flag(p["isGoalkeeper"]).alias("is_goalkeeper"),
    ]


def folded_content(content: Column, stats: list[str] | None = None, events: bool = False) -> Column:
    """Match content as ``players``: every player entry with its folded statistics and the player's own events.

    This is all that appearances are made of and a small part of the content, so it is worked out
    while a body is parsed. ``stats`` names the statistics to fold, by default all; ``events`` keeps the match facts too.
    """
    def player(p: Column, by_player: Column) -> Column:
        entries = F.coalesce(_folded_stats(p["stats"], stats), F.array().cast(_ENTRY))
        return F.struct(
            *_player_columns(p),
            F.map_from_entries(bound(entries, _last_per_name)).alias("stats"),
            by_player[loose_id(p["id"])].alias("events"),
        )

    players = bound(
        bound(_clean_events(content), _event_fold),
        lambda by_player: F.transform(F.map_values(content["playerStats"]), lambda p: player(p, by_player)),
    )
    return F.struct(players.alias("players"), *[content["matchFacts"].alias("matchFacts")] * events)


def explode_players(snaps: DataFrame) -> DataFrame:
    """One row per player entry of each started snapshot, keyed by seq and map key."""
    return player_entries(snaps).select(
        "seq", "match_id", "map_key", "player_id", "name", "team_id", "team_name", "is_goalkeeper", "n_groups",
    ).dropDuplicates(["seq", "map_key"]).withColumn("seq", table_seq(F.col("seq")))


def simplify_stats(snaps: DataFrame) -> DataFrame:
    """One row per stat of each player's folded stat map."""
    e = player_entries(snaps).select("seq", "map_key", F.inline(_last_per_name(F.col("stat_entries"))))
    once = e.select("seq", "map_key", F.col("name").alias("stat_name"), "value").dropDuplicates(["seq", "map_key", "stat_name"])
    return once.withColumn("seq", table_seq(F.col("seq")))


def repair_player_stats(snaps: DataFrame) -> DataFrame:
    """Lenient cleaning: bad counts become 0, bad ratings null, flags by yes-words."""
    rows = computed_once(
        player_entries(snaps).where(F.col("player_id") >= 1),
        stats=F.map_from_entries(_last_per_name(F.col("stat_entries"))),
    )

    def bounded(name: str, hi: int) -> Column:
        v = text_count(F.col("stats")[name])
        return F.when((v >= 0) & (v <= hi), v).otherwise(F.lit(0).cast("bigint"))

    def yes(name: str) -> Column:
        t = F.lower(F.trim(F.col("stats")[name]))
        num = t.try_cast("double")
        return F.coalesce(t.isin("true", "1", "yes") | (num.isNotNull() & (num != 0)), F.lit(False))

    rating = text_rating(F.col("stats")["rating"])
    cleaned = rows.select(
        "seq", "player_id", "pos",
        bounded("goals", 20).alias("goals"),
        bounded("assists", 20).alias("assists"),
        bounded("minutes_played", 150).alias("minutes_played"),
        F.when((rating >= 0) & (rating <= 10), F.bround(rating.cast("decimal(20,6)"), 2).cast("double")).alias("rating"),
        yes("yellow_card").alias("yellow_card"),
        yes("red_card").alias("red_card"),
    )
    # A player listed twice in one snapshot keeps the later entry.
    fields = ["goals", "assists", "minutes_played", "rating", "yellow_card", "red_card"]
    return cleaned.groupBy("seq", "player_id").agg(F.max_by(F.struct(*fields), "pos").alias("r")).select(
        table_seq(F.col("seq")).alias("seq"), "player_id", *[F.col("r")[f].alias(f) for f in fields])


# --- appearances -----------------------------------------------------------


def appearance_candidates(snaps: DataFrame, stat_keys: dict[str, str] | None = None) -> DataFrame:
    """Every player entry with an id, as a typed appearance with its errors.

    Folding the stats costs as much as parsing them, so jobs that use these rows twice take them from
    staged :func:`snapshot_entries`.
    """
    entries = computed_once(
        player_entries(snaps).where(F.col("player_id") >= 1),
        stats=F.map_from_entries(_last_per_name(F.col("stat_entries"))),
        events=F.col("events_by_player")[F.col("player_id")],
    )
    return _judged(entries, stat_keys)


def snapshot_entries(snaps: DataFrame, *once: str, extra_stats: bool = True) -> DataFrame:
    """Every snapshot's ``header`` and its judged player entries, from one pass over the parsed bodies.

    Staged, these narrow rows stand in for the parsed bodies: :func:`entry_headers` and
    :func:`entry_candidates` read from them what matches, appearances and teams are merged from.
    The first row of each snapshot carries its header and the columns named in ``once``; a snapshot without
    entries has that row too, without a player. Contents may come as parsed or as
    :func:`folded_content`. Without ``extra_stats`` that column is left out.
    """
    content = F.col("content")
    if "players" not in snaps.schema["content"].dataType.names:
        content = folded_content(content, None if extra_stats else TYPED_STATS)
    header = F.struct("fetched_at", *header_columns(F.col("general")))
    # Only players of started snapshots count.
    folded = snaps.select("seq", "source", "match_id", header.alias("header"), *once,
                          F.when(variant_flag(F.col("general.started")), content["players"]).alias("players"))
    exploded = folded.select(*[c for c in folded.columns if c != "players"], F.posexplode_outer("players").alias("pos", "p"))
    sides = ["home_team_id", "home_team_name", "away_team_id", "away_team_name"]
    rows = exploded.select(
        "seq", "source", "match_id", "pos", "p.*", *[F.col("header")[c].alias(c) for c in sides],
        *[F.when(F.coalesce("pos", F.lit(0)) == 0, F.col(c)).alias(c) for c in ("header", *once)],
    )
    judged = _judged(rows.where((F.col("player_id") >= 1) | F.col("header").isNotNull()), None, "header", *once)
    return judged if extra_stats else judged.drop("extra_stats")


def entry_headers(entries: DataFrame) -> DataFrame:
    """The rows of :func:`snapshot_headers`, read from :func:`snapshot_entries`."""
    return entries.where(F.col("header").isNotNull()).select("seq", "source", "match_id", "header.*")


def entry_candidates(entries: DataFrame) -> DataFrame:
    """The rows of :func:`appearance_candidates`, read from :func:`snapshot_entries`."""
    return entries.where(F.col("player_id") >= 1).select("seq", "source", "match_id", "pos", "player_id", *_carried(entries, APPEARANCE_FIELDS), "errors")


def _carried(df: DataFrame, fields: list[str]) -> list[str]:
    """Appearance columns of ``df``: all ``fields``, but ``extra_stats`` only where ``df`` carries it."""
    return [c for c in fields if c != "extra_stats" or c in df.columns]


def _judged(entries: DataFrame, stat_keys: dict[str, str] | None, *keep: str) -> DataFrame:
    """Player entries with their ``stats`` and ``events`` as typed appearances with their errors, and the columns named in ``keep``."""
    keys = {**CORE_STATS, **(stat_keys or {})}
    st, ev = F.col("stats"), F.col("events")
    is_home = F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False))
    core = list(keys.values())
    out = entries.select(
        "seq", "source", "match_id", "pos", "player_id", "name", "team_id", "team_name", "is_goalkeeper",
        F.when(is_home, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("opponent_team_id"),
        F.when(is_home, F.col("away_team_name")).otherwise(F.col("home_team_name")).alias("opponent_team_name"),
        is_home.alias("is_home"),
        text_count(st[keys["goals"]]).alias("goals"),
        text_count(st[keys["assists"]]).alias("assists"),
        text_count(st[keys["minutes_played"]]).alias("minutes_played"),
        text_rating(st[keys["rating"]]).alias("rating"),
        (text_flag(st[keys["yellow_card"]]) | F.coalesce(ev["yellow_cards"] > 0, F.lit(False))).alias("yellow_card"),
        (text_flag(st[keys["red_card"]]) | F.coalesce(ev["red"], F.lit(False))).alias("red_card"),
        ev["yellow_cards"].alias("yellow_cards"),
        ev["yellow_red"].alias("yellow_red"),
        ev["assisted_player_id"].alias("assisted_player_id"),
        ev["scores"].alias("scores"),
        F.map_filter(st, lambda k, v: ~k.isin(*core)).alias("extra_stats"),
        *keep,
    )
    return out.withColumn("errors", appearance_errors())


def appearance_errors() -> Column:
    """Appearance rules (V5): a row breaking any of them is quarantined."""
    c = F.col
    return errors_of(
        (~c("goals").between(0, 20), "goals outside 0-20"),
        (~c("assists").between(0, 20), "assists outside 0-20"),
        (~c("minutes_played").between(0, 150), "minutes outside 0-150"),
        (c("rating").isNotNull() & ~c("rating").between(0, 10), "rating outside 0-10"),
        (F.length("name") > 200, "name over 200 characters"),
        (F.length("team_name") > 200, "team name over 200 characters"),
        (F.length("opponent_team_name") > 200, "opponent name over 200 characters"),
    )


APPEARANCE_FIELDS = [
    "name", "team_id", "team_name", "is_goalkeeper", "opponent_team_id", "opponent_team_name", "is_home",
    "goals", "assists", "minutes_played", "rating", "yellow_card", "red_card", "yellow_cards", "yellow_red",
    "assisted_player_id", "scores", "extra_stats",
]


def latest_valid_appearances(cands: DataFrame) -> DataFrame:
    """Per ``(player_id, match_id)`` the valid row of the highest seq.

    Invalid rows never replace a valid one: a merge only ever adds or updates.
    """
    return combine_appearances(cands.where(F.size("errors") == 0))


def combine_appearances(rows: DataFrame) -> DataFrame:
    """Per ``(player_id, match_id)`` the row of the highest ``(seq, pos)``.

    Associative, so stored rows and new candidates merge in any batch split. Rows are ranked, not
    aggregated whole, so fields that nobody reads are neither sorted nor shuffled.
    """
    newest = Window.partitionBy("match_id", "player_id").orderBy(F.desc("seq"), F.desc("pos"))
    ranked = rows.select("match_id", "player_id", "seq", "pos", *_carried(rows, APPEARANCE_FIELDS), F.row_number().over(newest).alias("_rank"))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def snapshot_appearances(cands: DataFrame, listed: bool = True) -> DataFrame:
    """Per snapshot: its valid appearances (embedded form, only if ``listed``) and their totals."""
    valid = cands.where(F.size("errors") == 0).dropDuplicates(["match_id", "seq", "pos"])
    emb = F.struct(
        "pos", "player_id", "name", "team_id", "team_name", "is_goalkeeper", "goals", "assists",
        "yellow_card", "red_card", "rating", "minutes_played",
    )
    return valid.groupBy("match_id", "seq").agg(
        F.count("*").alias("n_valid"),
        F.sum("goals").alias("total_goals"),
        F.count_if("yellow_card").alias("total_yellow_cards"),
        F.count_if("red_card").alias("total_red_cards"),
        *[F.array_sort(F.collect_list(emb)).alias("player_stats")] * listed,
    )


# --- matches ---------------------------------------------------------------


def fixture_context(fixtures: DataFrame) -> DataFrame:
    """Per match listed in a season's fixtures: the league and season that list it."""
    return fixtures.groupBy("match_id").agg(
        F.max_by(F.struct("league_id", "season_id"), F.struct("payload_seq", "pos")).alias("c")
    ).select("match_id", F.col("c.league_id").alias("ctx_league_id"), F.col("c.season_id").alias("ctx_season_id"))


MATCH_BODY = [
    "match_name", "header_league_id", "league_name", "match_datetime_utc", "home_team_id", "home_team_name",
    "home_score", "away_team_id", "away_team_name", "away_score",
]
BODY_TOTALS = ["n_valid", "total_goals", "total_yellow_cards", "total_red_cards"]

# Columns of a match merge state. A state says which snapshot gave the flags
# (flag_seq) and which gave the body (body_seq); states of one match combine
# by taking the newest flags and the best body, which is associative, so any
# split of the snapshots into batches, and any replay, gives the same result.
STATE_COLUMNS = [
    "match_id", "flag_seq", "started", "finished", "flag_has", "body_has", "body_seq",
    *MATCH_BODY, *BODY_TOTALS, "player_stats",
]


# When a stored row was first and last written.
AUDIT = ["created_at", "updated_at"]


def audit_times(df: DataFrame) -> list[Column]:
    """Aggregates for the audit times, where ``df`` carries them."""
    return [f(c).alias(c) for f, c in ((F.min, "created_at"), (F.max, "updated_at")) if c in df.columns]


def snapshot_states(headers: DataFrame, per_snap: DataFrame) -> DataFrame:
    """One merge state per snapshot: flags and body both from that snapshot."""
    h = headers.withColumnRenamed("league_id", "header_league_id").join(per_snap, ["match_id", "seq"], "left")
    has = F.coalesce(F.col("n_valid"), F.lit(0)) > 0
    return h.select(
        "match_id",
        F.col("seq").alias("flag_seq"), "started", "finished", has.alias("flag_has"),
        has.alias("body_has"), F.col("seq").alias("body_seq"),
        *MATCH_BODY,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in BODY_TOTALS],
        *_lists(per_snap),
    )


def _lists(df: DataFrame) -> list[str]:
    """The column of embedded appearances, where ``df`` carries it."""
    return [c for c in df.columns if c == "player_stats"]


def combine_states(states: DataFrame, guard: bool = True) -> DataFrame:
    """Merge the states of each match in arrival order.

    Flags come from the newest state. With ``guard`` the body (teams,
    appearances, totals) comes from the newest state whose body has
    appearances, so an empty payload never replaces stored appearances;
    without it the newest body replaces everything. ``guarded`` marks matches
    whose newest snapshot was empty while an earlier one was kept.
    """
    flags = F.struct("flag_seq", "started", "finished", "flag_has")
    body = F.struct("body_has", "body_seq", *MATCH_BODY, *BODY_TOTALS, *_lists(states))
    body_order = F.struct("body_has", "body_seq") if guard else F.col("body_seq")
    return states.groupBy("match_id").agg(
        F.max_by(flags, F.col("flag_seq")).alias("f"),
        F.max_by(body, body_order).alias("b"),
        *audit_times(states),
    ).select("match_id", "f.*", "b.*", *[c for c in AUDIT if c in states.columns]).withColumn(
        "guarded", F.lit(guard) & ~F.col("flag_has") & F.col("body_has")
    )


def merge_snapshots(headers: DataFrame, per_snap: DataFrame, guard: bool = True) -> DataFrame:
    """All snapshots of each match merged in arrival order (see :func:`combine_states`)."""
    return combine_states(snapshot_states(headers, per_snap), guard)


def with_context(merged: DataFrame, context: DataFrame, as_of: Column) -> DataFrame:
    """League and season: the fixture table's when it lists the match, else header and kickoff."""
    m = merged.join(context, "match_id", "left")
    listed = F.col("ctx_league_id").isNotNull()
    league = F.when(listed, F.col("ctx_league_id")).otherwise(F.col("header_league_id"))
    season = F.when(listed, F.col("ctx_season_id")).otherwise(season_of(F.col("match_datetime_utc"), as_of))
    return (
        m.withColumn("league_id", league)
        .withColumn("season_id", season)
        .withColumn("league_season_key", season_key(F.col("league_id"), F.col("season_id")))
        .drop("ctx_league_id", "ctx_season_id")
    )


def match_errors() -> Column:
    """Match rules (V4)."""
    c = F.col

    def score_bad(col: str) -> Column:
        return c(col).isNotNull() & ~c(col).between(0, 50)

    return errors_of(
        (c("league_id") < 1, "league_id below 1"),
        (c("home_team_id") < 1, "home team id below 1"),
        (c("away_team_id") < 1, "away team id below 1"),
        (F.length("match_name") > 300, "match name over 300 characters"),
        (F.length("home_team_name") > 200, "home team name over 200 characters"),
        (F.length("away_team_name") > 200, "away team name over 200 characters"),
        (score_bad("home_score"), "home score outside 0-50"),
        (score_bad("away_score"), "away score outside 0-50"),
        (c("total_goals") > 50, "total goals over 50"),
        (c("total_yellow_cards") > 30, "yellow cards over 30"),
        (c("total_red_cards") > 10, "red cards over 10"),
    )


MATCH_COLUMNS = [
    "match_id", "league_id", "season_id", "league_season_key", "match_name", "match_datetime_utc",
    "started", "finished", "home_team_id", "home_team_name", "home_score", "away_team_id",
    "away_team_name", "away_score", "n_appearances", "total_goals", "total_yellow_cards", "total_red_cards",
]


def stored_matches(merged_ctx: DataFrame) -> DataFrame:
    """Merged matches with appearance count and their validation errors."""
    for c in _lists(merged_ctx):
        merged_ctx = merged_ctx.withColumn(c, F.coalesce(c, F.array().cast(merged_ctx.schema[c].dataType)))
    return merged_ctx.withColumn("n_appearances", F.col("n_valid").cast("int")).withColumn("errors", match_errors())


PLAYER_STAT_COLUMNS = [
    "player_id", "match_id", "name", "team_id", "team_name", "is_goalkeeper", "match_datetime_utc",
    "league_id", "season_id", "league_season_key", "opponent_team_id", "opponent_team_name", "is_home",
    "goals", "assists", "minutes_played", "rating", "yellow_card", "red_card", "yellow_cards", "yellow_red",
    "assisted_player_id", "scores", "extra_stats",
]


def appearance_rows(latest: DataFrame, merged_ctx: DataFrame) -> DataFrame:
    """Winning appearances with context, keeping the ``seq`` and ``pos`` they came from."""
    ctx = merged_ctx.select("match_id", "match_datetime_utc", "league_id", "season_id", "league_season_key")
    return latest.join(ctx, "match_id", "left").select(*_carried(latest, PLAYER_STAT_COLUMNS), "seq", "pos")


# --- teams -----------------------------------------------------------------


def team_sides(headers: DataFrame) -> DataFrame:
    """Both sides of every snapshot header, home before away."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("raw_name"), F.lit(0).alias("side"), F.col("home_id_bad").alias("id_bad")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("raw_name"), F.lit(1).alias("side"), F.col("away_id_bad").alias("id_bad")),
    )
    return headers.select("seq", "match_id", F.inline(sides))


def team_candidates(headers: DataFrame) -> DataFrame:
    """Named team rows with their errors; null and zero ids are skipped silently."""
    s = team_sides(headers).where(F.col("team_id").isNotNull() & (F.col("team_id") != 0))
    raw = F.col("raw_name")
    name = F.when(raw.isNull() | (raw == ""), F.lit("Unknown Team")).otherwise(F.trim(raw))
    return s.withColumn("name", name).withColumn("errors", errors_of(
        (F.col("team_id") < 1, "team_id below 1"),
        (F.length("name") < 1, "team name blank"),
        (F.length("name") > 200, "team name over 200 characters"),
    ))


def team_states(headers: DataFrame) -> DataFrame:
    """Valid team names with the snapshot seq and side they came from."""
    return team_candidates(headers).where(F.size("errors") == 0).select("team_id", "name", "seq", "side")


def combine_teams(states: DataFrame) -> DataFrame:
    """Per team id the name of the highest ``(seq, side)``; away follows home."""
    return states.groupBy("team_id").agg(
        F.max_by(F.struct("name", "seq", "side"), F.struct("seq", "side")).alias("w"), *audit_times(states)
    ).select("team_id", "w.*", *[c for c in AUDIT if c in states.columns])


def derive_teams(headers: DataFrame) -> DataFrame:
    """Per team id the valid name from the newest snapshot (away after home)."""
    return combine_teams(team_states(headers)).select("team_id", "name")


# DuckDB statement over the landed ``match_payloads`` and ``match_pages``
# tables that states the same result as match_headers. Each id and score
# follows the truncating rule; kickoffs are accepted in the four ISO forms only.
MATCH_HEADERS_SQL = r"""
WITH api AS (
  SELECT DISTINCT seq, source, body AS j FROM match_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.general') = 'OBJECT'),
pg AS (
  SELECT DISTINCT seq, 'page' AS source,
    nullif(regexp_extract(html, '<script id="__NEXT_DATA__" type="application/json">([^\n]*?)</script>', 1), '') AS payload
  FROM match_pages),
pages AS (
  SELECT seq, source, json_extract(payload, '$.props.pageProps') AS j FROM pg
  WHERE json_valid(payload) AND json_type(payload, '$.props.pageProps.general') = 'OBJECT'),
snaps AS (SELECT * FROM api UNION ALL SELECT * FROM pages),
h AS (
  SELECT seq, source, CASE json_type(j, '$.general.matchId')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.matchId') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.matchId') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.matchId') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.matchId'), ' \t\n\r') AS BIGINT)
    END AS match_id,
    json_extract_string(j, '$.general.matchName') AS match_name,
    CASE json_type(j, '$.general.parentLeagueId')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.parentLeagueId') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.parentLeagueId') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.parentLeagueId') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.parentLeagueId'), ' \t\n\r') AS BIGINT)
    END AS league_id,
    json_extract_string(j, '$.general.leagueName') AS league_name,
    json_extract_string(j, '$.general.matchTimeUTCDate') AS kickoff,
    coalesce(TRY_CAST(json_extract(j, '$.general.started') AS BOOLEAN), false) AS started,
    coalesce(TRY_CAST(json_extract(j, '$.general.finished') AS BOOLEAN), false) AS finished,
    CASE json_type(j, '$.general.homeTeam.id')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.id') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.id') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.homeTeam.id') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.homeTeam.id'), ' \t\n\r') AS BIGINT)
    END AS home_team_id,
    json_extract_string(j, '$.general.homeTeam.name') AS home_team_name,
    CASE json_type(j, '$.general.homeTeam.score')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.score') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.score') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.homeTeam.score') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.homeTeam.score'), ' \t\n\r') AS BIGINT)
    END AS home_score,
    CASE json_type(j, '$.general.awayTeam.id')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.id') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.id') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.awayTeam.id') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.awayTeam.id'), ' \t\n\r') AS BIGINT)
    END AS away_team_id,
    json_extract_string(j, '$.general.awayTeam.name') AS away_team_name,
    CASE json_type(j, '$.general.awayTeam.score')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.score') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.score') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.awayTeam.score') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.awayTeam.score'), ' \t\n\r') AS BIGINT)
    END AS away_score
  FROM snaps)
SELECT seq, source, match_id, match_name, league_id, league_name,
  CASE WHEN regexp_full_match(kickoff, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6}Z|Z)?)?')
       THEN TRY_CAST(replace(replace(kickoff, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS match_datetime_utc,
  started, finished, home_team_id, home_team_name, home_score, away_team_id, away_team_name, away_score
FROM h WHERE match_id >= 1
"""


# DuckDB statement over the same two tables that states the same result as
# explode_players: one row per player entry of each accepted, started snapshot.
EXPLODE_PLAYERS_SQL = r"""
WITH api AS (
  SELECT DISTINCT seq, source, body AS j FROM match_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.general') = 'OBJECT'),
pg AS (
  SELECT DISTINCT seq, 'page' AS source,
    nullif(regexp_extract(html, '<script id="__NEXT_DATA__" type="application/json">([^\n]*?)</script>', 1), '') AS payload
  FROM match_pages),
pages AS (
  SELECT seq, source, json_extract(payload, '$.props.pageProps') AS j FROM pg
  WHERE json_valid(payload) AND json_type(payload, '$.props.pageProps.general') = 'OBJECT'),
snaps AS (SELECT * FROM api UNION ALL SELECT * FROM pages),
accepted AS (
  SELECT seq, j FROM snaps
  WHERE CASE json_type(json_extract(j, '$.general.matchId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.general.matchId'), '$'), ' \t\n\r') AS BIGINT)
    END >= 1
    AND coalesce(TRY_CAST(json_extract(j, '$.general.started') AS BOOLEAN), false)),
entries AS (
  SELECT DISTINCT a.seq, CASE json_type(json_extract(a.j, '$.general.matchId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(a.j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(a.j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(a.j, '$.general.matchId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(a.j, '$.general.matchId'), '$'), ' \t\n\r') AS BIGINT)
    END AS match_id, e.key AS map_key, e.value AS p
  FROM accepted a, json_each(json_extract(a.j, '$.content.playerStats')) e)
SELECT seq, match_id, map_key, CASE json_type(json_extract(p, '$.id'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(p, '$.id'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(p, '$.id'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(p, '$.id'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(p, '$.id'), '$'), ' \t\n\r') AS BIGINT)
    END AS player_id,
  json_extract_string(p, '$.name') AS name, CASE json_type(json_extract(p, '$.teamId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(p, '$.teamId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(p, '$.teamId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(p, '$.teamId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(p, '$.teamId'), '$'), ' \t\n\r') AS BIGINT)
    END AS team_id,
  json_extract_string(p, '$.teamName') AS team_name,
  coalesce(TRY_CAST(json_extract(p, '$.isGoalkeeper') AS BOOLEAN), false) AS is_goalkeeper,
  CAST(CASE WHEN json_type(p, '$.stats') = 'ARRAY' THEN json_array_length(p, '$.stats') ELSE 0 END AS INTEGER) AS n_groups
FROM entries
"""


# DuckDB statement that states the same result as derive_teams: both sides of
# every accepted snapshot, null and zero ids skipped, names defaulted and
# trimmed, the newest valid name winning (away after home).
DERIVE_TEAMS_SQL = r"""WITH hdr AS (
WITH api AS (
  SELECT DISTINCT seq, source, body AS j FROM match_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.general') = 'OBJECT'),
pg AS (
  SELECT DISTINCT seq, 'page' AS source,
    nullif(regexp_extract(html, '<script id="__NEXT_DATA__" type="application/json">([^\n]*?)</script>', 1), '') AS payload
  FROM match_pages),
pages AS (
  SELECT seq, source, json_extract(payload, '$.props.pageProps') AS j FROM pg
  WHERE json_valid(payload) AND json_type(payload, '$.props.pageProps.general') = 'OBJECT'),
snaps AS (SELECT * FROM api UNION ALL SELECT * FROM pages),
h AS (
  SELECT seq, source, CASE json_type(j, '$.general.matchId')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.matchId') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.matchId') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.matchId') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.matchId'), ' \t\n\r') AS BIGINT)
    END AS match_id,
    json_extract_string(j, '$.general.matchName') AS match_name,
    CASE json_type(j, '$.general.parentLeagueId')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.parentLeagueId') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.parentLeagueId') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.parentLeagueId') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.parentLeagueId'), ' \t\n\r') AS BIGINT)
    END AS league_id,
    json_extract_string(j, '$.general.leagueName') AS league_name,
    json_extract_string(j, '$.general.matchTimeUTCDate') AS kickoff,
    coalesce(TRY_CAST(json_extract(j, '$.general.started') AS BOOLEAN), false) AS started,
    coalesce(TRY_CAST(json_extract(j, '$.general.finished') AS BOOLEAN), false) AS finished,
    CASE json_type(j, '$.general.homeTeam.id')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.id') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.id') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.homeTeam.id') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.homeTeam.id'), ' \t\n\r') AS BIGINT)
    END AS home_team_id,
    json_extract_string(j, '$.general.homeTeam.name') AS home_team_name,
    CASE json_type(j, '$.general.homeTeam.score')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.score') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.homeTeam.score') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.homeTeam.score') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.homeTeam.score'), ' \t\n\r') AS BIGINT)
    END AS home_score,
    CASE json_type(j, '$.general.awayTeam.id')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.id') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.id') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.awayTeam.id') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.awayTeam.id'), ' \t\n\r') AS BIGINT)
    END AS away_team_id,
    json_extract_string(j, '$.general.awayTeam.name') AS away_team_name,
    CASE json_type(j, '$.general.awayTeam.score')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.score') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.general.awayTeam.score') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$.general.awayTeam.score') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.general.awayTeam.score'), ' \t\n\r') AS BIGINT)
    END AS away_score
  FROM snaps)
SELECT seq, source, match_id, match_name, league_id, league_name,
  CASE WHEN regexp_full_match(kickoff, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6}Z|Z)?)?')
       THEN TRY_CAST(replace(replace(kickoff, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS match_datetime_utc,
  started, finished, home_team_id, home_team_name, home_score, away_team_id, away_team_name, away_score
FROM h WHERE match_id >= 1
),
sides AS (
  SELECT seq, home_team_id AS team_id, home_team_name AS raw_name, 0 AS side FROM hdr
  UNION ALL SELECT seq, away_team_id, away_team_name, 1 FROM hdr),
named AS (
  SELECT team_id, seq, side, CASE WHEN raw_name IS NULL OR raw_name = '' THEN 'Unknown Team' ELSE trim(raw_name) END AS name
  FROM sides WHERE team_id IS NOT NULL AND team_id <> 0),
valid AS (SELECT * FROM named WHERE team_id >= 1 AND length(name) BETWEEN 1 AND 200)
SELECT team_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY seq DESC, side DESC) AS rn FROM valid)
WHERE rn = 1
"""


# DuckDB common table expressions over match_payloads, match_pages and
# season_payloads that derive the flat appearances the leaderboards read
# (``ps``: each valid appearance of the newest snapshot listing it, with its
# match's kickoff and league season key). Stat texts follow simplify_stats;
# the match body is the newest snapshot with valid appearances; context is
# the fixture table's, else the header league and the August season rule.
APPEARANCE_CTES_SQL = r"""
WITH api AS (
  SELECT DISTINCT seq, source, body AS j FROM match_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.general') = 'OBJECT'),
pg AS (
  SELECT DISTINCT seq, 'page' AS source,
    nullif(regexp_extract(html, '<script id="__NEXT_DATA__" type="application/json">([^\n]*?)</script>', 1), '') AS payload
  FROM match_pages),
pages AS (
  SELECT seq, source, json_extract(payload, '$.props.pageProps') AS j FROM pg
  WHERE json_valid(payload) AND json_type(payload, '$.props.pageProps.general') = 'OBJECT'),
snaps AS (SELECT * FROM api UNION ALL SELECT * FROM pages),
hdr AS (
  SELECT DISTINCT seq, j, CASE json_type(json_extract(j, '$.general.matchId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.general.matchId'), '$'), ' \t\n\r') AS BIGINT)
    END AS match_id,
    coalesce(TRY_CAST(json_extract(j, '$.general.started') AS BOOLEAN), false) AS started,
    CASE json_type(json_extract(j, '$.general.parentLeagueId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.parentLeagueId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.parentLeagueId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(j, '$.general.parentLeagueId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.general.parentLeagueId'), '$'), ' \t\n\r') AS BIGINT)
    END AS header_league_id,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.general.matchTimeUTCDate'), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6}Z|Z)?)?')
         THEN TRY_CAST(replace(replace(json_extract_string(j, '$.general.matchTimeUTCDate'), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS kickoff,
    CASE json_type(json_extract(j, '$.general.homeTeam.id'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.homeTeam.id'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.homeTeam.id'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(j, '$.general.homeTeam.id'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.general.homeTeam.id'), '$'), ' \t\n\r') AS BIGINT)
    END AS home_id, json_extract_string(j, '$.general.homeTeam.name') AS home_name,
    CASE json_type(json_extract(j, '$.general.awayTeam.id'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.awayTeam.id'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.awayTeam.id'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(j, '$.general.awayTeam.id'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.general.awayTeam.id'), '$'), ' \t\n\r') AS BIGINT)
    END AS away_id, json_extract_string(j, '$.general.awayTeam.name') AS away_name
  FROM snaps),
accepted AS (SELECT * FROM hdr WHERE match_id >= 1),
entries AS (
  SELECT a.seq, a.match_id, e.key AS map_key, e.id AS pos, e.value AS p
  FROM accepted a, json_each(json_extract(a.j, '$.content.playerStats')) e WHERE a.started),
groups AS (
  SELECT seq, map_key, g, json_extract(p, '$.stats[' || g || ']') AS grp
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(p, '$.stats') = 'ARRAY' THEN json_array_length(p, '$.stats') ELSE 0 END AS BIGINT))) AS g
        FROM entries)),
items AS (
  SELECT seq, map_key, g, s.id AS k,
    CASE WHEN json_extract_string(s.value, '$.key') IS NULL OR json_extract_string(s.value, '$.key') = '' THEN s.key
         ELSE json_extract_string(s.value, '$.key') END AS stat_name,
    json_extract_string(s.value, '$.stat.type') AS stat_type,
    json_extract(s.value, '$.stat.value') AS v,
    json_extract(s.value, '$.stat.total') AS t
  FROM groups, json_each(json_extract(grp, '$.stats')) s
  WHERE json_type(grp, '$.stats') = 'OBJECT'),
texts AS (
  SELECT seq, map_key, g, k, stat_name,
    CASE
      WHEN stat_type IN ('fractionWithPercentage', 'distanceWithPercentage') THEN
        CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN NULL
             WHEN TRY_CAST(json_extract_string(t, '$') AS DOUBLE) > 0 THEN
               json_extract_string(v, '$') || '/' || json_extract_string(t, '$') || ' ('
               || printf('%.1f', TRY_CAST(json_extract_string(v, '$') AS DOUBLE) / TRY_CAST(json_extract_string(t, '$') AS DOUBLE) * 100) || '%)'
             ELSE json_extract_string(v, '$') || '/N/A' END
      WHEN stat_type = 'boolean' THEN
        CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN 'false'
             WHEN json_type(v) = 'BOOLEAN' THEN CASE WHEN CAST(v AS BOOLEAN) THEN 'true' ELSE 'false' END
             WHEN json_type(v) = 'VARCHAR' THEN CASE WHEN length(json_extract_string(v, '$')) > 0 THEN 'true' ELSE 'false' END
             WHEN json_type(v) IN ('OBJECT', 'ARRAY') THEN 'true'
             ELSE CASE WHEN coalesce(TRY_CAST(json_extract_string(v, '$') AS DOUBLE) <> 0, true) THEN 'true' ELSE 'false' END END
      ELSE CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN NULL ELSE json_extract_string(v, '$') END
    END AS value
  FROM items),
folded AS (
  SELECT seq, map_key,
    max(value) FILTER (WHERE stat_name = 'goals') AS goals_t, max(value) FILTER (WHERE stat_name = 'assists') AS assists_t,
    max(value) FILTER (WHERE stat_name = 'minutes_played') AS minutes_t, max(value) FILTER (WHERE stat_name = 'rating') AS rating_t
  FROM (SELECT *, row_number() OVER (PARTITION BY seq, map_key, stat_name ORDER BY g DESC, k DESC) AS rn FROM texts)
  WHERE rn = 1 GROUP BY ALL),
cand AS (
  SELECT e.seq, e.match_id, e.pos, CASE json_type(json_extract(e.p, '$.id'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.id'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.id'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(e.p, '$.id'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(e.p, '$.id'), '$'), ' \t\n\r') AS BIGINT)
    END AS player_id,
    json_extract_string(e.p, '$.name') AS name, CASE json_type(json_extract(e.p, '$.teamId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.teamId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.teamId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(e.p, '$.teamId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(e.p, '$.teamId'), '$'), ' \t\n\r') AS BIGINT)
    END AS team_id,
    json_extract_string(e.p, '$.teamName') AS team_name,
    coalesce(TRY_CAST(json_extract(e.p, '$.isGoalkeeper') AS BOOLEAN), false) AS is_goalkeeper,
    CASE WHEN CASE json_type(json_extract(e.p, '$.teamId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.teamId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.teamId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(e.p, '$.teamId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(e.p, '$.teamId'), '$'), ' \t\n\r') AS BIGINT)
    END = h.home_id THEN h.away_name ELSE h.home_name END AS opponent_team_name,
    coalesce(CASE WHEN NOT isnan(TRY_CAST(f.goals_t AS DOUBLE)) AND abs(TRY_CAST(f.goals_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(f.goals_t AS DOUBLE)) AS BIGINT) END, 0) AS goals, coalesce(CASE WHEN NOT isnan(TRY_CAST(f.assists_t AS DOUBLE)) AND abs(TRY_CAST(f.assists_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(f.assists_t AS DOUBLE)) AS BIGINT) END, 0) AS assists,
    coalesce(CASE WHEN NOT isnan(TRY_CAST(f.minutes_t AS DOUBLE)) AND abs(TRY_CAST(f.minutes_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(f.minutes_t AS DOUBLE)) AS BIGINT) END, 0) AS minutes_played,
    CASE WHEN NOT isnan(TRY_CAST(f.rating_t AS DOUBLE)) AND NOT isinf(TRY_CAST(f.rating_t AS DOUBLE)) THEN TRY_CAST(f.rating_t AS DOUBLE) END AS rating
  FROM entries e JOIN hdr h ON h.seq = e.seq LEFT JOIN folded f ON f.seq = e.seq AND f.map_key = e.map_key),
valid AS (
  SELECT * FROM cand
  WHERE player_id >= 1 AND goals BETWEEN 0 AND 20 AND assists BETWEEN 0 AND 20 AND minutes_played BETWEEN 0 AND 150
    AND (rating IS NULL OR rating BETWEEN 0 AND 10) AND coalesce(length(name) <= 200, true)
    AND coalesce(length(team_name) <= 200, true) AND coalesce(length(opponent_team_name) <= 200, true)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq DESC, pos DESC) AS rn FROM valid) WHERE rn = 1),
n_valid AS (SELECT match_id, seq, count(DISTINCT pos) AS n FROM valid GROUP BY ALL),
body AS (
  SELECT * FROM (
    SELECT h.*, coalesce(n.n, 0) > 0 AS has,
           row_number() OVER (PARTITION BY h.match_id ORDER BY coalesce(n.n, 0) > 0 DESC, h.seq DESC) AS rn
    FROM accepted h LEFT JOIN n_valid n ON n.match_id = h.match_id AND n.seq = h.seq) WHERE rn = 1),
fixtures AS (WITH parsed AS (
  SELECT seq, path, body,
    CASE WHEN regexp_full_match(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1), '\s*\d+\s*')
         THEN TRY_CAST(trim(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1)) AS BIGINT) END AS league_id,
    nullif(replace(regexp_extract(path, '(?:^|/)leagues/[^/]+/([^/]+)/', 1), '/', '-'), '') AS season_id
  FROM season_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.fixtures') = 'OBJECT'),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season_id ORDER BY seq DESC) AS rn FROM parsed)
  WHERE rn = 1),
entries AS (
  SELECT league_id, season_id, pos, json_extract(body, '$.fixtures.allMatches[' || pos || ']') AS f
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.fixtures.allMatches'), 0) AS BIGINT))) AS pos FROM newest))
SELECT league_id, season_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN regexp_full_match(json_extract_string(f, '$.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(f, '$.id'), ' \t\n\r') AS BIGINT) END AS match_id,
  coalesce(TRY_CAST(json_extract(f, '$.status.finished') AS BOOLEAN), false) AS finished
FROM entries
WHERE CASE WHEN regexp_full_match(json_extract_string(f, '$.id'), '\s*\d+\s*') THEN TRY_CAST(trim(json_extract_string(f, '$.id'), ' \t\n\r') AS BIGINT) END >= 1
),
fx_ctx AS (
  SELECT match_id, league_id AS ctx_league_id, season_id AS ctx_season_id FROM (
    SELECT f.*, row_number() OVER (PARTITION BY match_id ORDER BY p.seq DESC, f.pos DESC) AS rn
    FROM fixtures f JOIN (SELECT league_id, season_id, max(seq) AS seq FROM (WITH parsed AS (
  SELECT seq, path, body,
    CASE WHEN regexp_full_match(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1), '\s*\d+\s*')
         THEN TRY_CAST(trim(regexp_extract(path, '(?:^|/)leagues/([^/]+)/', 1)) AS BIGINT) END AS league_id,
    nullif(replace(regexp_extract(path, '(?:^|/)leagues/[^/]+/([^/]+)/', 1), '/', '-'), '') AS season_id
  FROM season_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.fixtures') = 'OBJECT')
      SELECT * FROM parsed) GROUP BY ALL) p
      ON p.league_id IS NOT DISTINCT FROM f.league_id AND p.season_id IS NOT DISTINCT FROM f.season_id) WHERE rn = 1),
as_of AS (SELECT max(fetched_at) AS t FROM (SELECT fetched_at FROM match_payloads UNION ALL SELECT fetched_at FROM match_pages)),
ctx AS (
  SELECT b.match_id, b.kickoff,
    CASE WHEN c.ctx_league_id IS NOT NULL THEN c.ctx_league_id ELSE b.header_league_id END AS league_id,
    CASE WHEN c.ctx_league_id IS NOT NULL THEN c.ctx_season_id ELSE
      CAST(CASE WHEN month(coalesce(b.kickoff, a.t)) >= 8 THEN year(coalesce(b.kickoff, a.t)) ELSE year(coalesce(b.kickoff, a.t)) - 1 END AS VARCHAR)
      || '-' || CAST(CASE WHEN month(coalesce(b.kickoff, a.t)) >= 8 THEN year(coalesce(b.kickoff, a.t)) + 1 ELSE year(coalesce(b.kickoff, a.t)) END AS VARCHAR)
    END AS season_id
  FROM body b CROSS JOIN as_of a LEFT JOIN fx_ctx c ON c.match_id = b.match_id),
ps AS (
  SELECT l.*, c.kickoff AS match_datetime_utc,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key
  FROM latest l LEFT JOIN ctx c ON c.match_id = l.match_id)"""


# DuckDB expressions that extend APPEARANCE_CTES_SQL to the stored matches
# (``stored_matches``): card flags from the stat or the events, per-snapshot
# totals, flags from the newest snapshot, the body from the newest snapshot
# with valid appearances, context, and the match rules.
MATCH_CTES_SQL = APPEARANCE_CTES_SQL + r""",
events AS (
  SELECT a.seq, CASE json_type(json_extract(ev.value, '$.playerId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(ev.value, '$.playerId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(ev.value, '$.playerId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(ev.value, '$.playerId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(ev.value, '$.playerId'), '$'), ' \t\n\r') AS BIGINT)
    END AS pid,
    json_extract_string(ev.value, '$.type') AS type, json_extract_string(ev.value, '$.card') AS card
  FROM accepted a, json_each(json_extract(a.j, '$.content.matchFacts.events.events')) ev),
ev_fold AS (
  SELECT seq, pid,
    count(*) FILTER (WHERE type IN ('Card', 'Yellow') AND card IN ('Yellow', 'YellowRed')) AS yellow_cards,
    bool_or(type IN ('Card', 'Yellow') AND card IN ('YellowRed', 'Red')) AS red
  FROM events WHERE pid IS NOT NULL GROUP BY ALL),
card_texts AS (
  SELECT seq, map_key, max(value) FILTER (WHERE stat_name = 'yellow_card') AS y_t, max(value) FILTER (WHERE stat_name = 'red_card') AS r_t
  FROM (SELECT *, row_number() OVER (PARTITION BY seq, map_key, stat_name ORDER BY g DESC, k DESC) AS rn FROM texts)
  WHERE rn = 1 GROUP BY ALL),
entry_keys AS (SELECT seq, pos, map_key FROM entries),
valid_cards AS (
  SELECT v.*, (CASE WHEN c.y_t IS NULL OR c.y_t = '' OR lower(c.y_t) = 'false' THEN false
         WHEN TRY_CAST(c.y_t AS DOUBLE) IS NOT NULL THEN TRY_CAST(c.y_t AS DOUBLE) <> 0 ELSE true END) OR coalesce(f.yellow_cards > 0, false) AS yellow_card,
              (CASE WHEN c.r_t IS NULL OR c.r_t = '' OR lower(c.r_t) = 'false' THEN false
         WHEN TRY_CAST(c.r_t AS DOUBLE) IS NOT NULL THEN TRY_CAST(c.r_t AS DOUBLE) <> 0 ELSE true END) OR coalesce(f.red, false) AS red_card
  FROM valid v JOIN entry_keys k ON k.seq = v.seq AND k.pos = v.pos
  LEFT JOIN card_texts c ON c.seq = v.seq AND c.map_key = k.map_key
  LEFT JOIN ev_fold f ON f.seq = v.seq AND f.pid = v.player_id),
snap_totals AS (
  SELECT match_id, seq, count(*) AS n_valid, sum(goals) AS total_goals,
         count(*) FILTER (WHERE yellow_card) AS total_yellow_cards, count(*) FILTER (WHERE red_card) AS total_red_cards
  FROM valid_cards GROUP BY ALL),
flags AS (
  SELECT match_id, arg_max(coalesce(TRY_CAST(json_extract(j, '$.general.started') AS BOOLEAN), false), seq) AS started,
         arg_max(coalesce(TRY_CAST(json_extract(j, '$.general.finished') AS BOOLEAN), false), seq) AS finished
  FROM accepted GROUP BY match_id),
merged AS (
  SELECT b.match_id, c.league_id, c.season_id,
    CASE WHEN c.league_id IS NOT NULL AND c.season_id IS NOT NULL THEN CAST(c.league_id AS VARCHAR) || '_' || c.season_id ELSE '' END AS league_season_key,
    json_extract_string(b.j, '$.general.matchName') AS match_name, b.kickoff AS match_datetime_utc, f.started, f.finished,
    b.home_id AS home_team_id, b.home_name AS home_team_name, CASE json_type(json_extract(b.j, '$.general.homeTeam.score'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(b.j, '$.general.homeTeam.score'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(b.j, '$.general.homeTeam.score'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(b.j, '$.general.homeTeam.score'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(b.j, '$.general.homeTeam.score'), '$'), ' \t\n\r') AS BIGINT)
    END AS home_score,
    b.away_id AS away_team_id, b.away_name AS away_team_name, CASE json_type(json_extract(b.j, '$.general.awayTeam.score'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(b.j, '$.general.awayTeam.score'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(b.j, '$.general.awayTeam.score'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(b.j, '$.general.awayTeam.score'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(b.j, '$.general.awayTeam.score'), '$'), ' \t\n\r') AS BIGINT)
    END AS away_score,
    CAST(coalesce(t.n_valid, 0) AS INTEGER) AS n_appearances, CAST(coalesce(t.total_goals, 0) AS BIGINT) AS total_goals,
    CAST(coalesce(t.total_yellow_cards, 0) AS BIGINT) AS total_yellow_cards, CAST(coalesce(t.total_red_cards, 0) AS BIGINT) AS total_red_cards
  FROM body b JOIN flags f ON f.match_id = b.match_id JOIN ctx c ON c.match_id = b.match_id
  LEFT JOIN snap_totals t ON t.match_id = b.match_id AND t.seq = b.seq),
stored_matches AS (
  SELECT * FROM merged
  WHERE coalesce(league_id >= 1, true) AND coalesce(home_team_id >= 1, true) AND coalesce(away_team_id >= 1, true)
    AND coalesce(length(match_name) <= 300, true) AND coalesce(length(home_team_name) <= 200, true)
    AND coalesce(length(away_team_name) <= 200, true)
    AND coalesce(home_score BETWEEN 0 AND 50, true) AND coalesce(away_score BETWEEN 0 AND 50, true)
    AND total_goals <= 50 AND total_yellow_cards <= 30 AND total_red_cards <= 10)"""

BUILD_MATCHES_SQL = MATCH_CTES_SQL + """
SELECT * FROM stored_matches
"""


# DuckDB statement that states the same result as simplify_stats: stat groups
# in order, the label when the key is empty, the later duplicate winning, and
# value text by stat type.
SIMPLIFY_STATS_SQL = r"""
WITH api AS (
  SELECT DISTINCT seq, source, body AS j FROM match_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.general') = 'OBJECT'),
pg AS (
  SELECT DISTINCT seq, 'page' AS source,
    nullif(regexp_extract(html, '<script id="__NEXT_DATA__" type="application/json">([^\n]*?)</script>', 1), '') AS payload
  FROM match_pages),
pages AS (
  SELECT seq, source, json_extract(payload, '$.props.pageProps') AS j FROM pg
  WHERE json_valid(payload) AND json_type(payload, '$.props.pageProps.general') = 'OBJECT'),
snaps AS (SELECT * FROM api UNION ALL SELECT * FROM pages),
accepted AS (
  SELECT seq, j FROM snaps
  WHERE CASE json_type(json_extract(j, '$.general.matchId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(j, '$.general.matchId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.general.matchId'), '$'), ' \t\n\r') AS BIGINT)
    END >= 1
    AND coalesce(TRY_CAST(json_extract(j, '$.general.started') AS BOOLEAN), false)),
entries AS (
  SELECT DISTINCT a.seq, CASE json_type(json_extract(a.j, '$.general.matchId'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(a.j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(a.j, '$.general.matchId'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(a.j, '$.general.matchId'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(a.j, '$.general.matchId'), '$'), ' \t\n\r') AS BIGINT)
    END AS match_id, e.key AS map_key, e.value AS p
  FROM accepted a, json_each(json_extract(a.j, '$.content.playerStats')) e),
groups AS (
  SELECT seq, map_key, g, json_extract(p, '$.stats[' || g || ']') AS grp
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(p, '$.stats') = 'ARRAY' THEN json_array_length(p, '$.stats') ELSE 0 END AS BIGINT))) AS g
        FROM entries)),
items AS (
  SELECT seq, map_key, g, s.id AS k,
    CASE WHEN json_extract_string(s.value, '$.key') IS NULL OR json_extract_string(s.value, '$.key') = '' THEN s.key
         ELSE json_extract_string(s.value, '$.key') END AS stat_name,
    json_extract_string(s.value, '$.stat.type') AS stat_type,
    json_extract(s.value, '$.stat.value') AS v,
    json_extract(s.value, '$.stat.total') AS t
  FROM groups, json_each(json_extract(grp, '$.stats')) s
  WHERE json_type(grp, '$.stats') = 'OBJECT'),
texts AS (
  SELECT seq, map_key, g, k, stat_name,
    CASE
      WHEN stat_type IN ('fractionWithPercentage', 'distanceWithPercentage') THEN
        CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN NULL
             WHEN TRY_CAST(json_extract_string(t, '$') AS DOUBLE) > 0 THEN
               json_extract_string(v, '$') || '/' || json_extract_string(t, '$') || ' ('
               || printf('%.1f', TRY_CAST(json_extract_string(v, '$') AS DOUBLE) / TRY_CAST(json_extract_string(t, '$') AS DOUBLE) * 100) || '%)'
             ELSE json_extract_string(v, '$') || '/N/A' END
      WHEN stat_type = 'boolean' THEN
        CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN 'false'
             WHEN json_type(v) = 'BOOLEAN' THEN CASE WHEN CAST(v AS BOOLEAN) THEN 'true' ELSE 'false' END
             WHEN json_type(v) = 'VARCHAR' THEN CASE WHEN length(json_extract_string(v, '$')) > 0 THEN 'true' ELSE 'false' END
             WHEN json_type(v) IN ('OBJECT', 'ARRAY') THEN 'true'
             ELSE CASE WHEN coalesce(TRY_CAST(json_extract_string(v, '$') AS DOUBLE) <> 0, true) THEN 'true' ELSE 'false' END END
      ELSE CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN NULL ELSE json_extract_string(v, '$') END
    END AS value
  FROM items)
SELECT seq, map_key, stat_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY seq, map_key, stat_name ORDER BY g DESC, k DESC) AS rn FROM texts)
WHERE rn = 1
"""

# DuckDB statement that states the same result as parse_kickoffs.
PARSE_KICKOFFS_SQL = MATCH_CTES_SQL + r"""
SELECT h.seq, json_extract_string(h.j, '$.general.matchTimeUTCDate') AS kickoff_text, h.kickoff AS match_datetime_utc,
  CAST(CASE WHEN month(coalesce(h.kickoff, as_of.t)) >= 8 THEN year(coalesce(h.kickoff, as_of.t)) ELSE year(coalesce(h.kickoff, as_of.t)) - 1 END AS VARCHAR) || '-' ||
    CAST(CASE WHEN month(coalesce(h.kickoff, as_of.t)) >= 8 THEN year(coalesce(h.kickoff, as_of.t)) + 1 ELSE year(coalesce(h.kickoff, as_of.t)) END AS VARCHAR) AS season_id
FROM accepted h, as_of
"""

# DuckDB statement that states the same result as repair_player_stats.
REPAIR_PLAYER_STATS_SQL = APPEARANCE_CTES_SQL + r""",
stat_pivot AS (
  SELECT seq, map_key,
    max(value) FILTER (WHERE stat_name = 'goals') AS goals_t, max(value) FILTER (WHERE stat_name = 'assists') AS assists_t,
    max(value) FILTER (WHERE stat_name = 'minutes_played') AS minutes_t, max(value) FILTER (WHERE stat_name = 'rating') AS rating_t,
    max(value) FILTER (WHERE stat_name = 'yellow_card') AS yellow_t, max(value) FILTER (WHERE stat_name = 'red_card') AS red_t
  FROM (SELECT *, row_number() OVER (PARTITION BY seq, map_key, stat_name ORDER BY g DESC, k DESC) AS rn FROM texts)
  WHERE rn = 1 GROUP BY ALL),
rep AS (
  SELECT e.seq, e.pos, CASE json_type(json_extract(e.p, '$.id'))
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.id'), '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(json_extract(e.p, '$.id'), '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(json_extract(e.p, '$.id'), '$') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(json_extract(e.p, '$.id'), '$'), ' \t\n\r') AS BIGINT)
    END AS player_id,
    r.goals_t, r.assists_t, r.minutes_t, r.yellow_t, r.red_t, CASE WHEN NOT isnan(TRY_CAST(r.rating_t AS DOUBLE)) AND NOT isinf(TRY_CAST(r.rating_t AS DOUBLE)) THEN TRY_CAST(r.rating_t AS DOUBLE) END AS rating
  FROM entries e LEFT JOIN stat_pivot r ON r.seq = e.seq AND r.map_key = e.map_key)
SELECT seq, player_id, CASE WHEN coalesce(CASE WHEN NOT isnan(TRY_CAST(goals_t AS DOUBLE)) AND abs(TRY_CAST(goals_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(goals_t AS DOUBLE)) AS BIGINT) END, 0) BETWEEN 0 AND 20 THEN coalesce(CASE WHEN NOT isnan(TRY_CAST(goals_t AS DOUBLE)) AND abs(TRY_CAST(goals_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(goals_t AS DOUBLE)) AS BIGINT) END, 0) ELSE 0 END AS goals, CASE WHEN coalesce(CASE WHEN NOT isnan(TRY_CAST(assists_t AS DOUBLE)) AND abs(TRY_CAST(assists_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(assists_t AS DOUBLE)) AS BIGINT) END, 0) BETWEEN 0 AND 20 THEN coalesce(CASE WHEN NOT isnan(TRY_CAST(assists_t AS DOUBLE)) AND abs(TRY_CAST(assists_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(assists_t AS DOUBLE)) AS BIGINT) END, 0) ELSE 0 END AS assists, CASE WHEN coalesce(CASE WHEN NOT isnan(TRY_CAST(minutes_t AS DOUBLE)) AND abs(TRY_CAST(minutes_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(minutes_t AS DOUBLE)) AS BIGINT) END, 0) BETWEEN 0 AND 150 THEN coalesce(CASE WHEN NOT isnan(TRY_CAST(minutes_t AS DOUBLE)) AND abs(TRY_CAST(minutes_t AS DOUBLE)) < 9.0e18 THEN CAST(trunc(TRY_CAST(minutes_t AS DOUBLE)) AS BIGINT) END, 0) ELSE 0 END AS minutes_played,
  CASE WHEN rating BETWEEN 0 AND 10 THEN
    (CAST(round(rating * 1000000) AS BIGINT) // 10000
      + CASE WHEN 2 * (CAST(round(rating * 1000000) AS BIGINT) % 10000) > 10000 THEN 1
             WHEN 2 * (CAST(round(rating * 1000000) AS BIGINT) % 10000) = 10000 THEN (CAST(round(rating * 1000000) AS BIGINT) // 10000) % 2
             ELSE 0 END) / 100.0 END AS rating,
  coalesce(lower(trim(yellow_t)) IN ('true', '1', 'yes') OR TRY_CAST(lower(trim(yellow_t)) AS DOUBLE) <> 0, false) AS yellow_card, coalesce(lower(trim(red_t)) IN ('true', '1', 'yes') OR TRY_CAST(lower(trim(red_t)) AS DOUBLE) <> 0, false) AS red_card
FROM (SELECT *, row_number() OVER (PARTITION BY seq, player_id ORDER BY pos DESC) AS rn FROM rep WHERE player_id >= 1)
WHERE rn = 1
"""
