"""Load jobs: the historical backfill, the daily load and the keyed upserts.

Each job reads a landing folder (``root``) and keeps a store folder current
(``store_root``, a shared folder). All work is DataFrame work; the driver only
sees a handful of scalars (the newest seq of the ledger, the partitions a merge
touched).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchframe.functions.ids import strict_id
from matchframe.operators import catalog, ledger, listings, players, quality
from matchframe.operators import matches as M
from matchframe.plans.landing import Landing
from matchframe.operators.catalog import (
    _SEASON_CTES,
    BUILD_SEASONS_SQL,
    CATALOG_CTES_SQL,
    FLATTEN_LEAGUES_SQL,
    LATEST_SEASONS_SQL,
)
from matchframe.operators.listings import _LISTING_CTES
from matchframe.operators.ledger import LEDGER_STATE_SQL
from matchframe.operators.matches import BUILD_MATCHES_SQL, DERIVE_TEAMS_SQL
from matchframe.sinks.store import FACTS, UPSERT_PLAYER_STATS_SQL, Store, union_all
from matchframe.sinks.tables import is_complete, read_or_empty, stage
from matchframe.sources import landed

DATA_TABLES = ("leagues", "seasons", "matches", "player_stats", "teams", "players")
LEAGUE_STORE_COLUMNS = [
    "league_id", "name", "localized_name", "country_code", "page_url", "category", "seasons",
]


# --- leagues ---------------------------------------------------------------


def league_season_entries(L: Landing) -> DataFrame:
    """``(league_id, season_id, is_current)`` for every valid season of every league.

    Current means equal to the first entry of the league's newest available
    season list (slash read as dash).
    """
    current = catalog.latest_seasons(L.parsed_seasons, 1).select("league_id", F.col("season_id").alias("current"))
    return L.seasons.select("league_id", "season_id").distinct().join(current, "league_id", "left").select(
        "league_id", "season_id", F.coalesce(F.col("season_id") == F.col("current"), F.lit(False)).alias("is_current")
    )


def upsert_leagues(L: Landing, store: Store, now: Column | None = None) -> DataFrame:
    """Merge the newest leagues into the stored leagues table with their seasons.

    An update replaces every column it carries, null included; the season
    list keeps one entry per season id, the newest load deciding
    ``is_current``. A second run over the same landing changes nothing but ``updated_at``;
    both audit times take ``now``, by default the clock.
    """
    now = F.current_timestamp() if now is None else now
    judged = L.leagues.select(F.lit("flatten_leagues").alias("entity"), F.col("league_id").cast("string").alias("record_key"))
    store.add_rejects([quality.rejects(catalog.league_candidates(L.catalog_entries, L.base_url), "flatten_leagues", F.col("league_id"))], judged)
    entry = "array<struct<season_id: string, is_current: boolean>>"
    updates = L.leagues
    columns = [*LEAGUE_STORE_COLUMNS, *M.AUDIT]
    like = updates.withColumn("seasons", F.array().cast(entry)).withColumns({"created_at": now, "updated_at": now}).select(*columns)
    old = store.state("leagues", like)
    kept = old.join(updates.select("league_id"), "league_id", "left_anti")
    carried = updates.join(old.select("league_id", "seasons", "created_at"), "league_id", "left")
    carried = carried.withColumns({"created_at": F.coalesce("created_at", now), "updated_at": now})
    merged = kept.unionByName(carried.select(*columns))
    old_entries = merged.select("league_id", F.inline(F.coalesce("seasons", F.array().cast(entry))))
    new_entries = league_season_entries(L)
    entries = (
        old_entries.withColumn("rank", F.lit(0)).unionByName(new_entries.withColumn("rank", F.lit(1)))
        .groupBy("league_id", "season_id").agg(F.max_by("is_current", "rank").alias("is_current"))
        .groupBy("league_id").agg(F.array_sort(F.collect_list(F.struct("season_id", "is_current"))).alias("seasons"))
    )
    out = merged.drop("seasons").join(entries, "league_id", "left").withColumn(
        "seasons", F.coalesce("seasons", F.array().cast(entry))
    ).select(*columns)
    return store.write_small("leagues", out)


def league_summary(leagues: DataFrame) -> DataFrame:
    """Stored leagues with their season count and current season."""
    return leagues.select(
        "league_id", "name", "category", "country_code",
        F.size("seasons").alias("n_seasons"),
        F.try_element_at(F.filter("seasons", lambda s: s["is_current"]), F.lit(1))["season_id"].alias("current_season_id"),
    )


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per league and season the row of the highest ``seq``, valid or not."""
    return rows.groupBy(*ledger.SEASON).agg(F.max_by("errors", "seq").alias("errors"))


def upsert_seasons(L: Landing, store: Store, now: Column | None = None) -> DataFrame:
    """Merge every landed season payload into the stored seasons table.

    Per league and season the valid payload of the highest ``seq`` gives the whole row, stored
    ones included, so late, broken or replayed payloads undo nothing. ``created_at`` stays as first
    written, ``updated_at`` is when a row last changed; both take ``now``, by default the clock.
    """
    now = F.current_timestamp() if now is None else now
    rows = stage(catalog.season_rows(L.parsed_seasons), "season-rows")
    key = quality.key_text(*ledger.SEASON)
    new = rows.where(F.size("errors") == 0).select(*catalog.SEASON_COLUMNS, "seq", now.alias("created_at"), now.alias("updated_at"))
    old = store.state("seasons", new)
    # Only a payload newer than the stored one says that a season is in order again.
    newer = new.join(old.select(*ledger.SEASON, F.col("seq").alias("held")), ledger.SEASON, "left").where(F.coalesce(F.col("seq") > F.col("held"), F.lit(True)))
    store.add_rejects([quality.rejects(newest_rows(rows), "build_seasons", key)], newer.select(F.lit("build_seasons").alias("entity"), key.alias("record_key")))
    both = old.withColumn("is_stored", F.lit(1)).unionByName(new.withColumn("is_stored", F.lit(0)))
    kept = [c for c in new.columns if c not in (*ledger.SEASON, "created_at")]
    merged = both.groupBy(*ledger.SEASON).agg(
        F.max_by(F.struct(*kept), F.struct("seq", "is_stored")).alias("row"), F.min("created_at").alias("created_at"))
    return store.write_small("seasons", merged.select(*ledger.SEASON, "row.*", "created_at").select(*new.columns))


def write_profiles(store: Store, ps: DataFrame, leagues: DataFrame | None = None, now: Column | None = None) -> DataFrame:
    """Rebuild the players table from stored appearances; invalid profiles go to quarantine."""
    checked = stage(players.valid_profiles(players.build_profiles(ps, leagues)), "profiles")
    store.add_rejects([quality.rejects(checked, "build_profiles", F.col("player_id"))])
    now = F.current_timestamp() if now is None else now
    return store.write_small("players", checked.where(F.size("errors") == 0).drop("errors").withColumn("created_at", now))


# Key columns of the stored data tables.
KEYS = {"leagues": ["league_id"], "seasons": ledger.SEASON, "teams": ["team_id"], "matches": ["match_id"],
        "player_stats": ["player_id", "match_id"], "players": ["player_id"]}


def changed_records(store: Store, since: dt.datetime | None = None) -> DataFrame:
    """Stored records last written at or after ``since``, with their audit times, for systems that copy changes only."""
    parts = []
    for table, key in KEYS.items():
        rows = store.table(table)
        if table == "matches":
            rows = rows.where(F.size("errors") == 0)
        updated = F.col("updated_at") if "updated_at" in rows.columns else F.lit(None).cast("timestamp")
        written = F.coalesce(updated, "created_at")
        if since is not None:
            rows = rows.where(written >= F.lit(since).cast("timestamp"))
        parts.append(rows.select(F.lit(table).alias("table_name"), quality.key_text(*key).alias("record_key"), "created_at", updated.alias("updated_at")))
    return union_all(parts)


# --- full loads through the store ------------------------------------------


def load_all_matches(L: Landing, store: Store, guard: bool) -> DataFrame:
    """Merge every accepted snapshot of the landing into the store."""
    return store.merge_snapshots(L.snapshots_of(), M.fixture_context(L.fixtures), L.as_of, guard, now=F.current_timestamp())


def merge_report(L: Landing) -> DataFrame:
    """Inserted, modified, skipped and error counts of loading everything into empty tables.

    Every record written for a key after its first write counts as one
    modification. Leagues come from the newest catalog (a league listed twice
    is written once), seasons from every valid season payload, matches from
    every accepted snapshot, appearances from every valid player entry, teams
    from every valid side.
    """
    def counts(table: str, records: DataFrame, keys: list[str], errors: DataFrame) -> DataFrame:
        per_key = records.groupBy(*keys).agg(F.count("*").alias("n"))
        agg = per_key.agg(
            F.count("*").alias("inserted"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("modified"),
        )
        errs = errors.agg(F.count("*").alias("errors"))
        return with_name(agg, table).join(with_name(errs, table), "table_name").select(
            "table_name", "inserted", "modified", F.lit(0).cast("bigint").alias("skipped"), "errors",
        )

    def with_name(one_row: DataFrame, table: str) -> DataFrame:
        return one_row.withColumn("table_name", F.lit(table))

    q = L.quarantine

    def rejected(entity: str) -> DataFrame:
        return q.where(F.col("entity") == entity)

    leagues = counts("leagues", L.leagues, ["league_id"], rejected("flatten_leagues"))
    # Every payload of a valid season is a write of its own, not only the newest.
    valid_seasons = L.parsed_seasons.where(F.size("errors") == 0).join(L.seasons.select("league_id", "season_id"), ["league_id", "season_id"], "left_semi")
    seasons = counts("seasons", valid_seasons, ["league_id", "season_id"], rejected("build_seasons"))
    ok_matches = L.outlines.where(F.size("errors") == 0).select("match_id", "guarded", "n_valid")
    snaps = L.headers.join(ok_matches.select("match_id"), "match_id", "left_semi")
    guarded = ok_matches.agg(F.coalesce(F.sum(F.when(F.col("guarded"), F.col("n_valid"))), F.lit(0)).cast("bigint").alias("skipped"))
    matches_row = counts("matches", snaps, ["match_id"], rejected("build_matches")).drop("skipped").join(
        with_name(guarded, "matches"), "table_name"
    ).select("table_name", "inserted", "modified", "skipped", "errors")
    apps = L.candidates.where(F.size("errors") == 0).dropDuplicates(["seq", "player_id", "match_id"])
    ps = counts("player_stats", apps, ["player_id", "match_id"], rejected("build_player_stats"))
    sides = M.team_sides(L.headers)
    teams_row = counts("teams", M.team_states(L.headers), ["team_id"], sides.where("id_bad"))
    return union_all([leagues, seasons, matches_row, ps, teams_row])


def table_counts(L: Landing) -> DataFrame:
    """Rows of each of the six stored data tables."""
    tables = {
        "leagues": L.leagues, "seasons": L.seasons, "matches": L.match_rows, "player_stats": L.player_stats,
        "teams": L.teams, "players": players.valid_profiles(players.build_profiles(L.player_stats)).where(F.size("errors") == 0),
    }
    return union_all([df.agg(F.count("*").alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows")
                      for t, df in tables.items()])


def source_counts(L: Landing) -> DataFrame:
    """Per parsed source file and measure: listing entries, catalog categories, season fixtures."""
    lst = landed.parse_listings(L.raw("day_listings")).where(F.size("errors") == 0)
    lg = lst.select("seq", F.explode("l.leagues").alias("lg"))
    valid_lg = lg.where(strict_id(F.col("lg.id")) >= 1)
    kept = valid_lg.select("seq", F.explode_outer("lg.matches").alias("m")).where(strict_id(F.col("m.id")) >= 1)
    listing = union_all([
        lst.select("seq", F.lit("league_entries").alias("measure"), F.size("l.leagues").cast("bigint").alias("n")),
        lst.select("seq").join(
            valid_lg.groupBy("seq").agg(F.sum(F.coalesce(F.size("lg.matches"), F.lit(0))).cast("bigint").alias("n")), "seq", "left"
        ).select("seq", F.lit("matches_under_valid_leagues").alias("measure"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")),
        lst.select("seq").join(kept.groupBy("seq").count(), "seq", "left").select(
            "seq", F.lit("matches_kept").alias("measure"), F.coalesce("count", F.lit(0)).cast("bigint").alias("n")),
    ]).withColumn("kind", F.lit("listing"))
    entries = L.catalog_entries.withColumn("league_id", strict_id(F.col("raw_id"))).where(F.col("league_id") >= 1)
    cats = entries.groupBy("seq", "branch").count().select(
        "seq", F.concat(F.lit("leagues_"), F.col("branch")).alias("measure"), F.col("count").cast("bigint").alias("n"))
    parsed_cat = landed.parse_catalog(L.raw("league_catalog")).where(F.size("errors") == 0)
    countries = parsed_cat.select("seq", F.size(F.filter(F.coalesce("c.countries", F.array()), lambda c: F.size(c["leagues"]) > 0))
                                  .cast("bigint").alias("n")).withColumn("measure", F.lit("countries_with_leagues"))
    catalog_rows = cats.unionByName(countries).withColumn("kind", F.lit("catalog"))
    seasons = L.parsed_seasons.where(F.size("errors") == 0)
    season_rows = union_all([
        seasons.select("seq", F.lit("seasons").alias("measure"), F.coalesce(F.size("s.allAvailableSeasons"), F.lit(0)).cast("bigint").alias("n")),
        seasons.select("seq", F.lit("fixtures").alias("measure"), F.coalesce(F.size("s.fixtures.allMatches"), F.lit(0)).cast("bigint").alias("n")),
    ]).withColumn("kind", F.lit("season"))
    return union_all([listing, catalog_rows, season_rows]).select("seq", "kind", "measure", "n")


# --- resetting -------------------------------------------------------------


def reset_state(L: Landing, store: Store, seasons: DataFrame | None = None, now: Column | None = None) -> DataFrame:
    """Forget the load state of the ``(league_id, season_id)`` rows of ``seasons``, or all of it.

    This appends reset events, which hide what came before from later loads (see
    :func:`ledger.since_reset`). The next backfill loads those seasons again. Data tables stay as they are.
    """
    event = ledger.STATE_RESET if seasons is None else ledger.SEASON_RESET
    rows = L.spark.createDataFrame([(None, None)], "league_id bigint, season_id string") if seasons is None else seasons.select(*ledger.SEASON).distinct()
    none = F.lit(None)
    events = rows.select(
        F.struct(*ledger.SEASON).alias("order"), (F.current_timestamp() if now is None else now).alias("event_time"), F.lit(event).alias("event"),
        *ledger.SEASON, none.cast("bigint").alias("match_id"), none.cast("bigint").alias("total_matches"), none.cast("string").alias("error"))
    return append_events(ledger_history(L, store), events, store)


def clear_data(store: Store, confirm: bool = False) -> None:
    """Replace the stored data tables by empty ones; needs ``confirm``. The load state stays."""
    if not confirm:
        raise ValueError("clearing all data tables needs confirm=True")
    for table in DATA_TABLES:
        if table in FACTS or is_complete(store.spark, store.path(table)):
            store.table(table).limit(0).write.mode("overwrite").parquet(store.path(table))


# --- ledger ----------------------------------------------------------------


LEDGER_SCHEMA = (
    "seq bigint, event_time timestamp, event string, league_id bigint, season_id string, "
    "match_id bigint, total_matches bigint, error string"
)


def ledger_history(L: Landing, store: Store) -> DataFrame:
    """The landed ledger plus the events this store's loads appended."""
    landed_events = L.raw("ledger").select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")])
    appended = read_or_empty(L.spark, store.path("ledger"), landed_events.schema)
    return landed_events.unionByName(appended)


def append_events(history: DataFrame, events: DataFrame, store: Store) -> DataFrame:
    """Append events after the newest seq, in the order of ``order``.

    ``events`` carries an ``order`` struct; the global sort is range
    partitioned and the ids it gets increase with it, so no single task holds
    all events.
    """
    base = history.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    ordered = events.orderBy("order").withColumn("_id", F.monotonically_increasing_id())
    out = ordered.select(
        (F.lit(base) + 1 + F.col("_id")).alias("seq"), "event_time", "event", "league_id", "season_id",
        "match_id", "total_matches", "error",
    )
    staged = stage(out, "ledger")
    staged.write.mode("append").parquet(store.path("ledger"))
    return staged


# --- backfill --------------------------------------------------------------


def season_groups(run: DataFrame, work: DataFrame, group_matches: int) -> DataFrame:
    """The seasons of ``run`` dealt to numbered groups of about ``group_matches`` matches to load.

    One row per league season is ranked here, a few thousand in all.
    """
    each = run.join(work.groupBy(*ledger.SEASON).count(), ledger.SEASON, "left")
    before = F.coalesce(F.sum(F.coalesce("count", F.lit(0))).over(Window.orderBy(*ledger.SEASON).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return each.select(*ledger.SEASON, F.floor(before / group_matches).alias("number"))


def load_events(group: DataFrame, seasons: DataFrame, outcome: DataFrame, open_seasons: DataFrame, now: Column) -> DataFrame:
    """Ledger events of one group: each season's start, its matches, and its finish unless it is in ``open_seasons``."""
    def event(rows: DataFrame, phase: int, name: Column, **known: Column) -> DataFrame:
        match = known.get("match_id", F.lit(None).cast("bigint"))
        return rows.select(
            F.struct(*ledger.SEASON, F.lit(phase).alias("phase"), F.coalesce(match, F.lit(0)).alias("m")).alias("order"),
            now.alias("event_time"), name.alias("event"), *ledger.SEASON, match.alias("match_id"),
            known.get("total_matches", F.lit(None).cast("bigint")).alias("total_matches"), known.get("error", F.lit(None).cast("string")).alias("error"))

    started = group.join(seasons.select(*ledger.SEASON, "total_matches"), ledger.SEASON, "left")
    tried = outcome.where(F.col("outcome") != "outstanding")
    kind = F.when(F.col("outcome") == "processed", F.lit("match_processed")).otherwise(F.lit("match_failed"))
    return union_all([
        event(started, 0, F.lit("season_started"), total_matches=F.col("total_matches")),
        event(tried, 1, kind, match_id=F.col("match_id"), error=F.col("error")),
        event(group.join(open_seasons, ledger.SEASON, "left_anti"), 2, F.lit("season_finished")),
    ])


def backfill(spark: SparkSession, root: str, store_root: str, lists=("all",), skip=(), league_limit: int | None = None,
             force: bool = False, retry_only: bool = False, build_players: bool = True, appearances: bool = True,
             group_matches: int = 50_000, max_groups: int | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Resumable historical load from the catalog to the stored tables and profiles.

    Chooses leagues and plans every known season against the load state. The seasons to load are a
    queue, worked off in groups of about ``group_matches`` matches: the group's match bodies are parsed
    and merged without the empty-payload guard, then its ledger events are appended. A run that stops
    resumes with the groups that are left; ``max_groups`` ends one early on purpose.

    A match with no accepted snapshot or rejected by validation fails and is tried again by the next run; an
    unfinished one is stored but stays outstanding, and its season gets no finish event. Every write is a keyed
    merge, so a run stopped at any point and run again leaves the same tables. Without ``appearances`` the flat
    appearances table is not written, nor the profiles made from it.
    """
    L = Landing(spark, root, as_of=as_of, guard=False)
    store = Store(spark, store_root)
    history = stage(ledger.since_reset(ledger_history(L, store)), "history")
    chosen = catalog.select_leagues(L.catalog_entries, lists, skip, league_limit)
    L.fixtures = stage(L.fixtures, "fixtures")
    seasons = stage(L.seasons.join(chosen.select("league_id"), "league_id", "left_semi"), "seasons")
    plan = stage(ledger.plan_seasons(seasons, L.fixtures, history, force), "plan")
    run = plan.where(F.col("decision") != "skip").select(*ledger.SEASON)
    mode = "force" if force and not retry_only else ("retry_only" if retry_only else "retry")
    fixtures = L.fixtures.join(run, ledger.SEASON, "left_semi")
    work = stage(ledger.unprocessed_matches(fixtures, history, mode), "work")

    upsert_leagues(L, store, L.as_of)
    upsert_seasons(L, store, L.as_of)
    store.add_rejects(L.source_rejects())

    queue = stage(season_groups(run, work, group_matches), "queue")
    numbers = sorted(r.number for r in queue.select("number").distinct().collect())
    context = stage(M.fixture_context(L.fixtures), "context")
    outcomes = []
    for number in numbers[:max_groups]:
        group = queue.where(F.col("number") == number).select(*ledger.SEASON)
        todo = work.join(group, ledger.SEASON, "left_semi")
        snaps = L.snapshots_of(stage(todo.select("match_id").distinct(), "chosen"))
        merged = store.merge_snapshots(snaps, context, L.as_of, guard=False, appearances=appearances, now=L.as_of)
        outcome = stage(todo.join(merged, "match_id", "left").select(
            *ledger.SEASON, "match_id",
            F.when(F.col("errors").isNull() | (F.size("errors") > 0), F.lit("failed"))
            .when(~F.col("finished"), F.lit("outstanding")).otherwise(F.lit("processed")).alias("outcome"),
            F.when(F.col("errors").isNull(), F.lit("no accepted snapshot"))
            .when(F.size("errors") > 0, F.concat(F.lit("rejected: "), F.array_join("errors", "; "))).alias("error"),
        ), "outcome")
        # A season finishes when every fixture was tried; one with failures is then partially completed.
        before = history.join(group, ledger.SEASON, "left_semi").where("match_id is not null").select(*ledger.SEASON, "match_id")
        tried = before.unionByName(outcome.where(F.col("outcome") != "outstanding").select(*ledger.SEASON, "match_id"))
        left = fixtures.join(group, ledger.SEASON, "left_semi").select(*ledger.SEASON, "match_id").join(tried, [*ledger.SEASON, "match_id"], "left_anti")
        unfinished = left.select(*ledger.SEASON).unionByName(outcome.where(F.col("outcome") == "outstanding").select(*ledger.SEASON)).distinct()
        append_events(ledger_history(L, store), load_events(group, seasons, outcome, unfinished, L.as_of), store)
        outcomes.append(outcome)

    if build_players and appearances:
        write_profiles(store, store.player_stats(), L.leagues, L.as_of)

    per_season = union_all(outcomes or [work.limit(0).select(*ledger.SEASON, F.lit("").alias("outcome"))]).groupBy(*ledger.SEASON).agg(
        F.count_if(F.col("outcome") == "processed").alias("processed"), F.count_if(F.col("outcome") == "failed").alias("failed"))
    fixture_counts = L.fixtures.select(*ledger.SEASON, "match_id").distinct().groupBy(*ledger.SEASON).count()
    return plan.select(*ledger.SEASON).join(per_season, ledger.SEASON, "left").join(fixture_counts, ledger.SEASON, "left").select(
        *ledger.SEASON,
        F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
        (F.coalesce("count", F.lit(0)) - F.coalesce("processed", F.lit(0)) - F.coalesce("failed", F.lit(0))).cast("bigint").alias("skipped"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
    )


# --- daily load ------------------------------------------------------------


class LoadFailed(RuntimeError):
    """More matches of a daily run failed than were loaded."""


def daily_load(spark: SparkSession, root: str, store_root: str, date: dt.date | None = None,
               days_back: int | None = None, league_ids=(), finished_only: bool = False,
               started_only: bool = False, match_limit: int | None = None, force: bool = False,
               as_of: dt.datetime | None = None) -> DataFrame:
    """Load one listing date with the empty-payload guard (off under ``force``).

    The date is ``date``, else ``as_of - days_back``, else the newest listing
    date. Returns one row per listed match: ``processed``; ``skipped`` with
    reason ``not_finished``, ``not_started`` or ``limit``; or ``failed`` with
    the error cut to 100 characters. Profiles are not rebuilt. When more matches failed
    than were processed, the tables stay written and the run raises :class:`LoadFailed`.
    """
    L = Landing(spark, root, as_of=as_of, guard=not force)
    store = Store(spark, store_root)
    listed = listings.flatten_listings(landed.parse_listings(L.raw("day_listings")), league_ids)
    if date is not None:
        day = listed.where(F.col("listing_date") == F.lit(date))
    elif days_back is not None:
        day = listed.where(F.col("listing_date") == F.date_sub(F.to_date(L.as_of), days_back))
    else:
        day = listed.join(F.broadcast(listed.agg(F.max("listing_date").alias("listing_date"))), "listing_date")
    plan = stage(listings.plan_daily(day, finished_only, started_only, match_limit), "daily-plan")
    snaps = L.snapshots_of(plan.where("chosen"))
    merged = stage(store.merge_snapshots(snaps, M.fixture_context(L.fixtures), L.as_of, guard=not force, now=F.current_timestamp()), "daily-merged")
    report = stage(daily_outcomes(plan, merged).select("match_id", "outcome", "reason"), "daily-report")
    counts = run_summary(report).first()
    if counts["run_failed"]:
        raise LoadFailed(f"{counts['failed']} matches failed and {counts['processed']} were processed")
    return report


def daily_outcomes(planned: DataFrame, merged: DataFrame) -> DataFrame:
    """Planned matches with their ``outcome`` and its ``reason``: why a match was skipped, or the error cut to 100 characters.

    ``merged`` holds the merged matches with the rules they broke.
    """
    rows = planned.join(merged.select("match_id", "errors"), "match_id", "left")
    skipped = F.col("reason").isNotNull()
    error = F.when(F.col("errors").isNull(), F.lit("no accepted snapshot")).when(
        F.size("errors") > 0, F.concat(F.lit("rejected: "), F.array_join("errors", "; ")))
    outcome = F.when(skipped, F.lit("skipped")).when(error.isNotNull(), F.lit("failed")).otherwise(F.lit("processed"))
    return rows.withColumn("outcome", outcome).withColumn("reason", F.coalesce("reason", F.substring(error, 1, 100))).drop("errors")


def run_report(outcomes: DataFrame) -> DataFrame:
    """One row per listing date with its counts per outcome, and whether the run counts as failed."""
    count = lambda kind: F.count_if(F.col("outcome") == kind).alias(kind)
    counts = outcomes.groupBy("listing_date").agg(F.count("*").alias("total_matches"), *map(count, ("processed", "skipped", "failed")))
    return counts.withColumn("run_failed", F.col("failed") > F.col("processed"))


def skip_counts(outcomes: DataFrame) -> DataFrame:
    """Skipped matches per listing date and reason."""
    return outcomes.where("outcome = 'skipped'").groupBy("listing_date", "reason").count().withColumnRenamed("count", "matches")


def failures(outcomes: DataFrame) -> DataFrame:
    """Failed matches with the name of their league and the error."""
    return outcomes.where("outcome = 'failed'").select("listing_date", "match_id", "league_name", F.col("reason").alias("error"))


def run_summary(report: DataFrame) -> DataFrame:
    """Counts per outcome and skip reason of a daily load, and whether the run failed."""
    totals = report.agg(
        F.count_if(F.col("outcome") == "processed").alias("processed"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    return totals.withColumn("run_failed", F.col("failed") > F.col("processed"))


# DuckDB statement that states the same result as table_counts.
TABLE_COUNTS_SQL = (
    r"""
SELECT 'leagues' AS table_name, count(*) AS n_rows FROM (""" + FLATTEN_LEAGUES_SQL + r""")
UNION ALL SELECT 'seasons', count(*) FROM (""" + BUILD_SEASONS_SQL + r""")
UNION ALL SELECT 'matches', count(*) FROM (""" + BUILD_MATCHES_SQL + r""")
UNION ALL SELECT 'player_stats', count(*) FROM (""" + UPSERT_PLAYER_STATS_SQL + r""")
UNION ALL SELECT 'teams', count(*) FROM (""" + DERIVE_TEAMS_SQL + r""")
UNION ALL SELECT 'players', count(DISTINCT player_id) FROM (""" + UPSERT_PLAYER_STATS_SQL + r""")
"""
)

# DuckDB statement that states the load state left after resetting the season
# whose load started last: the ledger fold over the remaining events.
RESET_ROWS_SQL = LEDGER_STATE_SQL.replace("WITH ev AS (SELECT * FROM ledger),", """WITH last_started AS (
  SELECT league_id, season_id FROM ledger WHERE event = 'season_started' ORDER BY seq DESC LIMIT 1),
ev AS (
  SELECT l.* FROM ledger l
  WHERE NOT EXISTS (SELECT 1 FROM last_started s WHERE s.league_id = l.league_id AND s.season_id = l.season_id)),""")


# DuckDB statement that states the same result as source_counts.
SOURCE_COUNTS_SQL = (
    "WITH listing AS (" + _LISTING_CTES + r"""
SELECT c.seq, 'listing' AS kind, 'league_entries' AS measure, CAST(json_array_length(c.body, '$.leagues') AS BIGINT) AS n FROM caps c
UNION ALL
SELECT c.seq, 'listing', 'matches_under_valid_leagues',
  CAST(coalesce((SELECT sum(CASE WHEN json_type(s.lg, '$.matches') = 'ARRAY' THEN json_array_length(s.lg, '$.matches') ELSE 0 END)
                 FROM strict_lg s WHERE s.seq = c.seq AND s.league_id >= 1), 0) AS BIGINT) FROM caps c
UNION ALL
SELECT c.seq, 'listing', 'matches_kept', CAST((SELECT count(*) FROM rows r WHERE r.seq = c.seq AND r.match_id >= 1) AS BIGINT) FROM caps c"""
    + "),\ncatalog_rows AS (" + CATALOG_CTES_SQL + r"""
SELECT seq, 'catalog' AS kind, 'leagues_' || branch AS measure, count(*) AS n FROM entries WHERE league_id >= 1 GROUP BY ALL
UNION ALL
SELECT seq, 'catalog', 'countries_with_leagues',
  CAST((SELECT count(*) FROM country_groups g WHERE g.seq = cat.seq AND json_array_length(g.grp, '$.leagues') > 0) AS BIGINT) FROM cat"""
    + "),\nseason_rows AS (" + _SEASON_CTES + r"""
SELECT seq, 'season' AS kind, 'seasons' AS measure, CAST(coalesce(json_array_length(body, '$.allAvailableSeasons'), 0) AS BIGINT) AS n FROM parsed
UNION ALL
SELECT seq, 'season', 'fixtures', CAST(coalesce(json_array_length(body, '$.fixtures.allMatches'), 0) AS BIGINT) FROM parsed)
SELECT seq, kind, measure, n FROM listing
UNION ALL SELECT * FROM catalog_rows
UNION ALL SELECT * FROM season_rows
"""
)

# DuckDB statement that states what two merges of the newest catalog leave in
# an empty leagues table: each valid league with its season count and the
# season matching the first entry of its newest available list.
UPSERT_LEAGUES_SQL = (
    "WITH leagues AS (" + FLATTEN_LEAGUES_SQL + "),\nseasons AS (" + BUILD_SEASONS_SQL + "),\ncurrent AS (" + LATEST_SEASONS_SQL
    + r"""
)
SELECT l.league_id, l.name, l.category, l.country_code, CAST(count(s.season_id) AS INTEGER) AS n_seasons,
  max(CASE WHEN s.season_id = c.season_id THEN s.season_id END) AS current_season_id
FROM leagues l
LEFT JOIN (SELECT DISTINCT league_id, season_id FROM seasons) s ON s.league_id = l.league_id
LEFT JOIN (SELECT league_id, season_id FROM current WHERE pos = 0) c ON c.league_id = l.league_id
GROUP BY ALL
"""
)
