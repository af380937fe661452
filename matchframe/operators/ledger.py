"""The load ledger: an append-only event table folded into per-season state.

Events: ``season_started``, ``match_processed``, ``match_failed``,
``season_finished`` and ``season_failed``, ordered by ``seq``. The fold never
loops over events: every piece of state is an order-aware aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.catalog import BUILD_SEASONS_SQL, SEASON_FIXTURES_SQL
from matchframe.operators.matches import MATCH_HEADERS_SQL
from matchframe.sources.landed import table_seq

SEASON = ["league_id", "season_id"]
STATUS_EVENTS = ("season_started", "season_finished", "season_failed")
MATCH_EVENTS = ("match_processed", "match_failed")
UNKNOWN_ERROR = "Unknown error"


SEASON_RESET, STATE_RESET = "season_reset", "state_reset"


def since_reset(ledger: DataFrame) -> DataFrame:
    """The events that still count: those after the newest reset of their season and of the whole state.

    Resets are events themselves, so everything before them stays readable.
    """
    resets = ledger.where(F.col("event").isin(SEASON_RESET, STATE_RESET))
    everything = resets.where(F.col("event") == STATE_RESET).agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("_all"))
    seasons = resets.where(F.col("event") == SEASON_RESET).groupBy(*SEASON).agg(F.max("seq").alias("_own"))
    left = ledger.join(seasons, SEASON, "left").join(F.broadcast(everything))
    counted = ~F.col("event").isin(SEASON_RESET, STATE_RESET) & (F.col("seq") > F.greatest("_all", F.coalesce("_own", F.lit(-1))))
    return left.where(counted).select(*ledger.columns)


def match_state(ledger: DataFrame) -> DataFrame:
    """Per league, season and match: ever processed, and the open failure if any.

    A success clears the failure before it; a failure replaces the one before
    it and leaves the processed set alone.
    """
    m = ledger.where(F.col("event").isin(*MATCH_EVENTS) & F.col("match_id").isNotNull())
    s = m.groupBy(*SEASON, "match_id").agg(
        F.bool_or(F.col("event") == "match_processed").alias("processed"),
        F.max_by(F.struct("event", "error", "event_time"), "seq").alias("last"),
    )
    return s.select(
        *SEASON, "match_id", "processed",
        (F.col("last.event") == "match_failed").alias("open_failure"),
        F.when(F.col("last.event") == "match_failed", F.coalesce("last.error", F.lit(UNKNOWN_ERROR))).alias("error"),
        F.when(F.col("last.event") == "match_failed", F.col("last.event_time")).alias("failed_at"),
    )


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One state row per league season."""
    per_season = ledger.groupBy(*SEASON).agg(
        F.max_by(F.struct("seq", "event", "event_time", "error"), F.when(F.col("event").isin(*STATUS_EVENTS), F.col("seq"))).alias("st"),
        F.max_by("total_matches", F.when(F.col("event") == "season_started", F.col("seq"))).alias("total_matches"),
        F.min_by("event_time", F.when(F.col("event") == "season_started", F.col("seq"))).alias("started_at"),
        F.max_by("event_time", F.when(F.col("event") == "season_finished", F.col("seq"))).alias("completed_at"),
        F.max_by("event_time", "seq").alias("last_updated"),
    )
    # Failures still open when the season was last finished decide between
    # completed and partially completed; later match events do not.
    m = ledger.where(F.col("event").isin(*MATCH_EVENTS) & F.col("match_id").isNotNull())
    at_finish = (
        m.join(per_season.select(*SEASON, F.col("st.seq").alias("status_seq")), SEASON)
        .where(F.col("seq") < F.col("status_seq"))
        .groupBy(*SEASON, "match_id").agg(F.max_by("event", "seq").alias("last_event"))
        .groupBy(*SEASON).agg(F.count_if(F.col("last_event") == "match_failed").alias("open_at_status"))
    )
    now = match_state(ledger).groupBy(*SEASON).agg(
        F.count_if("processed").alias("n_processed"),
        F.count_if("open_failure").alias("n_failed"),
    )
    ev = F.col("st.event")
    status = (
        F.when(ev == "season_started", F.lit("in_progress"))
        .when(ev == "season_failed", F.lit("failed"))
        .when((ev == "season_finished") & (F.coalesce("open_at_status", F.lit(0)) > 0), F.lit("partially_completed"))
        .when(ev == "season_finished", F.lit("completed"))
        .otherwise(F.lit("pending"))
    )
    return (
        per_season.join(at_finish, SEASON, "left").join(now, SEASON, "left")
        .select(
            *SEASON, status.alias("status"), "total_matches",
            F.coalesce("n_processed", F.lit(0)).alias("n_processed"),
            F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
            "started_at", "completed_at", "last_updated",
            F.when(ev == "season_failed", F.coalesce(F.col("st.error"), F.lit(UNKNOWN_ERROR))).alias("error"),
        )
    )


def season_states(state: DataFrame, statuses=None) -> DataFrame:
    """State rows with one of ``statuses``; ``pending`` statuses are all but completed."""
    if statuses == "pending":
        statuses = ("pending", "in_progress", "partially_completed", "failed")
    return state if statuses is None else state.where(F.col("status").isin(*statuses))


STATE_COLUMNS = [
    "league_id", "season_id", "status", "total_matches", "n_processed", "n_failed",
    "started_at", "completed_at", "last_updated",
]


def progress_summary(state: DataFrame) -> DataFrame:
    """Seasons per status, plus an overall row with a null status."""
    return state.rollup("status").agg(
        F.count("*").alias("seasons"),
        F.coalesce(F.sum("total_matches"), F.lit(0)).cast("bigint").alias("total_matches"),
        F.coalesce(F.sum("n_processed"), F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce(F.sum("n_failed"), F.lit(0)).cast("bigint").alias("failed"),
    )


def failed_matches(ledger: DataFrame, league_id: int | None = None) -> DataFrame:
    """One row per open match failure."""
    s = match_state(ledger).where("open_failure")
    if league_id is not None:
        s = s.where(F.col("league_id") == league_id)
    return s.select(*SEASON, "match_id", "error", "failed_at")


def audit_loads(fixtures: DataFrame, ledger: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches on which fixtures, load state and stored matches disagree, with what is wrong.

    ``lost``: loaded but not stored; ``missing``: finished by its fixture but not stored;
    ``stale_failure``: still marked failed though stored and finished; ``no_appearances``:
    stored and finished without players. All sources meet in one grouping by match.
    """
    flags = ["listed", "over", "processed", "failed", "stored", "finished", "empty"]

    def marked(df: DataFrame, **known: Column) -> DataFrame:
        return df.select("match_id", *[known.get(f, F.lit(False)).alias(f) for f in flags])

    done = F.coalesce("finished", F.lit(False))
    rows = (
        marked(fixtures, listed=F.lit(True), over=done)
        .unionByName(marked(match_state(ledger), processed=F.col("processed"), failed=F.col("open_failure")))
        .unionByName(marked(matches, stored=F.lit(True), finished=done, empty=F.col("n_appearances") == 0))
    )
    each = rows.where("match_id is not null").groupBy("match_id").agg(*[F.bool_or(f).alias(f) for f in flags])
    rules = {
        "lost": "processed and not stored",
        "missing": "over and not stored",
        "no_appearances": "finished and empty",
        "stale_failure": "failed and finished",
    }
    problems = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]))
    return each.select("match_id", "listed", "processed", "failed", "stored", problems.alias("problems")).where(F.size("problems") > 0)


def unprocessed_matches(fixtures: DataFrame, ledger: DataFrame, mode: str = "resume") -> DataFrame:
    """Work list of fixtures by ``mode``.

    ``resume`` keeps those never processed, ``retry_only`` those with an open failure, ``retry``
    both (a match may fail after it was processed once) and ``force`` all.
    """
    fx = fixtures.select(*SEASON, "match_id").distinct()
    st = match_state(ledger).select(*SEASON, "match_id", "processed", "open_failure")
    j = fx.join(st, [*SEASON, "match_id"], "left")
    processed = F.coalesce("processed", F.lit(False))
    failed = F.coalesce("open_failure", F.lit(False))
    reason = F.when(failed, F.lit("failed")).when(processed, F.lit("done")).otherwise(F.lit("untried"))
    if mode == "retry_only":
        j = j.where(failed)
    elif mode == "retry":
        j = j.where(failed | ~processed)
    elif mode == "resume":
        j = j.where(~processed)
    elif mode != "force":
        raise ValueError(f"unknown mode {mode!r}")
    return j.select(*SEASON, "match_id", reason.alias("reason"))


def plan_seasons(seasons: DataFrame, fixtures: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """For every known season: process, retry failures, or skip; and how many matches that covers."""
    st = ledger_state(ledger).select(*SEASON, "status", "n_failed")
    todo = unprocessed_matches(fixtures, ledger, "force" if force else "resume").groupBy(*SEASON).agg(F.count("*").alias("n_todo"))
    again = unprocessed_matches(fixtures, ledger, "retry").groupBy(*SEASON).agg(F.count("*").alias("n_again"))
    j = seasons.select(*SEASON).join(st, SEASON, "left").join(todo, SEASON, "left").join(again, SEASON, "left")
    status, has_fail = F.col("status"), F.coalesce(F.col("n_failed"), F.lit(0)) > 0
    decision = (
        F.when(F.lit(force) | status.isNull() | status.isin("pending", "failed"), F.lit("process"))
        .when(status == "completed", F.lit("skip"))
        .when(status == "partially_completed", F.when(has_fail, F.lit("retry")).otherwise(F.lit("skip")))
        .when(status == "in_progress", F.when(has_fail, F.lit("retry")).otherwise(F.lit("process")))
        .otherwise(F.lit("process"))
    )
    n_work = F.when(decision == "skip", F.lit(0)).when(decision == "retry", F.coalesce("n_again", F.lit(0))).otherwise(F.coalesce("n_todo", F.lit(0))).cast("bigint")
    return j.select(*SEASON, "status", decision.alias("decision"), n_work.alias("n_work"))


def source_rank() -> Column:
    """Page over API over capture."""
    return F.when(F.col("source") == "page", 3).when(F.col("source") == "api", 2).when(F.col("source") == "capture", 1).otherwise(0)


def resolve_payloads(work: DataFrame, snapshot_index: DataFrame) -> DataFrame:
    """Per work-list match, the newest accepted snapshot of the best source present.

    ``snapshot_index`` holds ``(match_id, source, seq)`` of accepted snapshots.
    Matches without one appear with a null source.
    """
    best = snapshot_index.groupBy("match_id").agg(
        F.max_by(F.struct("source", "seq"), F.struct(source_rank(), F.col("seq"))).alias("b")
    )
    ids = work.select("match_id").distinct()
    return ids.join(best, "match_id", "left").select("match_id", F.col("b.source").alias("source"), table_seq(F.col("b.seq")).alias("seq"))


# DuckDB statements over the landed ``ledger`` table that state the same
# results as ledger_state, failed_matches and progress_summary; the tests
# compare the DataFrame jobs with them.
LEDGER_STATE_SQL = """
WITH ev AS (SELECT * FROM ledger),
seasons AS (SELECT DISTINCT league_id, season_id FROM ev),
st AS (
  SELECT league_id, season_id, arg_max(event, seq) AS last_status, max(seq) AS status_seq
  FROM ev WHERE event IN ('season_started', 'season_finished', 'season_failed') GROUP BY 1, 2),
tot AS (
  SELECT league_id, season_id, arg_max(total_matches, seq) AS total_matches, arg_min(event_time, seq) AS started_at
  FROM ev WHERE event = 'season_started' GROUP BY 1, 2),
fin AS (
  SELECT league_id, season_id, arg_max(event_time, seq) AS completed_at
  FROM ev WHERE event = 'season_finished' GROUP BY 1, 2),
upd AS (SELECT league_id, season_id, arg_max(event_time, seq) AS last_updated FROM ev GROUP BY 1, 2),
m AS (
  SELECT league_id, season_id, match_id, bool_or(event = 'match_processed') AS processed,
         arg_max(event, seq) AS last_event
  FROM ev WHERE event IN ('match_processed', 'match_failed') AND match_id IS NOT NULL GROUP BY 1, 2, 3),
cur AS (
  SELECT league_id, season_id, count(*) FILTER (WHERE processed) AS n_processed,
         count(*) FILTER (WHERE last_event = 'match_failed') AS n_failed
  FROM m GROUP BY 1, 2),
before_status AS (
  SELECT e.league_id, e.season_id, e.match_id, arg_max(e.event, e.seq) AS last_event
  FROM ev e JOIN st ON e.league_id = st.league_id AND e.season_id = st.season_id
  WHERE e.event IN ('match_processed', 'match_failed') AND e.match_id IS NOT NULL AND e.seq < st.status_seq
  GROUP BY 1, 2, 3),
open_at_status AS (
  SELECT league_id, season_id, count(*) FILTER (WHERE last_event = 'match_failed') AS n_open
  FROM before_status GROUP BY 1, 2)
SELECT s.league_id, s.season_id,
  CASE WHEN st.last_status = 'season_started' THEN 'in_progress'
       WHEN st.last_status = 'season_failed' THEN 'failed'
       WHEN st.last_status = 'season_finished' AND coalesce(o.n_open, 0) > 0 THEN 'partially_completed'
       WHEN st.last_status = 'season_finished' THEN 'completed'
       ELSE 'pending' END AS status,
  tot.total_matches, coalesce(cur.n_processed, 0) AS n_processed, coalesce(cur.n_failed, 0) AS n_failed,
  tot.started_at, fin.completed_at, upd.last_updated
FROM seasons s
LEFT JOIN st USING (league_id, season_id)
LEFT JOIN tot USING (league_id, season_id)
LEFT JOIN fin USING (league_id, season_id)
LEFT JOIN upd USING (league_id, season_id)
LEFT JOIN cur USING (league_id, season_id)
LEFT JOIN open_at_status o USING (league_id, season_id)
"""

FAILED_MATCHES_SQL = """
WITH ranked AS (
  SELECT league_id, season_id, match_id, event, error, event_time,
         row_number() OVER (PARTITION BY league_id, season_id, match_id ORDER BY seq DESC) AS rn
  FROM ledger WHERE event IN ('match_processed', 'match_failed') AND match_id IS NOT NULL)
SELECT league_id, season_id, match_id, coalesce(error, 'Unknown error') AS error, event_time AS failed_at
FROM ranked WHERE rn = 1 AND event = 'match_failed'
"""

PROGRESS_SUMMARY_SQL = f"""
SELECT status, count(*) AS seasons, coalesce(sum(total_matches), 0) AS total_matches,
       coalesce(sum(n_processed), 0) AS processed, coalesce(sum(n_failed), 0) AS failed
FROM ({LEDGER_STATE_SQL}) GROUP BY ROLLUP (status)
"""

# DuckDB statements over the landed ``season_payloads`` and ``ledger`` tables
# that state the same results as unprocessed_matches (resume mode) and
# plan_seasons.
_MATCH_STATE_SQL = """
  SELECT league_id, season_id, match_id, bool_or(event = 'match_processed') AS processed,
         arg_max(event, seq) = 'match_failed' AS open_failure
  FROM ledger WHERE event IN ('match_processed', 'match_failed') AND match_id IS NOT NULL GROUP BY ALL"""

UNPROCESSED_MATCHES_SQL = f"""
WITH fx AS (SELECT DISTINCT league_id, season_id, match_id FROM ({SEASON_FIXTURES_SQL})),
st AS ({_MATCH_STATE_SQL})
SELECT fx.league_id, fx.season_id, fx.match_id,
  CASE WHEN coalesce(st.open_failure, false) THEN 'failed' WHEN coalesce(st.processed, false) THEN 'done' ELSE 'untried' END AS reason
FROM fx LEFT JOIN st ON fx.league_id = st.league_id AND fx.season_id = st.season_id AND fx.match_id = st.match_id
WHERE NOT coalesce(st.processed, false)
"""

PLAN_SEASONS_SQL = f"""
WITH seasons AS (SELECT league_id, season_id FROM ({BUILD_SEASONS_SQL})),
state AS ({LEDGER_STATE_SQL}),
todo AS (SELECT league_id, season_id, count(*) AS n_todo FROM ({UNPROCESSED_MATCHES_SQL}) GROUP BY ALL),
again AS (SELECT league_id, season_id, count(*) AS n_again FROM ({UNPROCESSED_MATCHES_SQL} OR st.open_failure) GROUP BY ALL),
decided AS (
  SELECT s.league_id, s.season_id, st.status,
    CASE WHEN st.status IS NULL OR st.status IN ('pending', 'failed') THEN 'process'
         WHEN st.status = 'completed' THEN 'skip'
         WHEN st.status = 'partially_completed' THEN CASE WHEN coalesce(st.n_failed, 0) > 0 THEN 'retry' ELSE 'skip' END
         WHEN st.status = 'in_progress' THEN CASE WHEN coalesce(st.n_failed, 0) > 0 THEN 'retry' ELSE 'process' END
         ELSE 'process' END AS decision,
    t.n_todo, a.n_again
  FROM seasons s
  LEFT JOIN state st ON s.league_id = st.league_id AND s.season_id = st.season_id
  LEFT JOIN todo t ON s.league_id = t.league_id AND s.season_id = t.season_id
  LEFT JOIN again a ON s.league_id = a.league_id AND s.season_id = a.season_id)
SELECT league_id, season_id, status, decision,
  CAST(CASE WHEN decision = 'skip' THEN 0 WHEN decision = 'retry' THEN coalesce(n_again, 0) ELSE coalesce(n_todo, 0) END AS BIGINT) AS n_work
FROM decided
"""

# DuckDB statement that states the same result as resolve_payloads over the
# resume work list.
RESOLVE_PAYLOADS_SQL = "WITH work AS (" + UNPROCESSED_MATCHES_SQL + "),\nheaders AS (" + MATCH_HEADERS_SQL + r"""),
best AS (
  SELECT match_id, source, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id
      ORDER BY CASE source WHEN 'page' THEN 3 WHEN 'api' THEN 2 WHEN 'capture' THEN 1 ELSE 0 END DESC, seq DESC) AS rn
    FROM headers) WHERE rn = 1)
SELECT w.match_id, b.source, b.seq FROM (SELECT DISTINCT match_id FROM work) w LEFT JOIN best b ON b.match_id = w.match_id
"""
