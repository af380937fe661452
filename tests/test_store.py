"""Keyed merges into the store: batch splits, replays, moves between partitions, streams."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from matchframe.operators import matches as M
from matchframe.plans.landing import Landing
from matchframe.sinks.store import Store
from matchframe.streaming.matches import stream_matches
from tests.conftest import data_dir, land, payload_rows, player, snapshot


def _rows(df):
    return collections.Counter(map(repr, df.collect()))


def _stored(spark, store, L):
    m = store.matches(L.merged).select(*M.MATCH_COLUMNS, "player_stats")
    like = M.appearance_rows(M.combine_appearances(
        L.candidates.select("match_id", "player_id", "seq", "pos", *M.APPEARANCE_FIELDS)), L.merged)
    p = store.player_stats(like)
    t = spark.read.parquet(store.path("teams")).select("team_id", "name")
    return _rows(m), _rows(p), _rows(t)


def _expected(L):
    return _rows(L.matches.select(*M.MATCH_COLUMNS, "player_stats")), _rows(L.player_stats), _rows(L.teams)


def test_batches_in_any_order_and_replays_give_the_batch_tables(spark, workdir):
    L = Landing(spark, os.path.join(data_dir(), "sf0.001"))
    ctx = M.fixture_context(L.fixtures)
    snaps = L.snapshots
    seqs = sorted(r.seq for r in snaps.select("seq").distinct().collect())
    cut = seqs[len(seqs) // 2]
    store = Store(spark, os.path.join(workdir, "store"))
    store.merge_snapshots(snaps.where(F.col("seq") >= cut), ctx, L.as_of).count()
    store.merge_snapshots(snaps.where(F.col("seq") < cut), ctx, L.as_of).count()
    store.merge_snapshots(snaps.where(F.col("seq") < cut), ctx, L.as_of).count()
    assert _stored(spark, store, L) == _expected(L)


def test_a_match_that_changes_season_moves_and_leaves_no_copy(spark, workdir):
    early = snapshot(100, [player(10, "Ann", 1)], kickoff="2023-01-05T12:00:00Z", finished=False)
    late = snapshot(100, [player(10, "Ann", 1, goals=1)], kickoff="2024-09-05T12:00:00Z")
    root1 = land(spark, os.path.join(workdir, "a"), match_payloads=payload_rows([(1, "api", early)]))
    root2 = land(spark, os.path.join(workdir, "b"), match_payloads=payload_rows([(2, "api", late)]))
    store = Store(spark, os.path.join(workdir, "store"))
    for root in (root1, root2):
        L = Landing(spark, root)
        store.merge_snapshots(L.snapshots, M.fixture_context(L.fixtures), L.as_of).count()
    m = store.matches(L.merged).collect()
    assert [(r.match_id, r.league_season_key, r.finished) for r in m] == [(100, "47_2024-2025", True)]
    like = M.appearance_rows(M.combine_appearances(
        L.candidates.select("match_id", "player_id", "seq", "pos", *M.APPEARANCE_FIELDS)), L.merged)
    ps = store.player_stats(like).collect()
    assert [(r.player_id, r.season_id, r.goals) for r in ps] == [(10, "2024-2025", 1)]


def test_stream_in_several_files_equals_the_batch_load(spark, workdir):
    src = os.path.join(data_dir(), "sf0.001")
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    for table in ("match_payloads", "match_pages"):
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        step = max(1, t.num_rows // 3 + 1)
        for i, start in enumerate(range(0, t.num_rows, step)):
            pq.write_table(t.slice(start, step), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    L = Landing(spark, src)
    store_root = os.path.join(workdir, "store")
    stream_matches(spark, folder, src, store_root, L.as_of_value, max_files=1).awaitTermination()
    # A restart finds nothing new and changes nothing.
    stream_matches(spark, folder, src, store_root, L.as_of_value, max_files=1).awaitTermination()
    assert _stored(spark, Store(spark, store_root), L) == _expected(L)


def test_rewrite_reads_only_touched_partitions(spark, workdir):
    import contextlib
    import io

    from matchframe.sinks.tables import in_partitions

    path = os.path.join(workdir, "t")
    spark.createDataFrame([(1, 47, "2024-2025"), (2, 48, "2024"), (3, None, None)],
                          "match_id bigint, league_id bigint, season_id string").write.partitionBy("league_id", "season_id").parquet(path)
    df = spark.read.schema("match_id bigint, league_id bigint, season_id string").parquet(path)
    q = df.where(in_partitions(["league_id", "season_id"], [(47, "2024-2025"), (None, None)]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        q.explain()
    assert "PartitionFilters: [concat_ws" in out.getvalue()
    assert sorted(r.match_id for r in q.collect()) == [1, 3]
