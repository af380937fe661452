"""Merge newly landed match snapshots and pages into the stored tables as they arrive.

The landed payload and page files are read as file streams. Each micro-batch
is parsed, filtered to accepted snapshots and merged into the store with the
same keyed merge as the batch loads. Because every stored row keeps the seq it
came from and a merge keeps the highest, a replayed micro-batch (after a
restart between the merge and the checkpoint commit) or a late file changes
nothing it should not: the final tables equal a single batch load of all the
input, whatever the split.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchframe.operators import catalog
from matchframe.operators import matches as M
from matchframe.operators.matches import MATCH_CTES_SQL
from matchframe.sinks.store import Store
from matchframe.sinks.tables import stage
from matchframe.sources import landed
from matchframe.sources.schemas import LANDED_PAGE, LANDED_PAYLOAD


def snapshot_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Accepted snapshots from the payload and page files landing in ``folder``.

    Payload files are named ``match_payloads*.parquet`` and page files
    ``match_pages*.parquet``; both streams are parsed into one snapshot shape.
    """
    def files(table: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{table}*.parquet")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return landed.as_utc(reader.parquet(folder))

    return landed.snapshots(files("match_payloads", LANDED_PAYLOAD), files("match_pages", LANDED_PAGE), fold=M.folded_content)


def stream_matches(spark: SparkSession, folder: str, season_root: str, store_root: str, as_of: dt.datetime,
                   guard: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the continuous merge and return the running query.

    ``season_root`` holds the season payloads that give matches their league
    and season; ``as_of`` dates matches without a kickoff. The checkpoint lives
    in the store, so a restarted query resumes where it stopped. The query runs
    with ``availableNow``: it consumes what has landed and stops; schedule it
    again (or use a processing-time trigger) to keep it running.
    """
    store = Store(spark, store_root)
    parsed = landed.parse_seasons(landed.load(spark, season_root, "season_payloads"))
    context = stage(M.fixture_context(catalog.season_fixtures(parsed)), "context")
    as_of_col = F.lit(as_of).cast("timestamp")

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        store.merge_snapshots(batch, context, as_of_col, guard, now=F.current_timestamp()).count()

    return (
        snapshot_stream(spark, folder, max_files).writeStream
        .foreachBatch(merge_batch)
        .option("checkpointLocation", os.path.join(store_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


# DuckDB statement that states the tables a stream over all landed files must
# end with: the stored matches' flags and appearance counts.
STREAM_MATCHES_SQL = MATCH_CTES_SQL + r"""
SELECT match_id, started, finished, n_appearances FROM stored_matches
"""
