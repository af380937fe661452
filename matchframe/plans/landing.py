"""The derived tables of one landing folder, built lazily and shared.

``Landing`` holds the lazy DataFrames that most queries start from: accepted
snapshots, merged matches, appearances and teams. Nothing is computed until a
query's result is consumed; building them here only fixes one plan per table so
that every query derives them the same way.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import catalog, matches, quality
from matchframe.session import use_utc
from matchframe.sinks.tables import stage
from matchframe.sources import landed


def stage_snapshots(snaps: DataFrame) -> DataFrame:
    """Typed snapshots written once under the checkpoint folder and read back."""
    return stage(snaps.select("seq", "source", "match_id", "fetched_at", "general", "content"), "snapshots")


class Landing:
    """Lazy derived tables over the landed tables in ``root``.

    ``as_of`` is the clock used where a kickoff is missing and for look-backs;
    by default it is the newest ``fetched_at`` of the match tables, so results
    depend only on the data. ``guard`` keeps the empty-payload guard on. ``events`` keeps
    the match events beside the player entries, for :attr:`event_snapshots`. Most questions read no
    ``extra_stats`` of appearances; without them that column is neither worked out nor staged.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                 guard: bool = True, base_url: str | None = None, events: bool = False, extra_stats: bool = True):
        self.spark = use_utc(spark)
        self.root = root
        self._as_of = as_of
        self.guard = guard
        self.base_url = base_url
        self.events = events
        self.extra_stats = extra_stats

    def raw(self, name: str, parse: bool = True) -> DataFrame:
        return landed.load(self.spark, self.root, name, parse)

    @cached_property
    def as_of_value(self) -> dt.datetime:
        if self._as_of is not None:
            return self._as_of
        newest = (
            self.raw("match_payloads", parse=False).select("fetched_at")
            .unionByName(self.raw("match_pages", parse=False).select("fetched_at"))
            .agg(F.max("fetched_at")).first()[0]
        )
        return newest or dt.datetime(1970, 1, 1)

    @property
    def as_of(self) -> Column:
        return F.lit(self.as_of_value).cast("timestamp")

    # --- catalog and seasons ---

    @cached_property
    def catalog_entries(self) -> DataFrame:
        return landed.catalog_entries(landed.parse_catalog(self.raw("league_catalog")))

    @cached_property
    def leagues(self) -> DataFrame:
        return catalog.flatten_leagues(self.catalog_entries, self.base_url)

    @cached_property
    def parsed_seasons(self) -> DataFrame:
        return landed.parse_seasons(self.raw("season_payloads"))

    @cached_property
    def fixtures(self) -> DataFrame:
        return catalog.season_fixtures(self.parsed_seasons)

    @cached_property
    def seasons(self) -> DataFrame:
        return catalog.build_seasons(self.parsed_seasons)

    # --- match snapshots ---

    @cached_property
    def snapshots(self) -> DataFrame:
        """Accepted snapshots with all their content, parsed once and staged as Parquet.

        Writing whole contents costs more than parsing them. What is merged from snapshots comes from
        :attr:`entries` instead.
        """
        return stage_snapshots(landed.snapshots(self.raw("match_payloads"), self.raw("match_pages")))

    def snapshots_of(self, match_ids: DataFrame | None = None) -> DataFrame:
        """Accepted snapshots of some matches, or of all, still to be parsed, with :func:`matches.folded_content`."""
        payloads, pages = self.raw("match_payloads"), self.raw("match_pages")
        if match_ids is not None:
            payloads, pages = landed.of_matches(payloads, match_ids), landed.of_matches(pages, match_ids)
        return landed.snapshots(payloads, pages, fold=matches.folded_content)

    @cached_property
    def header_snapshots(self) -> DataFrame:
        """Accepted snapshots without their content: the staged ones if there are any, else parsed for the header alone."""
        if "snapshots" in self.__dict__:
            return self.snapshots
        return landed.snapshots(self.raw("match_payloads"), self.raw("match_pages"), content=False)

    @cached_property
    def entries(self) -> DataFrame:
        """Headers, judged player entries and refused bodies of all snapshots, staged.

        Parsing the JSON bodies is the costliest step of every job. Each body is parsed once here, and only
        what is merged from it is written; later steps read the columns they need.
        """
        def fold(content: Column) -> Column:
            return matches.folded_content(content, None if self.extra_stats else matches.TYPED_STATS, self.events)

        # Numbers in typed columns have one value however they were written.
        snaps = landed.judged_snapshots(self.raw("match_payloads"), self.raw("match_pages"), fold=fold, texts=self.extra_stats)
        once = ["refused"]
        if self.events:
            snaps, once = snaps.withColumn("facts", F.col("content.matchFacts")), ["refused", "facts"]
        return stage(matches.snapshot_entries(snaps, *once, extra_stats=self.extra_stats), "entries")

    @property
    def event_snapshots(self) -> DataFrame:
        """Accepted snapshots with the match events as their only content."""
        first = self.entries.where(F.col("header").isNotNull() & F.col("refused").isNull())
        return first.select("seq", "match_id", F.struct(F.col("facts").alias("matchFacts")).alias("content"))

    @cached_property
    def headers(self) -> DataFrame:
        """Snapshot headers, one per seq: from the staged entries if there are any, else parsed alone."""
        if "entries" in self.__dict__:
            rows = matches.entry_headers(self.entries.where(F.col("refused").isNull()))
        else:
            rows = matches.snapshot_headers(self.header_snapshots)
        return rows.dropDuplicates(["seq"])

    @cached_property
    def candidates(self) -> DataFrame:
        """Every player entry, judged once: matches and appearances are both merged from them.

        Rows are hash-partitioned on ``match_id``; the merges that follow group on keys that contain it
        and so add no further shuffle.
        """
        return matches.entry_candidates(self.entries).repartition("match_id")

    def _merge(self, listed: bool) -> DataFrame:
        per_snap = matches.snapshot_appearances(self.candidates, listed)
        merged = matches.merge_snapshots(self.headers, per_snap, guard=self.guard)
        ctx = matches.fixture_context(self.fixtures)
        return matches.stored_matches(matches.with_context(merged, ctx, self.as_of))

    @cached_property
    def merged(self) -> DataFrame:
        """Matches merged over snapshots, with context, before validation."""
        return self._merge(listed=True)

    @cached_property
    def outlines(self) -> DataFrame:
        """``merged`` without the embedded appearances, for all that needs no list of players."""
        return self._merge(listed=False)

    @cached_property
    def match_rows(self) -> DataFrame:
        """The stored matches table (valid rows) without the embedded appearances."""
        return self.outlines.where(F.size("errors") == 0).select(*matches.MATCH_COLUMNS)

    @cached_property
    def matches(self) -> DataFrame:
        """The stored matches table (valid rows), appearances embedded."""
        return self.merged.where(F.size("errors") == 0).select(*matches.MATCH_COLUMNS, "player_stats")

    @cached_property
    def appearances(self) -> DataFrame:
        """The flat appearances table with the ``seq`` and ``pos`` each row came from."""
        return matches.appearance_rows(matches.latest_valid_appearances(self.candidates), self.outlines)

    @property
    def player_stats(self) -> DataFrame:
        """The flat appearances table."""
        return self.appearances.drop("seq", "pos")

    @cached_property
    def teams(self) -> DataFrame:
        return matches.derive_teams(self.headers)

    # --- rejected records ---

    def source_rejects(self) -> list[DataFrame]:
        """Rejected raw bodies, with their number in their table and their path."""
        bodies = {
            "read_catalog": landed.parse_catalog(self.raw("league_catalog")),
            "read_seasons": self.parsed_seasons,
            "read_listings": landed.parse_listings(self.raw("day_listings")),
        }
        snaps = self.entries if "entries" in self.__dict__ else landed.judged_snapshots(self.raw("match_payloads"), self.raw("match_pages"))
        return [
            *[quality.rejects(df, entity, F.col("seq"), F.col("path")) for entity, df in bodies.items()],
            snaps.where(F.col("refused").isNotNull()).select("refused.*"),
        ]

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every rejected record of every stage, with all the rules it broke."""
        key = quality.key_text
        judged = quality.rejects(self.candidates, "build_player_stats", key("player_id", "match_id"))
        parts = [
            judged,
            *self.source_rejects(),
            quality.rejects(catalog.league_candidates(self.catalog_entries, self.base_url), "flatten_leagues", F.col("league_id")),
            quality.rejects(catalog.season_candidates(self.parsed_seasons), "build_seasons", key("league_id", "season_id")),
            quality.rejects(self.outlines, "build_matches", F.col("match_id")),
            quality.rejects(matches.team_candidates(self.headers), "derive_teams", F.col("team_id")),
        ]
        return quality.quarantine(parts)
