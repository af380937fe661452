"""Declared schemas of the landed JSON payloads.

Schemas are never inferred. Leaves whose JSON type matters (ids, flags, stat
values) are read as ``variant``; leaves whose text matters are read as
``string``, strings unquoted. Every schema
carries ``_bad``, the corrupt-record column that marks bodies that are not a
JSON object of the expected shape.
"""

from __future__ import annotations

# Columns of the landed match tables; their times carry no zone and are UTC.
LANDED_PAYLOAD = "seq bigint, source string, path string, fetched_at timestamp_ntz, body string"
LANDED_PAGE = "seq bigint, path string, fetched_at timestamp_ntz, html string"

CORRUPT = "_bad"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

LEAGUE_ENTRY = "struct<id: string, name: string, localizedName: string, pageUrl: string, ccode: string>"

CATALOG = (
    f"struct<popular: array<{LEAGUE_ENTRY}>, "
    f"international: array<struct<name: string, leagues: array<{LEAGUE_ENTRY}>>>, "
    f"countries: array<struct<name: string, ccode: string, leagues: array<{LEAGUE_ENTRY}>>>, "
    f"{CORRUPT}: string>"
)

SEASON = (
    "struct<allAvailableSeasons: array<string>, "
    "details: struct<name: string, ccode: string, id: string>, "
    "fixtures: struct<allMatches: array<struct<id: string, status: struct<finished: variant>>>>, "
    f"{CORRUPT}: string>"
)

LISTING_MATCH = (
    "struct<id: string, home: struct<id: string, name: string>, away: struct<id: string, name: string>, "
    "time: string, status: struct<started: variant, finished: variant>>"
)
LISTING = (
    f"struct<leagues: array<struct<id: string, name: string, ccode: string, matches: array<{LISTING_MATCH}>>>, "
    f"{CORRUPT}: string>"
)

TEAM = "struct<id: variant, name: string, score: variant>"
GENERAL = (
    "struct<matchId: variant, matchName: string, parentLeagueId: variant, leagueName: string, "
    f"matchTimeUTCDate: string, started: variant, finished: variant, homeTeam: {TEAM}, awayTeam: {TEAM}>"
)
# A variant forgets how a number was written; see landed.with_number_texts for the texts beside it.
STAT = "struct<type: string, value: variant, total: variant, value_text: string, total_text: string>"
STAT_GROUP = f"struct<title: string, key: string, stats: map<string, struct<key: string, stat: {STAT}>>>"
PLAYER = (
    "struct<id: variant, name: string, teamId: variant, teamName: string, isGoalkeeper: variant, "
    f"stats: array<{STAT_GROUP}>>"
)
EVENT = (
    "struct<type: string, playerId: variant, card: string, assistedPlayerId: variant, "
    "shotmapEvent: string, time: variant>"
)
CONTENT = (
    f"struct<playerStats: map<string, {PLAYER}>, "
    f"matchFacts: struct<events: struct<events: array<{EVENT}>>>>"
)


def _snapshots(fields: str) -> tuple[str, str]:
    """Schemas of a payload body and of a page's data script whose snapshot has ``fields``."""
    return f"struct<{fields}, {CORRUPT}: string>", f"struct<props: struct<pageProps: struct<{fields}>>, {CORRUPT}: string>"


MATCH, PAGE = _snapshots(f"general: {GENERAL}, content: {CONTENT}")
MATCH_HEADER, PAGE_HEADER = _snapshots(f"general: {GENERAL}")
MATCH_ID, PAGE_ID = _snapshots("general: struct<matchId: variant>")
