"""matchframe: football match data as Spark DataFrame jobs.

Landed league catalogs, season payloads, daily listings, match snapshots and
rendered match pages are parsed, validated and merged into league, season,
match, appearance, team and player tables, which the query modules answer
questions about: leaderboards, form, records, careers and name search.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
