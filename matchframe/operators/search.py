"""Name search: whole tokens compared without regard to case or accents.

A query holds plain words, ``"quoted phrases"`` and ``-excluded`` words. A
name matches when any plain word or phrase occurs in it and no excluded word
does. Its score is the share of its tokens that the query matched. Tokens are
compared under the ``UNICODE_CI_AI`` collation, so ``soder`` finds ``Söder``
while ``söd`` finds nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.ranks import top

COLLATION = "UNICODE_CI_AI"


def parse_query(query: str) -> tuple[list[str], list[list[str]], list[str]]:
    """Split a query into plain words, phrases (token lists) and excluded words."""
    phrases = [p.split() for p in re.findall(r'"([^"]*)"', query)]
    rest = re.sub(r'"[^"]*"', " ", query)
    words, excluded = [], []
    for tok in rest.split():
        if tok.startswith("-") and len(tok) > 1:
            excluded.append(tok[1:])
        elif tok != "-":
            words.append(tok)
    return words, [p for p in phrases if p], excluded


def _tokens(name: Column) -> Column:
    """Name tokens split on white space, each under the search collation."""
    parts = F.filter(F.split(name, r"\s+"), lambda t: t != "")
    return F.transform(parts, lambda t: F.collate(t, COLLATION))


def _lit(word: str) -> Column:
    return F.collate(F.lit(word), COLLATION)


def match_columns(name: Column, query: str) -> tuple[Column, Column]:
    """``(matches, score)`` of a name against a query."""
    words, phrases, excluded = parse_query(query)
    toks = _tokens(name)
    n = F.size(toks)

    def has(word: str) -> Column:
        return F.exists(toks, lambda t: t == _lit(word))

    def phrase_at(phrase: list[str]) -> Column:
        """Positions (1-based) where the phrase starts."""
        k = len(phrase)
        starts = F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1)))
        def at(i: Column) -> Column:
            cond = F.lit(True)
            for j, w in enumerate(phrase):
                cond = cond & F.coalesce(F.try_element_at(toks, i + j) == _lit(w), F.lit(False))
            return cond & (n >= k)
        return F.filter(starts, at)

    positive = F.lit(False)
    for w in words:
        positive = positive | has(w)
    phrase_hits = [phrase_at(p) for p in phrases]
    for hits in phrase_hits:
        positive = positive | (F.size(hits) > 0)
    negative = F.lit(False)
    for w in excluded:
        negative = negative | has(w)

    # A token counts as matched when it equals a plain word or lies inside a phrase occurrence.
    def token_matched(t: Column, i: Column) -> Column:
        hit = F.lit(False)
        for w in words:
            hit = hit | (t == _lit(w))
        for p, hits in zip(phrases, phrase_hits):
            k = len(p)
            hit = hit | F.exists(hits, lambda s: (i + 1 >= s) & (i + 1 < s + k))
        return hit

    matched = F.size(F.filter(toks, token_matched))
    score = F.when(n > 0, matched / n).otherwise(F.lit(0.0))
    return positive & ~negative, score


def search_players(ps: DataFrame, query: str, limit: int | None = 20) -> DataFrame:
    """Appearances whose player name matches, best score first."""
    ok, score = match_columns(F.col("name"), query)
    rows = ps.select("player_id", "match_id", "name", score.alias("score"), ok.alias("_ok")).where("_ok")
    r = top(rows, [F.desc("score"), F.asc("player_id"), F.asc("match_id")], limit)
    return r.select("rank", "player_id", "match_id", "name", "score")


def search_teams(teams: DataFrame, query: str, limit: int | None = 20) -> DataFrame:
    """Teams whose name matches, by team id."""
    ok, _ = match_columns(F.col("name"), query)
    rows = teams.where(ok).select("team_id", "name")
    rows = rows.orderBy("team_id")
    return rows.limit(limit) if limit else rows


def common_first_token(df: DataFrame, column: str) -> str:
    """The most frequent first name token in ``column`` (ties: smallest text).

    Used to pick a search word that the data certainly contains; only the one
    winning token reaches the driver.
    """
    first_tok = F.element_at(F.split(F.trim(F.col(column)), r"\s+"), 1)
    row = (
        df.select(first_tok.alias("t")).where(F.col("t") != "")
        .groupBy("t").count().orderBy(F.desc("count"), "t").limit(1).first()
    )
    return row["t"] if row else ""
