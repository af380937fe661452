"""Kickoff text to UTC timestamps, and the season a kickoff falls in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted kickoff forms, all read as UTC:
#   yyyy-MM-ddTHH:mm:ss.fraction Z   (fraction of 1 to 6 digits)
#   yyyy-MM-ddTHH:mm:ssZ
#   yyyy-MM-ddTHH:mm:ss
#   yyyy-MM-dd
# Anything else, including an offset such as +01:00, is null.
KICKOFF_FORMS = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6}Z|Z)?)?$"


def parse_kickoff(text: Column) -> Column:
    """Timestamp of a kickoff text in one of the accepted forms, else null.

    A fixed ``+0000`` zone is appended before parsing, so the result does not
    depend on the session time zone; impossible dates give null.
    """
    core = F.regexp_replace(text, "Z$", "")
    full = F.when(F.length(core) == 10, F.concat(core, F.lit("T00:00:00"))).otherwise(core)
    parsed = F.try_to_timestamp(F.concat(full, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]Z"))
    return F.when(text.rlike(KICKOFF_FORMS), parsed)


def season_of(ts: Column, as_of: Column) -> Column:
    """August onward belongs to Y-(Y+1), earlier months to (Y-1)-Y.

    A missing kickoff uses ``as_of``. Year and month are read in the session
    zone, which the jobs set to UTC.
    """
    when = F.coalesce(ts, as_of)
    start = F.when(F.month(when) >= 8, F.year(when)).otherwise(F.year(when) - 1)
    return F.concat_ws("-", start.cast("string"), (start + 1).cast("string"))


def season_key(league_id: Column, season_id: Column) -> Column:
    """``{league}_{season}``, or the empty text when either part is missing."""
    return F.when(
        league_id.isNotNull() & season_id.isNotNull(),
        F.concat(league_id.cast("string"), F.lit("_"), season_id),
    ).otherwise(F.lit(""))
