"""Football and betting rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Time zone of the local kickoff columns.
LOCAL_ZONE = "Europe/Warsaw"

#: Placeholder that stands in for NULL inside surrogate keys.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_long(c: Column | str) -> Column:
    """A JSON number read as decimal, rounded half away from zero to a long."""
    return F.round(_col(c), 0).cast("bigint")


def match_result(home_score: Column | str, away_score: Column | str) -> Column:
    """HOME_WIN, AWAY_WIN, or DRAW -- DRAW also when a score is NULL."""
    h, a = _col(home_score), _col(away_score)
    return (F.when(h > a, F.lit("HOME_WIN"))
            .when(a > h, F.lit("AWAY_WIN"))
            .otherwise(F.lit("DRAW")))


def match_points(goals_for: Column | str, goals_against: Column | str) -> Column:
    """3 for a win, 1 for a draw, otherwise 0 -- also 0 when a score is NULL."""
    f, a = _col(goals_for), _col(goals_against)
    return (F.when(f > a, F.lit(3)).when(f == a, F.lit(1)).otherwise(F.lit(0))).cast("int")


def points_result(points: Column | str) -> Column:
    """WIN for 3 points, DRAW for 1, otherwise LOSS."""
    p = _col(points)
    return F.when(p == 3, F.lit("WIN")).when(p == 1, F.lit("DRAW")).otherwise(F.lit("LOSS"))


def implied_probability(odds: Column | str) -> Column:
    """Implied win probability of American odds; NULL for 0 or NULL odds."""
    o = _col(odds).cast("double")
    return (F.when(o < 0, F.abs(o) / (F.abs(o) + F.lit(100.0)))
            .when(o > 0, F.lit(100.0) / (o + F.lit(100.0))))


def american_to_decimal(odds: Column | str) -> Column:
    """Decimal (European) odds of American odds; NULL for 0 or NULL odds."""
    o = _col(odds).cast("double")
    return (F.when(o > 0, F.lit(1.0) + o / F.lit(100.0))
            .when(o < 0, F.lit(1.0) + F.lit(100.0) / F.abs(o)))


def market_favourite(home: Column | str, away: Column | str, draw: Column | str) -> Column:
    """HOME_WIN or AWAY_WIN when that price is strictly the lowest, else DRAW."""
    h, a, d = _col(home), _col(away), _col(draw)
    return (F.when((h < a) & (h < d), F.lit("HOME_WIN"))
            .when((a < h) & (a < d), F.lit("AWAY_WIN"))
            .otherwise(F.lit("DRAW")))


def utc_to_local(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall-clock timestamp to the wall clock of ``zone`` (both without zone)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def local_date(local_ts: Column | str) -> Column:
    return F.to_date(_col(local_ts))


def local_hhmm(local_ts: Column | str) -> Column:
    """24-hour ``HH:MM`` text of a timestamp."""
    return F.substring(_col(local_ts).cast("string"), 12, 5)


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case MD5 hex of the values as text joined by '-', NULL replaced first."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def season_start_year(ts: Column | str) -> Column:
    """Season of a kickoff: its year from July on, otherwise the year before."""
    t = _col(ts)
    return (F.year(t) - F.when(F.month(t) >= 7, F.lit(0)).otherwise(F.lit(1))).cast("int")


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal without time zone from a ``datetime`` or ISO text.

    Going through text keeps the value exact whatever the session's or the
    Python process's time zone is.
    """
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def load_time() -> Column:
    """The current time as a UTC wall-clock timestamp, in a session of any time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))
