"""Column expressions: football rules, odds arithmetic, time zones and keys.

Everything here returns a ``Column`` built from Spark's own functions, so
it is compiled into the surrounding stage and never leaves the JVM.
"""

from matchmart.functions.football import (
    american_to_decimal,
    implied_probability,
    json_long,
    local_date,
    load_time,
    local_hhmm,
    market_favourite,
    match_points,
    match_result,
    ntz_literal,
    points_result,
    season_start_year,
    surrogate_key,
    utc_to_local,
)
