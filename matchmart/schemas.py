"""Declared schemas of the raw tables, the seed lists and the JSON payloads.

Payload schemas list only the fields the models read; the JSON parser
skips everything else, so unknown fields cost no memory.  Integer fields
are declared as decimals so that a number written with a fraction is
rounded (half away from zero) instead of silently turning into NULL.
"""

from pyspark.sql import types as T

#: Decimal used to read any JSON integer field before rounding it to a long.
JSON_NUMBER = T.DecimalType(38, 6)

S, TS, D, L = T.StringType(), T.TimestampNTZType(), T.DateType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MATCHES_RAW = _struct(("batch_id", S), ("competition", S), ("loaded_at", TS), ("data", S))
TEAMS_RAW = _struct(("batch_id", S), ("competition", S), ("loaded_at", TS), ("data", S))
ODDS_RAW = _struct(("batch_id", S), ("sport", S), ("event_date", D), ("loaded_at", TS), ("data", S))
LANDING_LINES = _struct(("file_name", S), ("line_no", L), ("line", S), ("landed_at", TS))
API_PAGES = _struct(("request_id", L), ("feed", S), ("competition", S), ("page", L),
                    ("fetched_at", TS), ("status_code", L), ("body", S))
ODDS_RESPONSES = _struct(("request_id", L), ("batch_id", S), ("sport", S), ("event_date", D),
                         ("fetched_at", TS), ("status_code", L), ("body", S))
MAP_TEAMS = _struct(("football_api_name", S), ("odds_api_name", S))
MAP_PARTICIPANTS = _struct(("participant_name_raw", S), ("participant_name_clean", S))

RAW_TABLES = {
    "matches_raw": MATCHES_RAW,
    "teams_raw": TEAMS_RAW,
    "odds_raw": ODDS_RAW,
    "landing_lines": LANDING_LINES,
    "api_pages": API_PAGES,
    "odds_responses": ODDS_RESPONSES,
    "map_teams": MAP_TEAMS,
    "map_participants": MAP_PARTICIPANTS,
}

_TEAM_REF = _struct(("id", JSON_NUMBER), ("name", S))

#: Fixture payload of the football feed.
MATCH_PAYLOAD = _struct(
    ("id", JSON_NUMBER),
    ("utcDate", S),
    ("status", S),
    ("homeTeam", _TEAM_REF),
    ("awayTeam", _TEAM_REF),
    ("score", _struct(("fullTime", _struct(("home", JSON_NUMBER), ("away", JSON_NUMBER))))),
)

#: Team payload of the football feed.
TEAM_PAYLOAD = _struct(
    ("id", JSON_NUMBER),
    ("name", S),
    ("shortName", S),
    ("tla", S),
    ("area", _struct(("name", S))),
)

PRICE = _struct(("id", S), ("price", JSON_NUMBER), ("price_delta", JSON_NUMBER),
                ("is_main_line", T.BooleanType()), ("updated_at", S), ("closed_at", S))
LINE = _struct(("id", S), ("value", S), ("prices", T.MapType(S, PRICE)))
PARTICIPANT = _struct(("id", JSON_NUMBER), ("name", S), ("type", S), ("lines", T.ArrayType(LINE)))
MARKET = _struct(("market_id", JSON_NUMBER), ("name", S), ("market_description", S),
                 ("participants", T.ArrayType(PARTICIPANT)))
EVENT_TEAM = _struct(("team_id", JSON_NUMBER), ("name", S), ("is_home", T.BooleanType()),
                     ("is_away", T.BooleanType()))
EVENT_SCORE = _struct(("event_status", S), ("score_home", JSON_NUMBER), ("score_away", JSON_NUMBER),
                      ("venue_name", S))

#: Odds event header and teams, without the market tree.
ODDS_HEADER = _struct(
    ("event_id", S),
    ("event_date", S),
    ("sport_id", JSON_NUMBER),
    ("score", EVENT_SCORE),
    ("schedule", _struct(("season_type", S))),
    ("teams", T.ArrayType(EVENT_TEAM)),
)

#: Odds event payload: header, teams and the full market tree.
ODDS_PAYLOAD = _struct(
    ("event_id", S),
    ("event_date", S),
    ("sport_id", JSON_NUMBER),
    ("score", EVENT_SCORE),
    ("schedule", _struct(("season_type", S))),
    ("teams", T.ArrayType(EVENT_TEAM)),
    ("markets", T.ArrayType(MARKET)),
)
