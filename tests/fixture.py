"""A small hand-built football fixture: two runs, four teams, three matches,
three odds events.  All names, ids and prices are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchmart import schemas

B1, B2 = "20240330_060000", "20240401_060000"
LOADED = {B1: datetime(2024, 3, 30, 6, 0), B2: datetime(2024, 4, 1, 6, 0)}
TEAMS = {1: "Alpha FC", 2: "Beta FC", 3: "Gamma FC", 4: "Delta FC"}


def match(mid, when, status, home, away, score=None):
    h, a = score if score else (None, None)
    return {"id": mid, "utcDate": when, "status": status, "matchday": 1,
            "homeTeam": {"id": home, "name": TEAMS[home]}, "awayTeam": {"id": away, "name": TEAMS[away]},
            "score": {"fullTime": {"home": h, "away": a}}}


def price(pid, value, closed):
    return {"id": pid, "price": value, "price_delta": 0, "is_main_line": True,
            "updated_at": "2024-03-29T10:00:00.000Z", "closed_at": "2024-03-30T23:00:00Z" if closed else None}


def participant(name, prices, kind="TYPE_TEAM"):
    by_book: dict[str, dict] = {}
    for pid, book, value, closed in prices:
        by_book[str(book)] = price(pid, value, closed)
    return {"id": abs(hash(name)) % 1000, "name": name, "type": kind,
            "lines": [{"id": "L1", "value": "0", "prices": by_book}]}


def event(eid, when, status, home, away, participants, teams=None):
    return {"event_id": eid, "event_date": when, "sport_id": 11,
            "score": {"event_status": status, "score_home": 0, "score_away": 0, "venue_name": "Ground"},
            "schedule": {"season_type": "Regular Season"},
            "teams": teams if teams is not None else [
                {"team_id": 100 + len(home), "name": home, "is_home": True, "is_away": False},
                {"team_id": 200 + len(away), "name": away, "is_home": False, "is_away": True}],
            "markets": [{"market_id": 1, "name": "moneyline", "market_description": "Full Time Result",
                         "participants": participants}]}


def matches_rows():
    return [
        (B1, "PL", LOADED[B1], json.dumps(match(1, "2024-03-30T23:30:00Z", "TIMED", 1, 2))),
        (B2, "PL", LOADED[B2], json.dumps(match(1, "2024-03-30T23:30:00Z", "FINISHED", 1, 2, (2, 1)))),
        (B2, "PL", LOADED[B2], json.dumps(match(2, "2024-03-31T14:00:00Z", "FINISHED", 3, 4, (0, 0)))),
        (B2, "PL", LOADED[B2], json.dumps(match(3, "2024-04-01T18:00:00Z", "TIMED", 2, 3))),
    ]


def teams_rows():
    return [(B1, "PL", LOADED[B1], json.dumps({"id": i, "name": n, "shortName": n.split()[0], "tla": n[:3].upper(),
                                               "area": {"name": "Nowhere"}}))
            for i, n in TEAMS.items()]


def odds_rows():
    e1_open = event("e1", "2024-03-30T23:30:00Z", "STATUS_SCHEDULED", "Alpha", "Beta",
                    [participant("Alpha", [("p1", 3, -120, False)])])
    e1 = event("e1", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alpha", "Beta", [
        participant("Alpha", [("p1", 3, -150, True), ("p2", 19, -130, True)]),
        participant("Beta Beta", [("p3", 3, 300, True)]),
        participant("Draw", [("p4", 3, 250, True)], kind="TYPE_RESULT")])
    e2 = event("e2", "2024-03-31T14:00:00Z", "STATUS_FINAL", "Gamma", "Delta",
               [participant("Gama", [("p5", 3, 120, True)])])
    e3 = event("e3", "2024-04-01T18:00:00Z", "STATUS_SCHEDULED", "Beta", "Gamma", [
        participant("Beta", [("p6", 3, -110, True), ("p7", 19, 110, True)]),
        participant("Gamma", [("p8", 3, 200, True)]),
        participant("Draw", [("p9", 3, 220, True)], kind="TYPE_RESULT")])
    day = {B1: datetime(2024, 3, 30).date(), B2: datetime(2024, 4, 1).date()}
    return [(B1, "PL", day[B1], LOADED[B1], json.dumps(e1_open)),
            (B2, "PL", day[B2], LOADED[B2], json.dumps(e1)),
            (B2, "PL", day[B2], LOADED[B2], json.dumps(e2)),
            (B2, "PL", day[B2], LOADED[B2], json.dumps(e3))]


class Fixture:
    """Raw tables and lists of the fixture as DataFrames (a ``RawTables`` stand-in)."""

    def __init__(self, spark: SparkSession, matches=None, teams=None, odds=None,
                 map_teams=None, map_participants=None):
        self.spark = spark
        self.base_dir = None
        self.matches_raw = spark.createDataFrame(matches if matches is not None else matches_rows(),
                                                 schemas.MATCHES_RAW)
        self.teams_raw = spark.createDataFrame(teams if teams is not None else teams_rows(), schemas.TEAMS_RAW)
        self.odds_raw = spark.createDataFrame(odds if odds is not None else odds_rows(), schemas.ODDS_RAW)
        self.map_teams = spark.createDataFrame(
            map_teams if map_teams is not None else
            [("Alpha FC", "Alpha"), ("Beta FC", "Beta"), ("Gamma FC", "Gamma")], schemas.MAP_TEAMS)
        self.map_participants = spark.createDataFrame(
            map_participants if map_participants is not None else [("Beta Beta", "Beta")], schemas.MAP_PARTICIPANTS)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
