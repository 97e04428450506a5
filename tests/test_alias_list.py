"""Extending the alias list.  The rows of the first test are made up."""

from __future__ import annotations

from matchmart import jobs
from matchmart.plans.aliases import accepted_aliases, alias_effect
from matchmart.plans.relations import Relations
from matchmart.sources.tables import RawTables

LIST = "football_api_name string, odds_api_name string"


def test_one_alias_per_club_and_what_it_links(spark):
    known = spark.createDataFrame([("Known FC", "Known")], LIST)
    proposals = spark.createDataFrame(
        [("B, \"Two\" ", "Club", 97), ("A", "Club", 97), ("C", "Club", 96), ("Other", "Known FC", 100), ("", "Empty", 95),
         (None, "Null", 99), ("Low", "Low FC", 94), (" Sp, \"q\" ", "Quote", 95), ("Idle", "Idle FC", 100)],
        "odds_api_name string, proposed_football_api_name string, confidence int")
    added = accepted_aliases(proposals, known, 95)
    assert {tuple(r) for r in added.collect()} == {("Club", "A", 97), ("Quote", " Sp, \"q\" ", 95), ("Idle FC", "Idle", 100)}

    matches = spark.createDataFrame([("Club", "Known FC"), ("Club", "Quote"), ("Club", "Club"), (None, "Quote"), ("Known FC", "X")],
                                    "home_team_name string, away_team_name string")
    events = spark.createDataFrame(
        [(1, "A", "Known"), (2, "A", "Known"), (3, "Club", "Quote"), (None, "A", "A")],
        "odds_event_id long, home_team_name string, away_team_name string").selectExpr(
        "*", "'' match_status", "0 home_goals", "0 away_goals", "'' venue_name", "'' season_name", "now() event_at_utc")
    extended = known.unionByName(added.drop("confidence"))
    found = {tuple(r)[0]: tuple(r)[3:] for r in alias_effect(added, known, extended, matches, events).collect()}
    # the event that used the club names themselves is no longer found
    assert found == {"Club": (3, 1, 2), "Quote": (2, 1, 0), "Idle FC": (0, 0, 0)}


def test_given_tables_match_a_count_by_hand(spark, sf001):
    rows = jobs.extend_alias_list(spark, sf001, min_confidence=80).collect()
    r = Relations(RawTables(spark, sf001))
    pairs = {tuple(x) for x in r.stg_odds_events.select("home_team_name", "away_team_name").collect()}
    before = {tuple(x)[0]: tuple(x)[1] for x in r.raw.map_teams.collect()}
    after = before | {x.football_api_name: x.odds_api_name for x in rows}
    matches = [tuple(x) for x in r.stg_matches.select("home_team_name", "away_team_name").collect()]

    def linked(match, names):
        return tuple(names.get(names.get(n, n), names.get(n, n)) for n in match) in pairs

    assert rows and not before.keys() & {x.football_api_name for x in rows}
    for x in rows:
        own = [m for m in matches if x.football_api_name in m]
        assert (x.matches, x.linked_before, x.linked_after) == (
            len(own), sum(linked(m, before) for m in own), sum(linked(m, after) for m in own))
