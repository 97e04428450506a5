"""Teams known by their kickoffs, against a plain count over all matches and events."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from matchmart import jobs
from matchmart.plans.relations import Relations
from matchmart.sources.tables import RawTables
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_teams_by_schedule_match_a_plain_count(spark, name):
    folder = os.path.join(data_root(), name)
    r = Relations(RawTables(spark, folder))
    sports = defaultdict(set)
    for row in r.raw.odds_raw.select("data", "sport").where("data IS NOT NULL").collect():
        sports[json.loads(row.data).get("event_id")].add(row.sport)
    links = {(x.match_id, x.odds_event_id) for x in r.int_matches_with_odds.select("match_id", "odds_event_id").collect()}
    starts = defaultdict(list)
    for m in r.stg_matches.collect():
        if None not in (m.match_id, m.match_at_utc, m.competition):
            starts[m.competition, m.match_at_utc].append(m)
    events, shared, linked = Counter(), defaultdict(Counter), Counter()
    for e in r.stg_odds_events.where("odds_event_id IS NOT NULL").collect():
        events.update({e.home_team_odds_id, e.away_team_odds_id} - {None})
        for sport in sports[e.odds_event_id]:
            for m in starts[sport, e.event_at_utc]:
                for team, club in {(e.home_team_odds_id, m.home_team_id), (e.away_team_odds_id, m.away_team_id)}:
                    if team is not None and club is not None:
                        shared[team][club] += 1
                        linked[team, club] += (m.match_id, e.odds_event_id) in links
    want = set()
    for team, count in events.items():
        best = sorted(shared[team].items(), key=lambda x: (-x[1], x[0])) + [(None, 0), (None, 0)]
        want.add((team, count, *best[0], best[1][1], linked[team, best[0][0]]))
    got = [tuple(x) for x in jobs.identify_teams_by_schedule(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert name == "odd" or any(x[3] > x[4] for x in got)
