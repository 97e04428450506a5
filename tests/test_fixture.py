"""The hand-built fixture through every model, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from matchmart.plans import diagnostics, intermediate, marts, staging
from matchmart.plans.refresh import checks_over
from matchmart.plans.relations import Relations
from tests.fixture import B2, Fixture


@pytest.fixture(scope="module")
def rel(spark):
    return Relations(Fixture(spark))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_staging(rel):
    m = by(rel.stg_matches, "match_id")
    assert len(m) == 3 and m[1].match_status == "FINISHED" and (m[1].home_score, m[1].away_score) == (2, 1)
    assert rel.stg_teams.count() == 4 and rel.dim_team.count() == 4
    assert [tuple(r) for r in rel.dim_competition.collect()] == [("PL", "Premier League")]
    ev = by(rel.stg_odds_events, "odds_event_id")
    assert len(ev) == 3
    assert ev["e1"].match_status == "SCHEDULED" and ev["e1"].batch_id == B2   # column-wise maxima
    lines = by(rel.stg_odds_market_lines, "price_id")
    assert len(lines) == 9
    assert lines["p1"].odds_price == -150 and lines["p3"].participant_name == "Beta"


def test_links_and_match_facts(rel):
    links = {r.match_id: r.odds_event_id for r in rel.int_matches_with_odds.collect()}
    assert links == {1: "e1", 2: None, 3: "e3"}
    f = by(rel.fct_matches, "match_id")
    assert f[1].match_at_pl == datetime(2024, 3, 31, 0, 30) and f[1].match_time_pl == "00:30"
    assert f[2].match_at_pl == datetime(2024, 3, 31, 16, 0)      # after the clock change
    assert f[3].match_at_pl == datetime(2024, 4, 1, 20, 0)
    assert (f[1].result, f[2].result, f[3].result) == ("HOME_WIN", "DRAW", "DRAW")


def test_team_rows_and_form(rel):
    stats = {r.team: r for r in rel.fct_team_match_stats.collect()}
    assert {t: (r.points, r.match_result) for t, r in stats.items()} == {
        "Alpha FC": (3, "WIN"), "Beta FC": (0, "LOSS"), "Gamma FC": (1, "DRAW"), "Delta FC": (1, "DRAW")}
    assert stats["Alpha FC"].team_match_pk == "b5c84eecca403418612f4dd14385b80c"
    assert stats["Gamma FC"].season_name is None                     # unlinked match
    form = rel.fct_team_form.collect()
    assert len(form) == 4 and all(r.points_last_5 == r.points and r.match_number_desc == 1 for r in form)


def test_daily_figures(rel):
    got = sorted(tuple(r) for r in rel.fct_daily_competition.collect())
    assert got == [(date(2024, 3, 31), "PL", 2, 1.5), (date(2024, 4, 1), "PL", 1, None)]


def test_match_vs_odds(rel):
    m = by(rel.fct_match_vs_odds, "match_id")
    one = m[1]
    assert (one.home_odds, one.away_odds, one.draw_odds) == (-140.0, 300.0, 250.0)
    assert one.home_implied_prob == pytest.approx(0.583333, abs=1e-6)
    assert one.away_implied_prob == pytest.approx(0.25)
    assert one.draw_implied_prob == pytest.approx(0.285714, abs=1e-6)
    assert (one.market_predicted_result, one.market_correct, one.has_complete_odds) == ("HOME_WIN", True, True)
    two = m[2]
    assert two.home_odds is None and two.market_predicted_result is None and two.market_correct is None
    assert two.has_complete_odds is False and two.actual_result == "DRAW"
    three = m[3]
    assert (three.home_odds, three.away_odds, three.draw_odds) == (0.0, 200.0, 220.0)
    assert three.home_implied_prob is None                          # -110 and +110 average to 0
    assert three.away_implied_prob == pytest.approx(1 / 3) and three.draw_implied_prob == pytest.approx(0.3125)
    assert (three.market_predicted_result, three.market_correct, three.has_complete_odds) == ("HOME_WIN", False, True)


def test_diagnostics(rel, spark):
    raw = rel.raw
    teams = diagnostics.diag_missing_team_mappings(rel.stg_odds_events, raw.map_teams, rel.stg_teams)
    assert [tuple(r) for r in teams.collect()] == [("Delta", "Delta FC", 95)]
    parts = diagnostics.diag_missing_participant_mappings(rel.stg_odds_events, rel.stg_odds_market_lines,
                                                          raw.map_participants)
    assert [tuple(r) for r in parts.collect()] == [("Gama", "Gamma", 95)]


def test_checks_pass_on_fixture(rel):
    built = {name: getattr(rel, name) for name in [
        "stg_matches", "stg_odds_events", "stg_odds_market_lines", "int_matches_with_odds", "fct_matches",
        "fct_match_vs_odds", "fct_team_match_stats", "dim_team", "fct_team_form"]}
    report = checks_over(rel.raw, built).collect()
    assert len(report) == 37
    assert all(r.passed for r in report), [tuple(r) for r in report if not r.passed]


def test_second_event_fans_out(spark):
    from tests.fixture import LOADED, event, odds_rows, participant
    import json
    extra = event("e9", "2024-05-01T18:00:00Z", "STATUS_SCHEDULED", "Alpha", "Beta",
                  [participant("Alpha", [("p99", 3, 100, True)])])
    rows = odds_rows() + [(B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(extra))]
    rel = Relations(Fixture(spark, odds=rows))
    counts = {}
    for name in ["int_matches_with_odds", "fct_matches", "fct_team_match_stats", "fct_match_vs_odds"]:
        counts[name] = getattr(rel, name).where("match_id = 1").count()
    assert counts == {"int_matches_with_odds": 2, "fct_matches": 2, "fct_team_match_stats": 4,
                      "fct_match_vs_odds": 4}
    dup = marts.duplicate_matches(rel.fct_matches).collect()
    assert [(r.match_id, r.occurrences) for r in dup] == [(1, 2)]


def test_alias_chain_links_on_second_hop(spark):
    # Alpha FC -> Alpha, and Alpha -> Alfa: *_norm shows Alpha, the event named Alfa links
    from tests.fixture import LOADED, event, odds_rows, participant
    import json
    alfa = event("e5", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alfa", "Beta",
                 [participant("Alfa", [("p50", 3, 100, True)])])
    rows = odds_rows()[1:] + [(B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(alfa))]
    fx = Fixture(spark, odds=rows, map_teams=[("Alpha FC", "Alpha"), ("Alpha", "Alfa"), ("Beta FC", "Beta"),
                                              ("Gamma FC", "Gamma")])
    rel = Relations(fx)
    row = rel.int_matches_with_odds.where("match_id = 1").collect()
    assert [(r.home_team_norm, r.odds_event_id) for r in row] == [("Alpha", "e5")]


def test_intermediate_functions_are_composable(rel):
    n = intermediate.int_matches_normalized(rel.stg_matches, staging.int_team_mapping(rel.raw.map_teams))
    assert n.columns[-2:] == ["home_team_norm", "away_team_norm"] and n.count() == 3
