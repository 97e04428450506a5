"""Edge cases of the models' semantics, each on rows the test builds."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from matchmart import schemas
from matchmart.functions import market_favourite, utc_to_local
from matchmart.functions.similarity import similarity_score, tiered_score
from matchmart.operators.incremental import upsert_by_key
from matchmart.plans import bronze, marts, staging
from matchmart.plans.relations import Relations
from matchmart.sources import api_pages, landing
from tests.fixture import B1, B2, LOADED, Fixture, event, match, participant


def test_finished_match_without_scores_is_a_draw_and_two_losses(spark):
    rows = [(B2, "PL", LOADED[B2], json.dumps(match(7, "2024-03-31T14:00:00Z", "FINISHED", 1, 2)))]
    rel = Relations(Fixture(spark, matches=rows))
    assert rel.fct_matches.first().result == "DRAW"
    stats = rel.fct_team_match_stats.collect()
    assert sorted((r.points, r.match_result) for r in stats) == [(0, "LOSS"), (0, "LOSS")]


def test_event_columns_are_maxima_over_snapshots(spark):
    first = event("e1", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alpha", "Beta", [])
    later = json.loads(json.dumps(first))
    first["score"]["score_home"], later["score"]["score_home"] = 2, 1
    rows = [(B1, "PL", date(2024, 3, 30), LOADED[B1], json.dumps(first)),
            (B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(later))]
    ev = staging.stg_odds_events(Fixture(spark, odds=rows).odds_raw).first()
    assert ev.home_goals == 2 and ev.batch_id == B2


def test_empty_teams_and_prices_drop_rows(spark):
    no_teams = event("e1", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alpha", "Beta",
                     [participant("Alpha", [("p1", 3, 100, True)])], teams=[])
    empty_prices = event("e2", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alpha", "Beta",
                         [{"id": 1, "name": "Alpha", "type": "TYPE_TEAM",
                           "lines": [{"id": "L1", "value": "0", "prices": {}}]}])
    rows = [(B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(no_teams)),
            (B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(empty_prices))]
    fx = Fixture(spark, odds=rows)
    assert [r.odds_event_id for r in staging.stg_odds_events(fx.odds_raw).collect()] == ["e2"]
    assert [r.price_id for r in staging.stg_odds_market_lines(fx.odds_raw, fx.map_participants).collect()] == ["p1"]


def test_decimal_prices_round_half_away_and_text_fails(spark):
    ev = event("e1", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alpha", "Beta",
               [participant("Alpha", [("p1", 3, 2.6, True), ("p2", 4, -2.5, True)])])
    fx = Fixture(spark, odds=[(B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(ev))])
    got = {r.price_id: r.odds_price for r in staging.odds_price_snapshots(fx.odds_raw).collect()}
    assert got == {"p1": 3, "p2": -3}
    bad = json.loads(json.dumps(ev))
    bad["markets"][0]["participants"][0]["lines"][0]["prices"]["3"]["price"] = "x"
    fx = Fixture(spark, odds=[(B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(bad))])
    with pytest.raises(Exception):
        staging.odds_price_snapshots(fx.odds_raw).collect()


def test_null_price_ids_collapse_and_reopened_price_is_not_closing(spark):
    closed = event("e1", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alpha", "Beta", [
        participant("Alpha", [("p1", 3, -150, True), (None, 5, 120, True), (None, 6, 130, True)])])
    reopened = event("e1", "2024-03-30T23:30:00Z", "STATUS_FINAL", "Alpha", "Beta", [
        participant("Alpha", [("p1", 3, -160, False)])])
    rows = [(B1, "PL", date(2024, 3, 30), LOADED[B1], json.dumps(closed)),
            (B2, "PL", date(2024, 4, 1), LOADED[B2], json.dumps(reopened))]
    fx = Fixture(spark, odds=rows)
    lines = staging.stg_odds_market_lines(fx.odds_raw, fx.map_participants)
    assert lines.where(F.col("price_id").isNull()).count() == 1
    closing = marts.closing_price_by_participant(lines).where(F.col("participant_name") == "Alpha").collect()
    assert all(r.prices == 1 for r in closing)        # only the NULL-id row; p1's newest snapshot is open


def test_tied_lowest_price_predicts_draw(spark):
    df = spark.createDataFrame([(150.0, 150.0, 240.0), (-120.0, 200.0, 200.0)], "h double, a double, d double")
    assert [r[0] for r in df.select(market_favourite("h", "a", "d")).collect()] == ["DRAW", "HOME_WIN"]


def test_rolling_form_window(spark):
    points = [3, 0, 1, 3, 3, 0, 1]
    goals = [2, 0, 1, 3, 1, 0, 2]
    rows = [(f"pk{i}", i, datetime(2024, 1, 1 + i), "PL", None, "Alpha FC", "Beta FC", "HOME", g, 0, g, p,
             {3: "WIN", 1: "DRAW", 0: "LOSS"}[p], B1, LOADED[B1]) for i, (p, g) in enumerate(zip(points, goals))]
    cols = ("team_match_pk string, match_id bigint, match_at_utc timestamp_ntz, competition string, "
            "season_name string, team string, opponent string, match_location string, goals_for bigint, "
            "goals_against bigint, goal_differential bigint, points int, match_result string, batch_id string, "
            "loaded_at timestamp_ntz")
    form = marts.fct_team_form(spark.createDataFrame(rows, cols)).orderBy("match_at_utc").collect()
    assert [r.points_last_5 for r in form] == [3, 3, 4, 7, 10, 7, 8]
    assert [r.avg_goals_last_5 for r in form] == pytest.approx([2, 1, 1, 1.5, 1.4, 1, 1.4])
    assert [r.match_number_desc for r in form] == [7, 6, 5, 4, 3, 2, 1]


def test_warsaw_clock_changes(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 0, 59),), (datetime(2024, 3, 31, 1, 0),),
                                (datetime(2024, 10, 27, 0, 30),), (datetime(2024, 10, 27, 1, 30),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(utc_to_local("t")).collect()]
    assert got == [datetime(2024, 3, 31, 1, 59), datetime(2024, 3, 31, 3, 0),
                   datetime(2024, 10, 27, 2, 30), datetime(2024, 10, 27, 2, 30)]


def test_similarity_scores():
    assert similarity_score("martha", "marhta") == 96
    assert similarity_score("dixon", "dicksonx") == 81
    assert similarity_score("dwayne", "duane") == 84
    assert similarity_score("abc", "ABC") == 100
    assert similarity_score("", "abc") == 0
    assert similarity_score(None, "abc") is None
    assert tiered_score("Northbridge Unitee", "Northbridge United") == 97
    assert tiered_score("Northbridge Unitee", "Northbridge") == 95
    assert tiered_score(" alpha ", "ALPHA") == 100
    assert tiered_score("", "anything") == 95


def test_best_candidate_prefers_higher_score_then_smaller_name(spark):
    from matchmart.operators.matching import best_candidates
    names = spark.createDataFrame([("Northbridge Unitee",), (None,)], "n string")
    cands = spark.createDataFrame([("Northbridge United",), ("Northbridge",), (None,)], "c string")
    got = {r.name: (r.candidate, r.score) for r in best_candidates(names, "n", cands, "c", "tiered", 1, 1).collect()}
    assert got["Northbridge Unitee"] == ("Northbridge United", 97)
    assert got[None][1] is None
    empty = spark.createDataFrame([], "c string")
    assert best_candidates(names, "n", empty, "c").count() == 0


def test_rows_since_watermark_inclusive_and_strict(spark):
    t = [datetime(2024, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(f"b{i}", "PL", x, "{}") for i, x in enumerate(t)], schemas.MATCHES_RAW)
    assert bronze.rows_since(df, t[1]).count() == 2
    assert bronze.rows_since(df, t[1], inclusive=False).count() == 1
    assert bronze.rows_since(df, None).count() == 0


def test_upsert_replaces_keys_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    delta = spark.createDataFrame([(2, "B"), (2, "B2"), (3, "c"), (None, "N")], "k bigint, v string")
    got = sorted((r.k or 0, r.v) for r in upsert_by_key(target, delta, ["k"]).collect())
    assert got == [(0, "N"), (1, "a"), (2, "B"), (2, "B2"), (3, "c")]


def test_replayed_batch_doubles_raw_rows_but_not_staging(spark):
    rows = [(B2, "PL", LOADED[B2], json.dumps(match(1, "2024-03-30T23:30:00Z", "FINISHED", 1, 2, (2, 1))))]
    once = Fixture(spark, matches=rows).matches_raw
    twice = Fixture(spark, matches=rows * 2).matches_raw
    assert staging.stg_matches(once).collect() == staging.stg_matches(twice).collect()
    rep = bronze.replayed_batches(twice, Fixture(spark).teams_raw.limit(0), Fixture(spark).odds_raw.limit(0))
    assert [(r.rows, r.distinct_rows, r.copies) for r in rep.collect()] == [(2, 1, 2)]


def test_api_pages_without_list_give_no_rows(spark):
    # made-up saved responses for the test
    pages = spark.createDataFrame([
        (1, "matches", "PL", 1, LOADED[B1], 200, json.dumps({"count": 2, "matches": [{"id": 1}, {"id": 2}]})),
        (2, "matches", "PL", 2, LOADED[B1], 200, json.dumps({"count": 0})),
        (3, "teams", "PL", 1, LOADED[B1], 200, json.dumps({"teams": None})),
        (4, "matches", "PL", 1, LOADED[B1], 429, json.dumps({"message": "slow down"}))], schemas.API_PAGES)
    got = [(r.request_id, r.item_no, json.loads(r.record)["id"]) for r in
           api_pages.unwrap_api_pages(pages).orderBy("request_id", "item_no").collect()]
    assert got == [(1, 1, 1), (1, 2, 2)]


def test_file_with_malformed_line_is_rejected_whole(spark):
    # made-up landed file lines, one deliberately truncated
    good = json.dumps({"competition": "PL", "batch_id": B1, "source": "football_api", "match": {"id": 1}})
    lines = spark.createDataFrame([
        ("landing/matches/matches_20240330_060000.json", 1, good, LOADED[B1]),
        ("landing/matches/matches_20240330_060000.json", 2, "   ", LOADED[B1]),
        ("landing/odds/odds_20240330_060000.json", 1, good.replace("match", "event"), LOADED[B1]),
        ("landing/odds/odds_20240330_060000.json", 2, '{"sport": "PL", "event"', LOADED[B1])], schemas.LANDING_LINES)
    env = landing.parse_envelopes(lines).collect()
    assert [(r.feed, r.line_no, json.loads(r.data)) for r in env] == [("matches", 1, {"id": 1})]
    assert [r.file_name for r in landing.rejected_files(lines).collect()] == ["landing/odds/odds_20240330_060000.json"]


def test_seed_lists_read_from_csv(spark, tmp_path):
    from matchmart.sources.seeds import read_seed_csv
    # made-up alias rows, one with accents and inner spaces kept as written
    csv = tmp_path / "map_teams.csv"
    csv.write_text("football_api_name,odds_api_name\nAlpha FC,Alpha\nRacing Mirpél ,Racing Mirpel\n", encoding="utf-8")
    rows = [tuple(r) for r in read_seed_csv(spark, str(csv), "map_teams").collect()]
    assert rows == [("Alpha FC", "Alpha"), ("Racing Mirpél ", "Racing Mirpel")]


def test_team_listed_twice_repeats_in_dimension_and_fails_uniqueness(spark):
    from matchmart.operators.quality import unique_failures
    # made-up club listed in two competitions with different short names
    rows = [(B1, "PL", LOADED[B1], json.dumps({"id": 9, "name": "Omega FC", "shortName": "Omega", "tla": "OME",
                                                 "area": {"name": "Nowhere"}})),
            (B1, "CL", LOADED[B1], json.dumps({"id": 9, "name": "Omega FC", "shortName": "Omega Club", "tla": "OME",
                                                 "area": {"name": "Nowhere"}}))]
    dim = marts.dim_team(staging.stg_teams(Fixture(spark, teams=rows).teams_raw))
    assert dim.count() == 2
    assert [(r.team_id, r["count"]) for r in unique_failures(dim, "team_id").collect()] == [(9, 2)]
