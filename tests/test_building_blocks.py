"""Building blocks over small hand-written tables.  All names, ids and payloads are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from matchmart import building_blocks as blocks
from matchmart.operators import quality
from matchmart.operators.dedup import latest_per_key
from matchmart.plans.bronze import batch_load_summary
from matchmart.plans.models import fit_goal_rates

T1, T2 = datetime(2024, 3, 30, 6, 20), datetime(2024, 4, 1, 6, 0)
MATCHES = "data string, competition string, batch_id string, loaded_at timestamp_ntz"
ODDS = "data string, sport string, event_date date, batch_id string, loaded_at timestamp_ntz"


def pages(spark, folder):
    rows = [(1, 1, "matches", "PL", 200, T1, json.dumps({"matches": [{"id": 1}, {"id": 2}]})),
            (2, 1, "odds", "PL", 200, T1, json.dumps({"events": [{"event_id": "e1"}]})),
            (3, 1, "teams", "PL", 200, T1, json.dumps({"teams": []})),
            (4, 1, "teams", "PL", 429, T1, json.dumps({"teams": [{"id": 9}]}))]
    spark.createDataFrame(rows, "request_id long, page long, feed string, competition string, status_code long, "
                                "fetched_at timestamp_ntz, body string").write.parquet(f"{folder}/api_pages.parquet")
    return str(folder)


def test_envelopes_carry_the_batch_of_the_run(spark, tmp_path):
    folder = pages(spark, tmp_path)
    given = {(r.feed, r.batch_id, r.payload) for r in blocks.wrap_envelope(spark, folder, "run-7").collect()}
    assert given == {("matches", "run-7", '{"id":1}'), ("matches", "run-7", '{"id":2}'),
                     ("odds", "run-7", '{"event_id":"e1"}')}
    assert {r.batch_id for r in blocks.wrap_envelope(spark, folder).collect()} == {"20240330_060000"}


def test_one_row_per_team_of_an_event(spark, tmp_path):
    events = [json.dumps({"event_id": "e1", "teams": [{"name": "Alpha"}, {"name": "Beta"}]}),
              json.dumps({"event_id": "e2", "teams": []}), json.dumps({"event_id": "e3"})]
    spark.createDataFrame([(e, "11", None, "b1", T1) for e in events], ODDS).write.parquet(f"{tmp_path}/odds_raw.parquet")
    rows = blocks.flatten_array(spark, str(tmp_path)).select("odds_event_id", "name").collect()
    assert sorted(map(tuple, rows)) == [("e1", "Alpha"), ("e1", "Beta")]


def test_checks_report_the_offending_values(spark):
    df = spark.createDataFrame([(1, "WIN"), (1, "LOST"), (2, None), (None, "DRAW"), (None, "DRAW")], "id long, result string")
    bad = quality.accepted_values_failures(df, "result", ["WIN", "DRAW", "LOSS"])
    assert bad.count() == 1 and "LOST" in [v for r in bad.collect() for v in r]
    assert [r[0] for r in quality.unique_failures(df, "id").collect()] == [1]


def test_newest_row_wins_whole(spark):
    rows = [(1, "old", 5, "b1", T1), (1, None, 2, "b2", T2), (None, "x", 1, "b1", T1), (None, "y", 1, "b2", T1)]
    df = spark.createDataFrame(rows, "id long, name string, n int, batch_id string, loaded_at timestamp_ntz")
    assert {tuple(r) for r in latest_per_key(df, ["id"]).collect()} == {rows[1], rows[3]}


def test_ids_are_rounded_before_they_are_counted(spark):
    matches = spark.createDataFrame([(json.dumps({"id": i}), "PL", "b1", T1) for i in (7, 7.2, 8, None)], MATCHES)
    odds = spark.createDataFrame([], ODDS)
    row = batch_load_summary(matches, matches.limit(0), odds).first()
    assert (row["feed"], row["rows"], row["entities"]) == ("matches", 4, 2)


def test_a_goal_model_without_matches_is_an_error(spark):
    empty = spark.createDataFrame([], "home_team_id long, away_team_id long, home_score long, away_score long")
    with pytest.raises(ValueError, match="no finished match"):
        fit_goal_rates(empty)
