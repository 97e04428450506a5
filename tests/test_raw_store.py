"""Loading files into the store that models read.  All rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime

from matchmart import jobs
from matchmart.plans.odds import price_movements
from matchmart.sources import ndjson
from matchmart.sources.seeds import read_seed_csv, write_seed_csv
from matchmart.sources.store import RawStore

T1, T2 = datetime(2025, 6, 1, 6, 0, 0, 123456), datetime(2025, 6, 2, 6)
LINES = "feed string, landed_at timestamp_ntz, file string, line_no long, line string"


def match(number, batch="b1", name="Ünited  "):
    return json.dumps({"competition": "PL", "batch_id": batch, "source": "x", "match": {"id": number, "n": name}}, ensure_ascii=False)


def event(number):
    return json.dumps({"sport": "1", "event_date": "2025-06-01", "batch_id": "b1", "source": "x", "event": {"event_id": number}})


def test_each_file_is_loaded_once(spark, tmp_path):
    first = [("matches", T1, "one", 1, match(1)), ("matches", T1, "one", 2, match(1)), ("matches", T1, "one", 3, " "),
             ("odds", T1, "broken", 1, event("a")), ("odds", T1, "broken", 2, '{"sport": '), ("teams", T1, "empty", 1, "")]
    ndjson.write_files(spark.createDataFrame(first, LINES), f"{tmp_path}/day1")
    store = RawStore(spark, f"{tmp_path}/raw")
    assert store.matches_raw.count() == 0
    status = {r.feed: r.malformed_lines for r in store.load(ndjson.read_files(spark, f"{tmp_path}/day1")).collect()}
    assert status == {"matches": 0, "odds": 1, "teams": 0}
    rows = store.matches_raw.collect()
    assert [(r.batch_id, r.competition, r.loaded_at, json.loads(r.data)) for r in rows] == [("b1", "PL", T1, {"id": 1, "n": "Ünited  "})] * 2
    assert store.odds_raw.count() == store.teams_raw.count() == 0

    ndjson.write_files(spark.createDataFrame([("matches", T2, "two", 1, match(2)), ("odds", T2, "two", 1, event("b"))], LINES), f"{tmp_path}/day2")
    both = ndjson.read_files(spark, f"{tmp_path}/day1").unionByName(ndjson.read_files(spark, f"{tmp_path}/day2"))
    store.load(both)
    store.load(both)
    assert sorted(json.loads(r.data)["id"] for r in store.matches_raw.collect()) == [1, 1, 2]
    assert [(r.sport, r.event_date, r.loaded_at) for r in store.odds_raw.collect()] == [("1", date(2025, 6, 1), T2)]


def test_written_files_are_packed(spark, tmp_path):
    lines = [("matches", T1, "one", i, match(i)) for i in range(2000)]
    ndjson.write_files(spark.createDataFrame(lines, LINES), f"{tmp_path}/files")
    (path,) = (tmp_path / "files").rglob("part-*")
    assert path.stat().st_size < sum(len(line[-1]) for line in lines) / 4
    assert [r.line for r in ndjson.read_files(spark, f"{tmp_path}/files").collect()] == [line[-1] for line in lines]


def test_a_broken_off_load_is_not_read(spark, tmp_path):
    ndjson.write_files(spark.createDataFrame([("matches", T1, "one", 1, match(1))], LINES), f"{tmp_path}/files")
    store = RawStore(spark, f"{tmp_path}/raw")
    store.load(ndjson.read_files(spark, f"{tmp_path}/files"))
    store.matches_raw.write.parquet(f"{tmp_path}/raw/matches_raw/never-entered")
    assert RawStore(spark, f"{tmp_path}/raw").matches_raw.count() == 1
    assert RawStore(spark, f"{tmp_path}/more", before=store).matches_raw.count() == 1


def test_lists_come_back_from_csv(spark, tmp_path):
    names = [('A, "B" \\ C', "  outer  "), ("Łódź\nTwo", "'quoted'"), ('"', "\\"), ("NULL", "#1"), (" tab\t", ",")]
    write_seed_csv(spark.createDataFrame(names, "football_api_name string, odds_api_name string"), f"{tmp_path}/list")
    assert sorted(map(tuple, read_seed_csv(spark, f"{tmp_path}/list", "map_teams").collect())) == sorted(names)


def test_odds_responses_load_whole_runs(spark, tmp_path):
    day = date(2025, 6, 1)
    body = json.dumps({"meta": {}, "events": [{"event_id": "é", "x": [1, 2.5]}, {"event_id": "é", "x": [1, 2.5]}]}, ensure_ascii=False)
    rows = [(3, "run1", "1", day, T1, 429, '{"message": "slow down"}'), (5, "run1", "1", day, T2, 200, body),
            (4, "run1", "1", day, T2, 200, '{"events": [{"event_id": "first"}]}'), (6, "run1", "2", day, T1, 200, "<html>"),
            (7, "run1", "2", day, T2, 200, '{"events": null}'), (8, "run2", "1", day, T1, 200, body), (9, "run2", "2", day, T1, 502, "<html>"),
            (10, "run3", "1", day, T1, 200, body), (11, "run3", "2", day, T1, 200, "{}")]
    (spark.createDataFrame(rows, "request_id long, batch_id string, sport string, event_date date, fetched_at timestamp_ntz, "
                                 "status_code long, body string").write.parquet(f"{tmp_path}/odds_responses.parquet"))
    loaded = jobs.load_odds_responses(spark, str(tmp_path)).collect()
    assert all(r.loaded_at and r.event_date == day for r in loaded)
    assert sorted((r.batch_id, r.sport, json.loads(r.data)["event_id"]) for r in loaded) == [
        ("run1", "1", "first"), ("run3", "1", "é"), ("run3", "1", "é")]


def test_the_opening_price_is_that_of_the_first_load(spark):
    def at(day):
        return datetime(2025, 6, day)

    quotes = [("p", "late", at(1), 10), ("p", "other", at(3), 20), ("p", "late", at(5), 30)]
    rows = spark.createDataFrame(quotes, "price_id string, batch_id string, loaded_at timestamp_ntz, odds_price long")
    assert [(r.opening_price, r.latest_price, r.batches) for r in price_movements(rows).collect()] == [(10, 30, 2)]
