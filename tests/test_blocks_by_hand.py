"""Building blocks over the hand-built fixture, with answers worked out by hand.  All rows are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from matchmart import building_blocks as blocks
from matchmart import jobs, schemas
from tests.fixture import B2, LOADED, Fixture, match, matches_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The fixture as stored tables, with one more match whose home team has no name."""
    nameless = match(4, "2024-04-02T18:00:00Z", "TIMED", 1, 4)
    nameless["homeTeam"]["name"] = None
    tables = Fixture(spark, matches=[*matches_rows(), (B2, "PL", LOADED[B2], json.dumps(nameless))])
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("matches_raw", "teams_raw", "odds_raw", "map_teams", "map_participants"):
        tables.table(name).write.parquet(f"{out}/{name}.parquet")
    return out


def column(df, name):
    return [r[name] for r in df.collect()]


def test_scan_reads_all_raw_tables(spark, folder):
    found = blocks.scan_bronze(spark, folder).groupBy("feed").count().collect()
    assert {tuple(r) for r in found} == {("matches", 5), ("teams", 4), ("odds", 4)}


def test_view_and_table_hold_the_newest_rows(spark, folder):
    blocks.materialize_view(spark, folder)
    rows = spark.sql("SELECT match_id, match_status FROM stg_matches").collect()
    assert {tuple(r) for r in rows} == {(1, "FINISHED"), (2, "FINISHED"), (3, "TIMED"), (4, "TIMED")}
    assert sorted(column(blocks.materialize_table(spark, folder), "team_name")) == ["Alpha FC", "Beta FC", "Delta FC", "Gamma FC"]


def test_filters_joins_and_unions(spark, folder):
    assert sorted(column(blocks.filter_rows(spark, folder), "match_id")) == [1, 2]
    assert sorted(column(blocks.union_distinct(spark, folder), "name")) == ["Alpha", "Beta", "Delta", "Gamma"]
    assert column(blocks.anti_join(spark, folder), "name") == ["Delta"]


def test_sorted_newest_first(spark, folder):
    assert column(blocks.sort_rows(spark, folder), "match_id") == [4, 3, 2, 1]


def test_missing_names_are_found_and_counted(spark, folder):
    assert column(blocks.check_not_null(spark, folder), "match_id") == [4]
    report = {(r.relation, r.column, r.check): (r.failures, r.passed) for r in jobs.quality_report(spark, folder).collect()}
    assert report["stg_matches", "home_team_name", "not_null"] == (1, False)
    assert {key for key, (_, passed) in report.items() if not passed} == {("stg_matches", "home_team_name", "not_null")}


def test_load_time_is_now_in_utc(spark, tmp_path):
    line = json.dumps({"competition": "PL", "batch_id": "b1", "source": "x", "match": {"id": 1}})
    fields = {"feed": "matches", "file_name": "landing/matches/one.json", "line_no": 1, "landed_at": datetime(2020, 1, 1), "line": line}
    spark.createDataFrame([tuple(fields[f.name] for f in schemas.LANDING_LINES)], schemas.LANDING_LINES).write.parquet(
        f"{tmp_path}/landing_lines.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        (loaded,) = column(blocks.load_timestamp(spark, str(tmp_path)), "loaded_at")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(loaded - datetime.now(timezone.utc).replace(tzinfo=None)) < timedelta(minutes=2)
