"""Withdrawing a run from the hand-built fixture.  All rows are made up."""

from __future__ import annotations

from datetime import datetime

from matchmart.plans.relations import Relations
from matchmart.plans.withdrawal import RunTables, withdraw
from tests.fixture import B1, B2, Fixture, matches_rows, odds_rows, teams_rows


def test_a_withdrawn_run_leaves_no_trace(spark, tmp_path):
    runs = RunTables(Fixture(spark, matches=matches_rows() + matches_rows()[1:2]), f"{tmp_path}/raw")
    runs.store()
    files = runs._runs("matches_raw").folders()[0]
    report = {r.match_id: tuple(r)[1:] for r in withdraw(runs, B2, f"{tmp_path}/models").collect()}
    late = datetime(2024, 3, 30, 23, 30)
    assert report == {
        1: ("FINISHED", late, 2, 1, "TIMED", late, None, None, True),
        2: ("FINISHED", datetime(2024, 3, 31, 14), 0, 0, None, None, None, None, False),
        3: ("TIMED", datetime(2024, 4, 1, 18), None, None, None, None, None, None, False)}
    left = runs._runs("matches_raw").folders()[0]
    assert len(files) == 2 and left.items() < files.items()

    rest = Relations(Fixture(spark, *([r for r in rows if r[0] == B1] for rows in (matches_rows(), teams_rows(), odds_rows()))))
    for name in ("stg_matches", "stg_odds_events", "fct_matches", "fct_match_vs_odds", "fct_team_form", "dim_team"):
        stored = spark.read.parquet(f"{tmp_path}/models/{name}")
        assert sorted(map(str, stored.collect())) == sorted(map(str, getattr(rest, name).collect())), name
    assert withdraw(runs, B2, f"{tmp_path}/again").count() == 0
