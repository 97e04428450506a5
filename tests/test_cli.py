"""The command line lists jobs and runs one over a table folder."""

from __future__ import annotations

import os

from matchmart.__main__ import job_names, main
from tests.conftest import data_root


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "fct_match_vs_odds" in out and "relations" not in out
    assert set(out) == set(job_names())


def test_runs_a_job_and_writes_parquet(spark, tmp_path):
    target = str(tmp_path / "dim_competition")
    assert main(["dim_competition", os.path.join(data_root(), "sf0.001"), "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_quality_report_exit_code_reflects_failed_checks(spark):
    # the given tables link some matches to several events, so uniqueness checks fail
    assert main(["quality_report", os.path.join(data_root(), "sf0.001"), "--show", "0"]) == 1
