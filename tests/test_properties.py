"""Properties of the models and their plans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from matchmart import jobs
from matchmart.plans.relations import Relations
from matchmart.sources.tables import RawTables
from tests.compare import rows_of
from tests.conftest import data_root


class Shuffled(RawTables):
    """The same raw tables, with rows in a different order and partitioning."""

    def table(self, name):
        df = super().table(name)
        return df.repartition(3).orderBy(F.rand(7)).repartition(5)


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("name", ["stg_matches", "stg_odds_events", "stg_odds_market_lines", "fct_match_vs_odds",
                                  "fct_team_form"])
def test_results_do_not_depend_on_input_order(spark, base, name):
    a = getattr(Relations(RawTables(spark, base)), name)
    b = getattr(Relations(Shuffled(spark, base)), name)
    assert rows_of(a.toPandas(), a.columns) == rows_of(b.toPandas(), b.columns)


def test_goal_differences_cancel_per_match(spark, base):
    stats = jobs.fct_team_match_stats(spark, base)
    sums = (stats.where(F.col("goal_differential").isNotNull())
            .groupBy("match_id", "match_location").agg(F.sum("goal_differential").alias("d"))
            .groupBy("match_id").agg(F.sum("d").alias("total")))
    assert sums.where(F.col("total") != 0).count() == 0


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lists_are_broadcast(spark, base):
    plan = plan_of(jobs.int_matches_normalized(spark, base))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["stg_matches", "stg_odds_market_lines", "fct_match_vs_odds", "fct_team_form",
                                  "quality_report"])
def test_no_python_evaluation_outside_name_matching(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_name_matching_deals_out_blocks(spark, base):
    plan = plan_of(jobs.diag_missing_team_mappings(spark, base))
    assert "FlatMapCoGroupsInArrow" in plan and "EvalPython" not in plan and "collect_list" not in plan
