"""Incremental builds: the stored match fact after a full build of earlier
batches and an incremental merge equals the stated merge of two full builds,
and reruns without new rows change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchmart.plans.incremental import update_match_facts, update_team_history
from matchmart.plans.reference_sql import reference_sql
from matchmart.session import new_work_dir
from matchmart.sources.tables import RawTables
from matchmart.sources.buckets import BucketedTable
from matchmart.sources.versioned import VersionedTable
from tests.compare import TABLES, rows_of
from tests.conftest import data_root

import duckdb


def facts_over(folder: str, where: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {'all_' + t if t == 'matches_raw' else t} AS "
                    f"SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    con.execute(f"CREATE VIEW matches_raw AS SELECT * FROM all_matches_raw WHERE {where}")
    return con.execute(reference_sql("fct_matches")).df()


def bucketed(spark, folder):
    return BucketedTable(spark, folder, ["match_id"], buckets=8)


@pytest.mark.parametrize("name, new_table", [("sf0.01", VersionedTable), ("sf0.01", bucketed), ("odd", bucketed)])
def test_incremental_fact_equals_stated_merge(spark, name, new_table):
    base = os.path.join(data_root(), name)
    raw = RawTables(spark, base)
    cutoff = raw.matches_raw.agg(F.max("batch_id")).first()[0]
    target = new_table(spark, new_work_dir(spark, "test-facts"))
    update_match_facts(target, raw, raw.matches_raw.where(F.col("batch_id") < cutoff))
    first = target.read()
    watermark = first.agg(F.max("loaded_at")).first()[0]
    update_match_facts(target, raw)
    got = target.read()

    previous = facts_over(base, f"batch_id < '{cutoff}'")
    delta = facts_over(base, f"loaded_at >= TIMESTAMP '{watermark}'")
    kept = previous[~previous.match_id.isin(set(delta.match_id))]
    import pandas as pd
    want = pd.concat([kept, delta])
    cols = got.columns
    assert rows_of(got.toPandas(), cols) == rows_of(want, cols)

    # a rerun without new rows leaves the table unchanged
    update_match_facts(target, raw)
    assert rows_of(target.read().toPandas(), cols) == rows_of(got.toPandas(), cols)


def test_empty_stored_fact_takes_no_rows(spark):
    base = os.path.join(data_root(), "sf0.01")
    raw = RawTables(spark, base)
    target = bucketed(spark, new_work_dir(spark, "test-empty"))
    update_match_facts(target, raw, raw.matches_raw.where(F.lit(False)))
    update_match_facts(target, raw)
    assert target.read().count() == 0
