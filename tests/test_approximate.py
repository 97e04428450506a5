"""Approximate and end-to-end jobs checked against exact brute-force figures."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from matchmart import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def raw(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def test_distinct_names_within_five_percent(spark, base):
    m = raw(base, "matches_raw")
    exact = {}
    rows = m.groupby("competition", dropna=False).size().to_dict()
    for comp, data in zip(m.competition, m.data):
        j = json.loads(data)
        names = exact.setdefault(comp, set())
        for side in ("homeTeam", "awayTeam"):
            n = (j.get(side) or {}).get("name")
            if n is not None:
                names.add(n)
    got = jobs.approx_distinct_names_per_competition(spark, base).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        assert abs(r.approx_names - len(exact[r.competition])) <= 0.05 * len(exact[r.competition])
        assert r.rows == rows[r.competition]


def test_price_quantiles_rank_condition(spark, base):
    snaps = jobs.odds_price_snapshots(spark, base).toPandas()
    snaps = snaps[snaps.odds_price.notna()]
    got = jobs.approx_price_quantiles(spark, base).toPandas()
    for r in got.itertuples():
        prices = snaps[snaps.market_id == r.market_id].odds_price
        assert r.rows == len(prices)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in set(prices)
            assert (prices <= v).mean() >= q - 0.01
            assert (prices < v).mean() <= q + 0.01


def test_frequent_events_thresholds(spark, base):
    o = raw(base, "odds_raw")
    ids = o.data.map(lambda d: json.loads(d).get("event_id"))
    share = ids.value_counts(dropna=False) / len(ids)
    got = jobs.approx_frequent_events(spark, base).toPandas().set_index("odds_event_id").approx_share
    for event, s in share.items():
        if s >= 0.01 and event is not None:
            assert event in got.index
    for event, s in got.items():
        assert share[event] >= 0.009
        assert abs(s - share[event]) <= 0.001


def test_refresh_rebuilds_every_model(spark, base):
    got = {r.relation: r.rows for r in jobs.refresh_models(spark, base).collect()}
    assert got["stg_matches"] == jobs.stg_matches(spark, base).count()
    assert got["fct_match_vs_odds"] == jobs.fct_match_vs_odds(spark, base).count()
    assert len(got) == 16


def test_daily_run_appends_landed_rows(spark, base):
    summary = {(r.step, r.relation): r.rows for r in jobs.daily_ingest_and_refresh(spark, base).collect()}
    landed = jobs.load_landed_files(spark, base)
    assert summary[("load", "landed_envelopes")] == landed.count()
    appended = sum(v for (step, _), v in summary.items() if step == "append")
    assert appended == landed.count()
    stg = summary[("refresh", "stg_matches")]
    assert stg >= jobs.stg_matches(spark, base).count()
