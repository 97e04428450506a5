"""Ratings, models and clusters checked against brute-force versions that
run on the driver over the same small tables."""

from __future__ import annotations

import json
import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from matchmart import jobs
from matchmart.plans.models import fit_goal_rates
from matchmart.plans.staging import stg_matches
from matchmart.sources.tables import RawTables
from tests.conftest import data_root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def finished(spark, base):
    m = stg_matches(RawTables(spark, base).matches_raw).toPandas()
    return m[(m.match_status == "FINISHED") & m.home_score.notna() & m.away_score.notna()
             & m.home_team_id.notna() & m.away_team_id.notna()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_elo_matches_sequential_replay(spark, name):
    base = folder(name)
    m = finished(spark, base)
    m = m[m.match_id.notna() & (m.home_team_id != m.away_team_id)]
    m = m.sort_values(["match_at_utc", "match_id"], na_position="last")
    rating, played, peak = {}, {}, {}
    for r in m.itertuples():
        h, a = int(r.home_team_id), int(r.away_team_id)
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if r.home_score > r.away_score else 0.5 if r.home_score == r.away_score else 0.0
        rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
        for t in (h, a):
            played[t] = played.get(t, 0) + 1
            peak[t] = max(peak.get(t, -math.inf), rating[t])
    got = jobs.elo_ratings(spark, base).toPandas()
    assert len(got) == len(rating)
    for r in got.itertuples():
        assert r.rating == pytest.approx(rating[r.team_id], abs=1e-6)
        assert r.matches == played[r.team_id]
        assert r.peak_rating == pytest.approx(peak[r.team_id], abs=1e-6)


def test_goal_rate_model_matches_direct_newton(spark):
    base = folder("sf0.01")
    m = finished(spark, base)
    split = pd.Timestamp("2025-01-01")
    train = m[m.match_at_utc < split]
    teams = sorted(set(train.home_team_id.astype(int)) | set(train.away_team_id.astype(int)))
    k = {t: i for i, t in enumerate(teams)}
    n_t = len(teams)
    size = 2 + 2 * n_t
    # one design row per goal count: home goals and away goals of every match
    rows, y = [], []
    for r in train.itertuples():
        h, a = k[int(r.home_team_id)], k[int(r.away_team_id)]
        x = np.zeros(size); x[0] = 1; x[1] = 1; x[2 + h] += 1; x[2 + n_t + a] -= 1
        rows.append(x); y.append(r.home_score)
        x = np.zeros(size); x[0] = 1; x[2 + a] += 1; x[2 + n_t + h] -= 1
        rows.append(x); y.append(r.away_score)
    X, y = np.array(rows), np.array(y, dtype=float)
    pen = np.r_[0, 0, np.full(2 * n_t, 0.01)]
    beta = np.zeros(size); beta[0] = np.log(y.mean())
    for _ in range(50):
        mu = np.exp(X @ beta)
        grad = X.T @ (y - mu) - pen * beta
        hess = -(X.T * mu) @ X - np.diag(pen)
        step = np.linalg.solve(hess, -grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    later = stg_matches(RawTables(spark, base).matches_raw).toPandas()
    later = later[(later.match_at_utc >= split) & later.home_team_id.notna() & later.away_team_id.notna()]
    got = jobs.goal_rate_model(spark, base).toPandas().set_index("match_id")
    assert len(got) == len(later)

    def strength(t, off):
        return beta[off + k[t]] if t in k else 0.0
    for r in later.itertuples():
        h, a = int(r.home_team_id), int(r.away_team_id)
        eh = math.exp(beta[0] + beta[1] + strength(h, 2) - strength(a, 2 + n_t))
        ea = math.exp(beta[0] + strength(a, 2) - strength(h, 2 + n_t))
        assert got.loc[r.match_id, "expected_home_goals"] == pytest.approx(eh, rel=1e-6)
        assert got.loc[r.match_id, "expected_away_goals"] == pytest.approx(ea, rel=1e-6)


def test_goal_rates_of_many_teams_need_no_matrix_of_all_teams(spark):
    rows = spark.range(6000).selectExpr("id % 2000 home_team_id", "(id * 7 + 1) % 2000 away_team_id", "id % 4 home_score", "id % 3 away_score")
    tracemalloc.start()
    try:
        mu, h, strengths = fit_goal_rates(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4000 ** 2 * 8 / 4
    s = strengths.toPandas().set_index("team_id")
    rows = rows.toPandas()
    home, away = s.loc[rows.home_team_id].reset_index(), s.loc[rows.away_team_id].reset_index()
    assert np.exp(mu + h + home["att"] - away["def"]).sum() == pytest.approx(rows.home_score.sum(), rel=1e-8)
    assert np.exp(mu + away["att"] - home["def"]).sum() == pytest.approx(rows.away_score.sum(), rel=1e-8)


def test_outcome_classifier_matches_direct_newton(spark):
    base = folder("sf0.01")
    feats = ["home_implied_prob", "away_implied_prob", "draw_implied_prob"]
    rows = jobs.fct_match_vs_odds(spark, base).toPandas()
    rows = rows[rows.has_complete_odds.fillna(False).astype(bool)].dropna(subset=feats).drop_duplicates()
    cut = pd.Timestamp("2025-01-01").date()
    train = rows[(rows.match_date_pl < cut) & rows.home_score.notna() & rows.away_score.notna()]
    X = np.c_[np.ones(len(train)), train[feats].to_numpy(float)]
    Y = np.c_[(train.actual_result == "HOME_WIN").to_numpy(float), (train.actual_result == "AWAY_WIN").to_numpy(float)]
    n, d = X.shape
    theta = np.zeros(2 * d)
    pen = np.tile(np.r_[0.0, np.ones(d - 1)], 2)
    for _ in range(100):
        W = theta.reshape(2, d)
        z = X @ W.T
        ez = np.exp(z)
        p = ez / (1 + ez.sum(axis=1, keepdims=True))
        grad = ((p - Y).T @ X).ravel() / n + 0.01 * pen * theta
        hess = np.zeros((2 * d, 2 * d))
        for a in range(2):
            for b in range(2):
                w = p[:, a] * ((a == b) - p[:, b])
                hess[a * d:(a + 1) * d, b * d:(b + 1) * d] = (X.T * w) @ X / n
        hess += 0.01 * np.diag(pen)
        step = np.linalg.solve(hess, -grad)
        theta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    got = jobs.outcome_classifier(spark, base).toPandas()
    test = rows[rows.match_date_pl >= cut]
    assert len(got) == len(test)
    W = theta.reshape(2, d)
    for r in got.itertuples():
        x = np.r_[1.0, r.home_implied_prob, r.away_implied_prob, r.draw_implied_prob]
        ez = np.exp(W @ x)
        denom = 1 + ez.sum()
        assert r.p_home_win == pytest.approx(ez[0] / denom, rel=1e-6)
        assert r.p_away_win == pytest.approx(ez[1] / denom, rel=1e-6)
        assert r.p_draw == pytest.approx(1 / denom, rel=1e-6)
        assert r.p_home_win + r.p_away_win + r.p_draw == pytest.approx(1.0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_alias_clusters_match_union_find(spark, name):
    base = folder(name)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    names = set()
    def read(t):
        return pd.read_parquet(os.path.join(base, f"{t}.parquet"))
    for d in read("matches_raw").data:
        j = json.loads(d)
        for side in ("homeTeam", "awayTeam"):
            t = j.get(side) or {}
            if t.get("name") is not None:
                names.add(t["name"]); find("n:" + t["name"])
                if t.get("id") is not None:
                    union("n:" + t["name"], f"f:{round(t['id'])}")
    for d in read("teams_raw").data:
        j = json.loads(d)
        if j.get("name") is not None:
            names.add(j["name"]); find("n:" + j["name"])
            if j.get("id") is not None:
                union("n:" + j["name"], f"f:{round(j['id'])}")
    for d in read("odds_raw").data:
        for t in json.loads(d).get("teams") or []:
            if t and t.get("name") is not None:
                names.add(t["name"]); find("n:" + t["name"])
                if t.get("team_id") is not None:
                    union("n:" + t["name"], f"o:{round(t['team_id'])}")
    for r in read("map_teams").itertuples():
        names.update([r.football_api_name, r.odds_api_name])
        union("n:" + r.football_api_name, "n:" + r.odds_api_name)
    members: dict[str, list[str]] = {}
    for nm in names:
        members.setdefault(find("n:" + nm), []).append(nm)
    want = {nm: (min(ms), len(ms)) for ms in members.values() for nm in ms}
    got = jobs.alias_clusters(spark, base).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert (r.cluster, r.cluster_size) == want[r.name]
