"""Statistical models fitted with Spark aggregations: team goal rates and a
match-outcome classifier.

Both are fitted by Newton's method, with sums over the training rows taken
in Spark.  The classifier has a handful of parameters, so its gradient and
Hessian come from one aggregation and the step is solved on the driver.  The
goal rates have two parameters per team; their steps come from products with
the Hessian, each one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import ntz_literal
from matchmart.operators.lookup import maybe_broadcast

#: L2 penalty on team strengths in the goal model (times the sum of squares).
GOAL_MODEL_PENALTY = 0.005
#: L2 penalty weight on the classifier weights (objective adds 0.5 x this x sum of squares).
CLASSIFIER_L2 = 0.01
#: Newton iterations stop when no parameter moves more than this.
TOLERANCE = 1e-10
MAX_ITERATIONS = 100
#: Relative error of a single step of the goal model; later steps make up for it.
STEP_ACCURACY = 0.01


# --- goal rates ------------------------------------------------------------------

def goal_model_training(stg_matches: DataFrame, split) -> DataFrame:
    """Finished, scored matches with both team ids before ``split``."""
    return stg_matches.where((F.col("match_status") == "FINISHED") & F.col("home_score").isNotNull()
                             & F.col("away_score").isNotNull() & F.col("home_team_id").isNotNull()
                             & F.col("away_team_id").isNotNull()
                             & (F.col("match_at_utc") < ntz_literal(split)))


class _GoalSums:
    """Sums over all pairings of teams that the fit of the goal rates needs.

    Parameters are ``mu``, ``h``, the attack and then the defence strength of
    every team.  The pairings stay in Spark; a pass sends one or two vectors
    of that length to the tasks and brings up to three back.
    """

    def __init__(self, pairings: DataFrame, n_teams: int):
        self.pairings = pairings
        self.n_teams = n_teams

    def _pass(self, names: list[str], values: Callable[..., list[tuple[np.ndarray, np.ndarray]]],
              *vectors: np.ndarray) -> list[np.ndarray]:
        """Sums per parameter of what ``values`` gives for each of ``names``: a figure for the home and one for the away goals."""
        n_teams, sent = self.n_teams, self.pairings.sparkSession.sparkContext.broadcast(vectors)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(names), 2 + 2 * n_teams))
            for batch in batches:
                home, away, n, home_goals, away_goals = (c.to_numpy() for c in batch.columns)
                linear = []
                for v in sent.value:
                    att, deff = v[2:2 + n_teams], v[2 + n_teams:]
                    linear.append((v[0] + v[1] + att[home] - deff[away], v[0] + att[away] - deff[home]))
                for total, (x, y) in zip(totals, values(n, home_goals, away_goals, *linear)):
                    total[0] += x.sum() + y.sum()
                    total[1] += x.sum()
                    total[2:2 + n_teams] += np.bincount(home, x, n_teams) + np.bincount(away, y, n_teams)
                    total[2 + n_teams:] -= np.bincount(away, x, n_teams) + np.bincount(home, y, n_teams)
            at = np.flatnonzero(totals.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(total[at]) for total in totals)], ["at", *names])

        found = (self.pairings.mapInArrow(run, ", ".join(["at long", *(f"{name} double" for name in names)]))
                 .groupBy("at").agg(*(F.sum(name).alias(name) for name in names)).toArrow())
        sent.destroy()
        sums = np.zeros((len(names), 2 + 2 * n_teams))
        for total, name in zip(sums, names):
            total[found["at"].to_numpy()] = found[name].to_numpy()
        return list(sums)

    def slope(self, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The log-likelihood, its gradient, and the diagonal of its negative Hessian."""

        def values(n, home_goals, away_goals, eta):
            home, away = n * np.exp(eta[0]), n * np.exp(eta[1])
            return [(home_goals * eta[0] - home, away_goals * eta[1] - away), (home_goals - home, away_goals - away), (home, away)]

        loglik, gradient, weights = self._pass(["loglik", "gradient", "weight"], values, theta)
        return float(loglik[0]), gradient, np.abs(weights)

    def curvature(self, theta: np.ndarray, direction: np.ndarray) -> np.ndarray:
        """The negative Hessian of the log-likelihood at ``theta`` times ``direction``."""

        def values(n, home_goals, away_goals, eta, change):
            return [(n * np.exp(eta[0]) * change[0], n * np.exp(eta[1]) * change[1])]

        return self._pass(["product"], values, theta, direction)[0]


def _newton_step(curvature: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, grad: np.ndarray,
                 penalty: float) -> np.ndarray:
    """Solve ``curvature(step) = grad`` by conjugate gradients, without ever forming the matrix."""
    # every parameter is scaled by itself; mu, h and shifts of all attack or all defence strengths, which
    # make up for each other, are solved together
    n_teams = len(grad) // 2 - 1
    home, away = np.array([1.0, 1.0, 1.0, -1.0]), np.array([1.0, 0.0, 1.0, -1.0])
    shifts = np.linalg.pinv(diagonal[1] * np.outer(home, home) + (diagonal[0] - diagonal[1]) * np.outer(away, away)
                            + np.diag([0.0, 0.0, penalty, penalty]) * 2 * n_teams, hermitian=True)

    def scaled(r: np.ndarray) -> np.ndarray:
        mu, h, att, deff = shifts @ [r[0], r[1], r[2:2 + n_teams].sum(), r[2 + n_teams:].sum()]
        return np.concatenate([[mu, h], r[2:2 + n_teams] / diagonal[2:2 + n_teams] + att,
                               r[2 + n_teams:] / diagonal[2 + n_teams:] + deff])

    step, rest = np.zeros(len(grad)), grad.copy()
    direction = z = scaled(rest)
    size = first = float(rest @ z)
    for _ in range(len(grad) + MAX_ITERATIONS):
        if size <= STEP_ACCURACY ** 2 * first:
            break
        image = curvature(direction)
        length = size / float(direction @ image)
        step += length * direction
        rest -= length * image
        z = scaled(rest)
        before, size = size, float(rest @ z)
        direction = z + size / before * direction
    return step


def fit_goal_rates(training: DataFrame, penalty: float = GOAL_MODEL_PENALTY) -> tuple[float, float, DataFrame]:
    """Fit ``log E[home goals] = mu + h + att[home] - def[away]`` and
    ``log E[away goals] = mu + att[away] - def[home]``.

    Maximises the Poisson log-likelihood minus ``penalty`` x the sum of
    squared attack and defence strengths.  Matches are first reduced to one
    row per (home team, away team) pairing with match counts and goal sums,
    which are sufficient statistics.  Newton steps are found by conjugate
    gradients, so the driver holds a few numbers per team and never a Hessian.
    Returns ``mu``, ``h`` and a DataFrame ``team_id, att, def``.
    """
    spark = training.sparkSession
    pairs = (training.groupBy(F.col("home_team_id").alias("ht"), F.col("away_team_id").alias("at"))
             .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("home_score").cast("double").alias("yh"),
                  F.sum("away_score").cast("double").alias("ya"))).persist()
    team_ids = np.sort(pairs.select(F.col("ht").alias("t")).union(pairs.select("at")).distinct().toArrow()["t"].to_numpy())
    n_teams = len(team_ids)
    if not n_teams:
        raise ValueError("no finished match to learn from before the split")
    idx = maybe_broadcast(spark.createDataFrame(pa.table({"team_id": team_ids, "k": np.arange(n_teams)})))
    keyed = (pairs.join(idx.select(F.col("team_id").alias("ht"), F.col("k").alias("kh")), "ht")
             .join(idx.select(F.col("team_id").alias("at"), F.col("k").alias("ka")), "at")
             .select("kh", "ka", "n", "yh", "ya")).persist()
    sums = _GoalSums(keyed, n_teams)
    shrink = np.r_[0.0, 0.0, np.full(2 * n_teams, 2 * penalty)]

    def parts(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        ll, grad, weights = sums.slope(theta)
        return ll - 0.5 * float(shrink @ theta ** 2), grad - shrink * theta, weights + shrink

    theta = np.zeros(2 + 2 * n_teams)            # mu, h, att[0..T), def[0..T)
    totals = pairs.agg(F.sum("n"), F.sum("yh"), F.sum("ya")).first()
    theta[0] = np.log(max((totals[1] + totals[2]) / (2 * totals[0]), 1e-9))
    ll, grad, weights = parts(theta)
    for _ in range(MAX_ITERATIONS):
        step = _newton_step(lambda d: sums.curvature(theta, d) + shrink * d, weights, grad, penalty)
        scale = 1.0
        while True:
            candidate = theta + scale * step
            new_ll, new_grad, new_weights = parts(candidate)
            if new_ll >= ll - 1e-12 * max(1.0, abs(ll)) or scale < 1e-6:
                break
            scale /= 2
        moved = float(np.max(np.abs(candidate - theta)))
        theta, ll, grad, weights = candidate, new_ll, new_grad, new_weights
        if moved < TOLERANCE:
            break
    else:
        raise RuntimeError(f"the fit has not converged after {MAX_ITERATIONS} iterations")
    keyed.unpersist()
    pairs.unpersist()
    strengths = spark.createDataFrame(pa.table({"team_id": team_ids, "att": theta[2:2 + n_teams], "def": theta[2 + n_teams:]}))
    return float(theta[0]), float(theta[1]), strengths


def goal_rate_model(stg_matches: DataFrame, split: datetime | str = "2025-01-01 00:00:00") -> DataFrame:
    """Expected home and away goals for every match from ``split`` on, played or not."""
    mu, h, strengths = fit_goal_rates(goal_model_training(stg_matches, split))
    s = maybe_broadcast(strengths)
    later = stg_matches.where((F.col("match_at_utc") >= ntz_literal(split))
                              & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    rows = (later.join(s.select(F.col("team_id").alias("home_team_id"), F.col("att").alias("att_h"),
                                F.col("def").alias("def_h")), "home_team_id", "left")
            .join(s.select(F.col("team_id").alias("away_team_id"), F.col("att").alias("att_a"),
                           F.col("def").alias("def_a")), "away_team_id", "left"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))
    return rows.select(
        "match_id",
        F.exp(F.lit(mu) + F.lit(h) + z("att_h") - z("def_a")).alias("expected_home_goals"),
        F.exp(F.lit(mu) + z("att_a") - z("def_h")).alias("expected_away_goals"))


# --- outcome classifier --------------------------------------------------------------

FEATURES = ["home_implied_prob", "away_implied_prob", "draw_implied_prob"]
CLASSES = ["HOME_WIN", "AWAY_WIN"]          # DRAW is the reference class


def _scores(theta: np.ndarray):
    """Linear scores of the non-reference classes for parameters ``theta``."""
    out = []
    d = len(FEATURES) + 1
    for k in range(len(CLASSES)):
        b = theta[k * d:(k + 1) * d]
        z = F.lit(float(b[0]))
        for w, f in zip(b[1:], FEATURES):
            z = z + F.lit(float(w)) * F.col(f)
        out.append(z)
    return out


def fit_outcome_classifier(training: DataFrame, l2: float = CLASSIFIER_L2) -> np.ndarray:
    """Multinomial logistic regression with DRAW as reference class.

    Minimises the mean negative log-likelihood plus ``0.5 x l2 x`` the sum of
    squared weights (intercepts unpenalised).  Returns the parameters as
    ``[b_home, w_home..., b_away, w_away...]``.
    """
    d = len(FEATURES) + 1
    size = d * len(CLASSES)
    theta = np.zeros(size)
    penal = np.ones(size)
    penal[::d] = 0.0                            # intercepts are not penalised
    x = [F.lit(1.0)] + [F.col(f) for f in FEATURES]
    ys = [(F.col("actual_result") == c).cast("double") for c in CLASSES]
    n = training.count()
    if n == 0:
        return theta

    def parts(theta: np.ndarray):
        z = _scores(theta)
        m = F.greatest(F.lit(0.0), *z)
        denom = F.exp(-m) + sum((F.exp(zk - m) for zk in z), F.lit(0.0))
        p = [F.exp(zk - m) / denom for zk in z]
        nll = F.log(denom) + m - sum((y * zk for y, zk in zip(ys, z)), F.lit(0.0))
        aggs = [F.sum(nll).alias("nll")]
        for k in range(len(CLASSES)):
            for a in range(d):
                aggs.append(F.sum((p[k] - ys[k]) * x[a]).alias(f"g_{k}_{a}"))
        for k in range(len(CLASSES)):
            for l in range(len(CLASSES)):
                cov = p[k] * ((F.lit(1.0) if k == l else F.lit(0.0)) - p[l])
                for a in range(d):
                    for b in range(d):
                        if (k, a) <= (l, b):
                            aggs.append(F.sum(cov * x[a] * x[b]).alias(f"h_{k}_{a}_{l}_{b}"))
        r = training.agg(*aggs).first().asDict()
        grad = np.zeros(size)
        hess = np.zeros((size, size))
        for k in range(len(CLASSES)):
            for a in range(d):
                grad[k * d + a] = r[f"g_{k}_{a}"] / n
        for k in range(len(CLASSES)):
            for l in range(len(CLASSES)):
                for a in range(d):
                    for b in range(d):
                        if (k, a) <= (l, b):
                            v = r[f"h_{k}_{a}_{l}_{b}"] / n
                            hess[k * d + a, l * d + b] = hess[l * d + b, k * d + a] = v
        loss = r["nll"] / n + 0.5 * l2 * float((penal * theta) @ theta)
        grad += l2 * penal * theta
        hess += l2 * np.diag(penal)
        return loss, grad, hess

    loss, grad, hess = parts(theta)
    for _ in range(MAX_ITERATIONS):
        step = np.linalg.solve(hess, -grad)
        scale = 1.0
        while True:
            candidate = theta + scale * step
            new_loss, new_grad, new_hess = parts(candidate)
            if new_loss <= loss + 1e-12 or scale < 1e-6:
                break
            scale /= 2
        moved = float(np.max(np.abs(candidate - theta)))
        theta, loss, grad, hess = candidate, new_loss, new_grad, new_hess
        if moved < TOLERANCE:
            break
    else:
        raise RuntimeError(f"the fit has not converged after {MAX_ITERATIONS} iterations")
    return theta


def outcome_classifier(match_vs_odds: DataFrame, split: date | str = "2025-01-01") -> DataFrame:
    """Train on matches before ``split`` and score those from ``split`` on."""
    rows = match_vs_odds.where(F.col("has_complete_odds") & F.col("home_implied_prob").isNotNull()
                               & F.col("away_implied_prob").isNotNull() & F.col("draw_implied_prob").isNotNull()) \
        .distinct()
    cut = F.lit(split).cast("date")
    training = rows.where((F.col("match_date_pl") < cut) & F.col("home_score").isNotNull()
                          & F.col("away_score").isNotNull()).persist()
    theta = fit_outcome_classifier(training)
    z = _scores(theta)
    m = F.greatest(F.lit(0.0), *z)
    denom = F.exp(-m) + F.exp(z[0] - m) + F.exp(z[1] - m)
    scored = rows.where(F.col("match_date_pl") >= cut).select(
        "match_id", *FEATURES,
        (F.exp(z[0] - m) / denom).alias("p_home_win"),
        (F.exp(z[1] - m) / denom).alias("p_away_win"),
        (F.exp(-m) / denom).alias("p_draw"))
    training.unpersist()
    return scored
