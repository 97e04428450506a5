"""Name matching in blocks against a comparison of every pair."""

from __future__ import annotations

import os

import pytest

from matchmart.functions.similarity import SCORERS
from matchmart.operators.matching import best_candidates
from matchmart.plans.relations import Relations
from matchmart.sources.tables import RawTables
from tests.conftest import data_root

ODD_NAMES = ["", " ", "a", "  ab", "ab  ", "\u0130stanbul", "STRASSE", "stra\u00dfe", "x" * 500, "Northbridge", "Northbridge United"]


def expected(names, candidates, kind):
    """Highest score first, then the smaller candidate."""
    return {name: min((-SCORERS[kind](name, c), c) for c in candidates) for name in names}


@pytest.mark.parametrize("kind", ["similarity", "tiered"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_name_gets_its_best_candidate(spark, folder, kind):
    models = Relations(RawTables(spark, os.path.join(data_root(), folder)))
    names = {r[0] for r in models.stg_odds_events.select("home_team_name").distinct().collect() if r[0] is not None}
    candidates = {r[0] for r in models.stg_teams.select("team_name").distinct().collect() if r[0] is not None}
    names, candidates = sorted(names)[:150] + ODD_NAMES, sorted(candidates | set(ODD_NAMES))
    got = best_candidates(spark.createDataFrame([(n,) for n in names], "n string"), "n",
                          spark.createDataFrame([(c,) for c in candidates], "c string"), "c", kind, 40, 70).collect()
    assert {r.name: (-r.score, r.candidate) for r in got} == expected(names, candidates, kind)
