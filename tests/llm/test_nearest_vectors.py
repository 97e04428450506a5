import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.llm.nearest_vectors import nearest


def brute_force(rows, k):
    ids = np.array([i for i, _ in rows])
    points = np.array([v for _, v in rows], float)
    found = {}
    for i, v in zip(ids, points):
        scores = points @ v
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        found[int(i)] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def by_query(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_recall_on_given_vectors(spark, sf001, folder):
    table = spark.read.parquet(os.path.join(os.path.dirname(sf001), folder, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    expected, found = brute_force(rows, 20), by_query(nearest(table, F.col("vec_id") % 20 == 0))
    assert set(found) == {i for i in expected if i % 20 == 0}
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in found]
    assert sum(hits) / len(hits) >= 0.9
    scores = {q: dict(expected[q]) for q in found}
    assert all(abs(s - scores[q][i]) < 1e-12 for q in found for i, s in found[q] if i in scores[q])


def test_equal_odd_and_few_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(50, [0.5, 2.0]), (51, [-3.0, 0.1]), (52, [9.0, 0.0])]
    odd = [(60, None), (61, [0.0, 0.0]), (62, [1.0, None]), (63, [float("nan"), 1.0]), (64, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, id int")
    expected = brute_force(rows, 5)
    found = by_query(nearest(table, F.lit(True), 5))
    assert {q: [i for i, _ in f] for q, f in found.items()} == {q: [i for i, _ in f] for q, f in expected.items()}
    assert nearest(table.where("vec_id >= 60"), F.lit(True)).count() == 0
    assert by_query(nearest(table.where("vec_id in (1, 50)"), F.col("vec_id") == 1)) == {1: [(50, 0.5)]}
