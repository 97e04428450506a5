"""Approximate nearest neighbours by inner product, over balanced posting lists.

A bounded sample of the vectors gives the lists' centres.  Every vector is put
into the few lists whose centres are closest, so that those near a border are
found from either side.  A small graph that links neighbouring centres is
walked to find the closest ones to a vector; lists much farther away than the
closest are pruned.  A query is compared with all vectors of its lists.

Inner products become distances by one more coordinate, which gives all
indexed vectors the same length.  Equal vectors are indexed and searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.storage import stored

#: Posting lists, vectors that their centres are fitted on, and vectors a list has at least on average.
LISTS, SAMPLE, SPARSEST = 128, 10_000, 50
#: Lists that hold a vector; share of the lists searched for a query, and how much farther than
#: the closest one (as a ratio of squared distances) a searched list can be.
COPIES, SEARCHED, FARTHEST = 3, 0.3, 2.0
#: Vectors and queries compared in one block.
BLOCK = 4000


@dataclass
class Centres:
    points: np.ndarray
    links: np.ndarray
    longest: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Indexed vectors with the coordinate that makes them equally long."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def closest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` lists nearest to each vector and their squared distances, found on the graph."""
        rows = np.arange(len(vectors))[:, None]
        count = min(count, len(self.points))
        start = np.unique(np.linspace(0, len(self.points) - 1, 4).astype(int))
        ids = np.tile(start, (len(vectors), 1))
        far = ((vectors[:, None] - self.points[ids]) ** 2).sum(axis=2)
        seen = np.zeros((len(vectors), len(self.points)), bool)
        seen[:, start] = True
        done = np.zeros(ids.shape, bool)
        while not done.all():
            step = np.where(done, np.inf, far).argmin(axis=1)[:, None]
            busy = ~done[rows, step]
            done[rows, step] = True
            near = self.links[ids[rows, step][:, 0]]
            new = ~seen[rows, near] & busy
            seen[rows, near] |= busy
            distance = np.where(new, ((vectors[:, None] - self.points[near]) ** 2).sum(axis=2), np.inf)
            ids, far = np.hstack([ids, near]), np.hstack([far, distance])
            done = np.hstack([done, ~new])
            best = np.argsort(far, axis=1, kind="stable")[:, :max(count, 4)]
            ids, far, done = ids[rows, best], far[rows, best], done[rows, best]
        return ids[:, :count], far[:, :count]


def fit_centres(sample: np.ndarray, longest: float, lists: int, seed: int = 1) -> Centres:
    """Balanced k-means: a crowded centre looks farther away in the next round."""
    rng = np.random.default_rng(seed)
    centres = Centres(np.empty((0, 0)), np.empty((0, 0), int), longest)
    vectors = centres.lifted(sample)
    points = vectors[rng.choice(len(vectors), lists, replace=False)]
    crowding = np.zeros(lists)
    for _ in range(12):
        far = (points ** 2).sum(axis=1) - 2 * vectors @ points.T
        own = (far + crowding).argmin(axis=1)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(points)
        np.add.at(sums, own, vectors)
        points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points)
        crowding += 0.05 * longest ** 2 * (sizes * lists / len(vectors) - 1).clip(-1, 1)
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    near = np.argsort(apart, axis=1)[:, 1:13]
    ring = (np.arange(lists)[:, None] + 1) % lists
    return Centres(points, np.hstack([near, ring]), longest)


def _valid(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a non-zero vector of finite numbers."""
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.coalesce(usable, F.lit(False)))


def _listed(vectors: DataFrame, centres: Centres, queries: bool) -> DataFrame:
    """``list, id, vector`` for every list that holds, or is searched for, a vector."""
    count = max(COPIES + 1, int(np.ceil(SEARCHED * len(centres.points)))) if queries else COPIES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                vectors = np.array(part.column(1).to_pylist())
                points = np.column_stack([vectors, np.zeros(len(vectors))]) if queries else centres.lifted(vectors)
                lists, far = centres.closest(points, count)
                kept = far <= FARTHEST * far[:, :1] + 1e-12
                rows = np.nonzero(kept)[0]
                yield pa.RecordBatch.from_arrays([pa.array(lists[kept].astype(np.int32)), part.column(0).take(pa.array(rows)),
                                                  part.column(1).take(pa.array(rows))], ["list", "id", "vector"])

    return vectors.select("id", "embedding").mapInArrow(run, "list int, id long, vector array<double>")


def _spread(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(11)), blocks).cast("int")


def _all(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by largest inner product.

    ``vectors``: ``vec_id`` (distinct), ``embedding`` of one length; ``is_query``
    selects the query rows.  Returns ``query_id, rank`` (from 1), ``vec_id`` and
    ``score``, ties going to the smaller ``vec_id``.  Vectors that are NULL,
    zero, or hold NULL or non-finite numbers take no part, and neither do rows
    without an id.
    """
    valid = _valid(vectors)
    first = Window.partitionBy("embedding").orderBy("vec_id")
    # a query needs no more than k + 1 of the rows that share one vector
    distinct = stored(valid.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
                      .groupBy("embedding").agg(F.min("vec_id").alias("id"), F.collect_set("vec_id").alias("ids")),
                      "distinct-vectors")
    total, longest = distinct.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda s, x: s + x * x)))).first()
    if not total:
        return valid.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    sample = np.array([r.embedding for r in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").collect()])
    centres = fit_centres(sample, longest, max(1, min(LISTS, len(sample) // SPARSEST)))

    asked = valid.join(vectors.where(is_query).select(F.col("vec_id").cast("long")), "vec_id", "left_semi")
    queries = asked.join(distinct.select("embedding", "id"), "embedding").select(F.col("vec_id").alias("query_id"), "id")
    postings = stored(_listed(distinct, centres, False), "postings")
    searched = stored(_listed(distinct.join(queries.select("id").distinct(), "id", "left_semi"), centres, True), "searches")
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    sizes = F.broadcast(blocks(postings, "cols").join(blocks(searched, "rows"), "list"))
    pairs = (searched.join(sizes, "list").select("list", _spread(F.col("rows")).alias("row"), _all(F.col("cols")).alias("col"),
                                                 F.lit(True).alias("asks"), "id", "vector")
             .unionByName(postings.join(sizes, "list").select("list", _all(F.col("rows")).alias("row"),
                                                              _spread(F.col("cols")).alias("col"),
                                                              F.lit(False).alias("asks"), "id", "vector")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        ids, points = group["id"].to_numpy(), np.stack(group["vector"].to_list())
        order = np.argsort(ids[~asks])
        others, targets = ids[~asks][order], points[~asks][order]
        if not len(others) or not asks.any():
            return pd.DataFrame({"query": [], "id": [], "score": []}).astype({"query": "int64", "id": "int64"})
        scores = points[asks] @ targets.T
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
        return pd.DataFrame({"query": np.repeat(ids[asks], best.shape[1]), "id": others[best].ravel(),
                             "score": np.take_along_axis(scores, best, 1).ravel()})

    found = pairs.groupBy("list", "row", "col").applyInPandas(compare, "query long, id long, score double")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = (found.groupBy("query", "id").agg(F.max("score").alias("score"))
             .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1)
             .join(distinct.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
             .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1)
             .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", F.col("id").alias("vec_id"), "score")))
                                   .alias("found")))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.join(found, queries["id"] == found["query"]).select("query_id", F.posexplode(others).alias("rank", "other"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "other.vec_id", "other.score"))
