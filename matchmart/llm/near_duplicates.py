"""Near-duplicate documents by banded MinHash signatures.

Every document becomes the set of its distinct word shingles.  Its signature
has :data:`TREES` prefixes of :data:`DEPTH` values each, a hash of which stands
for the prefix; documents that share a prefix form a region of the forest.
Candidates are found in two passes, because the edited copies of one text
resemble that text more than each other:

1. every document is compared with the most central document that it meets in
   the forest, which links a group of any size with one comparison a member;
2. only where a region still holds unconnected documents are those compared
   with the rest of the region, in blocks of bounded size.

A pair becomes a link when the Jaccard similarity of the full shingle sets
reaches the threshold.  Documents with equal sets are one class, compared
once.  With :data:`DEPTH` values a prefix, a pair at similarity 0.8 is missed
with a probability of about one in 80,000, and less the more alike it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.storage import stored
from matchmart.llm.words import WordHasher, mix, shingles
from matchmart.operators.graph import component_roots

#: Sorted signature orders, and signature values that a shared prefix has.
TREES, DEPTH = 32, 4
#: Orders in which two documents must share a prefix to be compared.
SHARED_TREES = 3
#: Documents that one comparison block holds of either side.
BLOCK = 1000

SKETCH = ("doc_id long, n_shingles long, set_low long, set_high long, prefixes array<long>")


def _signature(sets: np.ndarray, scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over one shingle set."""
    short = (sets >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(scale), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        part = short[None, at:at + 2048] * scale[:, None]
        part += shift[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit identity of the shingle set, and the
    document's prefix in each order of the forest (NULL without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        seed = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64))
        scale = (seed[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        shift = (seed[1::2] >> np.uint64(32)).astype(np.uint32)
        tree = mix(np.arange(TREES, dtype=np.uint64) + np.uint64(977))
        for batch in batches:
            sizes, low, high, prefixes = [], [], [], []
            for words in hasher.each(batch.column(1).to_pylist()):
                sets = shingles(words, shingle_words)
                sizes.append(len(sets))
                low.append(sets.sum(dtype=np.uint64))
                high.append(mix(sets ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                if not len(sets):
                    prefixes.append(None)
                    continue
                key = tree
                for level in _signature(sets, scale, shift).reshape(DEPTH, TREES):
                    key = mix(key + level)
                prefixes.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_low", "set_high", "prefixes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, SKETCH)


def _spread(id_column: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(id_column, F.lit(5)), blocks)


def _all_blocks(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def _alike(one: np.ndarray, other: np.ndarray, threshold_percent: int) -> bool:
    """Whether two sorted shingle sets reach the threshold."""
    if not len(one) or not len(other):
        return False
    both = int((one[np.minimum(np.searchsorted(one, other), len(one) - 1)] == other).sum())
    return 100 * both >= threshold_percent * (len(one) + len(other) - both)


def _links(sets: DataFrame, pairs: DataFrame, threshold_percent: int) -> DataFrame:
    """The ``pairs`` (``src``, ``dst``) whose full shingle sets are alike enough.

    The sources of one ``dst`` are dealt out in blocks, each with its own copy
    of that document's set, so a document with very many partners is no hot group.
    """
    blocks = pairs.groupBy("dst").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = (pairs.join(blocks, "dst").select("dst", _spread("src", F.col("blocks")).alias("block"),
                                                F.col("src").alias("id"))
               .unionByName(blocks.select("dst", _all_blocks(F.col("blocks")).alias("block"),
                                          F.col("dst").alias("id"))))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = {i: np.frombuffer(s, np.uint64) for i, s in zip(group["id"], group["shingles"])}
        centre = found.pop(key[0], np.empty(0, np.uint64))
        linked = [i for i, other in found.items() if _alike(centre, other, threshold_percent)]
        return pd.DataFrame({"src": pd.Series(linked, dtype="int64"), "dst": key[0]})

    return (members.join(sets, "id").groupBy("dst", "block")
            .applyInPandas(compare, "src long, dst long"))


def _rest(regions: DataFrame, sets: DataFrame, placed: DataFrame, threshold_percent: int) -> DataFrame:
    """Links between documents that share prefixes but are not connected yet.

    In a region, the documents outside its central document's component are
    compared with all others.  A pair counts in the first order it shares only.
    """
    known = regions.join(placed, "id", "left").withColumn("component", F.coalesce("root", "id"))
    centres = (known.where(F.col("id") == F.col("centre"))
               .select("region", F.col("component").alias("main")).distinct())
    known = known.join(centres, "region").withColumn("outside", (F.col("component") != F.col("main")).cast("long"))
    # a pair shares several orders, so documents with fewer open regions have no partner left
    open_ = known.groupBy("region").agg(F.max("outside").alias("open")).where(F.col("open") == 1).select("region")
    known = known.join(open_, "region")
    known = stored(known.join(known.groupBy("id").count().where(F.col("count") >= SHARED_TREES).select("id"), "id"), "open")
    counts = (known.groupBy("region").agg(F.ceil(F.sum("outside") / BLOCK).alias("row_blocks"),
                                          F.ceil(F.count(F.lit(1)) / BLOCK).alias("col_blocks"),
                                          F.count(F.lit(1)).alias("size"))
              .where((F.col("row_blocks") > 0) & (F.col("size") > 1)).drop("size"))
    known = known.join(counts, "region").join(sets, "id")
    columns = ["tree", "id", "component", "outside", "prefixes", "shingles"]
    rows = (known.where(F.col("outside") == 1).withColumn("row", _spread("id", F.col("row_blocks")))
            .select("region", "row", _all_blocks(F.col("col_blocks")).alias("col"), F.lit(1).alias("left"), *columns))
    cols = (known.withColumn("col", _spread("id", F.col("col_blocks")))
            .select("region", _all_blocks(F.col("row_blocks")).alias("row"), "col", F.lit(0).alias("left"), *columns))

    def compare(group: pa.Table) -> pa.Table:
        left = group["left"].to_numpy() == 1
        ids, component, inner = group["id"].to_numpy(), group["component"].to_numpy(), group["outside"].to_numpy() == 0
        prefixes = group["prefixes"].combine_chunks().flatten().to_numpy().reshape(-1, TREES)
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        sizes, tree, found = np.array([len(s) for s in sets]), group["tree"][0].as_py(), []
        for i in np.flatnonzero(left):
            fits = np.flatnonzero(~left & (component != component[i]) & (inner | (ids > ids[i]))
                                  & (100 * np.minimum(sizes, sizes[i]) >= threshold_percent * np.maximum(sizes, sizes[i])))
            same = prefixes[fits] == prefixes[i]
            fits = fits[(same.sum(axis=1) >= SHARED_TREES) & (same.argmax(axis=1) == tree)]
            found += [(ids[i], ids[j]) for j in fits if _alike(sets[i], sets[j], threshold_percent)]
        return pa.table({"src": pa.array([x for x, _ in found], pa.int64()), "dst": pa.array([y for _, y in found], pa.int64())})

    return rows.unionByName(cols).groupBy("region", "row", "col").applyInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    ``docs``: ``doc_id``, ``text``; other columns are ignored.  Returns a row
    per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest ``doc_id`` that links lead to, itself
    included) and ``kept`` (whether the document is that smallest one).

    A NULL, empty or blank text has no shingles and no links.  Rows that
    repeat a ``doc_id`` are one document.  A row without a ``doc_id`` links
    nothing; its component is NULL and it is kept.
    """
    sketches = stored(sketch(docs, shingle_words), "sketches")
    identity = ["n_shingles", "set_low", "set_high"]
    classes = stored(sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                     .groupBy(*identity).agg(F.min("doc_id").alias("id"), F.first("prefixes").alias("prefixes")),
                     "classes")

    prefixes = classes.select("id", F.posexplode("prefixes").alias("tree", "region"))
    shared = prefixes.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    met = stored(prefixes.join(shared, "region"), "regions")
    weights = met.groupBy("id").agg(F.sum("members").alias("weight"))
    centres = (met.join(weights, "id").groupBy("region")
               .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("top"))
               .select("region", (-F.col("top.minus_id")).alias("centre"), F.col("top.weight").alias("weight")))
    met = stored(met.join(centres, "region"), "centres")
    nearest = (met.where(F.col("id") != F.col("centre"))
               .groupBy("id", "centre").agg(F.count(F.lit(1)).alias("trees"), F.max("weight").alias("weight"))
               .where(F.col("trees") >= SHARED_TREES)
               .groupBy("id").agg(F.max(F.struct("trees", "weight", "centre")).alias("top"))
               .select(F.col("id").alias("src"), F.col("top.centre").alias("dst")))

    sets = stored(_shingle_sets(docs, met.groupBy("id", "region").count().groupBy("id").count()
                                .where(F.col("count") >= SHARED_TREES).select("id"), shingle_words), "shingles")
    links = stored(_links(sets, nearest, threshold_percent), "links")
    regions = met.join(classes.select("id", "prefixes"), "id")
    links = links.unionByName(stored(_rest(regions, sets, component_roots(links), threshold_percent), "late-links"))
    roots = component_roots(links)

    places = classes.join(roots, "id", "left").select(*identity, F.coalesce("root", "id").alias("root"))
    return (sketches.join(places, identity, "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` and the sorted shingle hashes (64 bits each) of the given documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [shingles(words, shingle_words).tobytes() for words in hasher.each(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    return texts.join(ids, "id", "left_semi").mapInArrow(run, "id long, shingles binary")


def deduplicated(docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept."""
    dropped = (near_duplicates(docs, shingle_words, threshold_percent)
               .where(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
