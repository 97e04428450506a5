"""Best-candidate matching of names against a candidate list.

Every name may go to any candidate, however low its score, so blocking by
spelling would change answers.  Names and candidates are dealt out in blocks
instead, and every block of names meets every block of candidates in a task of
its own.  A row thus travels once for each block of the other side, and no
task holds more than two blocks.  Inside a task, a candidate is scored only if the
letters that it has in common with the name leave it a chance to win.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.similarity import SCORERS, CandidateBlock
from matchmart.session import checkpoint_root

#: Names and candidates in one block.
NAME_BLOCK, CANDIDATE_BLOCK = 500, 5_000


def _best_in_block(names: list[str | None], candidates: list[str], kind: str) -> list[tuple[str, int | None]]:
    """The best candidate of each name; ``candidates`` are sorted, and the first of equals wins."""
    block, score = CandidateBlock(candidates, kind), SCORERS[kind]
    best = []
    for name in names:
        if name is None:
            best.append((candidates[0], None))
            continue
        limits = block.highest_scores(name)
        top, place = -1, 0
        for i in np.argsort(-limits, kind="stable"):
            if limits[i] < top:
                break
            found = score(name, candidates[i])
            if found > top or (found == top and i < place):
                top, place = found, i
        best.append((candidates[place], top))
    return best


def best_candidates(names: DataFrame, name_col: str, candidates: DataFrame, cand_col: str,
                    kind: str = "similarity", name_block: int = NAME_BLOCK,
                    candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """One row per distinct name: ``name, candidate, score`` of its best candidate.

    ``kind`` is ``"similarity"`` (Jaro-Winkler) or ``"tiered"`` (equality,
    containment, then Jaro-Winkler).  Equal scores go to the smaller candidate.
    NULL candidates are ignored; with no candidates the result is empty.  A
    NULL name gets a NULL score.
    """
    checkpoint_root(names.sparkSession)
    wanted = names.select(F.col(name_col).alias("name")).distinct().checkpoint()
    offered = candidates.select(F.col(cand_col).alias("candidate")).where("candidate is not null").distinct().checkpoint()
    rows, columns = -(-wanted.count() // name_block), -(-offered.count() // candidate_block)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(df.columns[0]), F.lit(max(blocks, 1))))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)).cast("array<bigint>"))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        own = left["name"].to_pylist() if right.num_rows else []
        found = _best_in_block(own, sorted(right["candidate"].to_pylist()), kind) if own else []
        return pa.table({"name": pa.array(own, pa.string()), "candidate": pa.array([c for c, _ in found], pa.string()),
                         "score": pa.array([s for _, s in found], pa.int32())})

    scored = (dealt(wanted, "row", rows, "column", columns).groupBy("row", "column")
              .cogroup(dealt(offered, "column", columns, "row", rows).groupBy("row", "column"))
              .applyInArrow(compare, "name string, candidate string, score int"))
    rank = F.struct((-F.col("score")).alias("minus"), "candidate")
    return (scored.groupBy("name").agg(F.min(rank).alias("best"))
            .select("name", "best.candidate", (-F.col("best.minus")).alias("score")))
