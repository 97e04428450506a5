"""Elo ratings of every team, replayed over all finished matches in kickoff order.

A rating update needs both teams' ratings from just before the match, so
matches cannot all be processed at once.  They are dealt out by competition,
and each round replays, side by side, what every competition can on its own: a match waits
only if one of its teams has an earlier match in another competition that has
not been replayed yet.  The number of rounds is thus the number of times that
a chain of dependent matches changes its competition, not its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.session import checkpoint_root

START_RATING = 1500.0
K_FACTOR = 20.0


def elo_matches(stg_matches: DataFrame) -> DataFrame:
    """Finished matches with both scores and two distinct team ids, numbered per team."""
    m = stg_matches.where((F.col("match_status") == "FINISHED") & F.col("match_id").isNotNull()
                          & F.col("home_score").isNotNull()
                          & F.col("away_score").isNotNull() & F.col("home_team_id").isNotNull()
                          & F.col("away_team_id").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
    m = m.select("match_id", "match_at_utc", "competition", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"),
                 F.when(F.col("home_score") > F.col("away_score"), 1.0)
                 .when(F.col("home_score") == F.col("away_score"), 0.5).otherwise(0.0).alias("s"))
    sides = (m.select("match_id", "match_at_utc", F.col("home").alias("team"), F.lit("home").alias("side"))
             .unionByName(m.select("match_id", "match_at_utc", F.col("away").alias("team"), F.lit("away").alias("side"))))
    seq = sides.withColumn("seq", F.row_number().over(
        Window.partitionBy("team").orderBy(F.col("match_at_utc").asc_nulls_last(), "match_id")))
    home_seq = seq.where(F.col("side") == "home").select("match_id", F.col("seq").alias("home_seq"))
    away_seq = seq.where(F.col("side") == "away").select("match_id", F.col("seq").alias("away_seq"))
    return m.join(home_seq, "match_id").join(away_seq, "match_id").select(
        "match_id", "match_at_utc", "competition", "home", "away", "s", "home_seq", "away_seq")


def _replay(matches: DataFrame, state: dict[int, tuple[float, int, float]], start: float, k: float) -> DataFrame:
    """New ``team, rating, played, peak`` of the teams with matches that can be replayed from ``state``."""
    known = matches.sparkSession.sparkContext.broadcast(state)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = known.value, {}
        new = (start, 0, float("-inf"))
        for batch in batches:
            for home, away, s, home_seq, away_seq in zip(*(c.to_pylist() for c in batch.columns)):
                rh, nh, high = now.get(home) or before.get(home, new)
                ra, na, top = now.get(away) or before.get(away, new)
                if home_seq == nh + 1 and away_seq == na + 1:
                    delta = k * (s - 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0)))
                    now[home] = rh + delta, home_seq, max(high, rh + delta)
                    now[away] = ra - delta, away_seq, max(top, ra - delta)
        rows = [(team, *values) for team, values in now.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int64(), pa.float64(), pa.int64(), pa.float64()))], ["team", "rating", "played", "peak"])

    return (matches.select("home", "away", "s", "home_seq", "away_seq")
            .mapInArrow(run, "team long, rating double, played long, peak double"))


def elo_ratings(stg_matches: DataFrame, start: float = START_RATING, k: float = K_FACTOR) -> DataFrame:
    """``team_id, rating, matches, peak_rating`` after replaying every finished match.

    The matches stay on the executors, in kickoff order within each
    competition.  The model state -- one rating, match count and peak per
    team, so its size is the number of teams, not of matches -- is sent to
    each round, which returns the teams that it has moved.
    """
    spark = stg_matches.sparkSession
    checkpoint_root(spark)
    matches = (elo_matches(stg_matches).repartition(spark.sparkContext.defaultParallelism, "competition")
               .sortWithinPartitions(F.col("match_at_utc").asc_nulls_last(), "match_id").checkpoint())
    left = matches.count()
    state: dict[int, tuple[float, int, float]] = {}
    while left:
        moved = _replay(matches, state, start, k).toArrow().to_pylist()
        if not moved:
            raise RuntimeError("Elo replay made no progress; match sequence numbers are inconsistent")
        left -= sum(r["played"] - state.get(r["team"], (start, 0, start))[1] for r in moved) // 2
        state |= {r["team"]: (r["rating"], r["played"], r["peak"]) for r in moved}
    rows = [(team, *values) for team, values in state.items()]
    return spark.createDataFrame(rows, "team_id bigint, rating double, matches bigint, peak_rating double")
