"""How well closing odds predicted results: calibration, accuracy, returns, upsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _scored(match_vs_odds: DataFrame) -> DataFrame:
    """Distinct comparison rows of played matches (both scores known)."""
    return match_vs_odds.distinct().where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def _favourite(col_home: str, col_away: str, col_draw: str):
    pred = F.col("market_predicted_result")
    return (F.when(pred == "HOME_WIN", F.col(col_home)).when(pred == "AWAY_WIN", F.col(col_away))
            .when(pred == "DRAW", F.col(col_draw)))


def favourite_calibration(match_vs_odds: DataFrame) -> DataFrame:
    """Observed outcome frequency per implied-probability band of width 0.1."""
    rows = _scored(match_vs_odds).where(F.col("has_complete_odds"))
    outcomes = F.array(
        F.struct(F.lit("HOME_WIN").alias("outcome"), F.col("home_implied_prob").alias("p")),
        F.struct(F.lit("AWAY_WIN").alias("outcome"), F.col("away_implied_prob").alias("p")),
        F.struct(F.lit("DRAW").alias("outcome"), F.col("draw_implied_prob").alias("p")),
    )
    o = rows.select("actual_result", F.inline(outcomes)).where(F.col("p").isNotNull())
    band = F.least(F.floor(F.col("p") * 10) / 10.0, F.lit(0.9)).cast("double")
    out = o.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count_if(F.col("actual_result") == F.col("outcome")).alias("hits"),
        F.avg("p").alias("mean_prob"),
    )
    return out.select("band", "outcomes", "hits", "mean_prob",
                      (F.col("hits") / F.col("outcomes")).cast("double").alias("hit_rate"))


def market_accuracy_by_competition(match_vs_odds: DataFrame) -> DataFrame:
    """How often the closing-odds favourite matched the result, per competition."""
    rows = _scored(match_vs_odds).where(F.col("has_complete_odds"))
    out = rows.groupBy("competition").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("market_correct")).alias("correct"),
        F.count_if(F.col("market_predicted_result") == "DRAW").alias("draws_predicted"),
    )
    return out.select("competition", "predictions", "correct",
                      (F.col("correct") / F.col("predictions")).cast("double").alias("accuracy"),
                      "draws_predicted")


def favourite_flat_stake_roi(match_vs_odds: DataFrame) -> DataFrame:
    """Profit from one unit on the market favourite at average closing odds, per competition."""
    rows = _scored(match_vs_odds).where(F.col("market_predicted_result").isNotNull())
    o = _favourite("home_odds", "away_odds", "draw_odds")
    bets = rows.select("competition", "market_correct", o.alias("o")).where(F.col("o") != 0)
    win_profit = F.when(F.col("o") > 0, F.col("o") / 100.0).otherwise(100.0 / F.abs(F.col("o")))
    profit = F.when(F.col("market_correct"), win_profit).otherwise(F.lit(-1.0))
    out = bets.groupBy("competition").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("market_correct")).alias("wins"),
        F.sum(profit).cast("double").alias("profit"),
    )
    return out.select("competition", "bets", "wins", "profit",
                      (F.col("profit") / F.col("bets")).cast("double").alias("roi"))


def biggest_upsets(match_vs_odds: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` played matches where the favourite was most likely yet failed."""
    rows = _scored(match_vs_odds).where(F.col("has_complete_odds") & (F.col("market_correct") == F.lit(False)))
    fav = _favourite("home_implied_prob", "away_implied_prob", "draw_implied_prob")
    cands = rows.withColumn("favourite_prob", fav).where(F.col("favourite_prob").isNotNull())
    order = [F.col("favourite_prob").desc(), F.col("match_id").asc(), F.col("home_odds").asc()]
    best = cands.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "match_id", "competition", "match_date_pl", "home_team_name", "away_team_name",
        "market_predicted_result", "actual_result", "favourite_prob")
