"""Football statistics over the deduplicated fixtures: tables, records, streaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions import season_start_year


def finished_with_scores(stg_matches: DataFrame) -> DataFrame:
    return stg_matches.where((F.col("match_status") == "FINISHED") & F.col("home_score").isNotNull()
                             & F.col("away_score").isNotNull())


def team_results(stg_matches: DataFrame) -> DataFrame:
    """Two rows per finished, scored match: one from each team's side (by team id)."""
    sides = F.array(
        F.struct(F.lit("HOME").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against")),
        F.struct(F.lit("AWAY").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against")),
    )
    rows = finished_with_scores(stg_matches).select("match_id", "match_at_utc", "competition", F.inline(sides))
    return rows.where(F.col("team_id").isNotNull())


def league_standings(stg_matches: DataFrame) -> DataFrame:
    """League table per competition and season (seasons start in July)."""
    rows = team_results(stg_matches).withColumn("season", season_start_year("match_at_utc"))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = rows.groupBy("competition", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"),
        F.sum(ga).alias("goals_against"),
    )
    table = table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")) \
        .withColumn("points", (F.col("won") * 3 + F.col("drawn")).cast("bigint"))
    w = Window.partitionBy("competition", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        F.col("team_id").asc())
    return table.select("competition", "season", "team_id", "played", "won", "drawn", "lost", "goals_for",
                        "goals_against", "goal_difference", "points",
                        F.row_number().over(w).cast("int").alias("position"))


def head_to_head(stg_matches: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Record of every pair of teams that met, smaller id first: all-time, or ``within`` each competition, season or both."""
    m = finished_with_scores(stg_matches).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id")))
    home_is_a = F.col("home_team_id") < F.col("away_team_id")
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = m.withColumn("season", season_start_year("match_at_utc")).select(
        *within,
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        a_goals.alias("a_goals"), b_goals.alias("b_goals"), "match_at_utc")
    return pairs.groupBy(*within, "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("a_goals") > F.col("b_goals")).alias("a_wins"),
        F.count_if(F.col("b_goals") > F.col("a_goals")).alias("b_wins"),
        F.count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        F.sum("a_goals").alias("a_goals"),
        F.sum("b_goals").alias("b_goals"),
        F.max("match_at_utc").alias("last_met_at"),
    )


def home_advantage_by_competition(stg_matches: DataFrame) -> DataFrame:
    """Shares of home wins, draws and away wins and mean goals per side."""
    m = finished_with_scores(stg_matches).withColumn("season", season_start_year("match_at_utc"))
    h, a = F.col("home_score"), F.col("away_score")
    out = m.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(h > a).alias("home_wins"),
        F.count_if(h == a).alias("draws"),
        F.count_if(h < a).alias("away_wins"),
        F.avg(h.cast("double")).alias("avg_home_goals"),
        F.avg(a.cast("double")).alias("avg_away_goals"),
    )
    return out.select("competition", "season", "matches", "home_wins", "draws", "away_wins",
                      (F.col("home_wins") / F.col("matches")).cast("double").alias("home_win_share"),
                      "avg_home_goals", "avg_away_goals")


def team_streaks(stg_matches: DataFrame) -> DataFrame:
    """Longest winning and unbeaten runs of every team and its current unbeaten run.

    A run ending at a row is its position minus the position of the last
    breaking result before it; both are running maxima over one sorted
    window per team, so no run is materialised as a list.
    """
    rows = team_results(stg_matches)
    w = Window.partitionBy("team_id").orderBy("match_at_utc", "match_id", "side")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    n = F.row_number().over(w)
    seq = rows.select("team_id", "match_at_utc", "match_id", "side",
                      (gf > ga).alias("won"), (gf < ga).alias("lost"))
    seq = seq.withColumn("n", n)
    seq = seq.select(
        "team_id", "match_at_utc", "n", "lost",
        (F.col("n") - F.coalesce(F.max(F.when(~F.col("won"), F.col("n"))).over(running), F.lit(0)))
        .alias("win_run"),
        (F.col("n") - F.coalesce(F.max(F.when(F.col("lost"), F.col("n"))).over(running), F.lit(0)))
        .alias("unbeaten_run"),
    )
    return seq.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max("win_run").cast("bigint").alias("longest_win_run"),
        F.max("unbeaten_run").cast("bigint").alias("longest_unbeaten_run"),
        F.max_by("unbeaten_run", "n").cast("bigint").alias("current_unbeaten_run"),
        F.max("match_at_utc").alias("last_match_at"),
    )


def competition_season_summary(stg_matches: DataFrame) -> DataFrame:
    """Fixtures by status, goals and participating teams per competition and season."""
    m = stg_matches.withColumn("season", season_start_year("match_at_utc"))
    scored = ((F.col("match_status") == "FINISHED") & F.col("home_score").isNotNull()
              & F.col("away_score").isNotNull())
    goals = F.when(scored, F.col("home_score") + F.col("away_score"))
    base = m.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count_if(F.col("match_status") == "FINISHED").alias("finished"),
        F.count_if(F.col("match_status") == "POSTPONED").alias("postponed"),
        F.count_if(F.col("match_status") == "CANCELLED").alias("cancelled"),
        F.sum(goals).alias("goals"),
        F.count(goals).alias("_scored"),
    )
    teams = (m.select("competition", "season", F.explode(F.array("home_team_id", "away_team_id")).alias("t"))
             .groupBy("competition", "season").agg(F.count_distinct("t").alias("teams")))
    joined = base.join(teams, base["competition"].eqNullSafe(teams["competition"])
                       & base["season"].eqNullSafe(teams["season"]), "left")
    return joined.select(
        base["competition"], base["season"], "fixtures", "finished", "postponed", "cancelled",
        F.coalesce(F.col("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.when(F.col("_scored") > 0, F.col("goals") / F.col("_scored")).cast("double").alias("avg_goals"),
        F.coalesce(F.col("teams"), F.lit(0)).alias("teams"),
    )


def team_rest_days(stg_matches: DataFrame, short_rest_days: float = 4.0) -> DataFrame:
    """Rest between consecutive finished matches of every team and the points won
    after short and after longer rests (all competitions together)."""
    rows = team_results(stg_matches)
    w = Window.partitionBy("team_id").orderBy("match_at_utc", "match_id", "side")
    gap_hours = F.timestamp_diff("MINUTE", F.lag("match_at_utc").over(w), F.col("match_at_utc")) / 60.0
    pts = (F.when(F.col("goals_for") > F.col("goals_against"), 3)
           .when(F.col("goals_for") == F.col("goals_against"), 1).otherwise(0))
    seq = rows.select("team_id", (gap_hours / 24.0).alias("rest_days"), pts.alias("points"))
    short = F.col("rest_days") < short_rest_days
    longer = F.col("rest_days") >= short_rest_days
    return seq.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("rest_days").alias("avg_rest_days"),
        F.min("rest_days").alias("min_rest_days"),
        F.count_if(short).alias("short_rest_matches"),
        F.avg(F.when(short, F.col("points").cast("double"))).alias("points_after_short_rest"),
        F.avg(F.when(longer, F.col("points").cast("double"))).alias("points_after_longer_rest"),
    )


def plan_backfill_requests(stg_matches: DataFrame, loaded_until: date | None) -> DataFrame:
    """The fixture requests that would settle past matches: one per competition and run of days in a row.

    A match before ``loaded_until``, the day of the newest load, is unsettled unless it
    was cancelled or finished with both scores.  The next daily run fetches that day again itself.
    """
    day = F.to_date("match_at_utc")
    settled = (F.col("match_status") == "CANCELLED") | ((F.col("match_status") == "FINISHED") & F.col("home_score").isNotNull()
                                                        & F.col("away_score").isNotNull())
    days = (stg_matches.where((day < F.lit(loaded_until)) & ~F.coalesce(settled, F.lit(False)))
            .groupBy("competition", day.alias("day")).agg(F.count("*").alias("matches")))
    # Days in a row are equally far from their position among the competition's days.
    position = F.row_number().over(Window.partitionBy("competition").orderBy("day"))
    return (days.withColumn("run", F.date_sub("day", position)).groupBy("competition", "run")
            .agg(F.min("day").alias("date_from"), F.max("day").alias("date_to"), F.sum("matches").alias("matches")).drop("run"))
