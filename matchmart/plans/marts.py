"""Mart models: match facts, team statistics and form, daily figures, odds
comparison and the team and competition dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions import (
    implied_probability,
    local_date,
    local_hhmm,
    market_favourite,
    match_points,
    match_result,
    points_result,
    surrogate_key,
    utc_to_local,
)
from matchmart.functions.football import LOCAL_ZONE
from matchmart.operators.lookup import left_join_nonnull_keys

FCT_MATCHES_COLUMNS = ["match_id", "competition", "match_at_utc", "match_at_pl", "match_date_pl",
                       "match_time_pl", "home_team_name", "away_team_name", "home_score", "away_score",
                       "match_status", "result", "loaded_at"]

#: Display names of the main competition codes; other codes name themselves.
COMPETITION_NAMES = {
    "PL": "Premier League",
    "BL1": "Bundesliga",
    "PD": "La Liga",
    "SA": "Serie A",
    "CL": "Champions League",
}

#: Moneyline market id in the odds feed.
MONEYLINE_MARKET_ID = 1


def fct_matches(matches_with_odds: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Match fact: one row per linked-match row, with local kickoff and result.

    Unplayed matches (NULL scores) have result DRAW.  Stored tables promise
    no order; sort only when presenting.
    """
    local = utc_to_local("match_at_utc", zone)
    return matches_with_odds.select(
        "match_id", "competition", "match_at_utc",
        local.alias("match_at_pl"),
        local_date(local).alias("match_date_pl"),
        local_hhmm(local).alias("match_time_pl"),
        "home_team_name", "away_team_name", "home_score", "away_score", "match_status",
        match_result("home_score", "away_score").alias("result"),
        "loaded_at",
    )


FCT_TEAM_MATCH_STATS_COLUMNS = ["team_match_pk", "match_id", "match_at_utc", "competition", "season_name",
                                "team", "opponent", "match_location", "goals_for", "goals_against",
                                "goal_differential", "points", "match_result", "batch_id", "loaded_at"]


def fct_team_match_stats(matches_with_odds: DataFrame) -> DataFrame:
    """One row per team per FINISHED linked-match row: a HOME and an AWAY row.

    Both perspectives come from one pass (``inline`` of a two-element
    array), so the input is scanned once.  NULL scores give 0 points (LOSS).
    """
    finished = matches_with_odds.where(F.col("match_status") == "FINISHED")
    sides = F.array(
        F.struct(F.lit("HOME").alias("match_location"), F.col("home_team_name").alias("team"),
                 F.col("away_team_name").alias("opponent"), F.col("home_score").alias("goals_for"),
                 F.col("away_score").alias("goals_against")),
        F.struct(F.lit("AWAY").alias("match_location"), F.col("away_team_name").alias("team"),
                 F.col("home_team_name").alias("opponent"), F.col("away_score").alias("goals_for"),
                 F.col("home_score").alias("goals_against")),
    )
    rows = finished.select("match_id", "match_at_utc", "competition", "season_name", "batch_id",
                           "loaded_at", F.inline(sides))
    points = match_points("goals_for", "goals_against")
    return rows.select(
        surrogate_key("match_id", "team").alias("team_match_pk"),
        "match_id", "match_at_utc", "competition", "season_name", "team", "opponent", "match_location",
        "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_differential"),
        points.alias("points"),
        points_result(points).alias("match_result"),
        "batch_id", "loaded_at",
    )


def fct_team_form(team_match_stats: DataFrame, matches: int = 5) -> DataFrame:
    """Rolling points and mean goals over a team's last ``matches`` rows per competition.

    Ordered by kickoff (NULLs last) then match id; the frame includes the
    current row and is shorter at the start.  ``match_number_desc`` counts
    from the newest row.  All three windows share one partitioning and one
    sort, so Spark runs them in a single window operator.
    """
    order = [F.col("match_at_utc").asc_nulls_last(), F.col("match_id").asc_nulls_last()]
    w = Window.partitionBy("team", "competition").orderBy(*order)
    frame = w.rowsBetween(-(matches - 1), Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return team_match_stats.select(
        "team", "competition", "match_at_utc", "match_result", "points",
        F.sum("points").over(frame).cast("bigint").alias("points_last_5"),
        F.avg(F.col("goals_for").cast("double")).over(frame).alias("avg_goals_last_5"),
        (F.count(F.lit(1)).over(whole) - F.row_number().over(w) + 1).cast("bigint").alias("match_number_desc"),
    )


def current_team_form(team_form: DataFrame) -> DataFrame:
    """Latest five-match form per team and competition (the newest form row)."""
    return team_form.where(F.col("match_number_desc") == 1).select(
        "team", "competition", "match_at_utc", "points_last_5", "avg_goals_last_5")


def form_table_rank(current_form: DataFrame) -> DataFrame:
    """Competition table by current form points; ties share a rank."""
    w = Window.partitionBy("competition").orderBy(F.col("points_last_5").desc_nulls_last())
    return current_form.where(F.col("team").isNotNull()).select(
        "competition", "team", "points_last_5",
        F.rank().over(w).cast("int").alias("form_rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
    )


def fct_daily_competition(match_facts: DataFrame) -> DataFrame:
    """Rows and mean total goals per local calendar day and competition."""
    goals = (F.col("home_score") + F.col("away_score")).cast("double")
    return match_facts.groupBy("match_date_pl", "competition").agg(
        F.count(F.lit(1)).alias("matches_count"),
        F.avg(goals).alias("avg_goals"),
    )


def closing_price_by_participant(market_lines: DataFrame,
                                 market_id: int = MONEYLINE_MARKET_ID) -> DataFrame:
    """Mean closed moneyline price per event and participant across books and lines."""
    closed = market_lines.where((F.col("market_id") == market_id) & F.col("odds_closed_at").isNotNull())
    return closed.groupBy("odds_event_id", "participant_name").agg(
        F.avg(F.col("odds_price").cast("double")).alias("avg_closing_price"),
        F.count("odds_price").alias("prices"),
        F.count_distinct("sportsbook_id").alias("books"),
    )


def event_closing_odds(stg_odds_events: DataFrame, market_lines: DataFrame,
                       market_id: int = MONEYLINE_MARKET_ID) -> DataFrame:
    """Home, away and draw closing odds of every event that has any closed price."""
    closed = market_lines.where((F.col("market_id") == market_id) & F.col("odds_closed_at").isNotNull())
    avg_price = closed.groupBy("odds_event_id", "participant_name").agg(
        F.avg(F.col("odds_price").cast("double")).alias("avg_price"))
    ev = stg_odds_events.select("odds_event_id", "home_team_name", "away_team_name")
    joined = ev.join(avg_price, "odds_event_id")
    name = F.col("participant_name")
    return joined.groupBy("odds_event_id").agg(
        F.max(F.when(name == F.col("home_team_name"), F.col("avg_price"))).alias("home_odds"),
        F.max(F.when(name == F.col("away_team_name"), F.col("avg_price"))).alias("away_odds"),
        F.max(F.when(name == F.lit("Draw"), F.col("avg_price"))).alias("draw_odds"),
    )


FCT_MATCH_VS_ODDS_COLUMNS = ["match_id", "competition", "match_date_pl", "home_team_name", "away_team_name",
                             "home_score", "away_score", "actual_result", "home_odds", "away_odds",
                             "draw_odds", "home_implied_prob", "away_implied_prob", "draw_implied_prob",
                             "market_predicted_result", "market_correct", "has_complete_odds"]


def fct_match_vs_odds(match_facts: DataFrame, matches_with_odds: DataFrame, stg_odds_events: DataFrame,
                      market_lines: DataFrame) -> DataFrame:
    """Closing moneyline odds, implied probabilities and whether the favourite won.

    The match fact is joined back to the linked matches on ``match_id`` to
    recover the event, so a match linked to k events gives k x k rows.
    Prices are aggregated per event before any join.
    """
    links = matches_with_odds.select(F.col("match_id").alias("_mid"), "odds_event_id")
    base = match_facts.join(links, match_facts["match_id"] == F.col("_mid"), "left").drop("_mid")
    odds = event_closing_odds(stg_odds_events, market_lines).withColumnRenamed("odds_event_id", "_oid")
    rows = left_join_nonnull_keys(base, odds, ["odds_event_id"], ["_oid"], ["home_odds", "away_odds", "draw_odds"])
    complete = (F.col("home_odds").isNotNull() & F.col("away_odds").isNotNull()
                & F.col("draw_odds").isNotNull())
    predicted = F.when(complete, market_favourite("home_odds", "away_odds", "draw_odds"))
    return rows.select(
        "match_id", "competition", "match_date_pl", "home_team_name", "away_team_name",
        "home_score", "away_score",
        F.col("result").alias("actual_result"),
        "home_odds", "away_odds", "draw_odds",
        implied_probability("home_odds").alias("home_implied_prob"),
        implied_probability("away_odds").alias("away_implied_prob"),
        implied_probability("draw_odds").alias("draw_implied_prob"),
        predicted.alias("market_predicted_result"),
        (predicted == F.col("result")).alias("market_correct"),
        complete.alias("has_complete_odds"),
    )


def dim_team(stg_teams: DataFrame) -> DataFrame:
    """Distinct team attribute sets; a team listed differently in two competitions repeats."""
    return stg_teams.select("team_id", "team_name", "short_name", "tla", "country").distinct()


def dim_competition(stg_matches: DataFrame) -> DataFrame:
    """Competition codes seen in fixtures with their display names."""
    codes = stg_matches.select(F.col("competition").alias("competition_code")).distinct()
    expr = None
    for code, label in COMPETITION_NAMES.items():
        cond = F.col("competition_code") == code
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return codes.select("competition_code", expr.otherwise(F.col("competition_code")).alias("competition_name"))


def duplicate_matches(match_facts: DataFrame) -> DataFrame:
    """Match ids (NULL counted as a value) occurring more than once in the match fact."""
    return (match_facts.groupBy("match_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))
