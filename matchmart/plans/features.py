"""One-to-one links between matches and odds events, and what they make possible:
features of a match as they were known at its kickoff, and scores compared between the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.functions import implied_probability, json_long, match_points, match_result, season_start_year
from matchmart.operators.dedup import latest_per_key
from matchmart.operators.nested import parse_payload
from matchmart.operators.one_to_one import one_to_one
from matchmart.plans.football import finished_with_scores
from matchmart.plans.staging import typed_matches
from matchmart.schemas import EVENT_SCORE

FINAL = "STATUS_FINAL"
MONEYLINE = 1
RECENT = 5


def match_event_one_to_one(stg_matches: DataFrame, matches_with_odds: DataFrame) -> DataFrame:
    """Every match with the one odds event that is its own, or none.

    The link by names pairs each match with all events of the same teams.  Of these,
    pairs within one season are taken by the distance of their kickoffs, nearest
    first.  ``gap_minutes`` is that distance and ``candidates`` the match's pairs.
    """
    kickoff, event_at = F.col("match_at_utc"), F.col("odds_event_at_utc")
    pairs = (matches_with_odds.where(F.col("match_id").isNotNull() & F.col("odds_event_id").isNotNull()
                                     & (season_start_year(kickoff) == season_start_year(event_at)))
             .select("match_id", "odds_event_id", F.abs(F.timestamp_diff("MICROSECOND", kickoff, event_at)).alias("gap")))
    pairs = pairs.checkpoint()
    linked = one_to_one(pairs, "match_id", "odds_event_id", ["gap", "match_id", "odds_event_id"])
    return (stg_matches.where("match_id IS NOT NULL").select("match_id").join(linked, "match_id", "left")
            .join(pairs.groupBy("match_id").agg(F.count("*").alias("candidates")), "match_id", "left")
            .select("match_id", "odds_event_id", F.expr("gap div 60000000").alias("gap_minutes"),
                    F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates")))


def result_versions(matches_raw: DataFrame) -> DataFrame:
    """What was known of every finished match, from each team's side, and from when until when.

    A version holds from its load until the next snapshot of the match was loaded.
    """
    snapshots = latest_per_key(typed_matches(matches_raw.where("loaded_at IS NOT NULL")), ["match_id", "loaded_at"])
    following = F.lead("loaded_at").over(Window.partitionBy("match_id").orderBy("loaded_at"))
    known = finished_with_scores(snapshots.where("match_id IS NOT NULL").withColumn("known_until", following)).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull() & F.col("match_at_utc").isNotNull())
    home, away = (F.struct(F.col(f"{a}_team_id").alias("team_id"), F.col(f"{b}_team_id").alias("opponent_id"),
                           F.col(f"{a}_score").alias("goals"), match_points(f"{a}_score", f"{b}_score").alias("points"))
                  for a, b in (("home", "away"), ("away", "home")))
    sides = F.when(F.col("home_team_id") == F.col("away_team_id"), F.array(home)).otherwise(F.array(home, away))
    return known.select(F.col("match_id").alias("known_id"), F.col("match_at_utc").alias("played_at"),
                        F.col("loaded_at").alias("known_from"), "known_until", F.inline(sides))


def side_form(fixtures: DataFrame, versions: DataFrame, side: str, other: str) -> DataFrame:
    """Recent form, rest and past meetings of the ``side`` team of every fixture, as known at kickoff."""
    kickoff = F.col("match_at_utc")
    known = fixtures.join(versions, F.col(f"{side}_team_id") == F.col("team_id")).where(
        (F.col("known_id") != F.col("match_id")) & (F.col("played_at") < kickoff) & (F.col("known_from") <= kickoff)
        & (F.col("known_until").isNull() | (F.col("known_until") > kickoff)))
    met = F.col("opponent_id") == F.col(f"{other}_team_id")
    newest_first = F.sort_array(F.collect_list(F.struct("played_at", "known_id", "points", "goals")), asc=False)
    forms = known.groupBy("match_id", "match_at_utc").agg(
        F.slice(newest_first, 1, RECENT).alias("last"), F.count_if(met).alias("meetings"),
        F.count_if(met & (F.col("points") == 3)).alias("meetings_won"))

    def total(field: str):
        return F.aggregate(F.col("last")[field], F.lit(0).cast("long"), lambda so_far, value: so_far + value)

    return forms.select("match_id", total("points").alias(f"{side}_points_5"), total("goals").alias(f"{side}_goals_5"),
                        F.timestamp_diff("HOUR", F.col("last")[0]["played_at"], kickoff).alias(f"{side}_rest_hours"),
                        "meetings", "meetings_won")


def market_view(fixtures: DataFrame, links: DataFrame, stg_odds_events: DataFrame, kickoff_prices: DataFrame) -> DataFrame:
    """Mean implied probability of each outcome in the moneyline prices loaded by a match's kickoff."""
    events = (links.where("odds_event_id IS NOT NULL").join(fixtures.select("match_id", "match_at_utc"), "match_id")
              .join(stg_odds_events.select("odds_event_id", "home_team_name", "away_team_name"), "odds_event_id"))
    quotes = (kickoff_prices.where(F.col("market_id") == MONEYLINE).join(events, "odds_event_id")
              .where(F.col("snapshot_loaded_at") <= F.col("match_at_utc")))
    outcomes = {"home": F.col("home_team_name"), "draw": F.lit("Draw"), "away": F.col("away_team_name")}
    return quotes.groupBy("match_id").agg(*(
        F.avg(F.when(F.col("participant_name_raw") == name, implied_probability("odds_price"))).alias(f"{outcome}_prob")
        for outcome, name in outcomes.items()))


def pre_match_features(matches_raw: DataFrame, stg_matches: DataFrame, links: DataFrame, stg_odds_events: DataFrame,
                       kickoff_prices: DataFrame) -> DataFrame:
    """One training row per match, with nothing in it that was not yet known at kickoff but the result.

    A match counts as known as its newest snapshot loaded by then told it, so later
    corrections change no feature of earlier matches.  Every fixture meets the past
    matches of its own teams only.
    """
    fixtures = stg_matches.where("match_id IS NOT NULL AND match_at_utc IS NOT NULL AND home_team_id IS NOT NULL "
                                 "AND away_team_id IS NOT NULL")
    ids = fixtures.select("match_id", "match_at_utc", "home_team_id", "away_team_id")
    versions = result_versions(matches_raw)
    home, away = side_form(ids, versions, "home", "away"), side_form(ids, versions, "away", "home").drop("meetings", "meetings_won")
    settled = (F.col("match_status") == "FINISHED") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    none = F.lit(0).cast("long")
    return (fixtures.join(home, "match_id", "left").join(away, "match_id", "left")
            .join(market_view(ids, links, stg_odds_events, kickoff_prices), "match_id", "left")
            .select("match_id", "match_at_utc", "home_team_id", "away_team_id", "home_points_5", "home_goals_5", "home_rest_hours",
                    "away_points_5", "away_goals_5", "away_rest_hours", F.coalesce("meetings", none).alias("meetings"),
                    F.coalesce("meetings_won", none).alias("meetings_home_won"), "home_prob", "draw_prob", "away_prob",
                    F.when(settled, match_result("home_score", "away_score")).alias("result")))


def feed_score_disagreements(stg_matches: DataFrame, links: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Finished matches whose score differs from the last final score of their odds event."""
    payload = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("score", EVENT_SCORE)])
    event = odds_raw.select("loaded_at", parse_payload("data", payload).alias("e"))
    final = (event.where(F.col("e.score.event_status") == FINAL).groupBy(F.col("e.event_id").alias("odds_event_id"))
             .agg(F.max_by(F.struct("e.score.score_home", "e.score.score_away"), "loaded_at").alias("s")))
    final = final.select("odds_event_id", json_long("s.score_home").alias("odds_home_score"), json_long("s.score_away").alias("odds_away_score"))
    both = finished_with_scores(stg_matches).join(links.where("odds_event_id IS NOT NULL"), "match_id").join(final, "odds_event_id")
    differs = (F.col("home_score") != F.col("odds_home_score")) | (F.col("away_score") != F.col("odds_away_score"))
    return both.where(differs & F.col("odds_home_score").isNotNull() & F.col("odds_away_score").isNotNull()).select(
        "match_id", "odds_event_id", "home_score", "away_score", "odds_home_score", "odds_away_score", "gap_minutes",
        (match_result("home_score", "away_score") != match_result("odds_home_score", "odds_away_score")).alias("result_differs"))
