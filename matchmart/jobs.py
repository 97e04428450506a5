"""Runnable jobs: each takes a session and the folder holding the raw tables
and lists (``<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that must store something (the match fact, incremental merges,
compacted raw tables, landed-file loads, streaming state) write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and return
what they stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.plans import (aliases, betting, bronze, diagnostics, features, football, history, incremental, marts, models,
                             odds, ratings, refresh, staging, withdrawal)
from matchmart.functions import load_time, ntz_literal
from matchmart.plans import daily
from matchmart.plans.refresh import materialise
from matchmart.plans.relations import Relations, StoredRelations
from matchmart.session import checkpoint_root, new_work_dir
from matchmart.sources import api_pages, landing, ndjson
from matchmart.sources.buckets import BucketedTable
from matchmart.sources.seeds import read_seed_csv, write_seed_csv
from matchmart.sources.store import RawStore
from matchmart.sources.tables import RawTables
from matchmart.sources.versioned import VersionedTable


log = logging.getLogger("matchmart")


def relations(spark: SparkSession, base_dir: str) -> Relations:
    return Relations(RawTables(spark, base_dir))


def stored_relations(spark: SparkSession, base_dir: str) -> StoredRelations:
    return StoredRelations(RawTables(spark, base_dir), new_work_dir(spark, "relations"))


# --- staging and intermediate -------------------------------------------------

def stg_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).stg_matches


def stg_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).stg_teams


def stg_odds_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).stg_odds_events


def stg_odds_market_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).stg_odds_market_lines


def odds_price_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).odds_price_snapshots


def int_team_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).int_team_mapping


def int_matches_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).int_matches_normalized


def int_matches_with_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).int_matches_with_odds


# --- marts --------------------------------------------------------------------

def fct_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the match fact in full, write it as a table and return the table."""
    path = new_work_dir(spark, "fct_matches")
    relations(spark, base_dir).fct_matches.write.parquet(path)
    return spark.read.parquet(path)


def fct_team_match_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).fct_team_match_stats


def fct_team_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).fct_team_form


def current_team_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).current_team_form


def form_table_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.form_table_rank(relations(spark, base_dir).current_team_form)


def fct_daily_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).fct_daily_competition


def closing_price_by_participant(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).closing_price_by_participant


def fct_match_vs_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_relations(spark, base_dir).fct_match_vs_odds


def dim_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).dim_team


def dim_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).dim_competition


def duplicate_matches_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.duplicate_matches(relations(spark, base_dir).fct_matches)


# --- diagnostics and checks ---------------------------------------------------

def diag_missing_team_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return diagnostics.diag_missing_team_mappings(r.stg_odds_events, r.raw.map_teams, r.stg_teams)


def diag_missing_participant_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return diagnostics.diag_missing_participant_mappings(r.stg_odds_events, r.stg_odds_market_lines,
                                                         r.raw.map_participants)


def refresh_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every model from the raw tables in dependency order; returns row counts."""
    built = refresh.refresh_models(RawTables(spark, base_dir), new_work_dir(spark, "refresh"))
    return refresh.refresh_summary(spark, built)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the checked relations, evaluate all declared checks and write the report."""
    raw = RawTables(spark, base_dir)
    work = new_work_dir(spark, "quality")
    needed = {"stg_matches", "stg_teams", "stg_odds_events", "stg_odds_market_lines", "int_team_mapping",
              "int_matches_normalized", "int_matches_with_odds", "fct_matches", "fct_team_match_stats",
              "fct_team_form", "fct_match_vs_odds", "dim_team"}
    built = refresh.refresh_models(raw, f"{work}/models", only=needed)
    report = refresh.materialise(refresh.checks_over(raw, built), f"{work}/quality_report")
    failed = report.where(~F.col("passed")).count()
    if failed:
        log.warning("%d of the declared data checks failed; see %s/quality_report", failed, work)
    return report


# --- football statistics --------------------------------------------------------

def league_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return football.league_standings(relations(spark, base_dir).stg_matches)


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    return football.head_to_head(relations(spark, base_dir).stg_matches)


def head_to_head_by_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    return football.head_to_head(relations(spark, base_dir).stg_matches, ("competition", "season"))


def plan_backfill_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    newest = bronze.newest(r.raw.matches_raw, "loaded_at")
    return football.plan_backfill_requests(r.stg_matches, newest and newest.date())


def home_advantage_by_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    return football.home_advantage_by_competition(relations(spark, base_dir).stg_matches)


def team_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return football.team_streaks(relations(spark, base_dir).stg_matches)


def competition_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return football.competition_season_summary(relations(spark, base_dir).stg_matches)


# --- snapshot history -------------------------------------------------------------

def match_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.match_status_history(RawTables(spark, base_dir).matches_raw)


def score_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.score_corrections(RawTables(spark, base_dir).matches_raw)


def rescheduled_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.rescheduled_matches(RawTables(spark, base_dir).matches_raw)


def matches_as_of(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31 00:00:00") -> DataFrame:
    return history.matches_as_of(RawTables(spark, base_dir).matches_raw, as_of)


def late_snapshots(spark: SparkSession, base_dir: str, min_days: int = 2) -> DataFrame:
    return history.late_snapshots(RawTables(spark, base_dir).matches_raw, min_days)


def team_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.team_name_variants(RawTables(spark, base_dir).matches_raw)


# --- raw-table monitoring ---------------------------------------------------------

def _bronze(spark: SparkSession, base_dir: str):
    raw = RawTables(spark, base_dir)
    return raw.matches_raw, raw.teams_raw, raw.odds_raw


def bronze_load_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.bronze_load_watermarks(*_bronze(spark, base_dir))


def batch_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.batch_load_summary(*_bronze(spark, base_dir))


def replayed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.replayed_batches(*_bronze(spark, base_dir))


def rows_since_watermark(spark: SparkSession, base_dir: str, cutoff_batch: str | None = None,
                         inclusive: bool = True) -> DataFrame:
    return bronze.rows_since_watermark(RawTables(spark, base_dir).matches_raw, cutoff_batch, inclusive)


def most_repeated_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.most_repeated_events(RawTables(spark, base_dir).odds_raw)


def approx_frequent_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.approx_frequent_events(RawTables(spark, base_dir).odds_raw)


def approx_distinct_names_per_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.approx_distinct_names_per_competition(RawTables(spark, base_dir).matches_raw)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.approx_price_quantiles(relations(spark, base_dir).odds_price_snapshots)


# --- odds analytics ---------------------------------------------------------------

def price_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.price_movements(relations(spark, base_dir).odds_price_snapshots)


def bookmaker_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.bookmaker_margin(relations(spark, base_dir).stg_odds_market_lines)


def best_available_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.best_available_odds(relations(spark, base_dir).stg_odds_market_lines)


def closing_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.closing_price_spread(relations(spark, base_dir).stg_odds_market_lines)


def price_implied_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.price_implied_probabilities(relations(spark, base_dir).stg_odds_market_lines)


def sportsbook_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.sportsbook_coverage(relations(spark, base_dir).stg_odds_market_lines)


def odds_snapshot_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return odds.odds_snapshot_coverage(r.raw.odds_raw, r.odds_price_snapshots)


def price_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.price_id_conflicts(relations(spark, base_dir).odds_price_snapshots)


def odds_as_of_kickoff(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return odds.odds_as_of_kickoff(r.odds_price_snapshots, r.stg_odds_events)


def match_event_link_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return odds.match_event_link_coverage(r.stg_matches, r.int_matches_with_odds)


# --- one event per match ------------------------------------------------------------

def linked_matches(raw: RawTables, work: str) -> dict[str, DataFrame]:
    """The stored staging relations and, as ``links``, the one odds event of every match."""
    checkpoint_root(raw.spark)
    built = refresh.refresh_models(raw, work, only={"stg_matches", "stg_odds_events", "int_team_mapping", "int_matches_normalized",
                                                    "int_matches_with_odds"})
    built["links"] = materialise(features.match_event_one_to_one(built["stg_matches"], built["int_matches_with_odds"]), f"{work}/links")
    return built


def match_event_one_to_one(spark: SparkSession, base_dir: str) -> DataFrame:
    return linked_matches(RawTables(spark, base_dir), new_work_dir(spark, "links"))["links"]


def pre_match_features(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    built = linked_matches(raw, new_work_dir(spark, "features"))
    prices = odds.odds_as_of_kickoff(staging.odds_price_snapshots(raw.odds_raw), built["stg_odds_events"])
    return features.pre_match_features(raw.matches_raw, built["stg_matches"], built["links"], built["stg_odds_events"], prices)


def feed_score_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    built = linked_matches(raw, new_work_dir(spark, "scores"))
    return features.feed_score_disagreements(built["stg_matches"], built["links"], raw.odds_raw)


# --- closing odds against results -------------------------------------------------

def favourite_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return betting.favourite_calibration(stored_relations(spark, base_dir).fct_match_vs_odds)


def market_accuracy_by_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    return betting.market_accuracy_by_competition(stored_relations(spark, base_dir).fct_match_vs_odds)


def favourite_flat_stake_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    return betting.favourite_flat_stake_roi(stored_relations(spark, base_dir).fct_match_vs_odds)


def biggest_upsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return betting.biggest_upsets(stored_relations(spark, base_dir).fct_match_vs_odds)


# --- ingestion and maintenance ------------------------------------------------------

def load_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and parse the landed envelope files, append them to raw tables, and
    return the loaded envelopes.  Rejected files are written to a report table."""
    work = new_work_dir(spark, "landed")
    lines = RawTables(spark, base_dir).landing_lines
    envelopes = materialise(landing.parse_envelopes(lines), f"{work}/loaded_envelopes")
    materialise(landing.rejected_files(lines), f"{work}/rejected_files")
    landing.append_raw(envelopes, f"{work}/raw")
    return envelopes


def rebuild_from_files(spark: SparkSession, files_dir: str, store: RawStore) -> DataFrame:
    """Load the NDJSON files below ``files_dir`` that ``store`` lacks and compare closing odds with results.

    Only the store's tables and lists are read afterwards.  Files with a malformed
    line are logged and stay out.
    """
    files = store.load(ndjson.read_files(spark, files_dir))
    rejected = files.where("malformed_lines > 0").count()
    if rejected:
        log.warning("%d files have malformed lines and were not loaded; see %s/loads", rejected, store.base_dir)
    needed = {"stg_matches", "stg_odds_events", "stg_odds_market_lines", "int_team_mapping", "int_matches_normalized",
              "int_matches_with_odds", "fct_matches", "fct_match_vs_odds"}
    return refresh.refresh_models(store, new_work_dir(spark, "rebuilt"), only=needed)["fct_match_vs_odds"]


def load_odds_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the events of saved odds responses as one NDJSON file per run, load the files and return the raw table.

    A run with a request that was never answered loads nothing and is logged.
    """
    work = new_work_dir(spark, "odds-responses")
    responses = RawTables(spark, base_dir).table("odds_responses")
    answers = materialise(api_pages.odds_answers(responses), f"{work}/answers")
    for batch_id, unanswered in api_pages.unanswered_batches(answers).collect():
        log.warning("run %s has %d unanswered requests and was not loaded", batch_id, unanswered)
    lines = ndjson.odds_envelopes(api_pages.answered_events(responses, answers))
    ndjson.write_files(lines.withColumn("landed_at", load_time()).withColumn("file", F.concat(F.lit("odds_"), "batch_id"))
                       .withColumn("line_no", F.lit(0)), f"{work}/files")
    store = RawStore(spark, f"{work}/raw")
    store.load(ndjson.read_files(spark, f"{work}/files"))
    return store.odds_raw


def unwrap_api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_pages.unwrap_api_pages(RawTables(spark, base_dir).api_pages)


def write_ndjson_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the raw tables as one NDJSON file per feed and batch; returns the lines written."""
    raw = RawTables(spark, base_dir)
    out = new_work_dir(spark, "ndjson")
    lines = ndjson.envelope_lines(raw.matches_raw, raw.teams_raw, raw.odds_raw)
    ndjson.write_ndjson_batches(lines, out)
    return lines


def compact_bronze_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace each raw table by its distinct rows, publishing the compacted
    version atomically; returns the compacted rows of all three tables."""
    raw = RawTables(spark, base_dir)
    root = new_work_dir(spark, "bronze")
    parts = []
    for feed, name in (("matches", "matches_raw"), ("teams", "teams_raw"), ("odds", "odds_raw")):
        table = VersionedTable(spark, f"{root}/{name}")
        table.register(f"{base_dir.rstrip('/')}/{name}.parquet")
        table.publish(bronze.compact_replays(table.read()), partition_by=["batch_id"])
        parts.append(bronze.as_bronze(feed, table.read()))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fct_matches_incremental(spark: SparkSession, base_dir: str, cutoff_batch: str | None = None) -> DataFrame:
    """Full build from batches before the cut-off, then an incremental merge of later loads."""
    raw = RawTables(spark, base_dir)
    target = BucketedTable(spark, new_work_dir(spark, "fct_matches_incremental"), ["match_id"])
    return incremental.incremental_match_facts(raw, target, cutoff_batch)


def team_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned team dimension: built from all but the newest load, then merged with it."""
    teams_raw = RawTables(spark, base_dir).teams_raw
    target = VersionedTable(spark, new_work_dir(spark, "team_history"))
    last = bronze.newest(teams_raw, "loaded_at")
    earlier = teams_raw.where(F.col("loaded_at") < ntz_literal(last)) if last is not None else teams_raw
    incremental.update_team_history(target, earlier)
    incremental.update_team_history(target, teams_raw)
    return target.read()


# --- ratings, models and clusters ------------------------------------------------------

def elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.elo_ratings(relations(spark, base_dir).stg_matches)


def goal_rate_model(spark: SparkSession, base_dir: str, split: str = "2025-01-01 00:00:00") -> DataFrame:
    return models.goal_rate_model(relations(spark, base_dir).stg_matches, split)


def outcome_classifier(spark: SparkSession, base_dir: str, split: str = "2025-01-01") -> DataFrame:
    return models.outcome_classifier(stored_relations(spark, base_dir).fct_match_vs_odds, split)


def alias_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return aliases.alias_clusters(raw.matches_raw, raw.teams_raw, raw.odds_raw, raw.map_teams)


def extend_alias_list(spark: SparkSession, base_dir: str, min_confidence: int = 95) -> DataFrame:
    """Write the alias list with all confident proposals added, and report what each new alias links.

    The new list is a headed CSV file; the rows it had stay as they were.
    """
    raw, out = RawTables(spark, base_dir), new_work_dir(spark, "alias-list")
    built = refresh.refresh_models(raw, f"{out}/models", only={"stg_matches", "stg_teams", "stg_odds_events",
                                                               "diag_missing_team_mappings"})
    added = refresh.materialise(aliases.accepted_aliases(built["diag_missing_team_mappings"], raw.map_teams, min_confidence),
                                f"{out}/added")
    write_seed_csv(raw.map_teams.unionByName(added.drop("confidence")), f"{out}/map_teams")
    extended = read_seed_csv(spark, f"{out}/map_teams", "map_teams")
    return aliases.alias_effect(added, raw.map_teams, extended, built["stg_matches"], built["stg_odds_events"])


def identify_teams_by_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which club each odds-feed team is, from shared kickoffs instead of spelling."""
    r = stored_relations(spark, base_dir)
    return aliases.teams_by_schedule(r.stg_matches, r.stg_odds_events, r.raw.odds_raw, r.int_matches_with_odds)


def withdraw_batch(spark: SparkSession, base_dir: str, batch_id: str | None = None) -> DataFrame:
    """Take a faulty run (default: the newest) out of the raw tables, rebuild all models and report the changed matches."""
    raw, out = RawTables(spark, base_dir), new_work_dir(spark, "withdrawal")
    batch_id = batch_id or bronze.newest(raw.matches_raw, "batch_id")
    runs = withdrawal.RunTables(raw, f"{out}/raw")
    runs.store()
    return withdrawal.withdraw(runs, batch_id, f"{out}/models")


def daily_ingest_and_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed files, append them, update the fact, rebuild models and check them."""
    return daily.daily_ingest_and_refresh(RawTables(spark, base_dir), new_work_dir(spark, "daily"))


# --- further reports ---------------------------------------------------------------------

def team_rest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return football.team_rest_days(relations(spark, base_dir).stg_matches)


def link_kickoff_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.link_kickoff_mismatches(relations(spark, base_dir).int_matches_with_odds)


def closing_line_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds.closing_line_value(relations(spark, base_dir).odds_price_snapshots)
