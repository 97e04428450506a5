"""Full rebuild of every model, materialised in dependency order.

Each relation is written once and read back, so relations with several
consumers (the staging odds tables, the linked matches, the match fact)
are computed once instead of once per consumer, and each consumer's plan
starts from a short, checkpoint-like lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.plans import diagnostics, intermediate, marts, staging
from matchmart.plans.quality import quality_report
from matchmart.sources.tables import RawTables

Builder = Callable[[RawTables, dict[str, DataFrame]], DataFrame]

#: Every model with the function that builds it from raw tables and the
#: models before it, in dependency order.
MODELS: list[tuple[str, Builder]] = [
    ("stg_matches", lambda raw, m: staging.stg_matches(raw.matches_raw)),
    ("stg_teams", lambda raw, m: staging.stg_teams(raw.teams_raw)),
    ("stg_odds_events", lambda raw, m: staging.stg_odds_events(raw.odds_raw)),
    ("stg_odds_market_lines", lambda raw, m: staging.stg_odds_market_lines(raw.odds_raw, raw.map_participants)),
    ("int_team_mapping", lambda raw, m: staging.int_team_mapping(raw.map_teams)),
    ("int_matches_normalized", lambda raw, m: intermediate.int_matches_normalized(
        m["stg_matches"], m["int_team_mapping"])),
    ("int_matches_with_odds", lambda raw, m: intermediate.int_matches_with_odds(
        m["int_matches_normalized"], m["int_team_mapping"], m["stg_odds_events"])),
    ("fct_matches", lambda raw, m: marts.fct_matches(m["int_matches_with_odds"])),
    ("fct_team_match_stats", lambda raw, m: marts.fct_team_match_stats(m["int_matches_with_odds"])),
    ("fct_team_form", lambda raw, m: marts.fct_team_form(m["fct_team_match_stats"])),
    ("fct_daily_competition", lambda raw, m: marts.fct_daily_competition(m["fct_matches"])),
    ("fct_match_vs_odds", lambda raw, m: marts.fct_match_vs_odds(
        m["fct_matches"], m["int_matches_with_odds"], m["stg_odds_events"], m["stg_odds_market_lines"])),
    ("dim_team", lambda raw, m: marts.dim_team(m["stg_teams"])),
    ("dim_competition", lambda raw, m: marts.dim_competition(m["stg_matches"])),
    ("diag_missing_team_mappings", lambda raw, m: diagnostics.diag_missing_team_mappings(
        m["stg_odds_events"], raw.map_teams, m["stg_teams"])),
    ("diag_missing_participant_mappings", lambda raw, m: diagnostics.diag_missing_participant_mappings(
        m["stg_odds_events"], m["stg_odds_market_lines"], raw.map_participants)),
]


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_models(raw: RawTables, out_dir: str, only: set[str] | None = None) -> dict[str, DataFrame]:
    """Rebuild the models (all, or ``only`` those and what they need) under ``out_dir``."""
    built: dict[str, DataFrame] = {}
    for name, build in MODELS:
        if only is not None and name not in only:
            continue
        built[name] = materialise(build(raw, built), f"{out_dir.rstrip('/')}/{name}")
    return built


def refresh_summary(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """One row per rebuilt relation with its stored row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
             for name, df in built.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checks_over(raw: RawTables, built: dict[str, DataFrame]) -> DataFrame:
    """The quality report over rebuilt relations and the two lists."""
    relations = dict(built)
    relations["map_teams"] = raw.map_teams
    relations["map_participants"] = raw.map_participants
    return quality_report(relations)
