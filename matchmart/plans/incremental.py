"""Incremental builds of the match fact and the versioned team dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import ntz_literal
from matchmart.plans import intermediate, marts, staging
from matchmart.plans.bronze import newest, rows_since
from matchmart.plans.history import merge_team_history, team_history_scd2, team_snapshots
from matchmart.sources.tables import RawTables
from matchmart.sources.versioned import VersionedTable


def match_facts_from(matches_raw: DataFrame, raw: RawTables) -> DataFrame:
    """The match fact built from the given fixture rows and all odds and lists."""
    mapping = staging.int_team_mapping(raw.map_teams)
    normalized = intermediate.int_matches_normalized(staging.stg_matches(matches_raw), mapping)
    linked = intermediate.int_matches_with_odds(normalized, mapping, staging.stg_odds_events(raw.odds_raw))
    return marts.fct_matches(linked)


def update_match_facts(target: VersionedTable, raw: RawTables, matches_raw: DataFrame | None = None) -> int:
    """Bring the stored match fact up to date and publish it as a new version.

    First run (no stored table): a full build.  Afterwards the fixture rows
    loaded at or after the stored table's newest ``loaded_at`` are built into
    a delta whose matches replace the stored rows of the same ``match_id``;
    nothing is deleted.  An existing but empty table has no watermark and
    takes no rows.  Returns the published version.
    """
    matches_raw = raw.matches_raw if matches_raw is None else matches_raw
    if not target.exists():
        return target.publish(match_facts_from(matches_raw, raw))
    current = target.read()
    watermark = newest(current, "loaded_at")
    delta = match_facts_from(rows_since(matches_raw, watermark), raw)
    return target.merge(delta, ["match_id"])


def incremental_match_facts(raw: RawTables, target: VersionedTable, cutoff_batch: str | None = None) -> DataFrame:
    """Build the stored fact from batches before ``cutoff_batch`` (default: the
    newest batch), then apply every later load incrementally."""
    matches_raw = raw.matches_raw
    if cutoff_batch is None:
        cutoff_batch = newest(matches_raw, "batch_id")
    if not target.exists():
        update_match_facts(target, raw, matches_raw.where(F.col("batch_id") < F.lit(cutoff_batch)))
    update_match_facts(target, raw, matches_raw)
    return target.read()


def update_team_history(target: VersionedTable, teams_raw: DataFrame) -> int:
    """Full build on the first run; afterwards merge snapshots newer than the
    stored history, closing the versions they supersede."""
    if not target.exists():
        return target.publish(team_history_scd2(teams_raw))
    current = target.read()
    watermark = newest(current, "valid_from")
    snaps = team_snapshots(teams_raw)
    new = snaps.where(F.col("loaded_at") > ntz_literal(watermark)) if watermark is not None else snaps
    return target.publish(merge_team_history(current, new))
