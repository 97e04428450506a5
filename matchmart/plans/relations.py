"""All models of one set of raw tables, composed lazily in dependency order.

Each property is a DataFrame built from the properties it depends on, so
asking for a mart returns one logical plan Catalyst can optimise end to
end.  ``refresh`` in :mod:`matchmart.plans.refresh` materialises them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.plans import intermediate, marts, staging
from matchmart.plans.refresh import materialise
from matchmart.sources.tables import RawTables


class Relations:
    """Lazily composed staging, intermediate and mart relations."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def stg_matches(self) -> DataFrame:
        return staging.stg_matches(self.raw.matches_raw)

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.raw.teams_raw)

    @cached_property
    def stg_odds_events(self) -> DataFrame:
        return staging.stg_odds_events(self.raw.odds_raw)

    @cached_property
    def stg_odds_market_lines(self) -> DataFrame:
        return staging.stg_odds_market_lines(self.raw.odds_raw, self.raw.map_participants)

    @cached_property
    def odds_price_snapshots(self) -> DataFrame:
        return staging.odds_price_snapshots(self.raw.odds_raw)

    @cached_property
    def int_team_mapping(self) -> DataFrame:
        return staging.int_team_mapping(self.raw.map_teams)

    @cached_property
    def int_matches_normalized(self) -> DataFrame:
        return intermediate.int_matches_normalized(self.stg_matches, self.int_team_mapping)

    @cached_property
    def int_matches_with_odds(self) -> DataFrame:
        return intermediate.int_matches_with_odds(self.int_matches_normalized, self.int_team_mapping,
                                                  self.stg_odds_events)

    @cached_property
    def fct_matches(self) -> DataFrame:
        return marts.fct_matches(self.int_matches_with_odds)

    @cached_property
    def fct_team_match_stats(self) -> DataFrame:
        return marts.fct_team_match_stats(self.int_matches_with_odds)

    @cached_property
    def fct_team_form(self) -> DataFrame:
        return marts.fct_team_form(self.fct_team_match_stats)

    @cached_property
    def current_team_form(self) -> DataFrame:
        return marts.current_team_form(self.fct_team_form)

    @cached_property
    def fct_daily_competition(self) -> DataFrame:
        return marts.fct_daily_competition(self.fct_matches)

    @cached_property
    def closing_price_by_participant(self) -> DataFrame:
        return marts.closing_price_by_participant(self.stg_odds_market_lines)

    @cached_property
    def fct_match_vs_odds(self) -> DataFrame:
        return marts.fct_match_vs_odds(self.fct_matches, self.int_matches_with_odds, self.stg_odds_events,
                                       self.stg_odds_market_lines)

    @cached_property
    def dim_team(self) -> DataFrame:
        return marts.dim_team(self.stg_teams)

    @cached_property
    def dim_competition(self) -> DataFrame:
        return marts.dim_competition(self.stg_matches)


class StoredRelations(Relations):
    """The same relations, for marts that use the odds and the linked matches several times.

    These are written below ``folder`` when first needed, so every payload is
    parsed once, whatever filters the joins above derive.
    """

    def __init__(self, raw: RawTables, folder: str):
        super().__init__(raw)
        self.folder = folder

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return materialise(df, f"{self.folder}/{name}")

    @cached_property
    def stg_matches(self) -> DataFrame:
        return self._stored("stg_matches", super().stg_matches)

    @cached_property
    def stg_odds_events(self) -> DataFrame:
        return self._stored("stg_odds_events", super().stg_odds_events)

    @cached_property
    def int_matches_with_odds(self) -> DataFrame:
        return self._stored("int_matches_with_odds", super().int_matches_with_odds)

    @cached_property
    def closed_prices(self) -> DataFrame:
        """The closed moneyline prices, with the columns that the closing odds are made of."""
        lines = self.stg_odds_market_lines.where((F.col("market_id") == marts.MONEYLINE_MARKET_ID)
                                                 & F.col("odds_closed_at").isNotNull())
        return self._stored("closed_prices", lines.select("odds_event_id", "market_id", "participant_name", "odds_price",
                                                          "odds_closed_at"))

    @cached_property
    def fct_match_vs_odds(self) -> DataFrame:
        independent = ["closed_prices", "stg_odds_events", "stg_matches"]
        with ThreadPoolExecutor(len(independent)) as jobs:  # Spark runs them side by side
            list(jobs.map(lambda name: getattr(self, name), independent))
        return marts.fct_match_vs_odds(self.fct_matches, self.int_matches_with_odds, self.stg_odds_events, self.closed_prices)
