"""Withdrawal of a faulty run from the raw tables and from everything built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.plans import staging
from matchmart.plans.refresh import refresh_models
from matchmart.sources.buckets import BucketedTable
from matchmart.sources.tables import RawTables

LOADED_TABLES = ("matches_raw", "teams_raw", "odds_raw")
REPORTED = {"match_status": "status", "match_at_utc": "match_at_utc", "home_score": "home_score", "away_score": "away_score"}


class RunTables(RawTables):
    """Raw tables kept below ``folder`` in buckets by run, with the lists of ``before``."""

    def __init__(self, before: RawTables, folder: str):
        super().__init__(before.spark, folder)
        self.before = before

    def _runs(self, name: str) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.base_dir}/{name}", ["batch_id"])

    def table(self, name: str) -> DataFrame:
        return self._runs(name).read() if name in LOADED_TABLES else self.before.table(name)

    def store(self) -> None:
        """Take over the rows that were loaded before."""
        for name in LOADED_TABLES:
            self._runs(name).publish(self.before.table(name))

    def remove(self, batch_id: str) -> None:
        """Delete all rows of one run; the buckets of other runs keep their files."""
        for name in LOADED_TABLES:
            self._runs(name).remove(self.spark.createDataFrame([(batch_id,)], "batch_id string"))
            self.__dict__.pop(name, None)  # read anew from now on


def withdraw(runs: RunTables, batch_id: str, models_dir: str) -> DataFrame:
    """Remove a run, rebuild every model below ``models_dir`` and return the matches it had the last word on.

    Each is shown as it was and as it is now; one that no other run knows is
    gone, which ``still_known`` says.
    """
    before = staging.stg_matches(runs.table("matches_raw")).where((F.col("batch_id") == batch_id) & F.col("match_id").isNotNull())
    runs.remove(batch_id)
    after = refresh_models(runs, models_dir)["stg_matches"]
    old = before.select("match_id", *(F.col(c).alias(f"old_{name}") for c, name in REPORTED.items()))
    new = after.select("match_id", *(F.col(c).alias(f"new_{name}") for c, name in REPORTED.items()), F.lit(True).alias("still_known"))
    return old.join(new, "match_id", "left").fillna(False, ["still_known"])
