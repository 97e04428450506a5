"""The daily run: load newly landed files, append them to the raw tables,
update the match fact incrementally, rebuild the other models and run the
data checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import schemas
from matchmart.plans.incremental import update_match_facts
from matchmart.plans.refresh import checks_over, materialise, refresh_models
from matchmart.sources import landing
from matchmart.sources.buckets import BucketedTable
from matchmart.sources.tables import RawTables
from matchmart.sources.versioned import VersionedTable


class ExtendedRawTables(RawTables):
    """Raw tables of ``base_dir`` plus rows appended under ``appended_dir``."""

    def __init__(self, spark, base_dir: str, appended_dir: str, appended: dict[str, int]):
        super().__init__(spark, base_dir)
        self.appended_dir = appended_dir
        self.appended = appended

    def table(self, name: str) -> DataFrame:
        base = super().table(name)
        if not self.appended.get(name):
            return base
        extra = (self.spark.read.schema(schemas.RAW_TABLES[name])
                 .parquet(os.path.join(self.appended_dir, name)))
        return base.unionByName(extra.select(*base.columns))


def daily_ingest_and_refresh(raw: RawTables, work_dir: str, fact_table: VersionedTable | None = None) -> DataFrame:
    """Run one day end to end under ``work_dir``; returns ``step, relation, rows``.

    ``fact_table`` is the stored match fact to update (a full build from the
    current raw tables is stored first when it does not exist yet).
    """
    spark = raw.spark
    work = work_dir.rstrip("/")
    lines = raw.landing_lines
    envelopes = materialise(landing.parse_envelopes(lines), f"{work}/landed_envelopes")
    rejected = materialise(landing.rejected_files(lines), f"{work}/rejected_files")
    appended = landing.append_raw(envelopes, f"{work}/raw")
    today = ExtendedRawTables(spark, raw.base_dir, f"{work}/raw", appended)

    facts = fact_table or BucketedTable(spark, f"{work}/fct_matches", ["match_id"])
    if not facts.exists():
        update_match_facts(facts, raw)
    update_match_facts(facts, today)

    built = refresh_models(today, f"{work}/models")
    report = materialise(checks_over(today, built), f"{work}/quality_report")

    def count(step: str, relation: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(relation).alias("relation"), "rows")

    parts = [count("load", "landed_envelopes", envelopes), count("load", "rejected_files", rejected)]
    parts += [spark.createDataFrame([("append", t, n)], "step string, relation string, rows bigint")
              for t, n in appended.items()]
    parts.append(count("incremental", "fct_matches", facts.read()))
    parts += [count("refresh", name, df) for name, df in built.items()]
    parts.append(report.where(~F.col("passed")).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("checks").alias("step"), F.lit("failed_checks").alias("relation"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
