"""Access to the raw load tables and seed lists stored as Parquet."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchmart import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(base_dir, f"{name}.parquet"))


class RawTables:
    """The raw tables and seed lists of one storage folder, scanned lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def matches_raw(self) -> DataFrame:
        return self.table("matches_raw")

    @cached_property
    def teams_raw(self) -> DataFrame:
        return self.table("teams_raw")

    @cached_property
    def odds_raw(self) -> DataFrame:
        return self.table("odds_raw")

    @cached_property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")

    @cached_property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @cached_property
    def map_teams(self) -> DataFrame:
        return self.table("map_teams")

    @cached_property
    def map_participants(self) -> DataFrame:
        return self.table("map_participants")
