"""Hand-kept lists maintained as headed UTF-8 CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart import schemas

SEED_SCHEMAS = {"map_teams": schemas.MAP_TEAMS, "map_participants": schemas.MAP_PARTICIPANTS}


#: Quotes are doubled, and every field is quoted, so that any text comes back as it was.
CSV = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a list kept as CSV with a header row, using the list's declared schema.

    Text is kept exactly; a row with the wrong number of fields fails the read.
    """
    return spark.read.schema(SEED_SCHEMAS[name]).options(**CSV, multiLine=True, mode="FAILFAST").csv(path)


def write_seed_csv(df: DataFrame, path: str) -> None:
    """Write a list as one CSV file with a header row."""
    df.coalesce(1).write.options(**CSV, quoteAll=True).csv(path)


def write_seed_parquet(df: DataFrame, path: str) -> None:
    """Store a list read from CSV as Parquet, where the jobs read it."""
    df.coalesce(1).write.mode("errorifexists").parquet(path)
