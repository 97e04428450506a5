"""One store of raw tables that files are loaded into and models read from.

A load writes its rows to folders of its own and becomes visible when its files
are entered in the record of loads.  A load that was broken off left no entry, so
nobody reads its rows and the next load takes the same files again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart import schemas
from matchmart.operators.lookup import maybe_broadcast
from matchmart.sources import landing
from matchmart.sources.seeds import read_seed_csv
from matchmart.sources.tables import RawTables

LOADS = "file_name string, records long, malformed_lines long, landed_at timestamp_ntz, feed string, load_id string"


class RawStore(RawTables):
    """Raw tables below ``folder``, with what ``before`` holds already.

    ``lists`` names the CSV file of each hand-kept list; without it the lists come from ``before``.
    """

    def __init__(self, spark: SparkSession, folder: str, before: RawTables | None = None, lists: dict[str, str] | None = None):
        super().__init__(spark, folder)
        self.before, self.lists = before, lists or {}

    def loads(self) -> DataFrame:
        """Every file looked at so far; those with malformed lines were not loaded."""
        try:
            return self.spark.read.schema(LOADS).parquet(f"{self.base_dir}/loads")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOADS)

    def load(self, lines: DataFrame) -> DataFrame:
        """Append the records of all files not loaded before and return what became of each file.

        ``lines`` has ``file_name, line_no, line, landed_at``.  A file with a line that
        is no JSON object loads nothing; it is looked at again next time.
        """
        load_id = uuid.uuid4().hex
        loaded = maybe_broadcast(self.loads().where("malformed_lines = 0").select("file_name"))  # spares shuffling the lines
        new = lines.join(loaded, "file_name", "left_anti")
        path = f"{self.base_dir}/checked/{load_id}"
        (landing.file_status(new).withColumn("feed", landing.feed_of(F.col("file_name"))).withColumn("load_id", F.lit(load_id))
         .write.parquet(path))
        files = self.spark.read.parquet(path)
        envelopes = landing.parse_envelopes(new, files.where("malformed_lines > 0"))
        for (feed,) in files.where("malformed_lines = 0 AND records > 0").select("feed").distinct().collect():
            if feed in landing.RAW_TABLE_OF_FEED:
                (envelopes.where(F.col("feed") == feed).select(*landing.RAW_COLUMNS[feed])
                 .write.parquet(f"{self.base_dir}/{landing.RAW_TABLE_OF_FEED[feed]}/{load_id}"))
        files.write.mode("append").parquet(f"{self.base_dir}/loads")
        for name in landing.RAW_TABLE_OF_FEED.values():
            self.__dict__.pop(name, None)  # the table has grown
        return files

    def table(self, name: str) -> DataFrame:
        if name in self.lists:
            return read_seed_csv(self.spark, self.lists[name], name)
        feed = next((feed for feed, table in landing.RAW_TABLE_OF_FEED.items() if table == name), None)
        if feed is None and self.before:
            return self.before.table(name)
        loads = self.loads().where((F.col("feed") == feed) & (F.col("malformed_lines") == 0) & (F.col("records") > 0))
        paths = [f"{self.base_dir}/{name}/{load_id}" for (load_id,) in loads.select("load_id").distinct().collect()]
        schema = schemas.RAW_TABLES[name]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return self.before.table(name).unionByName(rows) if self.before else rows
