"""How rows are dealt out to tasks before they are compared or sorted."""

from pyspark.sql import functions as F

from matchmart.plans.bronze import compact_replays


def test_rows_of_a_batch_are_compared_in_one_task(spark):
    rows = spark.range(4000).select((F.col("id") % 5).cast("string").alias("batch_id"), (F.col("id") % 1000).alias("data"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = (compact_replays(rows).select("batch_id", F.spark_partition_id().alias("task"))
                 .groupBy("batch_id").agg(F.count("*"), F.count_distinct("task")))
        assert {tuple(r) for r in found.collect()} == {(str(i), 200, 1) for i in range(5)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
