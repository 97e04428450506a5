"""Lines and rows that look almost right."""

import datetime

from pyspark.sql import functions as F

from matchmart.functions.football import local_hhmm
from matchmart.operators.graph import component_roots
from matchmart.plans.bronze import row_fingerprint
from matchmart.sources.landing import is_json_object


def test_only_whole_json_objects_are_records(spark):
    good = ['{"a": 1}', ' {"a": {"b": [1, 2]}, "c": "}{"} ', "{}"]
    bad = ['{"a": 1} {"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1} tail', "{'a': 1}", '{"a": 1', "[1]", "1", "null", '"x"', '{"a": 1}]', None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "line string").select("line", is_json_object("line").alias("ok")).collect()
    assert [r.line for r in rows if r.ok] == good


def test_rows_a_microsecond_apart_differ(spark):
    t = datetime.datetime(2024, 3, 10, 2, 30, 0, 1)
    df = spark.createDataFrame([(1, t), (1, t.replace(microsecond=2)), (1, t)], "id int, at timestamp_ntz")
    assert df.select(row_fingerprint(df).alias("f")).distinct().count() == 2


def test_clock_time_does_not_depend_on_the_session(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 3, 10, 2, 30),)], "at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(local_hhmm(F.col("at"))).first()[0] == "02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_chains_and_stars_get_one_root(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    roots = {r.id: r.root for r in component_roots(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert roots == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}}
