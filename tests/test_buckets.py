"""Merging into a table kept in buckets.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from matchmart.operators.incremental import upsert_by_key
from matchmart.session import new_work_dir
from matchmart.sources.buckets import BucketedTable

ROWS = "k long, name string, v string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark):
    before = spark.createDataFrame([(k, f"n{k % 3}", "old") for k in range(200)] + [(None, None, "old"), (7, "n1", "again")], ROWS)
    table = BucketedTable(spark, new_work_dir(spark, "test-buckets"), ["k"], buckets=16)
    table.publish(before)
    assert rows(table.read()) == rows(before)
    old, _ = table.folders()
    assert len(old) == 16

    # an int key meets the long keys of the table; NULL meets NULL
    delta = spark.createDataFrame([("new", 7, "x"), ("new", None, "y"), ("twice", 7, "x")], "v string, k int, name string")
    earlier = table.read()
    table.merge(delta, ["k"])
    assert rows(table.read()) == rows(upsert_by_key(before, delta, ["k"]))
    new, _ = table.folders()
    changed = {bucket for bucket in new if new[bucket] != old[bucket]}
    assert len(new) == 16 and 1 <= len(changed) <= 2
    assert rows(earlier) == rows(before)


def test_a_merge_without_rows_changes_nothing(spark):
    table = BucketedTable(spark, new_work_dir(spark, "test-buckets"), ["k", "name"], buckets=4)
    empty = spark.createDataFrame([], ROWS)
    first = table.publish(empty)
    assert table.read().schema == empty.schema and table.read().count() == 0
    assert table.merge(empty, ["k", "name"]) == first == table.current()["version"]
    table.merge(spark.createDataFrame([(1, "a", "x"), (1, None, "y")], ROWS), ["k", "name"])
    table.merge(spark.createDataFrame([(1, None, "z")], ROWS), ["k", "name"])
    assert rows(table.read()) == [(1, "a", "x"), (1, None, "z")]
    with pytest.raises(ValueError):
        table.merge(empty, ["k"])
