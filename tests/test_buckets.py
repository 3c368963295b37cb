"""Bucketed tables: a batch rewrites only what it touches, a replay changes nothing, and replaced versions go."""

from __future__ import annotations

import os

from stellate.streaming.buckets import BucketTable

SCHEMA = "id long, value int"


def files(path: str) -> dict[str, float]:
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    table = BucketTable(spark, path, SCHEMA, ["id"])
    assert rows(table.read()) == []
    first = [(i, 0) for i in range(500)]
    table.write(spark.createDataFrame(first, SCHEMA), 0)
    before = files(path)

    one = spark.createDataFrame([(7, 1)], SCHEMA)
    (bucket,) = table.touched(one)
    change = lambda: table.read([bucket], before=1).where("id != 7").unionByName(one)
    table.write(change(), 1)
    want = sorted([r for r in first if r[0] != 7] + [(7, 1)])
    assert rows(table.read()) == want
    assert before.items() <= files(path).items()
    assert all(f"bucket={bucket}/" in f for f in files(path).keys() - before.keys())
    table.write(change(), 1)  # the same batch once more, as after a crash
    assert rows(table.read()) == want


def test_versions_of_this_run_go_once_they_are_replaced(spark, tmp_path):
    path = str(tmp_path / "t")
    earlier = BucketTable(spark, path, SCHEMA, ["id"])
    earlier.write(spark.createDataFrame([(1, 0)], SCHEMA), 0)
    table = BucketTable(spark, path, SCHEMA, ["id"])
    for batch in (1, 2, 3, 4):
        table.write(spark.createDataFrame([(1, batch)], SCHEMA), batch)
    # Version 3 is what a replay of batch 4 builds on, and version 0 isn't this run's to remove.
    assert sorted(os.listdir(path)) == ["v=0", "v=3", "v=4"]
    assert rows(table.read()) == [(1, 4)] and rows(table.read(before=4)) == [(1, 3)]
