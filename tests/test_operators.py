"""Unit tests of the generic operators on rows built by the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stellate.functions.columns import date_key, norm_key, parse_dotted_date
from stellate.operators import overlap
from stellate.operators.constraints import check_foreign_key, check_primary_key, check_unique
from stellate.operators.identity import assign_dense_keys
from stellate.operators.latest import latest_per_key


def test_dense_keys_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("nat")).repartition(13)
    a = assign_dense_keys(df, ["nat"], "k", range_rows=300)
    b = assign_dense_keys(df.repartition(3), ["nat"], "k")
    rows_a = sorted((r.nat, r.k) for r in a.collect())
    assert [k for _, k in rows_a] == list(range(1, 5001))
    assert rows_a == sorted((r.nat, r.k) for r in b.collect())


def test_dense_keys_composite_and_start(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("a", 1), (None, 5), ("é", 0), ("a", None)], "p string, s int")
    for rows in (1, 2, 100):
        got = [(r.p, r.s, r.k) for r in assign_dense_keys(df, ["p", "s"], "k", start=10, range_rows=rows).orderBy("k").collect()]
        assert got == [(None, 5, 10), ("a", None, 11), ("a", 1, 12), ("a", 2, 13), ("b", 1, 14), ("é", 0, 15)]


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, 5, None, "a"), (1, 5, "x", "b"), (2, 1, None, "c")], "k int, t int, c string, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "c"]).collect()}
    assert got == {1: "b", 2: "c"}


def test_primary_key_ignores_identical_repeats(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "a"), (2, 1, None)], "p long, s int, c string")
    got = check_primary_key(df, "comments", ["p", "s"], F.concat_ws("|", "p", "s")).collect()
    assert [r.row_key for r in got] == ["2|1"]


def test_unique_on_normalised_value(spark):
    df = spark.createDataFrame([(1, "Ann"), (2, "ann  "), (3, " ann"), (4, None)], "id long, name string")
    got = sorted(r.row_key for r in check_unique(df, "members", "name", F.col("id"), normalise=norm_key).collect())
    assert got == ["1", "2"]


def test_foreign_key_null_passes(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id long, ref long")
    parent = spark.createDataFrame([(10,)], "ref long")
    got = [r.row_key for r in check_foreign_key(child, parent, ["ref"], ["ref"], "t", F.col("id")).collect()]
    assert got == ["3"]


def test_dotted_date_parsing_and_date_key(spark):
    df = spark.createDataFrame([("02.09.2024",), ("31.02.2024",), ("1.2.2025 ",), ("2024-13-01",), ("",)], "s string")
    got = [r.d for r in df.select(parse_dotted_date("s").alias("d")).collect()]
    assert got == [dt.date(2024, 9, 2), None, None, None, None]
    key = spark.createDataFrame([(dt.datetime(2025, 1, 31, 23, 59),)], "t timestamp_ntz").select(date_key("t")).first()[0]
    assert key == 20250131


@pytest.mark.parametrize(("block_pairs", "at_once"), [(1 << 25, 1 << 20), (40, 7)])
def test_closest_groups_match_a_count_of_all_pairs(spark, monkeypatch, tmp_path, block_pairs, at_once):
    for name, value in {"BLOCK_PAIRS": block_pairs, "AT_ONCE": at_once, "LEAST_BLOCKS": 3}.items():
        monkeypatch.setattr(overlap, name, value)
    rnd = random.Random(4)
    groups = {g * 10: {m for m in range(40) if rnd.random() < g / 40} for g in range(25)}
    follows = spark.createDataFrame([(m, g) for g, ms in groups.items() for m in ms], "m long, g long")
    want = []
    for a, x in groups.items():
        near = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in groups.items() if a != b and x & y)
        want += [(a, i + 1, b, both, -s) for i, (s, b, both) in enumerate(near[:4])]
    assert sorted(map(tuple, overlap.closest_groups(follows, "m", "g", 4, str(tmp_path / "four")).collect())) == want
    assert overlap.closest_groups(follows.limit(0), "m", "g", 4, str(tmp_path / "none")).count() == 0
