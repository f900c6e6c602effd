"""The building blocks against brute force: ordinals, order statistics, batches, formatting."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dutyflow.functions.text import format_fixed
from dutyflow.operators import ordinal
from dutyflow.operators.ordinal import dense_ordinal, order_statistics, ranked_order_statistics
from dutyflow.operators.rows import first_n_by


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_dense_ordinal_ignores_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.choice([None, 1.0, 2.0, float("nan"), rng.random()])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(partitions)
    got = {r.id: r.ordinal for r in dense_ordinal(df, [F.nanvl("v", F.lit(None)).desc_nulls_last(), F.col("id")]).collect()}
    def key(r):
        v = None if r[1] is None or r[1] != r[1] else r[1]
        return (v is None, -(v or 0.0), r[0])
    want = {r[0]: i for i, r in enumerate(sorted(rows, key=key))}
    assert got == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=300), st.data())
def test_order_statistics_brute_force(spark, values, data):
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(4)
    ordered = sorted(values)
    wanted = data.draw(st.lists(st.integers(min_value=0, max_value=len(values) - 1), max_size=4))
    n, found = ranked_order_statistics(df, "k", lambda total: wanted)
    assert n == len(values)
    for p in wanted:
        value, below = found[p]
        assert value == ordered[p]
        assert below == sum(1 for v in values if v < value)


def test_order_statistics_many_passes(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "HISTOGRAM_BUCKETS", 4)
    monkeypatch.setattr(ordinal, "LEAF_ROWS", 3)
    values = [random.Random(7).randrange(-(10**15), 10**15) for _ in range(200)] + [5] * 50
    df = spark.createDataFrame([(v,) for v in values], "k long")
    n, found = order_statistics(df, "k", lambda total: [0, 1, 77, 120, total - 1])
    ordered = sorted(values)
    assert n == 250
    assert found == {p: ordered[p] for p in [0, 1, 77, 120, 249]}


def test_first_n_by_compound(spark):
    rows = [(f, r) for f in (9, 3, 7) for r in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "file_id long, record_no long").repartition(5)
    for n in (0, 1, 13, 14, 20, len(rows), len(rows) + 5):
        got = sorted((r.file_id, r.record_no) for r in first_n_by(df, n, "file_id", "record_no").collect())
        assert got == sorted(rows)[:n]


@pytest.mark.parametrize(
    "value",
    [-0.0, 0.03125, 0.09375, -0.03125, 1.03125, 123.45625, 1.00005, -2.50005, 0.0, -0.00001, 98700000000.12345, 1e-9, 12345.678949999, 0.1 + 0.2, None],
)
def test_format_fixed_rounds_exact_value(spark, value):
    df = spark.createDataFrame([(value,)], "v double")
    got = df.select(format_fixed(F.col("v"))).first()[0]
    if value is None:
        assert got is None
        return
    assert got == f"{value:.4f}"


@settings(max_examples=40, deadline=None)
@given(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False))
def test_format_fixed_property(spark, value):
    got = spark.createDataFrame([(value,)], "v double").select(format_fixed(F.col("v"))).first()[0]
    assert got == f"{value:.4f}"


def test_split_at_marker(spark):
    from dutyflow.functions.text import split_at_marker

    df = spark.createDataFrame([("a=== Pb=== Pc",), ("no marker",), (None,)], "t string")
    got = [tuple(r[0]) if r[0] is not None else None for r in df.select(split_at_marker(F.col("t"), "=== P")).collect()]
    assert got[0] == ("a", "=== Pb=== Pc")
    assert got[1] == ("no marker", "")


def test_align_by_position(spark):
    from pyspark.errors import PySparkException

    from dutyflow.operators.rows import align_by_position

    df = spark.createDataFrame([(1, [1.0, 2.0], ["x", "y"])], "id long, a array<double>, b array<string>")
    rows = align_by_position(df, "label", ["first", "second"], {"a": F.col("a"), "b": F.col("b")}, ["id"]).collect()
    assert [(r.id, r.position, r.label, r.a, r.b) for r in rows] == [(1, 0, "first", 1.0, "x"), (1, 1, "second", 2.0, "y")]
    bad = spark.createDataFrame([(1, [1.0])], "id long, a array<double>")
    with pytest.raises(PySparkException):
        align_by_position(bad, "label", ["first", "second"], {"a": F.col("a")}).collect()


def test_custom_missing_tokens(spark):
    from dutyflow.sources.entry_files import normalize_missing

    df = spark.createDataFrame([("-", "NA"), ("x", "-")], "c1 string, c2 string")
    got = normalize_missing(df, ["c1", "c2"], tokens=("-",)).collect()
    assert [tuple(r) for r in got] == [(None, "NA"), ("x", None)]


@pytest.mark.parametrize("keys", [list(range(5, 505)), [k * 3 for k in range(500)], list(range(100)) + list(range(200, 600))])
def test_unique_keys_dense_or_not(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(3)
    n, found = order_statistics(df, "k", lambda total: [0, 7, total // 2, total - 1], unique=True)
    ordered = sorted(keys)
    assert n == len(keys) and found == {p: ordered[p] for p in [0, 7, n // 2, n - 1]}
