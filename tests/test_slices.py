"""Tests that sliced windows match standard Spark windows and split hot keys across slices."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from afterbell.operators.asof import asof_join
from afterbell.operators.skew import (
    ROWS_PER_SLICE_SETTING,
    SLICE,
    HotKeySlicer,
    has_hot_key,
)
from afterbell.operators.slices import SlicedWindow, last_non_null
from afterbell.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from afterbell.sources.tables import read_ticks
from tests.comparison import assert_same_rows, get_physical_plan


def make_skewed_df(spark, num_rows, time="id"):
    """Build a DataFrame where a third of the rows have key 0. `v` is null in one long run and in every fourth row."""
    value_expr = f"IF(id % 4 = 0 OR id BETWEEN {num_rows // 3} AND {num_rows // 2}, NULL, id * 37 % 101)"
    return spark.range(num_rows).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 50 + 1) AS key",
        f"{time} AS t",
        f"{value_expr} AS v",
    )


def test_only_hot_key_is_sliced(spark, configure):
    configure({ROWS_PER_SLICE_SETTING: "1000"})
    df = make_skewed_df(spark, 60_000)
    slicer = HotKeySlicer.fit(["key"], "t", df)
    sizes = slicer.assign(df, ["t"]).groupBy("key", SLICE).count().collect()
    assert not slicer.crowded
    assert sorted(row.key for row in sizes if row.key) == list(range(1, 51))
    assert max(row["count"] for row in sizes) < 2_000


def test_hot_key_with_single_timestamp_is_sliced(spark, configure):
    configure({ROWS_PER_SLICE_SETTING: "1000"})
    duplicates = make_skewed_df(spark, 60_000, time="7").select("key", "t")
    slicer = HotKeySlicer.fit(["key"], "t", duplicates)
    sizes = [
        row["count"]
        for row in slicer.assign(duplicates, ["t"])
        .groupBy("key", SLICE)
        .count()
        .collect()
    ]
    assert slicer.crowded
    assert sum(sizes) == 60_000
    assert max(sizes) < 2_000


def test_per_key_slice_boundaries_limit_context_rows(spark, configure):
    configure({ROWS_PER_SLICE_SETTING: "10"})
    df = spark.range(10_000).selectExpr("id % 100 AS key", "id AS t")
    window = SlicedWindow(df, ["key"], ["t"])
    assert window.rows_before()().count() == window.rows_after()().count() == 100 * 9


def test_hot_key_is_detected_with_default_slice_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    df = make_skewed_df(spark, 3_000_000)
    assert has_hot_key(df, ["key"])
    assert not has_hot_key(df.filter("key > 0"), ["key"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [SERIES_KEYS, SERIES_DAY_KEYS])
def test_edge_case_tables_cover_both_slicing_strategies(
    spark, awkward_dir, crowded_dir, keys
):
    by_time, by_row = (
        HotKeySlicer.fit(keys, "event_tm", *read_ticks(spark, path))
        for path in (awkward_dir, crowded_dir)
    )
    assert by_time.cuts and not by_time.crowded
    assert by_row.crowded


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "time", ["id div 7", "IF(id < 400, 0, id)"], ids=["ties", "crowded"]
)
def test_sliced_window_matches_standard_window_for_each_context_type(spark, time):
    def build_window_columns(spec, preceding_frame, following_frame):
        return {
            "third_before": lag("v", 3).over(spec),
            "tenth_after": lead("v", 10).over(spec),
            "last_odd": last_non_null(expr("IF(v % 2 = 1, v, NULL)")).over(
                preceding_frame
            ),
            "total": F.sum("v").over(preceding_frame),
            "low_to_come": F.min("v").over(following_frame),
        }

    df = make_skewed_df(spark, 900, time)
    standard_window = Window.partitionBy("key").orderBy("t", "id")
    expected = build_window_columns(
        standard_window,
        standard_window,
        standard_window.rowsBetween(0, Window.unboundedFollowing),
    )
    window = SlicedWindow(df, ["key"], ["t", "id"])
    contexts = {
        "third_before": window.rows_before(3),
        "tenth_after": window.rows_after(10),
        "last_odd": window.rows_before(where="v IS NOT NULL", per=["v % 2"]),
        "total": window.aggregate_before(v=F.sum),
        "low_to_come": window.aggregate_after(v=F.min),
    }
    for name, column in build_window_columns(
        window.spec, window.so_far, window.from_here
    ).items():
        sliced = window.evaluate({name: column}, contexts[name])
        assert_same_rows(
            sliced.toArrow(), df.withColumn(name, expected[name]).toArrow()
        )


def test_window_without_hot_key_shuffles_once(spark):
    window = SlicedWindow(make_skewed_df(spark, 900), ["key"], ["t"])
    plan = get_physical_plan(
        window.evaluate({"previous": lag("v").over(window.spec)}, window.rows_before())
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(("keys", "order"), [(["key"], ["v", "t"]), (["v"], ["t"])])
def test_window_rejects_mismatched_slicer(spark, keys, order):
    with pytest.raises(ValueError, match="slicer's"):
        SlicedWindow(make_skewed_df(spark, 9), keys, order, HotKeySlicer(("key",), "t"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("distinct", [False, True])
def test_asof_join_matches_brute_force_search(spark, strict, distinct):
    right = make_skewed_df(spark, 300, time="id div 9 + 5")
    left = make_skewed_df(spark, 600, time="id div 12").select("key", "t")
    right_rows = right.orderBy("t", "id").collect()

    def find_latest_match(key, time):
        candidates = [
            row
            for row in right_rows
            if row.key == key and (row.t < time if strict else row.t <= time)
        ]
        return (candidates[-1].id, candidates[-1].v) if candidates else (None, None)

    left_rows = set(left.collect()) if distinct else left.collect()
    values = {"match": col("id"), "value": col("v")}
    joined = asof_join(
        left, right, ["key"], ["t", "id"], values, strict=strict, distinct=distinct
    )
    assert sorted(map(tuple, joined.collect())) == sorted(
        (*row, *find_latest_match(*row)) for row in left_rows
    )
