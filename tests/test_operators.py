"""Tests for the shared operators and column functions against hand-computed or brute-force results."""

import random
import statistics
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    sqrt,
    struct,
)

from afterbell.audits.gaps import find_sequence_gaps
from afterbell.functions.prices import ratio_sort_keys
from afterbell.functions.times import micros_between, slot_start
from afterbell.operators.clipping import sigma_clip
from afterbell.operators.components import connected_components
from afterbell.operators.joins import (
    MAX_BROADCAST_SETTING,
    broadcast_if_small,
    join_lookup,
)
from afterbell.operators.ranks import (
    compute_medians,
    with_row_number,
    value_at_rank,
    with_cumulative_counts,
)
from afterbell.operators.skew import (
    ROW_COUNT,
    ROWS_PER_SLICE_SETTING,
    HotKeySlicer,
    repartition_by_sampled_ranges,
)
from afterbell.operators.versions import (
    get_accepted_versions,
    get_latest_versions,
    single_version,
    upsert,
)
from afterbell.schemas import EVENT_KEY
from tests.comparison import with_row_counter, get_physical_plan, count_shuffled_rows
from tests.ticks import (
    THURSDAY,
    column,
    to_prices,
    make_trade,
    make_trades_df,
    to_sorted_tuples,
)


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_latest_versions_check_for_hot_keys_and_count_rows_in_one_scan(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "8", ROWS_PER_SLICE_SETTING: "50"})
    ticks_df = spark.range(4_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN DATE '2020-08-05' ELSE DATE '2020-08-06' END AS trade_dt",
        "IF(id % 5 = 0, NULL, 'AAA') AS symbol",
        "'NYSE' AS exchange",
        "TIMESTAMP_NTZ '2020-08-05 10:00:00' AS event_tm",
        "id % 1000 AS event_seq_nb",
        "id DIV 2000 AS arrival_tm",
    )
    rows_read = spark.sparkContext.accumulator(0)
    latest_df = get_latest_versions(
        with_row_counter(ticks_df, rows_read, "event_seq_nb")
    )
    assert rows_read.value == 4_000
    assert column(latest_df, "arrival_tm") == [1] * 2_000
    assert get_latest_versions(ticks_df.filter("event_seq_nb < 0")).isEmpty()


def test_latest_versions_keep_ties_and_drop_null_arrival_times(spark):
    ticks_df = make_trades_df(
        spark,
        make_trade("10:00", 1),
        make_trade("10:00", 2, delay=9),
        make_trade("10:00", 2, delay=9),
        make_trade("10:00", 3, delay=9),
        make_trade("10:00", 4, trade_dt=THURSDAY),
        make_trade("11:00", 5, symbol=None),
        make_trade("11:00", 6, symbol=None, delay=9),
        make_trade("12:00", 7, arrival_tm=None),
    )
    assert column(get_latest_versions(ticks_df), "trade_pr") == to_prices(2, 2, 3, 4, 6)


def test_single_version_prefers_arrival_over_price(spark):
    ticks = [
        make_trade("10:00", 9),
        make_trade("10:00", None, delay=2),
        make_trade("11:00", None),
        make_trade("11:00", 1),
    ]
    assert column(
        single_version(make_trades_df(spark, *ticks), ["trade_pr"]), "trade_pr"
    ) == to_prices(None, 1)


def test_only_new_events_and_later_versions_are_accepted(spark):
    stored_df = make_trades_df(
        spark, *[make_trade(time, 1, delay=5) for time in ("10:00", "11:00", "12:00")]
    )
    incoming = [
        make_trade("10:00", 2, delay=4),
        make_trade("11:00", 3, delay=5),
        make_trade("12:00", 4, delay=6),
        make_trade("13:00", 5),
    ]
    assert column(
        get_accepted_versions(stored_df, make_trades_df(spark, *incoming)), "trade_pr"
    ) == to_prices(4, 5)


@pytest.fixture
def late_line_and_resent_day(spark, configure):
    """Return stored trades and corrections (1 of 1,000 on Wednesday, all 20 on Thursday) too large to broadcast."""
    no_auto_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    configure({MAX_BROADCAST_SETTING: "500"} | no_auto_broadcast_conf)
    stored = [make_trade("10:00", 1, seq=seq) for seq in range(1_000)]
    stored += [make_trade("10:00", 2, seq=seq, day=THURSDAY) for seq in range(20)]
    incoming = [
        make_trade("10:00", 3, delay=9),
        *(make_trade("10:00", 4, seq=seq, day=THURSDAY, delay=9) for seq in range(20)),
    ]
    return make_trades_df(spark, *stored), make_trades_df(spark, *incoming)


def test_late_record_is_accepted_without_shuffling_stored_partition(
    spark, late_line_and_resent_day
):
    stored_df, incoming_df = late_line_and_resent_day
    accepted_df = get_accepted_versions(
        stored_df,
        incoming_df.union(
            make_trades_df(spark, make_trade("10:00", 9, seq=2, delay=0))
        ),
    )
    assert count_shuffled_rows(accepted_df) < 200
    assert sorted(row.trade_pr for row in accepted_df.collect()) == to_prices(
        3, *[4] * 20
    )


def test_upsert_shuffles_only_dates_with_many_changes(late_line_and_resent_day):
    merged_df = upsert(*late_line_and_resent_day, EVENT_KEY)
    assert count_shuffled_rows(merged_df) < 200
    assert "SortMergeJoin" in get_physical_plan(merged_df)
    assert sorted(row.trade_pr for row in merged_df.collect()) == to_prices(
        *[1] * 999, 3, *[4] * 20
    )


@pytest.mark.parametrize("limit", ["0", "100000"])
def test_upsert_keeps_rows_with_null_date(spark, configure, limit):
    configure({MAX_BROADCAST_SETTING: limit})
    stored_df = make_trades_df(
        spark, make_trade("10:00", 1), make_trade("11:00", 2, trade_dt=None)
    )
    changes_df = make_trades_df(
        spark, make_trade("10:00", 3), make_trade("12:00", 4, trade_dt=None)
    )
    assert column(
        upsert(stored_df, changes_df, EVENT_KEY), "trade_pr", by="trade_pr"
    ) == to_prices(2, 3, 4)


@pytest.mark.usefixtures("as_if_large")
def test_range_partitioning_evaluates_key_once(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(2_000)
    partitioned_df = repartition_by_sampled_ranges(
        df, df, struct(sqrt("id").alias("root"))
    )
    assert get_physical_plan(partitioned_df).count("SQRT") == 1
    assert [
        row.id for row in partitioned_df.sortWithinPartitions("id").collect()
    ] == list(range(2_000))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("first_run", "passes", "most"), [(5, 0, 130), (800, 1, 249)])
def test_range_partitioning_uses_counts_unless_a_bucket_must_be_split(
    spark, configure, first_run, passes, most
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(2_000)
    rows_read = spark.sparkContext.accumulator(0)
    counts_df = df.groupBy(expr(f"IF(id < {first_run}, 0, id - id % 5) AS id")).agg(
        count("*").alias(ROW_COUNT)
    )
    partitioned_df = repartition_by_sampled_ranges(
        df, with_row_counter(df, rows_read, "id"), struct("id"), counts_df
    )
    assert rows_read.value == passes * 2_000
    assert [
        row.id for row in partitioned_df.sortWithinPartitions("id").collect()
    ] == list(range(2_000))
    assert (
        max(
            column(
                partitioned_df.groupBy(spark_partition_id()).count(),
                "count",
                by="count",
            )
        )
        <= most
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("key", "passes"), [("id % 100", 0), ("IF(id % 5 = 0, NULL, id % 100)", 1)]
)
def test_slicer_with_precomputed_counts_scans_input_only_for_hot_keys(
    spark, key, passes
):
    df = spark.range(500).withColumn("key", expr(key))
    rows_read = spark.sparkContext.accumulator(0)
    counts_df = df.groupBy("key", col("id") % 7).agg(count("*").alias(ROW_COUNT))
    slicer = HotKeySlicer.fit(
        ["key"], "id", with_row_counter(df, rows_read, "id"), counts=counts_df
    )
    assert rows_read.value == passes * 500
    assert len(slicer.cuts) == passes
    assert slicer == HotKeySlicer.fit(["key"], "id", df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("100", False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, limit, is_broadcast
):
    configure(
        {
            MAX_BROADCAST_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1" if is_broadcast else "1g",
        }
    )
    joined_df = spark.range(1_000).join(broadcast_if_small(spark.range(100)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_df = spark.range(8_000, numPartitions=8).selectExpr("id * (id % 2) AS key")
    lookup_df = spark.range(8_000).toDF("key")
    partition_sizes = column(
        join_lookup(skewed_df, lookup_df, ["key"])
        .groupBy(spark_partition_id())
        .count(),
        "count",
        by="count",
    )
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) < 2_000
    assert "Generate" not in get_physical_plan(
        join_lookup(skewed_df, lookup_df, ["key"])
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbered_df = with_row_number(
        spark.range(1_000).selectExpr("id % 300 AS v"), [desc("v")], "place"
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() == 7
    assert to_sorted_tuples(numbered_df, "place", "v") == list(
        enumerate(sorted((n % 300 for n in range(1_000)), reverse=True), 1)
    )


@pytest.mark.usefixtures("as_if_large")
def test_value_at_rank_matches_sorted_list(spark):
    values = random.Random(3).choices(range(-100, 100), k=1_000)
    counts_df = (
        table(spark, key=[0] * len(values), value=values)
        .groupBy("key", "value")
        .count()
    )
    ranks = [1, 2, 500, 999, 1_000]
    agg_exprs = [value_at_rank("value", lit(rank)) for rank in ranks]
    rows = (
        with_cumulative_counts(counts_df, ["key"], "value")
        .groupBy("row_count")
        .agg(*agg_exprs)
        .collect()
    )
    assert rows == [(1_000, *[sorted(values)[rank - 1] for rank in ranks])]


@pytest.mark.usefixtures("as_if_large")
def test_medians_of_odd_even_and_skewed_groups(spark):
    groups = {
        size: random.Random(size).choices(range(1_000), k=size)
        for size in (1, 2, 3, 200, 201)
    }
    keys, values = zip(
        *[(key, value) for key in groups for value in groups[key]], strict=True
    )
    result_df = compute_medians(table(spark, key=keys, value=values), ["key"], "value")
    assert dict(result_df.collect()) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_sequence_gaps_across_bitmap_words_pages_and_full_int32_range(spark):
    seq_numbers = [
        -(2**31),
        *range(-70, 64),
        65,
        127,
        128,
        2**20 - 1,
        2**20,
        2**21 + 1,
        2**31 - 1,
    ]
    gaps_df = find_sequence_gaps(
        table(spark, n=pa.array(seq_numbers * 2, pa.int32())).withColumn("key", lit(0)),
        ["key"],
        "n",
    )
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(seq_numbers)
        if high - low > 1
    ]
    assert to_sorted_tuples(gaps_df, "gap_from", "gap_to", "missing_count") == expected


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample(range(100), 100)
    src_nodes, dst_nodes = zip(
        *pairwise(chain), (200, 201), (201, 200), (300, 300), strict=True
    )
    roots_df = connected_components(table(spark, first=src_nodes, second=dst_nodes))
    assert to_sorted_tuples(roots_df, "node", "root") == [
        *((node, 0) for node in range(1, 100)),
        (201, 200),
    ]


def reference_clip_stats(values):
    retained, passes = [Fraction(value) for value in values], 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        len(retained),
        len(values) - len(retained),
        passes,
        pytest.approx(float(statistics.mean(retained))),
        min(retained),
        max(retained),
    )


@pytest.mark.parametrize("max_values_in_one_row", [2, 1_000])
def test_sigma_clip_matches_exact_arithmetic_reference(spark, max_values_in_one_row):
    groups = {
        "single": to_prices(5),
        "constant": to_prices(*["77.12345678901237"] * 20),
        "exactly three deviations": to_prices(*[10.1] * 17, 10.0, 10.2),
        "last place": to_prices(*[999] * 30, "999.00000000000001"),
        "one after another": to_prices(*[10, 10.01] * 15, 11, 20, 100, 999, 0.01),
    }
    trades_df = make_trades_df(
        spark,
        *[
            make_trade("10:00", price, symbol=symbol)
            for symbol in groups
            for price in groups[symbol]
        ],
    )
    clip_stats = sigma_clip(
        trades_df, ["symbol"], "trade_pr", max_values_in_one_row
    ).collect()
    assert {row[0]: row[1:] for row in clip_stats} == {
        symbol: reference_clip_stats(values) for symbol, values in groups.items()
    }


def test_ratio_sort_keys_order_beyond_double_precision(spark):
    max_price = Decimal("999.99999999999999")
    ulp = Decimal("1e-14")
    pairs = [
        (max_price, max_price - ulp),
        (max_price - ulp, max_price - 2 * ulp),
        (Decimal(4), Decimal(3)),
        (max_price, ulp),
    ]
    df = spark.createDataFrame(reversed(pairs), "a decimal(17,14), b decimal(17,14)")
    assert df.orderBy(*ratio_sort_keys(col("a"), col("b"))).collect() == pairs


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    before_dst, in_dst_gap = (
        expr(f"TIMESTAMP_NTZ '2020-03-08 {time}'")
        for time in ("01:59:59.999999", "02:32:00")
    )
    row = (
        spark.range(1)
        .select(
            micros_between(before_dst, in_dst_gap),
            slot_start(in_dst_gap, timedelta(minutes=5)),
        )
        .first()
    )
    assert tuple(row) == (32 * 60_000_000 + 1, datetime(2020, 3, 8, 2, 30))
