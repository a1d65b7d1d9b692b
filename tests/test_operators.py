"""Test reusable operators on small inputs and compare their scalable paths to reference results."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.operators import marts
from forecourt.operators.changes import build_version_history
from forecourt.operators.joins import (
    null_safe_join,
    flag_matched_keys,
    join_dimension,
    find_orphan_rows,
    skew_join,
)
from forecourt.operators.metrics import (
    AdditiveMeasure,
    DistinctCount,
    mean_measure,
    metrics_by_grain,
)
from forecourt.operators.outliers import find_sigma_clipped_rows
from forecourt.operators.ranking import number_rows, top_k, top_k_per_group
from forecourt.operators.reconciliation import reconcile
from forecourt.operators.statistics import correlation, median_amount
from forecourt.operators.survivors import dedupe_by_key, number_copies
from forecourt.session import settings
from forecourt.sources.inputs import inline_table
from forecourt.sources.tables import DEALERS, ITEM_CHANGES, ORDERS, SALES
from tests.helpers import NO_BROADCAST, assert_same_rows, make_df, collect_sorted_tuples

DAY = date(2024, 5, 6)


def test_dedupe_by_key_keeps_one_intact_row_regardless_of_partitioning(spark):
    data = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", None, "zz"),
        (None, None, None),
    ]
    df = inline_table(spark, data, "key string, rank int, note string")
    for num_partitions in (1, 4):
        deduped_df = dedupe_by_key(
            df.repartition(num_partitions), ["key"], ["rank"], "rows"
        )
        assert collect_sorted_tuples(deduped_df) == [
            (None, None, None, 1),
            ("a", 2, "b", 4),
        ]


@pytest.mark.parametrize("copies_per_task", [1, 4, 10, 1000])
def test_duplicate_rows_get_unique_sequential_indexes(spark, copies_per_task):
    df = inline_table(spark, [("hot",)] * 10 + [(None,)] * 2 + [("one",)], "key string")
    expected = [(None, 0), (None, 1), *(("hot", i) for i in range(10)), ("one", 0)]
    assert collect_sorted_tuples(number_copies(df, "copy", copies_per_task)) == expected


def test_duplicate_dimension_keys_do_not_fan_out_fact_rows(spark):
    fact_df = inline_table(spark, [(1, 10), (2, 20), (None, 30)], "id int, amount int")
    dim_df = inline_table(spark, [(1, "A"), (1, "B")], "id int, country string")
    assert collect_sorted_tuples(
        join_dimension(fact_df, dim_df, ["id"], ["country"])
    ) == [(1, 10, "B")]
    assert collect_sorted_tuples(join_dimension(fact_df, dim_df, ["id"])) == [(1, 10)]
    expected = [(None, 30, False), (1, 10, True), (2, 20, False)]
    assert collect_sorted_tuples(flag_matched_keys(fact_df, dim_df, ["id"])) == expected


def test_find_orphan_rows_excludes_null_keys_by_default_and_ignores_null_parents(spark):
    child_df = inline_table(spark, [(1,), (2,), (None,)], "id int")
    parent_df = inline_table(spark, [(1,), (None,)], "id int")
    assert collect_sorted_tuples(find_orphan_rows(child_df, parent_df, ["id"])) == [
        (2,)
    ]
    assert collect_sorted_tuples(
        find_orphan_rows(child_df, parent_df, ["id"], include_null_keys=True)
    ) == [(None,), (2,)]


def test_null_safe_join_matches_null_keys(spark):
    left_df = inline_table(spark, [(None, 1), (1, 2)], "key int, a int")
    right_df = inline_table(spark, [(None, 3), (2, 4)], "key int, b int")
    assert collect_sorted_tuples(null_safe_join(left_df, right_df, ["key"])) == [
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_balances_partitions_and_matches_regular_join(spark, how):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 10 != 1, row_id % 2000)
    left_df = spark.range(12_000).withColumn("key", key)
    right_df = spark.range(1500).select(
        row_id.alias("key"), (row_id * 2).alias("value")
    )
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": False}):
        joined_df = skew_join(left_df, right_df, ["key"], how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            left_df.join(right_df, "key", how)
        )
        row_counts = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(row_counts) < 1.3 * sum(row_counts) / 8


def test_top_k_breaks_ties_by_last_sort_key(spark):
    df = inline_table(
        spark, [("g", 3, 5), ("g", 1, 5), ("h", 2, 9)], "g string, id int, v int"
    )
    order_by = [F.desc("v"), "id"]
    assert collect_sorted_tuples(top_k(df, order_by, 2, "rank")) == [
        ("g", 1, 5, 2),
        ("h", 2, 9, 1),
    ]
    top_df = top_k_per_group(df, ["g"], order_by, 1, "rank")
    assert collect_sorted_tuples(top_df) == [("g", 1, 5, 1), ("h", 2, 9, 1)]


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000, numPartitions=5).select(
        (F.col("id") * 37 % 1000).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(df, ["value"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(numbered_df) == [
        (value, value + 1) for value in range(1000)
    ]
    assert number_rows(df.limit(0), ["value"], "number").isEmpty()


def test_daily_kpis_merges_null_region_sales_and_service_only_when_enabled(spark):
    tables = (
        make_df(
            spark,
            SALES,
            {"dealer_id": 1, "sale_date": DAY, "sale_price_usd": 0.0, "units": 1},
        ),
        make_df(
            spark, ORDERS, {"dealer_id": 1, "order_date": DAY, "labor_cost_usd": 9.0}
        ),
        make_df(spark, DEALERS, {"dealer_id": 1, "country": "A"}),
    )
    assert marts.daily_kpis(*tables).count() == 2
    merged_df = marts.daily_kpis(*tables, merge_null_regions=True)
    assert collect_sorted_tuples(merged_df) == [
        (DAY, "A", None, 0.0, 1, None, 9.0, 0.0, None, None)
    ]


def test_chunked_version_history_matches_unchunked_with_tied_timestamps(spark):
    rng = random.Random(3)
    minutes_by_key = {"one time": [0], "many times": range(50), "quiet": range(3)}
    keys = ["one time"] * 150 + ["many times"] * 150 + ["quiet"] * 4
    events = [
        (
            key,
            i,
            datetime(2026, 1, 1, 0, rng.choice(minutes_by_key[key])),
            rng.choice("IUDD"),
        )
        for i, key in enumerate(keys)
    ]
    changes_df = inline_table(
        spark,
        events + events[::7],
        "key string, change_id bigint, changed_at timestamp_ntz, change_type string",
    )
    snapshot_df = inline_table(spark, [("one time",), ("untouched",)], "key string")
    chunked_df = build_version_history(
        snapshot_df, changes_df, ["key"], rows_per_task=10
    )
    assert collect_sorted_tuples(chunked_df) == collect_sorted_tuples(
        build_version_history(snapshot_df, changes_df, ["key"])
    )


def test_reconcile_handles_null_and_unmatched_keys(spark):
    schema = "key int, amount double"
    datasets = {
        "raw": inline_table(spark, [(None, 0.1), (None, 0.2), (1, None)], schema),
        "mart": inline_table(spark, [(None, 0.3)], schema),
    }
    reconciled_df = reconcile(datasets, ["key"], "amount")
    actual_df = reconciled_df.selectExpr(
        "key", "raw_rows", "mart_rows", "raw_total = mart_total"
    )
    assert collect_sorted_tuples(actual_df) == [(None, 2, 1, True), (1, 1, 0, None)]


def test_measures_are_recomputed_at_each_grain(spark):
    fact_df = inline_table(
        spark,
        [("a", 1, 10), ("a", 1, 20), ("a", 2, 30), (None, 2, 100)],
        "brand string, shop int, amount int",
    )
    measures = {
        "sum": AdditiveMeasure([F.sum("amount")]),
        "mean": mean_measure(F.col("amount")),
        "shops": DistinctCount("shop"),
    }
    assert collect_sorted_tuples(
        metrics_by_grain(fact_df, measures, ["brand", "shop"], [["brand"], []])
    ) == [
        ("brand", None, None, 100, 100.0, 1),
        ("brand", "a", None, 60, 20.0, 2),
        ("total", None, None, 160, 40.0, 2),
    ]


@pytest.mark.parametrize("band_cents", [1, 70, 10_000])
def test_bucketed_median_is_exact(spark, band_cents):
    rng = random.Random(5)
    groups = {
        size or None: [rng.randint(-150, 150) / 100 for _ in range(size + 1)]
        for size in range(40)
    }
    data = [
        (group, amount)
        for group, amounts in groups.items()
        for amount in [*amounts, None]
    ]
    df = inline_table(spark, data, "g int, amount double")
    assert_same_rows(
        median_amount(df, ["g"], "amount", "median", band_cents).collect(),
        [(group, statistics.median(amounts)) for group, amounts in groups.items()],
    )


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(spark):
    pairs = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (5.0, None)]
    df = inline_table(spark, pairs, "x double, y double")
    assert df.agg(correlation("x", "y")).first()[0] is None


def clip_by_brute_force(rows, max_passes):
    """Return the rows removed by iterative 3-sigma clipping, each with its pass number.

    Input rows are (id, brand, segment, price). The threshold check uses exact integer arithmetic.
    """
    groups, removed = defaultdict(list), []
    for row in rows:
        groups[row[1:3]].append((round(row[3] * 100), row))
    for members in groups.values():
        for pass_number in range(1, max_passes + 1):
            n, total = len(members), sum(cents for cents, _ in members)
            threshold = 9 * (n * sum(cents**2 for cents, _ in members) - total**2)
            outliers = {
                cents for cents, _ in members if (n * cents - total) ** 2 > threshold
            }
            removed += [
                (*row, pass_number) for cents, row in members if cents in outliers
            ]
            members = [member for member in members if member[0] not in outliers]
    return removed


def test_sigma_clipping_keeps_boundary_rows_and_stops_at_max_passes(spark):
    prices = {
        ("exactly three deviations", None): [19999.99] * 9 + [70000.01],
        ("exactly three, below", None): [70000.01] * 18 + [0.07] * 2,
        ("just over three", None): [19999.99] * 10 + [20000.0],
        ("all equal", "x"): [0.1] * 30,
        (None, None): [1.0, 1.01] * 40 + [10.0**power for power in range(1, 7)] * 2,
    }
    data = [
        ("id", *group, price) for group, values in prices.items() for price in values
    ]
    df = inline_table(
        spark, data, "id string, brand string, segment string, price double"
    )
    outliers = find_sigma_clipped_rows(
        df, ["brand", "segment"], "price", "pass", max_passes=4
    ).collect()
    assert_same_rows(outliers, clip_by_brute_force(data, 4))
    assert {row.brand for row in outliers} == {"just over three", None}
