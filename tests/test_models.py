"""Test features and models for holdout accuracy, round-trip consistency and data leakage."""

import json
import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.functions.draws import RandomColumnGenerator
from forecourt.ml.forecast import backtest_daily_counts
from forecourt.plans.modeling.monitoring import (
    model_error_by_month,
    service_demand_forecast,
    service_feature_importance,
)
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import ORDERS
from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples


def r_squared(labels, predictions) -> float:
    labels = np.array(labels)
    predictions = np.array(predictions)
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)


def make_orders_priced_by_group(spark, num_groups: int):
    """Return a train/test split of orders whose hourly rate depends only on their group."""
    rng = RandomColumnGenerator(1, "orders", "id")
    df = spark.range(20_000).withColumns(
        {"group": rng.below("group", num_groups), "hours": rng.number("hours", 1, 3)}
    )
    df = df.withColumn(
        "y",
        F.col("hours")
        * RandomColumnGenerator(1, "rates", "group").number("rate", 20, 200),
    )
    df = df.withColumn("kind", F.col("group").cast("string"))
    return df.filter("id % 5 > 0"), df.filter("id % 5 = 0")


@pytest.mark.parametrize("tables", ["tiny", "small", "awkward_tables"])
def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    counts = Counter(
        collect_sorted_tuples(
            Inputs(spark, source_dir)[ORDERS].select("dealer_id", "order_date")
        )
    )
    days = [max(day for _, day in counts) - timedelta(offset) for offset in range(28)]
    dealers = {
        dealer for dealer, day in counts if dealer is not None and day < min(days)
    }

    forecasts = service_demand_forecast(spark, source_dir).collect()
    assert_same_rows(
        [row[:4] for row in forecasts],
        [
            (d, day, counts[d, day], counts[d, day - timedelta(7)])
            for d in dealers
            for day in days
        ],
    )
    actual, naive, predicted = np.array([row[2:] for row in forecasts]).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) < np.mean((naive - actual) ** 2)


def test_forecast_is_robust_to_bulk_load_in_training_data(spark, small):
    df = Inputs(spark, small)[ORDERS]
    bulk_df = df.withColumns(
        {"dealer_id": F.lit(7), "order_date": F.lit(date(2025, 3, 5))}
    )
    forecasts = service_demand_forecast(
        spark, {ORDERS.name: df.union(bulk_df)}
    ).collect()
    actual, naive, predicted = np.array([row[2:] for row in forecasts]).T
    assert np.mean((predicted - actual) ** 2) < 0.6 * np.mean((naive - actual) ** 2)


def test_forecast_is_accurate_for_new_and_reopened_high_volume_dealers(spark):
    days_df = spark.range(400).selectExpr(
        "DATE '2024-01-01' + int(id) AS day", "id AS number"
    )
    reopened_df = days_df.filter("number NOT BETWEEN 320 AND 369").withColumn(
        "dealer", F.lit(1)
    )
    new_dealer_df = days_df.filter("number >= 364").withColumn("dealer", F.lit(2))
    daily_df = reopened_df.union(new_dealer_df).select(
        "dealer", "day", F.lit(1000).alias("count")
    )
    forecasts = backtest_daily_counts(daily_df, "dealer", "day", "count").collect()
    assert len(forecasts) == 56 and {row["count"] for row in forecasts} == {1000}
    assert all(800 < row.forecast < 1200 for row in forecasts)


def test_forecast_has_no_same_day_leakage(spark, tiny):
    orders_df = Inputs(spark, tiny)[ORDERS]
    spike_date = date(2025, 12, 15)
    spike_df = orders_df.limit(200).withColumn("order_date", F.lit(spike_date))
    baseline_df, with_spike_df = (
        service_demand_forecast(spark, {ORDERS.name: df})
        .filter(F.col("forecast_date") <= spike_date)
        .drop("actual_orders")
        for df in (orders_df, orders_df.union(spike_df))
    )
    assert_same_rows(baseline_df.collect(), with_spike_df.collect())


@pytest.mark.parametrize("days, rows", [([], 0), ([0, 27], 0), ([0, 28], 28)])
def test_forecast_requires_one_day_of_history(spark, days, rows):
    orders = [
        {"dealer_id": 1, "order_date": date(2025, 1, 1) + timedelta(day)}
        for day in days
    ]
    forecasts = service_demand_forecast(
        spark, {ORDERS.name: make_df(spark, ORDERS, *orders)}
    ).collect()
    assert len(forecasts) == rows and all(
        math.isfinite(row.predicted_orders) for row in forecasts
    )
