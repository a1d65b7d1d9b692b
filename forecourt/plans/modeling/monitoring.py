"""Monitor model performance and data drift over time."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.definitions import LABOR_RATE_USD
from forecourt.functions.dates import month_start
from forecourt.ml.drift import compute_drift
from forecourt.ml.evaluation import error_measures
from forecourt.ml.forecast import backtest_daily_counts
from forecourt.ml.forest import Forest, fit_forest, predict
from forecourt.ml.importance import compute_permutation_rmse
from forecourt.operators.timeseries import daily_counts
from forecourt.plans.modeling.features import DEMAND, clean_orders
from forecourt.plans.modeling.training import ORDER_FEATURES, split_orders
from forecourt.sources.inputs import Inputs, Source, inline_table
from forecourt.sources.tables import ORDERS

# Exclusive end date of the baseline period that later orders are compared against.
BASELINE_END = date(2025, 1, 1)

# Bucket edges for the monitored features. Service type is categorical: one bucket per value.
DRIFT_EDGES = {
    "labor_hours": (1, 2, 3, 4, 6, 8),
    "parts_cost_usd": (50, 100, 200, 400, 800),
    "total_usd": (50, 100, 200, 400, 800),
    "service_type": None,
}

# Maps each model feature to its source column.
FEATURE_COLUMNS = {
    "service_type": "service_type",
    "labor_hours": "labor_hours",
    "parts_cost_usd": "parts_cost_usd",
    "dealer_id": "dealer_id",
    "day_of_week": "order_date",
}


def regression_metrics(
    spark: SparkSession, source: Source, hourly_rate: float = LABOR_RATE_USD
) -> DataFrame:
    """Compute RMSE and R-squared of flat-rate order total estimates, overall and per service type.

    This is the heuristic baseline that a trained model must outperform.
    """
    estimate = F.col("parts_cost_usd") + hourly_rate * F.col("labor_hours")
    orders = Inputs(spark, source)[ORDERS].withColumn("estimate", estimate)
    scope = F.when(F.grouping("service_type") == 1, "all").otherwise("type")
    return (
        orders.dropna(subset=["total_usd", "estimate"])
        .rollup("service_type")
        .agg(
            scope.alias("scope"),
            F.count("*").alias("row_count"),
            *error_measures("total_usd", "estimate"),
        )
        .select("scope", "service_type", "row_count", "rmse", "r2")
    )


def feature_drift(
    spark: SparkSession,
    source: Source,
    baseline_end: date = BASELINE_END,
    edges: Mapping[str, Sequence[float] | None] = DRIFT_EDGES,
) -> DataFrame:
    """Measure feature and label drift between the baseline period and all later orders."""
    return compute_drift(
        Inputs(spark, source)[ORDERS], F.col("order_date") < F.lit(baseline_end), edges
    )


def model_error_by_month(
    spark: SparkSession,
    source: Source,
    baseline_end: date = BASELINE_END,
    forest: Forest = Forest(),
) -> DataFrame:
    """Fit the model on clean baseline orders and compute error metrics for each later month."""
    train_df, test_df = _split_by_date(
        clean_orders(Inputs(spark, source)), baseline_end
    )
    predictions = predict(
        fit_forest(train_df, ORDER_FEATURES, forest), test_df, "predicted_usd"
    )
    return predictions.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        F.avg("total_usd").alias("mean_total_usd"),
        F.var_pop("total_usd").alias("total_variance"),
        F.avg(F.col("predicted_usd") - F.col("total_usd")).alias("mean_error"),
        *error_measures("total_usd", "predicted_usd"),
    )


def service_feature_importance(
    spark: SparkSession, source: Source, forest: Forest = Forest(), seed: int = 42
) -> DataFrame:
    """Rank the model's features by permutation importance (the increase in test RMSE)."""
    orders, train_df, holdout = split_orders(Inputs(spark, source), forest.seed)
    model = fit_forest(train_df, ORDER_FEATURES, forest)
    rmse_by_feature = compute_permutation_rmse(
        model, holdout.rows, "service_order_id", holdout.label, FEATURE_COLUMNS, seed
    )
    base_rmse = rmse_by_feature.get(None)
    variance = holdout.rows.agg(F.var_pop(holdout.label)).first()[0]
    base_metrics = (
        orders.count(),
        base_rmse,
        1 - base_rmse**2 / variance if variance else None,
    )
    rmse_increases = {name: rmse - base_rmse for name, rmse in rmse_by_feature.items()}
    ranked_features = sorted(
        FEATURE_COLUMNS, key=lambda name: (-rmse_increases.get(name, 0), name)
    )
    return inline_table(
        spark,
        [
            (
                name,
                *base_metrics,
                rmse_by_feature.get(name),
                rmse_increases.get(name),
                rank,
            )
            for rank, name in enumerate(ranked_features, start=1)
        ],
        """feature_name string, clean_rows bigint, base_rmse double, base_r2 double,
        scrambled_rmse double, rmse_increase double, importance_rank int""",
    )


def service_demand_forecast(
    spark: SparkSession, source: Source, test_days: int = 28
) -> DataFrame:
    """Backtest day-ahead order forecasts per dealer against a weekly seasonal naive baseline."""
    orders = Inputs(spark, source)[ORDERS]
    backtest_df = backtest_daily_counts(
        daily_counts(orders, *DEMAND), *DEMAND, test_days
    )
    return backtest_df.withColumnsRenamed(
        {
            "order_date": "forecast_date",
            "order_count": "actual_orders",
            "last_week": "naive_orders",
            "forecast": "predicted_orders",
        }
    )


def _split_by_date(orders: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("order_date") < F.lit(cutoff_date)
    return orders.filter(is_before_cutoff), orders.filter(~is_before_cutoff)
