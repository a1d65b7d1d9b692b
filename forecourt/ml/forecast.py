"""One-day-ahead forecasts of daily counts, from one linear model shared by all entities.

Counts are never clipped. Median-based features and Huber loss make the model robust to outliers
such as a bulk load recorded on a single date. Coefficients are non-negative, so features that
diverge, as they do after a closure, cannot cause the forecast to extrapolate beyond them.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.operators.timeseries import fill_calendar
from forecourt.sources.scratch import checkpoint

# The loss is quadratic up to this many standard deviations of a count, and linear beyond.
_HUBER_THRESHOLD = 4
_IRLS_ITERATIONS = 2
_COORDINATE_DESCENT_ITERATIONS = 2000


def backtest_daily_counts(
    daily_counts: DataFrame,
    entity_col: str,
    date_col: str,
    count_col: str,
    test_days: int = 28,
) -> DataFrame:
    """Forecast each of the last ``test_days`` days with a model fitted on the days before them.

    Returns the entity, date and count columns, ``last_week`` (the count seven days earlier, a
    seasonal naive baseline) and ``forecast``. Null entities and entities with no history before
    the test period are excluded.
    """
    daily_counts = checkpoint(daily_counts)
    last_day = daily_counts.agg(F.max(date_col)).first()[0] or date.max
    test_start = F.lit(last_day - timedelta(test_days - 1))
    filled = fill_calendar(
        daily_counts.dropna(subset=entity_col),
        entity_col,
        date_col,
        count_col,
        through=last_day,
    )
    series, feature_cols = _with_forecast_features(
        filled, entity_col, date_col, count_col
    )
    series = checkpoint(series.filter(F.col("first_day") < test_start))
    forecast = F.col("year_weekday_level")
    train_df = series.filter(F.col(date_col) < test_start)
    for _ in range(_IRLS_ITERATIONS):
        forecast = _fit_reweighted_least_squares(
            train_df, feature_cols, count_col, forecast
        )
    test_df = series.filter(F.col(date_col) >= test_start)
    return test_df.select(
        entity_col, date_col, count_col, "last_week", forecast.alias("forecast")
    )


def _fit_reweighted_least_squares(
    train_df: DataFrame, feature_cols: list[str], count_col: str, forecast: Column
) -> Column:
    """Run one IRLS iteration, downweighting large residuals, and return the updated forecast."""
    threshold = _HUBER_THRESHOLD * F.sqrt(F.col("forecast") + 1)
    weight = threshold / F.greatest(
        F.abs(F.col(count_col) - F.col("forecast")), threshold
    )
    weighted = train_df.withColumn("forecast", forecast).withColumn("weight", weight)
    columns = [*feature_cols, count_col]
    upper = np.triu_indices(len(columns))
    moments = np.zeros((len(columns), len(columns)))
    sum_exprs = (
        f"zeroifnull(sum(weight * `{columns[a]}` * `{columns[b]}`))"
        for a, b in zip(*upper)
    )
    moments[upper] = moments.T[upper] = weighted.selectExpr(*sum_exprs).first()
    coefficients = _solve_nnls(moments[:-1, :-1], moments[:-1, -1])
    return sum(
        float(coef) * F.col(name) for coef, name in zip(coefficients, feature_cols)
    )


def _solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent on the normal equations."""
    coefficients = np.zeros(len(target))
    for index in np.tile(
        np.flatnonzero(gram.diagonal()), _COORDINATE_DESCENT_ITERATIONS
    ):
        step = (target[index] - gram[index] @ coefficients) / gram[index, index]
        coefficients[index] = max(coefficients[index] + step, 0)
    return coefficients


def _with_forecast_features(
    series: DataFrame, entity_col: str, date_col: str, count_col: str
) -> tuple[DataFrame, list[str]]:
    """Add features using only prior days' counts, and return the DataFrame and feature names.

    Each feature is itself an estimate of the day's count, so one set of coefficients works for
    entities of any size.
    """
    entity_window = Window.partitionBy(entity_col).orderBy(date_col)
    weekday_window = Window.partitionBy(entity_col, F.dayofweek(date_col)).orderBy(
        date_col
    )
    running_totals = series.withColumns(
        {
            "first_day": F.first(date_col).over(entity_window),
            "last_week": F.lag(count_col, 7, 0).over(entity_window),
            "so_far": F.sum(count_col).over(entity_window) - F.col(count_col),
            "weekday_so_far": F.sum(count_col).over(weekday_window) - F.col(count_col),
            "days_before": F.row_number().over(entity_window) - 1,
            "weekdays_before": F.row_number().over(weekday_window) - 1,
        }
    )
    daily_args = "so_far", "days_before", entity_window
    weekday_args = "weekday_so_far", "weekdays_before", weekday_window
    levels = {
        "day_level": _median_of_means(*daily_args, 1),
        "week_level": _median_of_means(*daily_args, 7),
        "month_level": _median_of_means(*daily_args, 28),
        "year_level": _median_of_means(*daily_args, 119),
        "recent_weekday_level": _median_of_means(*weekday_args, 3),
        "year_weekday_level": _median_of_means(*weekday_args, 17),
    }
    weekday_factor = F.coalesce(
        F.try_divide("year_weekday_level", "year_level"), F.lit(1.0)
    )
    seasonal_features = {
        "constant": F.lit(1.0),
        "shaped_week_level": F.col("week_level") * weekday_factor,
        "shaped_month_level": F.col("month_level") * weekday_factor,
    }
    for weekday in range(1, 8):
        weekday_level = F.when(F.dayofweek(date_col) == weekday, F.col("year_level"))
        seasonal_features[f"level_on_weekday_{weekday}"] = weekday_level.otherwise(0)
    return running_totals.withColumns(levels).withColumns(seasonal_features), [
        *levels,
        *seasonal_features,
    ]


def _median_of_means(
    cumsum_col: str, prior_rows_col: str, window: WindowSpec, block_size: int
) -> Column:
    """Compute the median of means over the previous three blocks of rows, using running totals.

    A block before the first row falls back to the next block's mean, and the first row gets 0.
    """
    means = [F.lit(0.0)]
    for block in range(3):
        end_total, start_total = (
            F.lag(cumsum_col, edge * block_size, 0).over(window)
            for edge in (block, block + 1)
        )
        row_count = F.least(
            F.col(prior_rows_col) - block * block_size, F.lit(block_size)
        )
        means.append(
            F.when(row_count > 0, (end_total - start_total) / row_count).otherwise(
                means[-1]
            )
        )
    return F.sort_array(F.array(*means[1:]))[1]
