"""Measure feature distribution drift against a baseline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.sources.inputs import inline_table

# Lower bound on bucket proportions, which keeps the logarithm finite for empty buckets.
_MIN_PROPORTION = 0.0001


def compute_drift(
    df: DataFrame, is_baseline: Column, bin_edges: Mapping[str, Sequence[float] | None]
) -> DataFrame:
    """Compute row counts, means and the population stability index (PSI) per feature in one scan.

    ``bin_edges`` gives each numeric feature's bucket boundaries; a value on a boundary falls in the
    upper bucket. ``None`` marks a categorical feature, with one bucket per distinct value. Nulls
    always get their own bucket. As a rule of thumb, a PSI below 0.1 is stable and one above 0.25
    calls for retraining.
    """
    binned_features = F.inline(
        F.array(*(_bin_feature(name, edges) for name, edges in bin_edges.items()))
    )
    period = F.when(is_baseline, "baseline").otherwise("current").alias("period")
    # Placeholders with a null period give every feature an output row even if the input is empty.
    placeholders = inline_table(
        df.sparkSession, [(name,) for name in bin_edges], "feature_name string"
    )

    bucket_aggs = []
    feature_aggs = []
    proportions = {}
    for name in ("baseline", "current"):
        in_period = F.col("period") == name
        value = F.when(in_period, F.col("value"))
        bucket_aggs += [
            F.count_if(in_period).alias(f"{name}_rows"),
            F.sum(value).alias(f"{name}_sum"),
            F.count(value).alias(f"{name}_values"),
        ]
        feature_aggs += [
            F.sum(f"{name}_rows").alias(f"{name}_rows"),
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_values")).alias(
                f"{name}_mean"
            ),
        ]
        total_rows = F.sum(f"{name}_rows").over(Window.partitionBy("feature_name"))
        proportion = F.try_divide(f"{name}_rows", total_rows)
        proportions[f"{name}_share"] = F.when(
            proportion < _MIN_PROPORTION, _MIN_PROPORTION
        ).otherwise(proportion)

    baseline = F.col("baseline_share")
    current = F.col("current_share")
    return (
        df.select(binned_features, period)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature_name", "bucket", "level")
        .agg(*bucket_aggs)
        .withColumns(proportions)
        .groupBy("feature_name")
        .agg(
            *feature_aggs,
            F.sum((current - baseline) * F.ln(current / baseline)).alias("psi"),
        )
        .select(
            "feature_name",
            "baseline_rows",
            "current_rows",
            "baseline_mean",
            "current_mean",
            (F.col("current_mean") - F.col("baseline_mean")).alias("mean_shift"),
            "psi",
        )
    )


def _bin_feature(name: str, edges: Sequence[float] | None) -> Column:
    """Build a struct with a feature's numeric value and bucket index, or its categorical level."""
    value, null = F.col(name), F.lit(None)
    if edges is None:
        bucket, level, numeric_value = null, value, null
    else:
        bucket = sum(
            ((value >= edge).cast("int") for edge in edges),
            F.when(value.isNotNull(), 0),
        )
        level, numeric_value = null, value
    return F.struct(
        F.lit(name).alias("feature_name"),
        bucket.cast("int").alias("bucket"),
        level.cast("string").alias("level"),
        numeric_value.cast("double").alias("value"),
    )
