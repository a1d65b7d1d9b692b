"""Permutation importance: the increase in model error when one feature is permuted."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import RandomColumnGenerator
from forecourt.ml.forest import predict
from forecourt.operators.ranking import number_rows
from forecourt.session import shuffle_partitions


def compute_permutation_rmse(
    model: PipelineModel,
    df: DataFrame,
    key_col: str,
    label_col: str,
    feature_cols: Mapping[str, str],
    seed: int = 42,
) -> dict[str | None, float]:
    """Return the RMSE after permuting each feature, with the unpermuted baseline keyed by None.

    Rows are numbered in two independent random orders derived from the unique ``key_col``, then
    self-joined on row number to permute values across all rows. All variants are scored in one
    pass. Squared errors are summed as decimals, so a feature with no effect yields exactly the
    baseline RMSE.
    """
    df, rng = df.select(
        key_col, label_col, *feature_cols.values()
    ), RandomColumnGenerator(seed, "permutation", key_col)

    def number_randomly(stream_name: str) -> DataFrame:
        randomized = df.withColumn("_draw", rng.fraction(stream_name))
        return number_rows(randomized, ["_draw", key_col], "_number")

    def build_variant(permuted_feature: str | None) -> Column:
        values = (
            (
                F.col("_donor")[column]
                if feature == permuted_feature
                else F.col(column)
            ).alias(column)
            for feature, column in feature_cols.items()
        )
        return F.struct(
            F.lit(permuted_feature).cast("string").alias("_scrambled"), *values
        )

    permuted_df = number_randomly("donor").select(
        "_number", F.struct(*feature_cols.values()).alias("_donor")
    )
    base_df = number_randomly("receiver").repartition(
        shuffle_partitions(df.sparkSession), "_number"
    )
    variants = F.inline(F.array(*map(build_variant, [None, *feature_cols])))
    predictions = predict(
        model,
        base_df.join(permuted_df, "_number").select(label_col, variants),
        "_predicted",
    )
    sse = F.sum(F.pow(F.col("_predicted") - F.col(label_col), 2).cast("decimal(38,9)"))
    rmse_df = predictions.groupBy("_scrambled").agg(
        F.sqrt(sse.cast("double") / F.count("*"))
    )
    return dict(rmse_df.collect())
