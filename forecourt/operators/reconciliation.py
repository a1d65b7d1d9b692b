"""Reconciliation of row counts and amounts across tables, by key."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import money_sum
from forecourt.operators.joins import union_all


def totals_by_class(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    class_col: str,
    classes: Iterable[str],
) -> DataFrame:
    """Pivot on ``class_col`` to compute ``<class>_rows`` and ``<class>_total`` per key."""
    measures = []
    for name in classes:
        in_class = F.col(class_col) == name
        measures.append(F.count_if(in_class).alias(f"{name}_rows"))
        measures.append(
            money_sum(F.when(in_class, F.col(amount_col))).alias(f"{name}_total")
        )
    return df.groupBy(*keys).agg(*measures)


def reconcile(
    sides: Mapping[str, DataFrame], keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute the count ``<side>_rows`` and exact sum ``<side>_total`` for each key on any side.

    The inputs are unioned and aggregated together. This needs one shuffle of partial aggregates
    and no join, and null keys match like any other value.
    """
    unioned = union_all(
        df.select(*keys, amount_col, F.lit(name).alias("_side"))
        for name, df in sides.items()
    )
    return totals_by_class(unioned, keys, amount_col, "_side", sides)
