"""Named measures, defined once and evaluated at any grain."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class AdditiveMeasure:
    """A measure built from additive aggregates, such as sums and counts, that can be rolled up.

    ``finish`` receives the totals of ``parts`` in order, so a ratio is always a ratio of totals
    rather than a mean of ratios.
    """

    parts: Sequence[Column]
    finish: Callable[..., Column] = lambda total: total


@dataclass(frozen=True)
class DistinctCount:
    """The exact count of distinct non-null values in a column."""

    column: str


Measure = AdditiveMeasure | DistinctCount


def mean_measure(value: Column) -> AdditiveMeasure:
    """Build a measure for the mean of the non-null values."""
    return AdditiveMeasure([F.sum(value), F.count(value)], F.try_divide)


def grain_name(labels: Mapping[str, str]) -> Column:
    """Return the grain of a cube or rollup row: its dimension labels joined by ``+``, or ``total``."""
    active_labels = [
        F.when(F.grouping(name) == 0, label) for name, label in labels.items()
    ]
    return F.coalesce(
        F.nullif(F.concat_ws("+", *active_labels), F.lit("")), F.lit("total")
    )


def metrics_by_grain(
    facts: DataFrame,
    measures: Mapping[str, Measure],
    dimensions: Sequence[str],
    grains: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Evaluate the measures for every subset of the dimensions, or only for the given ``grains``.

    The facts are pre-aggregated to the finest grain, so only the subtotals are expanded for each
    grouping set. A cube over the raw facts would expand every row.
    """
    partial_aggs = []
    final_aggs = []
    distinct_cols = []
    for name, measure in measures.items():
        if isinstance(measure, DistinctCount):
            distinct_cols.append(measure.column)
            final_aggs.append(F.count_distinct(measure.column).alias(name))
        else:
            aliases = [f"_{name}_{index}" for index in range(len(measure.parts))]
            partial_aggs += [
                part.alias(alias) for part, alias in zip(measure.parts, aliases)
            ]
            final_aggs.append(measure.finish(*map(F.sum, aliases)).alias(name))
    subtotals = facts.groupBy(*dict.fromkeys([*dimensions, *distinct_cols])).agg(
        F.count("*"), *partial_aggs
    )
    grouped = (
        subtotals.groupingSets(grains, *dimensions)
        if grains
        else subtotals.cube(*dimensions)
    )
    grain = grain_name({name: name for name in dimensions}).alias("grain")
    return grouped.agg(grain, *final_aggs).select("grain", *dimensions, *measures)
