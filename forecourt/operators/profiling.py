"""Column profiling for any table. Each profile scans every column once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.operators.joins import union_all
from forecourt.operators.layout import for_sketching

# Sketches have 2**14 registers, for a standard error of about 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(_hash_value(value), _SKETCH_BITS)


def exact_profile(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of each column.

    Numeric columns report ``min_number`` and ``max_number``, all others ``min_text`` and
    ``max_text``. Each column is scanned and aggregated separately. On columnar files this reads no
    more than one full scan and is faster than unpivoting.
    """
    return union_all(_column_profile(df, field) for field in df.schema)


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column.

    Each task emits one small sketch per column, so no row-level data is shuffled.
    """
    # Hash in a separate projection to use whole-stage codegen, which sketch aggregates do not support.
    hashes = df.select(*(_hash_value(name).alias(name) for name in df.columns))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            F.hll_sketch_agg(name, _SKETCH_BITS).alias("sketch"),
        )
        for name in df.columns
    ]
    return (
        for_sketching(hashes)
        .agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select("row_count", F.inline("columns"))
        .select(
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        )
    )


def table_size(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and ``null_cells`` (total null count)."""
    column_count = len(df.columns)
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(column_count).alias("column_count"),
        (F.count("*") * column_count - sum(map(F.count, df.columns))).alias(
            "null_cells"
        ),
    )


def _hash_value(value: ColumnOrName) -> Column:
    """Hash non-null values, since Spark's sketch supports only some types and skips empty strings."""
    return F.when(as_column(value).isNotNull(), F.xxhash64(value))


def _column_profile(df: DataFrame, field: StructField) -> DataFrame:
    min_max = (F.min("value"), F.max("value"))
    nulls = (F.lit(None), F.lit(None))
    is_numeric = isinstance(field.dataType, NumericType)
    numeric_range, text_range = (min_max, nulls) if is_numeric else (nulls, min_max)
    value_counts = df.groupBy(F.col(field.name).alias("value")).count()
    return value_counts.agg(
        F.lit(field.name).alias("column_name"),
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
        numeric_range[0].cast("double").alias("min_number"),
        numeric_range[1].cast("double").alias("max_number"),
        text_range[0].cast("string").alias("min_text"),
        text_range[1].cast("string").alias("max_text"),
    )
