import pytest
from pyspark.sql import functions as F

from forecourt.llm.selection import rows_with_keys
from forecourt.llm.steps import temporary_steps
from forecourt.session import settings
from forecourt.sources.inputs import inline_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("options", [{}, NO_BROADCAST])
@pytest.mark.parametrize(
    ("keys", "expected"),
    [([2, 2, 3, 9, None], ["b", "b", "c"]), ([None], []), ([], [])],
)
def test_returns_only_rows_with_matching_keys(spark, options, keys, expected):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")]
    with settings(spark, options), temporary_steps() as materialize:
        df = materialize(inline_table(spark, rows, "id long, text string"))
        keys_df = inline_table(spark, [(key,) for key in keys], "id long")
        with rows_with_keys(df, keys_df, "id", materialize) as matched_df:
            assert sorted(row.text for row in matched_df.collect()) == expected


def test_bloom_filter_is_applied_before_shuffle(spark):
    with settings(spark, NO_BROADCAST), temporary_steps() as materialize:
        df = materialize(
            spark.range(5000).withColumn("text", F.col("id").cast("string"))
        )
        with rows_with_keys(
            df, spark.range(0, 5000, 10), "id", materialize
        ) as matched_df:
            plan = matched_df._jdf.queryExecution().executedPlan().toString()
            assert (
                plan.index("Exchange")
                < plan.index("might_contain")
                < plan.index("FileScan")
            )
            assert sorted(row.id for row in matched_df.collect()) == list(
                range(0, 5000, 10)
            )
