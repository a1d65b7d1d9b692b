"""Value sets to sample synthetic columns from."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import RandomColumnGenerator
from forecourt.operators.ranking import number_rows


class Vocabulary:
    """Ordered strings or numbers, stored as an array literal if small or a DataFrame if large."""

    def __init__(self, values: Sequence[str | float], data_type: str = "string"):
        self._values = list(values)
        self._type = data_type
        self.size = len(self._values)

    @staticmethod
    def of_column(df: DataFrame, column: str, inline_limit: int = 1000) -> "Vocabulary":
        """Build a vocabulary from a column's distinct non-null values, in ascending order."""
        distinct_df = df.select(column).dropna().distinct()
        first_values = [
            row[0]
            for row in distinct_df.orderBy(column).limit(inline_limit + 1).collect()
        ]
        if len(first_values) > inline_limit:
            return _DistributedVocabulary(distinct_df)
        return Vocabulary(first_values, dict(distinct_df.dtypes)[column])

    def pick(self, df: DataFrame, name: str, index: Column) -> DataFrame:
        """Add a column with the value at zero-based ``index % size``, or null if there is none."""
        # Spark constant-folds this into one array. A literal per entry is far slower to plan.
        entries = F.from_json(F.lit(json.dumps(self._values)), f"array<{self._type}>")
        return df.withColumn(
            name, F.get(entries, (index % max(self.size, 1)).cast("int"))
        )


class _DistributedVocabulary(Vocabulary):
    """A vocabulary too large to inline in a query plan, kept as a DataFrame and joined by index."""

    def __init__(self, values: DataFrame):
        self._numbered = number_rows(values, values.columns, "_entry", start=0)
        self.size = self._numbered.count()

    def pick(self, df: DataFrame, name: str, index: Column) -> DataFrame:
        indexed_df = df.withColumn("_entry", index % self.size)
        return indexed_df.join(self._numbered.toDF(name, "_entry"), "_entry").drop(
            "_entry"
        )


def add_random_columns(
    df: DataFrame, rng: RandomColumnGenerator, **vocabularies: Vocabulary
) -> DataFrame:
    """Add a column per keyword, each sampled uniformly and independently from its vocabulary."""
    for name, vocabulary in vocabularies.items():
        df = vocabulary.pick(df, name, rng.below(name, vocabulary.size))
    return df
