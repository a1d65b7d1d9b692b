"""Helpers for building test inputs and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import ITEM_CHANGES, LAYERS, SOURCE_TABLES, Table
from forecourt.sources.warehouse import Warehouse
from tests.awkward import to_arrow

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

SPARK_TYPES = {
    "VARCHAR": {"string"},
    "INTEGER": {"int"},
    "INTEGER[]": {"array<int>"},
    "TIMESTAMP": {"timestamp", "timestamp_ntz"},
}


def make_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the table's schema. Missing columns are null."""
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def make_source(
    spark: SparkSession, table_data: Mapping[Table, tuple[str, list[tuple]]]
) -> dict[str, DataFrame]:
    """Build all input tables from column names and rows.

    Omitted columns are null and omitted tables are empty.
    """
    source_dfs = {}
    for table in (*SOURCE_TABLES, ITEM_CHANGES):
        column_names, rows = table_data.get(table, ("", []))
        records = (dict(zip(column_names.split(), row, strict=True)) for row in rows)
        source_dfs[table.name] = make_df(spark, table, *records)
    return source_dfs


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a source directory."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on ``folder``."""
    expected = connect_duckdb(folder).sql(sql)
    assert actual_df.columns == expected.columns
    for (name, actual_type), expected_type in zip(
        actual_df.dtypes, map(str, expected.types)
    ):
        assert actual_type in SPARK_TYPES.get(
            expected_type, {expected_type.lower()}
        ), f"{name}: {actual_type}, not {expected_type}"
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, with a float tolerance far below one cent."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle exchange in the plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE
    )
    return [re.findall(r"(\w+)#\d", columns) for columns in exchange_inputs]


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate a new session without a metastore: drop catalog entries and reopen the files."""
    for layer in LAYERS:
        for name in warehouse.table_names(layer):
            warehouse.spark.sql(f"DROP TABLE {warehouse.schema_of(layer)}.{name}")
    return Warehouse(warehouse.spark, warehouse.namespace, warehouse.root.path)


@contextmanager
def stopped_at(
    warehouse: Warehouse, method: str, table: Table, after: int = 0
) -> Iterator[None]:
    """Inject a failure into a warehouse method and assert that the block raises it.

    The first ``after`` calls on ``table`` run normally; subsequent calls fail.
    """
    original_method = getattr(warehouse, method)
    call_counter = count()

    def inject_failure(target: Table, *args):
        if target.name == table.name and next(call_counter) >= after:
            raise RuntimeError("stopped on purpose")
        return original_method(target, *args)

    with patch.object(warehouse, method, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def within_five_sigma(successes: int, trials: int, probability: float) -> bool:
    """Return whether a count is within five standard deviations of the binomial mean."""
    expected = trials * probability
    return abs(successes - expected) <= 5 * math.sqrt(expected * (1 - probability))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-8)
    return left == right


def _sort_key(row) -> list:
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in values]
