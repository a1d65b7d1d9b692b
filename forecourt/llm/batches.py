"""Helpers for running NumPy code on DataFrames in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions.columns import unique_column_name
from forecourt.llm.arrays import find_runs
from forecourt.sources.scratch import scratch_root

CHUNK_BYTES = 1 << 20

# Processing a row has a memory overhead even if the row is empty.
_ROW_OVERHEAD_BYTES = 256

Columns = Mapping[str, object] | pa.RecordBatch

_contexts_with_library: WeakSet = WeakSet()


def add_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``inputs`` leave the JVM.

    ``func`` receives a batch of inputs and returns one value per row for each output column.
    """
    ship_library(df.sparkSession)
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def evaluate(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            map(pa.RecordBatch.from_struct_array, structs), chunk_bytes
        ):
            yield to_record_batch(func(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    udf = F.arrow_udf(evaluate, spark_schema).asNondeterministic()
    input_struct = F.struct(*(value.alias(name) for name, value in inputs.items()))
    result_col = unique_column_name(df, "_computed")
    result_df = df.withColumn(result_col, udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of chunks and return the rows it yields."""
    ship_library(df.sparkSession)
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches, chunk_bytes)):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(evaluate, spark_schema)


def map_groups(
    df: DataFrame, keys: Iterable[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must keep group sizes bounded."""
    ship_library(df.sparkSession)
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def evaluate(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(evaluate, spark_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each chunk exceeds ``limit`` bytes by at most one row."""
    for batch in batches:
        row_sizes = sum(map(_estimate_row_bytes, batch.columns), _ROW_OVERHEAD_BYTES)
        starts, _ = find_runs((np.cumsum(row_sizes) - row_sizes) // limit)
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused, so release unused Arrow memory for the next task.
    pa.default_memory_pool().release_unused()


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert named lists, NumPy arrays or Arrow arrays to a RecordBatch matching ``schema``."""
    arrays = []
    for field in schema:
        values = columns[field.name]
        is_arrow = isinstance(values, pa.Array)
        arrays.append(
            values.cast(field.type) if is_arrow else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def rows_to_column_batches(
    rows: Iterable[Mapping],
    get_row_size: Callable[[Mapping], int],
    limit: int = CHUNK_BYTES,
) -> Iterator[Columns]:
    """Buffer rows into columnar batches (dicts of lists) of about ``limit`` bytes each."""
    columns, batch_bytes = {}, 0
    for row in rows:
        for name, value in row.items():
            columns.setdefault(name, []).append(value)
        batch_bytes += get_row_size(row) + _ROW_OVERHEAD_BYTES
        if batch_bytes >= limit:
            yield columns
            columns, batch_bytes = {}, 0
    if columns:
        yield columns


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    # If the library was imported from an archive, --py-files has already distributed it.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(file.relative_to(package_dir.parent)), file.read_bytes()
                )
        folder = scratch_root(spark).new_subfolder("library")
        zip_name = f"{package_dir.name}.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{zip_name}")
    _contexts_with_library.add(sc)


def _resolve_schemas(schema: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
        return lengths * (column.nbytes // max(lengths.sum(), 1))
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)
