"""Read a job's input tables from a folder, a warehouse or a mapping of DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.session import run_concurrently
from forecourt.sources.folders import Folder, escape_glob, parquet_columns
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse

Source = str | Warehouse | Mapping[str, DataFrame]


class SchemaError(ValueError):
    """Raised when a required table or column is missing."""


class Inputs:
    """Reader for the tables of a source.

    A source is a folder with one ``<table>.parquet`` file or folder per table, a warehouse, or a
    mapping from table names to DataFrames.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def read(self, table: Table) -> DataFrame:
        """Read a table, applying the declared schema to files instead of inferring one.

        Spark would read a missing column as all nulls, so `SchemaError` is raised if the first or
        last file lacks a declared column.
        """
        if not (self.path_of(table) and table.schema):
            return self.as_stored(table)
        df = self.spark.read.schema(table.schema).parquet(
            escape_glob(self.path_of(table))
        )
        files = sorted(df.inputFiles())
        for file in {*files[:1], *files[-1:]}:
            if missing := missing_columns(
                parquet_columns(self.spark, file), df.columns
            ):
                raise SchemaError(f"{table.name} lacks {', '.join(missing)} in {file}")
        return df

    __getitem__ = read

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the source."""
        if isinstance(self.source, Warehouse):
            return self.source.exists(table)
        if isinstance(self.source, Mapping):
            return table.name in self.source
        return Folder(self.spark, self.source).has(f"{table.name}.parquet")

    def path_of(self, table: Table) -> str | None:
        """Return the table's path, or None if the source is not a folder."""
        if isinstance(self.source, Warehouse | Mapping):
            return None
        return f"{self.source}/{table.name}.parquet"

    def as_stored(self, table: Table) -> DataFrame:
        """Read a table with its stored schema, ignoring the declared one."""
        if isinstance(self.source, Warehouse):
            return self.source.read(table)
        if isinstance(self.source, Mapping):
            return self.source[table.name]
        return self.spark.read.parquet(escape_glob(self.path_of(table)))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream. A mapping source must provide a streaming DataFrame for it.

        Warehouse sources are rejected because a stream cannot track full table overwrites.
        """
        if isinstance(self.source, Mapping):
            return self.source[table.name]
        if isinstance(self.source, Warehouse):
            raise ValueError(
                f"Name a folder that only gains files as the feed of {table.name}"
            )
        validated_schema = self.read(table).schema if self.has(table) else table.schema
        reader = self.spark.readStream.schema(validated_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{escape_glob(str(self.source))}/{{{table.name}.parquet}}"
        return reader.parquet(pattern)

    def require(self, required: Mapping[Table, Iterable[str]]) -> None:
        """Validate required tables and columns, raising one ``SchemaError`` for all failures."""

        def validate_table(table: Table) -> str | None:
            try:
                missing = missing_columns(
                    self.as_stored(table).columns, required[table]
                )
            except (AnalysisException, KeyError):
                return f"{table.name} is missing"
            return f"{table.name} lacks {', '.join(missing)}" if missing else None

        if errors := list(
            filter(None, run_concurrently(self.spark, validate_table, required))
        ):
            raise SchemaError("; ".join(errors))


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the required names missing from ``columns``, ignoring case as Spark does."""
    present = {name.lower() for name in columns}
    return [name for name in required if name.lower() not in present]


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small typed DataFrame that is embedded in the plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
