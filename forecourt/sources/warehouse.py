"""The four-layer warehouse: Parquet tables in Spark's catalog, one schema per layer."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.sources.editions import VersionedDataset
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import scratch_root
from forecourt.sources.tables import LAYERS, Table

_DEFINITION_FILE = "_table.json"

# The table subdirectory for rewritten partitions, and the marker file for a completed rewrite.
_REWRITES, _REWRITTEN = "_rewrites", "_REWRITTEN"


class Warehouse:
    """The schemas ``<namespace>_raw``, ``_bronze``, ``_silver`` and ``_gold``, and their files.

    The namespace may be catalog-qualified, as in ``lake.retail``. Files are stored under ``root``,
    which defaults to the layers' location in the catalog, or else to Spark's warehouse directory.
    Opening a warehouse creates missing layers and registers tables missing from the catalog, so it
    also works across sessions without a metastore.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        if not re.fullmatch(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", namespace, re.ASCII):
            raise ValueError(
                f"A namespace is a plain name, or catalog.name; got {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.root = Folder(spark, root or self._default_root())
        self._editions: dict[str, VersionedDataset] = {}
        for layer in LAYERS:
            self._open_layer(layer)

    def __repr__(self) -> str:
        return f"Warehouse({self.namespace!r}, {self.root.path!r})"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for a trial run."""
        namespace = f"trial_{uuid.uuid4().hex[:12]}"
        return cls(spark, namespace, f"{scratch_root(spark).path}/{namespace}")

    def schema_of(self, layer: str) -> str:
        """Return the layer's SQL schema name."""
        return f"{self.namespace}_{layer}"

    def name_of(self, table: Table) -> str:
        """Return the qualified table name."""
        return f"{self.schema_of(table.layer)}.{table.name}"

    def table_names(self, layer: str) -> list[str]:
        """Return the sorted names of the tables registered in a layer."""
        listing = self.spark.sql(f"SHOW TABLES IN {self.schema_of(layer)}").collect()
        return sorted(row.tableName for row in listing if not row.isTemporary)

    def partitions(self, table: Table) -> list[str]:
        """List a table's partitions from the catalog, without accessing any files."""
        listing = self.spark.sql(f"SHOW PARTITIONS {self.name_of(table)}").collect()
        return [row.partition for row in listing]

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def comment_on(self, table: Table) -> str | None:
        """Return the table comment from the catalog, if any."""
        return self.spark.catalog.getTable(self.name_of(table)).description or None

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.name_of(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table's data, schema and comment, and return the stored table.

        The catalog switches to the new files only after the write completes. Until then the old
        version stays readable, so ``df`` may be derived from it.
        """
        with self._next_edition(table, df.schema) as empty_folder:
            self._write(table, df, empty_folder)
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Sequence[int]
    ) -> None:
        """Overwrite the given partitions of a table partitioned by a single integer column.

        No other partition is read or written. Each partition switches to its new files separately,
        so the overwrite is not atomic across partitions.
        """
        (column,), rewrites = table.partition_by, self.folder_of(table) / _REWRITES
        folder = rewrites.next_subfolder(after=rewrites.subfolders_with(_REWRITTEN))
        self._write(table, df, folder)
        partitions = [f"{column}={value}" for value in values]
        for empty_partition in set(partitions).difference(folder.subfolders()):
            (folder / empty_partition).write_text("_EMPTY")
        folder.write_text(_REWRITTEN)
        self._point_partitions(table, dict.fromkeys(partitions, folder))

    def prepare(self, table: Table, schema: StructType) -> None:
        """Prepare a streaming sink: create an empty table, or refresh it if it exists."""
        if self.exists(table):
            self.refresh(table)
        else:
            with self._next_edition(table, schema):
                pass

    def refresh(self, table: Table) -> None:
        """Recover the table's partitions and refresh its cached file listing.

        An interrupted writer can leave files in a partition it never registered.
        """
        if table.partition_by:
            self.spark.catalog.recoverPartitions(self.name_of(table))
        self.spark.catalog.refreshTable(self.name_of(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name.

        The data is repartitioned first to avoid writing many small files to each partition or
        bucket.
        """
        name = self.name_of(table)
        df = df.select(*self.read(table).columns)
        if table.bucket_by:
            repartitioned_df = df.repartition(
                self._bucket_count(table), *table.bucket_by
            )
        else:
            repartitioned_df = repartition_for_write(df, table)
        # A micro-batch has its own session, and each session caches file listings.
        df.sparkSession.catalog.refreshTable(name)
        repartitioned_df.write.insertInto(name)
        self.spark.catalog.refreshTable(name)

    def register(self, table: Table, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table. No files are copied or deleted."""
        self._refuse_if_managed(table)
        name = self.name_of(table)
        new_schema = schema.toNullable()
        location = _quote_sql_string(Folder(self.spark, path).path)
        comment = _quote_sql_string(table.description)
        old_schema = (
            self.read(table).schema
            if self.exists(table) and not table.partition_by
            else None
        )
        is_compatible = old_schema and new_schema[: len(old_schema)] == old_schema
        if is_compatible and (
            not table.bucket_by or self._bucket_count(table) == table.buckets
        ):
            # Alter the table in place when possible, so readers never find it missing.
            if added_columns := new_schema[len(old_schema) :]:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({added_columns.toDDL()})"
                )
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            self.spark.sql(f"COMMENT ON TABLE {name} IS {comment}")
            return
        layout = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        if table.bucket_by:
            layout += f" CLUSTERED BY ({', '.join(table.bucket_by)}) INTO {table.buckets} BUCKETS"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({new_schema.toDDL()}) USING parquet {layout} "
            f"COMMENT {comment} LOCATION {location}"
        )
        if table.partition_by:
            self.refresh(table)
            rewrites = Folder(self.spark, path) / _REWRITES
            folders = [
                rewrites / subfolder
                for subfolder in rewrites.subfolders_with(_REWRITTEN)
            ]
            latest_folders = {
                partition: folder
                for folder in folders
                for partition in folder.subfolders()
            }
            self._point_partitions(table, latest_folders)

    def editions(self, path: str) -> VersionedDataset:
        """Return the versioned dataset for a table, model or record at ``path`` under the root."""
        return self._editions.setdefault(path, VersionedDataset(self.root / path))

    def folder_of(self, table: Table) -> Folder | None:
        """Return the directory of the table's current version, if this warehouse wrote it."""
        return self.editions(f"{table.layer}/{table.name}").current()

    def expired_folders(self) -> list[Folder]:
        """List the directories of expired table versions, which a retention policy can delete."""
        return [
            folder
            for layer in LAYERS
            for name in (self.root / layer).subfolders()
            for folder in self.editions(f"{layer}/{name}").expired()
        ]

    @contextmanager
    def _next_edition(self, table: Table, schema: StructType) -> Iterator[Folder]:
        self._refuse_if_managed(table)
        definition = asdict(table) | {"schema": schema.jsonValue()}
        with self.editions(f"{table.layer}/{table.name}").publish() as folder:
            yield folder
            folder.write_text(_DEFINITION_FILE, json.dumps(definition))
        self.register(table, folder.path, schema)

    def _write(self, table: Table, df: DataFrame, empty_folder: Folder) -> None:
        if not table.bucket_by:
            df.write.mode("append").partitionBy(*table.partition_by).parquet(
                empty_folder.path
            )
            return
        # Spark only writes bucketed data to tables. Dropping an external table keeps its files.
        staging_table = replace(table, name=f"{table.name}_draft")
        self.register(staging_table, empty_folder.path, df.schema)
        try:
            self.append(staging_table, df)
        finally:
            self.spark.sql(f"DROP TABLE {self.name_of(staging_table)}")

    def _point_partitions(
        self, table: Table, parent_folders: Mapping[str, Folder]
    ) -> None:
        name = self.name_of(table)
        existing_partitions = set(self.partitions(table) if parent_folders else ())
        for partition, parent_folder in parent_folders.items():
            action = (
                "PARTITION ({}) SET"
                if partition in existing_partitions
                else "ADD PARTITION ({})"
            )
            location = _quote_sql_string((parent_folder / partition).path)
            self.spark.sql(
                f"ALTER TABLE {name} {action.format(partition)} LOCATION {location}"
            )

    def _bucket_count(self, table: Table) -> int:
        details = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name_of(table)} AS JSON"
        ).first()[0]
        return json.loads(details).get("num_buckets", 0)

    def _refuse_if_managed(self, table: Table) -> None:
        """Reject managed tables: dropping one deletes its files, and this library creates none."""
        name = self.name_of(table)
        if (
            self.exists(table)
            and self.spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} was not made by this library; replacing it would destroy it"
            )

    def _default_root(self) -> str:
        layer, catalog = LAYERS[0], self.spark.catalog
        if catalog.databaseExists(self.schema_of(layer)):
            location = catalog.getDatabase(self.schema_of(layer)).locationUri
            if location.endswith(f"/{layer}"):
                return location.removesuffix(f"/{layer}")
        return f"{unquote(self.spark.conf.get('spark.sql.warehouse.dir'))}/{self.namespace}"

    def _open_layer(self, layer: str) -> None:
        layer_folder = self.root / layer
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema_of(layer)} LOCATION {_quote_sql_string(layer_folder.path)}"
        )
        for name in set(layer_folder.subfolders()).difference(self.table_names(layer)):
            if folder := self.editions(f"{layer}/{name}").current():
                definition = json.loads(folder.read_text(_DEFINITION_FILE))
                table = Table(
                    **definition | {"name": name, "layer": layer, "schema": None}
                )
                self.register(
                    table, folder.path, StructType.fromJson(definition["schema"])
                )


Target = Warehouse | str | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Resolve a job's target from a warehouse or namespace, or create a scratch warehouse."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(spark, target) if target else Warehouse.scratch(spark)


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition rows so each task writes few partitions and large ones span many tasks."""
    return df.repartitionByRange(*table.partition_by, F.xxhash64(*df.columns))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
