"""Tests for reading, writing and exporting tables."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from forecourt.plans.reports.dealers import export_dealer_report
from forecourt.plans.sql import equivalent_sql, sql_query
from forecourt.sources.editions import VersionedDataset
from forecourt.sources.exports import (
    export_report,
    read_csv_export,
    read_parquet_export,
)
from forecourt.sources.folders import Folder
from forecourt.sources.inputs import Inputs, SchemaError, inline_table
from forecourt.sources.scratch import CHECKPOINT_SETTING, scratch_root, staged
from forecourt.sources.tables import DEALERS, LAYERS, ORDERS, SALES, Table
from forecourt.sources.warehouse import Warehouse, open_warehouse
from tests import awkward
from tests.helpers import assert_matches_sql, reopen_warehouse, collect_sorted_tuples

NOTES = Table("notes", "silver", "It's a \\ table of notes.")


def test_open_warehouse_creates_schema_for_each_layer(spark):
    warehouse = open_warehouse(spark, "spark_catalog.retail")
    assert all(spark.catalog.databaseExists(f"retail_{layer}") for layer in LAYERS)
    warehouse.replace(NOTES, spark.range(2))
    assert spark.sql("SELECT * FROM retail_silver.notes").count() == 2


def test_warehouse_rejects_sql_injection_in_namespace(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, "a; DROP SCHEMA b")


def test_replace_overwrites_schema_and_preserves_table_comment(spark, warehouse):
    for df in (spark.range(3), spark.range(5), spark.range(1).toDF("other")):
        assert collect_sorted_tuples(
            warehouse.replace(NOTES, df)
        ) == collect_sorted_tuples(df)
        assert warehouse.read(NOTES).columns == df.columns
        assert (
            spark.catalog.getTable(warehouse.name_of(NOTES)).description
            == NOTES.description
        )


def test_replace_accepts_dataframe_derived_from_target_table(spark, warehouse):
    stored_df = warehouse.replace(NOTES, spark.range(3))
    assert collect_sorted_tuples(
        warehouse.replace(NOTES, stored_df.filter("id > 1"))
    ) == [(2,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NOTES, spark.range(3))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "on purpose").isNull()
    )
    with pytest.raises(Exception, match="on purpose"):
        warehouse.replace(NOTES, failing_df)
    assert warehouse.read(NOTES).count() == 3
    assert reopen_warehouse(warehouse).read(NOTES).count() == 3


def test_reopened_warehouse_reads_rows_appended_to_partitioned_table(spark, tmp_path):
    warehouse = Warehouse(spark, "spaced", str(tmp_path / "a folder's name"))
    table = Table("log", "bronze", "Entries by code.", partition_by=("code",))
    df = inline_table(spark, [("007", 1), ("010", 2)], "code string, n int")
    warehouse.prepare(table, df.schema)
    warehouse.append(table, df)
    warehouse.append(table, df.select("n", "code").filter("n = 1"))
    assert collect_sorted_tuples(reopen_warehouse(warehouse).read(table)) == [
        (1, "007"),
        (1, "007"),
        (2, "010"),
    ]


def test_cleanup_deletes_only_versions_written_by_current_run(spark, warehouse):
    warehouse.replace(NOTES, spark.range(1))
    previous_run_path = warehouse.folder_of(NOTES).path
    reopened = reopen_warehouse(warehouse)
    for row_count in range(2, 6):
        reopened.replace(NOTES, spark.range(row_count))
    assert len((warehouse.root / "silver/notes").subfolders()) == 3
    assert [folder.path for folder in reopened.expired_folders()] == [previous_run_path]
    assert spark.read.parquet(previous_run_path).count() == 1


def test_replace_does_not_overwrite_existing_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.name_of(NOTES))
    with pytest.raises(ValueError, match="not made by this library"):
        warehouse.replace(NOTES, spark.range(1).toDF("other"))
    spark.catalog.refreshTable(warehouse.name_of(NOTES))
    assert warehouse.read(NOTES).count() == 3
    assert warehouse.folder_of(NOTES) is None


def test_warehouse_resolves_root_from_catalog(spark, warehouse):
    assert Warehouse(spark, warehouse.namespace).root.path == warehouse.root.path


def test_unpublished_version_is_ignored(spark, tmp_path):
    dataset = VersionedDataset(Folder(spark, tmp_path))
    with dataset.publish() as version_dir:
        version_dir.write_text("note.txt", "é")
    (tmp_path / "0000000002-abandoned").mkdir()
    assert dataset.current().read_text("note.txt") == "é"


def test_export_round_trips_through_spark_and_python_csv_reader(spark, tmp_path):
    texts = [*awkward.NAMES, None, '"', '""', "a\rb", "\n", "#x", "x" * 50_000]
    df = inline_table(
        spark, [(text, n) for n, text in enumerate(texts)], "t string, n int"
    )
    export_dir = Folder(spark, tmp_path)
    export_report(df.withColumn("n", F.lit(-1)).repartition(5), export_dir)
    export_report(df.coalesce(2), export_dir)

    assert collect_sorted_tuples(
        read_csv_export(export_dir, df.schema)
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        read_parquet_export(export_dir, df.schema)
    ) == collect_sorted_tuples(df)
    parsed = {}
    for csv_path in Path(export_dir.path.removeprefix("file:"), "csv").glob("*.csv"):
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            parsed.update({int(row["n"]): row["t"] for row in csv.DictReader(csv_file)})
    assert parsed == {n: text or "" for n, text in enumerate(texts)}


def test_export_overwrites_previous_export(spark, tiny, awkward_tables, tmp_path):
    export_dealer_report(spark, tiny, str(tmp_path))
    (tmp_path / "csv" / "_note.txt").write_text("from a recipient")
    latest_df = export_dealer_report(spark, awkward_tables, str(tmp_path))
    for df in (latest_df, spark.read.parquet(str(tmp_path / "parquet"))):
        assert_matches_sql(df, equivalent_sql(export_dealer_report), awkward_tables)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["csv", "parquet"]
    assert (tmp_path / "csv" / "_note.txt").exists()


def test_staged_writes_to_scratch_root_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3
    scratch_path = scratch_root(spark).path.removeprefix("file:")
    assert files and all(
        file.is_relative_to(scratch_path) and not file.exists() for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_schema_error_lists_all_missing_tables_and_columns(spark):
    inputs = Inputs(spark, {SALES.name: spark.range(1).toDF("SALE_ID")})
    with pytest.raises(
        SchemaError, match="sales lacks units; fact_service_orders is missing"
    ):
        inputs.require({SALES: ["sale_id", "units"], ORDERS: ["vin"]})


def test_input_path_is_not_treated_as_glob_pattern(spark, tmp_path):
    input_dir = awkward.write_folder(
        tmp_path / "drop [1] {a,b}", {DEALERS: [{"dealer_id": 1}]}
    )
    assert Inputs(spark, input_dir)[DEALERS].count() == 1


def test_sql_query_resolves_tables_without_leaking_temp_views(spark, tiny):
    tables_before = spark.catalog.listTables()
    query = """WITH mine AS (SELECT * FROM dim_dealership WHERE dealer_id = :id)
    SELECT DISTINCT dealer_id, '{fact_daily_kpis}' FROM mine; """
    assert collect_sorted_tuples(sql_query(spark, tiny, query, {"id": 1})) == [
        (1, "{fact_daily_kpis}")
    ]
    assert spark.catalog.listTables() == tables_before
