"""Acceptance suite of 42 checks that a warehouse is complete and that every job runs against it."""

import json
import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, astuple, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.ml.evaluation import error_measures
from forecourt.operators.documents import TECHNICAL_COLUMNS
from forecourt.operators.rules import Band
from forecourt.plans.curation import documents, marts
from forecourt.plans.modeling import features, training
from forecourt.plans.quality import checks, defects
from forecourt.plans.quality.checks import DEFECT_BANDS, ROW_COUNT_BANDS
from forecourt.plans.reports import alerts, sales
from forecourt.session import run_concurrently
from forecourt.sources.inputs import Inputs, Source, inline_table, missing_columns
from forecourt.sources.tables import DEALERS, SALES, SOURCE_TABLES, Table
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse

log = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"

Test = Callable[[Any], tuple[bool, str]]


@dataclass(frozen=True)
class Outcome:
    """The result of one check."""

    section_name: str
    check_name: str
    passed: bool
    detail: str


@dataclass(frozen=True)
class Trial:
    """A job and the named checks to run on its output."""

    section: str
    work: Callable[[], Any]
    tests: Mapping[str, Test]

    def run(self) -> list[Outcome]:
        """Run the job and its checks. Exceptions are caught and fail the affected checks."""
        try:
            output = self.work()
        except Exception as error:
            return [self._crashed(name, error) for name in self.tests]
        return [self._test(name, output) for name in self.tests]

    def _test(self, name: str, output: Any) -> Outcome:
        try:
            return Outcome(self.section, name, *self.tests[name](output))
        except Exception as error:
            return self._crashed(name, error)

    def _crashed(self, name: str, error: Exception) -> Outcome:
        log.error("Check %s could not be made: %s", name, error)
        first_line = str(error).strip().partition("\n")[0]
        return Outcome(
            self.section, name, False, f"{type(error).__name__}: {first_line}"
        )


def acceptance_suite(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run all acceptance checks, write a JSON summary, and return pass counts per section.

    If ``source`` is not a warehouse, it is first loaded into ``target``. Daily KPIs are written
    before the checks run. Write errors are logged and surface as failures in dependent checks.
    """
    warehouse = (
        source
        if isinstance(source, Warehouse)
        else _load_warehouse(spark, source, target)
    )
    _try_load(lambda: marts.daily_kpis(spark, warehouse, warehouse))
    results_df = inline_table(
        spark,
        [astuple(result) for result in check_warehouse(warehouse)],
        "section_name string, check_name string, passed boolean, detail string",
    )
    return results_df.groupBy("section_name").agg(
        F.count("*").cast("int").alias("checks_run"),
        F.count_if("passed").cast("int").alias("checks_passed"),
    )


def check_warehouse(warehouse: Warehouse) -> list[Outcome]:
    """Run all checks and write the summary to the warehouse under ``acceptance``."""
    results_by_group = run_concurrently(
        warehouse.spark, Trial.run, standard_check_groups(warehouse)
    )
    results = [result for group_results in results_by_group for result in group_results]
    with warehouse.editions("acceptance").publish() as output_dir:
        output_dir.write_text(SUMMARY_FILE, summary_json(results))
    log.info("The details are in %s/%s", output_dir.path, SUMMARY_FILE)
    return results


def summary_json(results: list[Outcome]) -> str:
    """Serialize the check counts, failures and individual results to JSON."""
    summary = {
        "passed": sum(result.passed for result in results),
        "total": len(results),
        "failures": [asdict(result) for result in results if not result.passed],
        "checks": [asdict(result) for result in results],
    }
    return json.dumps(summary, ensure_ascii=False, indent=2)


def standard_check_groups(warehouse: Warehouse) -> list[Trial]:
    """Build the check groups, listing the two slow training jobs first so they start first."""
    spark = warehouse.spark
    runs_without_error = _row_count_check(Band())
    has_rows = _row_count_check(Band(1))

    def bind_read_job(job: Callable) -> Callable[[], DataFrame]:
        return partial(job, spark, warehouse)

    def bind_write_job(job: Callable) -> Callable[[], DataFrame]:
        return partial(job, spark, warehouse, warehouse)

    def make_group(section: str, job: partial, check: Test) -> Trial:
        return Trial(section, job, {job.func.__name__: check})

    def region_report_has_rows(clustered_sales: DataFrame) -> tuple[bool, str]:
        tables = {SALES.name: clustered_sales, DEALERS.name: warehouse.read(DEALERS)}
        return has_rows(sales.revenue_by_region(spark, tables))

    return [
        make_group(
            "science", bind_write_job(training.train_service_model), _model_passes
        ),
        make_group(
            "extras",
            bind_write_job(training.compare_service_models),
            _all_variants_pass,
        ),
        Trial(
            "presence",
            lambda: checks.table_presence_check(spark, warehouse).collect(),
            {table.name: _report_line_check(table.name) for table in ROW_COUNT_BANDS},
        ),
        Trial(
            "engineering",
            bind_write_job(documents.sales_document_flat),
            {
                "sales_document_flat": _row_count_check(Band(57_000, 63_000)),
                "technical_columns": _has_technical_columns,
            },
        ),
        make_group(
            "engineering", bind_read_job(sales.recent_sales), runs_without_error
        ),
        Trial(
            "engineering",
            bind_write_job(marts.cluster_sales),
            {
                "clustered_copy": runs_without_error,
                "clustered_revenue_by_region": region_report_has_rows,
            },
        ),
        make_group("engineering", bind_write_job(marts.dealer_monthly_sales), has_rows),
        make_group(
            "science",
            bind_read_job(defects.service_total_mismatches),
            _defect_count_check("total_mismatch"),
        ),
        make_group(
            "science",
            bind_read_job(defects.scores_out_of_range),
            _defect_count_check("score_out_of_range"),
        ),
        Trial(
            "science",
            partial(_worked_example, spark),
            {"error_measures": _matches_example},
        ),
        Trial(
            "validation",
            lambda: checks.consistency_report(spark, warehouse).collect(),
            {name: _report_line_check(name) for name in DEFECT_BANDS},
        ),
        make_group("reporting", bind_read_job(sales.market_share), has_rows),
        make_group(
            "reporting", bind_read_job(sales.monthly_units_by_segment), has_rows
        ),
        make_group(
            "reporting",
            bind_read_job(defects.negative_margin_sales),
            runs_without_error,
        ),
        make_group(
            "basics", bind_read_job(sales.revenue_by_country), _row_count_check(Band(5))
        ),
        make_group(
            "basics", bind_read_job(sales.top_dealers), _row_count_check(Band(10, 10))
        ),
        make_group("basics", bind_write_job(marts.dealer_service_summary), has_rows),
        make_group(
            "extras",
            bind_read_job(defects.orphan_sales),
            _defect_count_check("orphan_sales"),
        ),
        Trial(
            "extras",
            partial(warehouse.table_names, "gold"),
            {"gold_tables": _five_or_more},
        ),
        make_group("extras", bind_read_job(features.dealer_daily_features), has_rows),
        make_group(
            "extras", bind_read_job(defects.obsolete_stock_recently_moved), has_rows
        ),
        make_group("extras", bind_read_job(sales.year_over_year_revenue), has_rows),
        Trial(
            "extras",
            partial(warehouse.read, SALES),
            {"latest_sale_date": _has_latest_sale},
        ),
        make_group(
            "extras", bind_read_job(defects.orphan_service_orders), runs_without_error
        ),
        make_group("extras", bind_read_job(alerts.low_score_alert), runs_without_error),
        Trial("extras", lambda: warehouse, {"report_fields": _report_field_checks_run}),
    ]


def _load_warehouse(spark: SparkSession, source: Source, target: Target) -> Warehouse:
    inputs = Inputs(spark, source)
    warehouse = open_warehouse(spark, target)

    def load_table(table: Table) -> None:
        _try_load(lambda: warehouse.replace(table, inputs[table]))

    run_concurrently(spark, load_table, SOURCE_TABLES)
    return warehouse


def _try_load(load_fn: Callable[[], Any]) -> None:
    try:
        load_fn()
    except Exception as error:
        log.error("The warehouse could not be loaded in full: %s", error)


def _row_count_check(expected_range: Band) -> Test:
    def check(rows: DataFrame) -> tuple[bool, str]:
        count = rows.count()
        return count in expected_range, f"{count} rows, expected {expected_range}"

    return check


def _defect_count_check(rule: str) -> Test:
    return _row_count_check(DEFECT_BANDS[rule])


def _report_line_check(name: str) -> Test:
    def check(report: list[Row]) -> tuple[bool, str]:
        (matching_row,) = (row for row in report if row[0] == name)
        return matching_row.passed, json.dumps(matching_row.asDict())

    return check


def _has_technical_columns(flat: DataFrame) -> tuple[bool, str]:
    missing = missing_columns(flat.columns, TECHNICAL_COLUMNS)
    return not missing, f"missing: {', '.join(missing) or 'none'}"


def _model_passes(trained: training.TestedModel) -> tuple[bool, str]:
    return trained.metrics["passed"], json.dumps(trained.metrics)


def _all_variants_pass(comparison: DataFrame) -> tuple[bool, str]:
    variants = comparison.collect()
    return all(row.passed for row in variants), json.dumps(
        [row.asDict() for row in variants]
    )


def _worked_example(spark: SparkSession) -> Row:
    """Compute error metrics for four predictions that each have an absolute error of 10."""
    pairs = [(100.0, 110.0), (200.0, 190.0), (300.0, 310.0), (400.0, 390.0)]
    df = inline_table(spark, pairs, "label double, prediction double")
    return df.agg(*error_measures("label", "prediction")).first()


def _matches_example(measured: Row) -> tuple[bool, str]:
    passed = math.isclose(measured.rmse, 10) and math.isclose(measured.r2, 0.992)
    return passed, json.dumps(measured.asDict())


def _five_or_more(names: list[str]) -> tuple[bool, str]:
    return len(names) >= 5, ", ".join(names)


def _has_latest_sale(rows: DataFrame) -> tuple[bool, str]:
    latest_date = rows.agg(F.max("sale_date")).first()[0]
    return latest_date is not None, str(latest_date)


def _report_field_checks_run(warehouse: Warehouse) -> tuple[bool, str]:
    brand_count = alerts.low_volume_brands(warehouse.spark, warehouse).count()
    dealer_count = defects.active_dealers_missing_region(
        warehouse.spark, warehouse
    ).count()
    return (
        True,
        f"{brand_count} low-volume brands, {dealer_count} active dealers without a region",
    )
