"""Resumable full refresh of all derived tables."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.definitions import REPORTING_TIME
from forecourt.functions.money import money_sum, to_usd_or_zero
from forecourt.operators.joins import union_all
from forecourt.plans.curation.documents import sales_document_flat
from forecourt.plans.curation.marts import (
    daily_kpis,
    dealer_monthly_sales,
    dealer_service_summary,
)
from forecourt.session import run_concurrently
from forecourt.sources import tables
from forecourt.sources.folders import Folder
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.warehouse import Target, open_warehouse

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    tables.SALES: [
        "sale_date",
        "dealer_id",
        "units",
        "sale_price_usd",
        "vehicle_cost_usd",
    ],
    tables.ORDERS: [
        "order_date",
        "dealer_id",
        "parts_cost_usd",
        "labor_cost_usd",
        "total_usd",
        "csi_score",
    ],
    tables.DEALERS: ["dealer_id", "country", "city", "region", "oem_brand"],
    tables.ITEMS: ["mandt", "vbeln", "posnr", "matnr", "netwr", "werks"],
    tables.HEADERS: ["mandt", "vbeln", "erdat", "auart", "vkorg", "kunnr"],
    tables.CUSTOMERS: ["mandt", "kunnr", "name1", "land1"],
    tables.MATERIALS: ["mandt", "matnr", "maktx"],
}

_REQUEST_FILE = "request.txt"
_CLOSED = "_CLOSED"


@dataclass(frozen=True)
class _Step:
    job: Callable[..., DataFrame]
    table: tables.Table
    control_amount: str
    options: Mapping[str, object] = field(default_factory=dict)


def scheduled_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    loaded_at: datetime = REPORTING_TIME,
) -> DataFrame:
    """Rebuild the four derived tables, and report each one's row count and control total.

    A marker file records each completed table. If the previous run was interrupted and had the same
    source and load time, only the remaining tables are built. Otherwise all tables are rebuilt.
    """
    Inputs(spark, source).require(REQUIRED_COLUMNS)
    warehouse = open_warehouse(spark, target)
    audit_options = {"loaded_at": loaded_at}
    steps = [
        _Step(
            sales_document_flat, tables.FLAT_DOCUMENTS, "net_value_usd", audit_options
        ),
        _Step(dealer_service_summary, tables.SERVICE_SUMMARY, "total_usd"),
        _Step(dealer_monthly_sales, tables.DEALER_MONTHLY_SALES, "revenue_usd"),
        _Step(daily_kpis, tables.DAILY_KPIS, "vehicle_revenue_usd"),
    ]
    run_folder = _get_or_create_run_folder(
        warehouse.root / "refreshes", f"{source} at {loaded_at.isoformat()}"
    )

    def run_step(step: _Step) -> DataFrame:
        job_name = step.job.__name__
        if run_folder.has(f"{job_name}.done"):
            log.info("%s was finished before the restart", job_name)
        else:
            step.job(spark, source, warehouse, **step.options)
            run_folder.write_text(f"{job_name}.done")
        return warehouse.read(step.table).agg(
            F.lit(job_name).alias("table_name"),
            F.lit(step.table.layer).alias("layer"),
            F.count("*").alias("row_count"),
            to_usd_or_zero(money_sum(step.control_amount)).alias("control_total_usd"),
        )

    totals = run_concurrently(spark, run_step, steps)
    run_folder.write_text(_CLOSED)
    return union_all(totals)


def _get_or_create_run_folder(runs_root: Folder, request: str) -> Folder:
    """Return the last run's folder if it is incomplete and matches ``request``, or create a new one."""
    run_names = runs_root.subfolders_with(_REQUEST_FILE)
    if run_names:
        last_run = runs_root / run_names[-1]
        if not last_run.has(_CLOSED) and last_run.read_text(_REQUEST_FILE) == request:
            return last_run
    run_folder = runs_root.next_subfolder(after=run_names)
    run_folder.write_text(_REQUEST_FILE, request)
    return run_folder
