"""Test that physical plans avoid operations that scale poorly on a large cluster."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from forecourt.jobs import JOBS
from forecourt.operators import marts
from forecourt.operators.joins import join_dimension
from forecourt.plans.sql import equivalent_sql
from forecourt.session import settings
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import DEALERS, ORDERS, SALES
from tests.helpers import NO_BROADCAST, final_plan

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if equivalent_sql(job) and "target" not in inspect.signature(job).parameters
]
WRITE_JOBS = [
    name
    for name, job in JOBS.items()
    if equivalent_sql(job)
    and name not in READ_ONLY_JOBS
    and not name.startswith("stream_")
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def find_file_scans(plan: str, table) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and table.name in line
    ]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_read_only_jobs_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, tiny, name
):
    with settings(spark, NO_BROADCAST):
        plan = JOBS[name](spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_write_jobs_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, tiny, warehouse, monkeypatch, name
):
    plans, original_write = [], warehouse._write

    def capture_plan_and_write(table, df, output_dir):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table, df, output_dir)

    monkeypatch.setattr(warehouse, "_write", capture_plan_and_write)
    with settings(spark, NO_BROADCAST):
        JOBS[name](spark, tiny, target=warehouse)
    assert plans and not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast", "".join(plans)
    )


def test_defect_injection_shuffles_only_affected_rows(spark, tiny):
    plan = final_plan(JOBS["inject_sales_defects"](spark, tiny))
    full_table_plan, _ = re.split(r"(?m)^.*FileScan.*$", plan, maxsplit=1)
    assert (
        "LeftAnti, BuildRight" in full_table_plan and "Exchange" not in full_table_plan
    )


def test_feature_drift_scans_orders_once(spark, tiny):
    assert (
        len(find_file_scans(final_plan(JOBS["feature_drift"](spark, tiny)), ORDERS))
        == 1
    )


def test_daily_kpis_scans_each_fact_table_once_despite_prior_year_lookback(spark, tiny):
    inputs = Inputs(spark, tiny)
    plan = final_plan(marts.daily_kpis(inputs[SALES], inputs[ORDERS], inputs[DEALERS]))
    assert len(find_file_scans(plan, SALES)) == len(find_file_scans(plan, ORDERS)) == 1


def test_join_dimension_uses_aqe_skew_join_when_not_broadcast(spark):
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 1).otherwise(row_id % 999)
    fact_df = spark.range(60_000).withColumn("key", key)
    dim_df = spark.range(999).select(row_id.alias("key"), row_id.alias("value"))
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in final_plan(
            join_dimension(fact_df, dim_df, ["key"], ["value"])
        )
