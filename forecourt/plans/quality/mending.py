"""Repair defects that have an unambiguous fix, with an audit log of every changed value."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import definitions
from forecourt.functions.predicates import null_as_false
from forecourt.operators.documents import ITEM_KEY
from forecourt.operators.joins import skew_join, union_all
from forecourt.plans.quality.reconciliation import ERP_FOREIGN_KEYS
from forecourt.plans.quality.repairs import (
    REPORT_LABELS,
    erp_key_repairs,
    spelling_variants,
)
from forecourt.session import run_concurrently
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.scratch import Stage, stages
from forecourt.sources.tables import (
    DEALERS,
    HEADERS,
    INVENTORY,
    ITEMS,
    ORDERS,
    REPAIR_LOG,
    REPAIRED_TABLES,
    SALES,
    Table,
)
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse

# Key columns that identify a row in the audit log.
_ROW_KEYS = {
    DEALERS: ["dealer_id"],
    SALES: ["sale_id", "sale_date"],
    ORDERS: ["service_order_id"],
    INVENTORY: ["dealer_id", "part_number", "snapshot_date"],
    HEADERS: ["mandt", "vbeln"],
    ITEMS: ITEM_KEY,
}


@dataclass
class _RepairPlan:
    """A table's original rows and a replacement expression for each column to repair."""

    table: Table
    rows: DataFrame
    repairs: dict[str, Column]

    def look_up(
        self, column: str, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> Column:
        """Left join ``lookup_df`` and return its last column; the others map to ``join_keys``."""
        lookup_df = lookup_df.toDF(*join_keys, f"_{column}_fix")
        salt = [F.spark_partition_id()]
        self.rows = skew_join(
            self.rows,
            lookup_df,
            join_keys,
            "left",
            salt_by=_ROW_KEYS[self.table] + salt,
        )
        return F.col(f"_{column}_fix")

    def substitute(
        self, column: str, lookup_df: DataFrame, within: Sequence[str] = ()
    ) -> None:
        self.repairs[column] = F.coalesce(
            self.look_up(column, lookup_df, [*within, column]), column
        )

    def blank(self, column: str, condition: Column) -> None:
        self.repairs[column] = F.when(~null_as_false(condition), F.col(column))

    def repaired(self) -> DataFrame:
        return self.rows.withColumns(self.repairs).select(*self.table.columns)

    def log(self) -> DataFrame:
        def build_entry(column: str, new_value: Column) -> Column:
            fields = {
                "column_name": F.lit(column),
                "old_value": F.col(column),
                "new_value": new_value,
            }
            change = F.struct(
                *(value.cast("string").alias(name) for name, value in fields.items())
            )
            return F.when(~new_value.eqNullSafe(F.col(column)), change)

        entries = [
            build_entry(column, new_value) for column, new_value in self.repairs.items()
        ]
        return self.rows.filter(F.coalesce(*entries).isNotNull()).select(
            F.lit(self.table.name).alias("table_name"),
            F.to_json(F.struct(*_ROW_KEYS[self.table])).alias("row_key"),
            F.inline(F.array_compact(F.array(*entries))),
        )


def repair_warehouse(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write repaired copies of six tables and an audit log, and return per-column statistics.

    A null region is filled if its country has only one region. Coordinates (0, 0) and out-of-range
    scores are set to null. Spellings and ERP keys are corrected using `spelling_variants` and
    `erp_key_repairs`. No rows are added or dropped, and the source tables are not modified.
    """
    warehouse = open_warehouse(spark, target)
    with stages(spark) as stage:
        plans = _plan_repairs(Inputs(spark, source), stage)
        tables = {REPAIRED_TABLES[plan.table]: plan.repaired() for plan in plans}
        tables[REPAIR_LOG] = union_all(plan.log() for plan in plans)
        run_concurrently(
            spark, lambda table: warehouse.replace(table, tables[table]), tables
        )
    return _profile_repairs(warehouse, plans)


def _plan_repairs(inputs: Inputs, stage: Stage) -> list[_RepairPlan]:
    spark, source = inputs.spark, inputs.source
    plans = {table: _RepairPlan(table, inputs[table], {}) for table in _ROW_KEYS}
    spelling_fixes, key_fixes = run_concurrently(
        spark,
        lambda job: stage(job(spark, source)),
        [spelling_variants, erp_key_repairs],
    )

    dealers_by_country = (
        inputs[DEALERS].filter(F.col("region") != "").groupBy("country")
    )
    region_lookup = dealers_by_country.agg(
        F.when(F.min("region") == F.max("region"), F.min("region"))
    )
    dealer_plan = plans[DEALERS]
    inferred_region = dealer_plan.look_up("region", region_lookup, ["country"])
    dealer_plan.repairs["region"] = F.coalesce("region", inferred_region)
    for column in ("latitude", "longitude"):
        dealer_plan.blank(column, definitions.is_unlocated_dealer())
    plans[ORDERS].blank("csi_score", definitions.has_invalid_score())

    for table, columns in REPORT_LABELS.items():
        for column in columns:
            condition = (F.col("table_name") == table.name) & (
                F.col("column_name") == column
            )
            lookup_df = spelling_fixes.filter(condition).select(
                "spelling", "usual_spelling"
            )
            plans[table].substitute(column, lookup_df)
    for fk_name in ("header_customer", "item_material"):
        (table, column, _), condition = (
            ERP_FOREIGN_KEYS[fk_name],
            F.col("link_name") == fk_name,
        )
        lookup_df = key_fixes.filter(condition).select(
            "mandt", "missing_key", "proposed_key"
        )
        plans[table].substitute(column, lookup_df, within=["mandt"])
    return list(plans.values())


def _profile_repairs(warehouse: Warehouse, plans: Sequence[_RepairPlan]) -> DataFrame:
    def profile_column(table: Table, column: str) -> Column:
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )

    column_stats = union_all(
        warehouse.read(REPAIRED_TABLES[plan.table])
        .agg(
            F.array(
                *(profile_column(plan.table, column) for column in plan.repairs)
            ).alias("counts")
        )
        .select(F.inline("counts"))
        for plan in plans
    )
    join_keys = ["table_name", "column_name"]
    changes = warehouse.read(REPAIR_LOG).groupBy(*join_keys).count()
    changed_count = F.zeroifnull("count").alias("changed_count")
    return column_stats.join(changes, join_keys, "left").select(
        *join_keys, "row_count", changed_count, "null_count", "distinct_count"
    )
