"""Warehouse table definitions: name, layer, description and, for inputs, the declared schema."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

LAYERS = ("raw", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Table:
    """Table metadata. Derived tables omit ``schema``, which comes from the job's output."""

    name: str
    layer: str
    description: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return StructType.fromDDL(self.schema).names


DEALERS = Table(
    "dim_dealership",
    "gold",
    "Dealers with their place, type and main brand. A dealer's row can be repeated.",
    """dealer_id bigint, dealer_code string, dealer_name string, country string, city string,
    region string, dealer_type string, oem_brand string, opened_date date, latitude double,
    longitude double""",
)
SALES = Table(
    "fact_vehicle_sales",
    "gold",
    "Vehicle sales as the dealers report them, with price and cost in US dollars.",
    """sale_id string, sale_date date, dealer_id bigint, vin string, oem_brand string,
    segment string, model string, units int, sale_price_usd double, vehicle_cost_usd double,
    finance_attached boolean, salesperson_id string, days_to_deliver int""",
)
ORDERS = Table(
    "fact_service_orders",
    "gold",
    "Repair and maintenance orders, with their amounts and the customer's satisfaction score.",
    """service_order_id string, order_date date, dealer_id bigint, vin string,
    service_type string, labor_hours double, parts_cost_usd double, labor_cost_usd double,
    total_usd double, csi_score int, status string""",
)
INVENTORY = Table(
    "fact_parts_inventory",
    "gold",
    "Stock counts of spares, taken by each dealer on irregular days.",
    """snapshot_date date, dealer_id bigint, part_number string, part_category string,
    on_hand_qty int, reorder_point int, unit_cost_usd double, last_movement_date date,
    obsolete_flag boolean""",
)
CUSTOMERS = Table(
    "kna1",
    "raw",
    "ERP customer master, one row per client and customer number.",
    """mandt string, kunnr string, name1 string, land1 string, ort01 string, regio string,
    pstlz string""",
)
MATERIALS = Table(
    "mara",
    "raw",
    "ERP material master, one row per client and material number.",
    """mandt string, matnr string, mtart string, matkl string, meins string, brgew double,
    ntgew double, maktx string""",
)
HEADERS = Table(
    "vbak",
    "raw",
    "ERP sales document headers, one row per client and document number.",
    """mandt string, vbeln string, erdat date, ernam string, auart string, netwr double,
    waerk string, vkorg string, kunnr string, vdatu date""",
)
ITEMS = Table(
    "vbap",
    "raw",
    "ERP sales document items, one row per client, document number and position.",
    """mandt string, vbeln string, posnr string, matnr string, arktx string, kwmeng int,
    netwr double, werks string, meins string""",
)
ITEM_CHANGES = Table(
    "vbap_changes",
    "raw",
    "Inserts, updates and deletes of ERP items, which can come late, twice and out of order.",
    f"change_id bigint, changed_at timestamp_ntz, change_type string, {ITEMS.schema}",
)

SOURCE_TABLES = (
    DEALERS,
    SALES,
    ORDERS,
    INVENTORY,
    CUSTOMERS,
    MATERIALS,
    HEADERS,
    ITEMS,
)

SERVICE_SUMMARY = Table(
    "dealer_service_summary", "bronze", "Number and value of service orders per dealer."
)
ITEM_REPLICA = Table(
    "vbap_replica",
    "bronze",
    "Copy of the ERP items that the change feed keeps current, deletion marks included.",
    bucket_by=("mandt", "vbeln", "posnr"),
    buckets=4,
)
FLAT_DOCUMENTS = Table(
    "sales_document_flat",
    "silver",
    "ERP items with their header, customer and material, under business names.",
)
# The same table as a merge target, partitioned so a merge rewrites only the affected partitions.
MERGED_DOCUMENTS = replace(FLAT_DOCUMENTS, partition_by=("document_range",))
MERGED_CHANGES = Table(
    "sales_document_merged_changes",
    "silver",
    "The last change merged into the flat table for each item, deletes included.",
    partition_by=("document_range",),
)
ITEM_HISTORY = Table(
    "document_item_history",
    "silver",
    "Every version of each ERP item, with its validity period.",
)
CLEAN_ORDERS = Table(
    "service_orders_clean",
    "silver",
    "Service orders whose score and total are both right.",
)
QUARANTINED_ORDERS = Table(
    "service_orders_quarantine",
    "silver",
    "Rejected service orders, each with the reason.",
)
ACCEPTED_SALES = Table(
    "vehicle_sales_accepted",
    "silver",
    "Sales with a known dealer and a price, each stored once however often it was delivered.",
    partition_by=("sale_month",),
)
QUARANTINED_SALES = Table(
    "vehicle_sales_quarantine",
    "silver",
    "Rejected sales, each with the reason.",
    partition_by=("sale_month",),
)
DAILY_KPIS = Table(
    "fact_daily_kpis",
    "gold",
    "Sales and service indicators per day, country and region.",
)
CLUSTERED_SALES = Table(
    "fact_vehicle_sales_clustered",
    "gold",
    "All vehicle sales, laid out by dealer and date.",
)
DEALER_MONTHLY_SALES = Table(
    "dealer_monthly_sales",
    "gold",
    "Revenue, units and gross margin per dealer and month.",
)
ALERTS = Table(
    "alert_board", "gold", "The alerts that are open now, by dealer or brand."
)
LIVE_SALES_KPIS = Table(
    "daily_sales_kpis_live", "gold", "Daily sales indicators, updated as sales arrive."
)
LIVE_SERVICE_KPIS = Table(
    "daily_service_kpis_live",
    "gold",
    "Daily service indicators, updated as orders arrive.",
)
ORDER_PREDICTIONS = Table(
    "service_order_predictions", "gold", "The predicted total of every service order."
)
LIVE_ORDER_SCORES = Table(
    "service_order_scores_live",
    "gold",
    "Predicted totals and residuals, added as orders arrive.",
)
VEHICLE_HISTORY = Table(
    "vehicle_history",
    "gold",
    "Each vehicle's sales and visits, with flags for contradictions.",
)
COUNTRY_SHARE = Table(
    "country_share",
    "gold",
    "Sales and service records for the country teams, with tokens for vehicle numbers.",
    partition_by=("recipient",),
)

STAR_SALES = Table(
    "star_sales", "gold", "Every sale, with its dealer, product and date keys."
)
STAR_DEALERS = Table(
    "star_dealers", "gold", "Each dealer once, and the unknown dealer."
)
STAR_PRODUCTS = Table(
    "star_products", "gold", "Each brand, segment and model that was sold."
)
STAR_CALENDAR = Table("star_calendar", "gold", "Every day of the years with sales.")

REPAIRED_TABLES = {
    table: Table(
        f"{table.name}_repaired", "silver", f"{table.name} with certain defects mended."
    )
    for table in (DEALERS, SALES, ORDERS, INVENTORY, HEADERS, ITEMS)
}
REPAIR_LOG = Table(
    "repair_log", "silver", "The old and new value of every repaired cell."
)

ALL_TABLES = (
    *SOURCE_TABLES,
    ITEM_CHANGES,
    SERVICE_SUMMARY,
    ITEM_REPLICA,
    FLAT_DOCUMENTS,
    MERGED_CHANGES,
    ITEM_HISTORY,
    CLEAN_ORDERS,
    QUARANTINED_ORDERS,
    ACCEPTED_SALES,
    QUARANTINED_SALES,
    DAILY_KPIS,
    CLUSTERED_SALES,
    DEALER_MONTHLY_SALES,
    ALERTS,
    LIVE_SALES_KPIS,
    LIVE_SERVICE_KPIS,
    ORDER_PREDICTIONS,
    LIVE_ORDER_SCORES,
    VEHICLE_HISTORY,
    COUNTRY_SHARE,
    STAR_SALES,
    STAR_DEALERS,
    STAR_PRODUCTS,
    STAR_CALENDAR,
    *REPAIRED_TABLES.values(),
    REPAIR_LOG,
)
