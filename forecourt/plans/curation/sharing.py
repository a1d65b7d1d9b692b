"""Data sharing that gives each country team its own records, without costs, staff data or raw VINs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.keys import hmac_sha256, is_usable_vin, normalize_vin
from forecourt.operators.joins import join_dimension, union_all
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import COUNTRY_SHARE, DEALERS, ORDERS, SALES
from forecourt.sources.warehouse import Target, open_warehouse

log = logging.getLogger(__name__)

# Record type -> (source table, ID column, date column, amount column).
_RECORD_SOURCES = {
    "sale": (SALES, "sale_id", "sale_date", "sale_price_usd"),
    "service": (ORDERS, "service_order_id", "order_date", "total_usd"),
}

_TRIAL_SECRET = "trial run"


def governed_country_share(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    secret: str | None = None,
) -> DataFrame:
    """Overwrite the shared table of sales and service records, partitioned by country.

    VINs are tokenized with an HMAC keyed by ``secret``, which is required except in trial runs.
    Rows with unknown dealers are dropped, and their count is logged.
    """
    if target and not secret:
        raise ValueError("A share that is kept needs a secret for its vehicle tokens")
    inputs = Inputs(spark, source)
    warehouse = open_warehouse(spark, target)
    vin_token = F.when(
        is_usable_vin("vin"), hmac_sha256(normalize_vin("vin"), secret or _TRIAL_SECRET)
    )
    records = union_all(
        inputs[table].select(
            F.lit(record_type).alias("record_type"),
            F.col(id_col).alias("record_id"),
            F.col(date_col).alias("record_date"),
            "dealer_id",
            F.col(amount_col).alias("amount_usd"),
            vin_token.alias("vehicle_token"),
        )
        for record_type, (
            table,
            id_col,
            date_col,
            amount_col,
        ) in _RECORD_SOURCES.items()
    )
    enriched = join_dimension(records, inputs[DEALERS], ["dealer_id"], ["country"])
    published = warehouse.replace(
        COUNTRY_SHARE,
        enriched.select("country", *records.columns, _folder_name().alias("recipient")),
    )
    log.info("%d rows went to nobody", records.count() - published.count())
    return published.drop("recipient")


def _folder_name() -> Column:
    """Build a readable partition name that is unique per country, even on case-insensitive file systems."""
    slug = F.regexp_replace(F.lower(F.substring("country", 1, 40)), "[^a-z0-9]", "_")
    return F.concat_ws("-", slug, F.substring(F.sha2("country", 256), 1, 16))
