"""Monthly roll-forward of the ERP order book."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start, month_sequence
from forecourt.functions.keys import sort_prefix
from forecourt.functions.money import money_difference, money_sum, to_usd_or_zero
from forecourt.operators.changes import CHANGE_ORDER, get_latest_changes, is_delete
from forecourt.operators.documents import ITEM_KEY
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import HEADERS, ITEM_CHANGES, ITEMS

_MOVEMENTS = ("added", "changed", "removed", "items")


def order_book_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Compute opening, added, changed, removed and closing values per organisation and month.

    An item produces movements only in months when it changes, and balances are running totals of
    those movements. Cost therefore scales with the number of changes, not items times months.
    """
    inputs = Inputs(spark, source)
    org_keys = ["mandt", "vkorg"]
    sum_exprs = [F.sum(name).alias(name) for name in _MOVEMENTS]
    monthly = (
        _document_movements(inputs[ITEMS], inputs[ITEM_CHANGES])
        .join(inputs[HEADERS].select("vbeln", *org_keys), ["mandt", "vbeln"], "left")
        .groupBy(*org_keys, "month")
        .agg(*sum_exprs)
    )
    months = month_sequence(inputs[ITEM_CHANGES], "changed_at")
    is_current = F.col("month") == F.col("book_month")
    is_prior = F.col("month").isNull() | (F.col("month") < F.col("book_month"))
    net_change = (
        F.zeroifnull("added") + F.zeroifnull("changed") - F.zeroifnull("removed")
    )
    amounts = {
        "opening_usd": F.when(is_prior, net_change),
        **{
            f"{name}_usd": F.when(is_current, F.col(name))
            for name in ("added", "changed", "removed")
        },
        "closing_usd": F.when(is_prior | is_current, net_change),
    }
    return (
        monthly.withColumn("book_month", F.explode(months))
        .groupBy(
            F.col("mandt").alias("client"),
            F.col("vkorg").alias("sales_org"),
            "book_month",
        )
        .agg(
            *(
                to_usd_or_zero(F.sum(amount)).alias(name)
                for name, amount in amounts.items()
            ),
            F.sum(F.when(is_prior | is_current, F.col("items")).otherwise(0)).alias(
                "closing_items"
            ),
        )
    )


def _document_movements(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute monthly movements per document. Snapshot items are additions with a null month."""
    changes = changes.select(*ITEM_KEY, *CHANGE_ORDER, "change_type", "netwr")
    latest_changes = get_latest_changes(
        changes.withColumn("month", month_start("changed_at")), [*ITEM_KEY, "month"]
    )
    states = items.select(*ITEM_KEY, "netwr").unionByName(
        latest_changes, allowMissingColumns=True
    )
    item_window = Window.partitionBy(sort_prefix(*ITEM_KEY), *ITEM_KEY).orderBy("month")
    net_value = F.when(~is_delete(), F.zeroifnull("netwr"))
    old_value, new_value = F.col("old"), F.col("new")
    return (
        states.withColumns(
            {"old": F.lag(net_value).over(item_window), "new": net_value}
        )
        .groupBy("mandt", "vbeln", "month")
        .agg(
            money_sum(F.when(old_value.isNull(), new_value)).alias("added"),
            money_sum(money_difference(new_value, old_value)).alias("changed"),
            money_sum(F.when(new_value.isNull(), old_value)).alias("removed"),
            (F.count(new_value) - F.count(old_value)).alias("items"),
        )
    )
