"""Suggested corrections for data owners to review. These jobs do not modify any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.keys import strip_padding
from forecourt.operators.joins import union_all
from forecourt.plans.quality.reconciliation import ERP_FOREIGN_KEYS, find_orphan_keys
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.scratch import checkpoint
from forecourt.sources.tables import INVENTORY, ORDERS, SALES, Table

# The string columns that reports group by.
REPORT_LABELS = {
    SALES: ("oem_brand", "segment"),
    ORDERS: ("service_type",),
    INVENTORY: ("part_category",),
}


def spelling_variants(
    spark: SparkSession,
    source: Source,
    labels: Mapping[Table, Sequence[str]] = REPORT_LABELS,
) -> DataFrame:
    """Find labels that differ from a more common one only in case, padding or Unicode form.

    Reports compare strings exactly, so each variant is grouped apart from its canonical spelling.
    """
    inputs = Inputs(spark, source)
    spellings = union_all(
        inputs[table]
        .unpivot(
            F.lit(table.name).alias("table_name"),
            list(columns),
            "column_name",
            "spelling",
        )
        .dropna()
        .groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        for table, columns in labels.items()
    )
    collated_label = F.collate(F.trim("spelling"), "UNICODE_CI")
    spellings = checkpoint(spellings.withColumn("word", collated_label))
    keys = ["table_name", "column_name", "word"]
    canonical = spellings.groupBy(*keys).agg(
        F.max_by("spelling", F.struct("row_count", "spelling")).alias("usual_spelling"),
        F.max("row_count").alias("usual_row_count"),
    )
    variants = spellings.join(canonical, keys).filter(
        F.col("spelling") != F.col("usual_spelling")
    )
    return variants.drop("word")


def erp_key_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphan ERP keys that match exactly one parent key, ignoring leading zeros and padding.

    Such mismatches are typical of keys that have passed through a spreadsheet. Blank keys do not
    identify a record, so they are excluded from both sides of the match.
    """
    inputs = Inputs(spark, source)
    repairs = []
    for fk_name, (_, key, parent) in ERP_FOREIGN_KEYS.items():
        candidates = (
            inputs[parent]
            .filter(F.trim(key) != "")
            .groupBy("mandt", strip_padding(key).alias("bare"))
            .agg(F.count("*").alias("matches"), F.min(key).alias("proposed_key"))
            .filter(F.col("matches") == 1)
        )
        orphans = find_orphan_keys(inputs, fk_name).filter(F.trim("missing_key") != "")
        normalized = orphans.withColumn("bare", strip_padding("missing_key"))
        matched = normalized.join(candidates, ["mandt", "bare"])
        repairs.append(matched.select(*orphans.columns, "proposed_key"))
    return union_all(repairs)
