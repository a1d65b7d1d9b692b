"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the document columns. Each result is checkpointed as Parquet
under ``spark.checkpoint.dir`` and read back, so losing an executor only requires recomputing the
current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import unique_column_name
from forecourt.llm.fertility import apply_fertility_rules, measure_fertility
from forecourt.llm.jaccard_join import drop_near_duplicates
from forecourt.llm.pseudonyms import pseudonymize
from forecourt.llm.queries import (
    build_packing_manifest,
    get_pseudonym_secret,
    read_table,
)
from forecourt.llm.steps import materialize, temporary_steps
from forecourt.llm.substring_dedup import remove_repeated_passages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    flagged_df = apply_fertility_rules(
        measure_fertility(_alias_passthrough_columns(docs))
    )
    return _restore_columns(flagged_df.filter("kept"), docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Documents with no words are not deduplicated."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that lose all their words as a result."""
    deduped_df = remove_repeated_passages(_alias_passthrough_columns(docs))
    all_words_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_words")
    )
    return _restore_columns(deduped_df.filter(~all_words_removed), docs, edited=True)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms. No rows are dropped, and null text stays null."""
    return _restore_columns(
        pseudonymize(_alias_passthrough_columns(docs), get_pseudonym_secret(spark)),
        docs,
        edited=True,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the manifest. Null text is treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pseudonyms", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_steps() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _internal_column_names(docs: DataFrame) -> list[str]:
    input_columns = ("doc_id", "text", "lang")
    return [
        (
            name
            if name.lower() in input_columns
            else unique_column_name(docs, f"_column_{index}")
        )
        for index, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator outputs cannot overwrite them."""
    return docs.toDF(*_internal_column_names(docs))


def _restore_columns(df: DataFrame, docs: DataFrame, edited: bool = False) -> DataFrame:
    """Restore the original document columns, recomputing ``n_chars`` if the text was edited."""
    df = df.select(*_internal_column_names(docs)).toDF(*docs.columns)
    if edited and "n_chars" in docs.columns:
        return df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return df
