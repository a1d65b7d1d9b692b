"""Jobs that run the operators with production settings on the tables in an input folder.

The folder contains ``documents``, ``labels`` and ``pages`` as ``<table>.parquet``. For operators
with large outputs, the job returns counts and digests instead, so that two runs can be compared.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import web_archives
from forecourt.llm.bpe import encode_texts
from forecourt.llm.columns import normalize_whitespace
from forecourt.llm.fertility import (
    TOLERANCE_BANDS,
    BASE_COUNTS,
    apply_fertility_rules,
    measure_fertility,
)
from forecourt.llm.jaccard_join import find_near_duplicate_groups
from forecourt.llm.packing import pack_examples
from forecourt.llm.pseudonyms import pseudonymize
from forecourt.llm.quality_classifier import (
    FEATURES,
    fit_quality_classifier,
    with_quality_features,
)
from forecourt.llm.steps import materialize
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.tokenizing import ID_TYPE
from forecourt.sources.folders import escape_glob
from forecourt.sources.scratch import scratch_root

SECRET_CONFIG_KEY = "spark.forecourt.pseudonyms.secret"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, or an insecure default for trial runs only."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    _log.warning(
        "%s is not set, so anybody can undo these pseudonyms", SECRET_CONFIG_KEY
    )
    return "trial run"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a near-duplicate group (Jaccard threshold 0.75, five-word shingles)."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, tokeniser metrics and quality filter result."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    evaluated = apply_fertility_rules(measure_fertility(docs).drop("text"))
    return evaluated.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "failed_bands",
        "script",
        *TOLERANCE_BANDS,
    )


def archive_round_trip(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive pages to ``target`` or a scratch folder, then read back and summarise each record."""
    pages = read_table(spark, folder, "pages")
    target = target or scratch_root(spark).new_subfolder("archives").path
    index = web_archives.read_index(web_archives.write_archives(pages, target))
    records = web_archives.read_records(index).select(
        F.col("page_id").cast("long"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_id",
        "record_type",
        "refers_to",
    )
    inherited_cols = ["page_id", "payload_bytes", "payload_digest"]
    resolved = web_archives.resolve_revisits(records, inherited_cols)
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment's position in a 1,024-token sequence and token id checksum."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, splitting to fill gaps, and return one row per segment."""
    sequences = pack_examples(docs, fill_gaps_from=4)
    segments = sequences.select("sequence_id", "token_ids", F.inline("segments"))
    byte_offset, n_bytes = (
        (ID_TYPE.itemsize * F.col(name)).cast("int") for name in ("offset", "length")
    )
    return segments.select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32(F.substring("token_ids", byte_offset + 1, n_bytes)).alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text and its counts by PII type."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_secret(spark))


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a rule ensemble, holding out 25% of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    features = materialize(with_quality_features(docs).select("doc_id", *FEATURES))
    model = fit_quality_classifier(
        features, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = features.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, folder, "documents"), decoded_into="decoded"
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
