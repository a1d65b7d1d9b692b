"""Document quality scoring using a rule ensemble trained on text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from forecourt.llm.text_statistics import with_text_statistics

# Maps each ratio feature to its (numerator, denominator) count columns.
_RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "bars_per_word": ("n_bars", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}

FEATURES = ("n_words", *_RATIOS)


def with_quality_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the `FEATURES` columns and their underlying counts, computed from the full text alone.

    All values are 0 for null or empty text. All rows are preserved, and existing columns with the
    same names are overwritten. `RuleEnsemble.score` reads these columns.
    """
    ratios = {
        name: F.col(count) / F.greatest(total, F.lit(1))
        for name, (count, total) in _RATIOS.items()
    }
    return with_text_statistics(docs, text).withColumns(ratios)


def fit_quality_classifier(
    features: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    label: str = "quality",
    max_rows: int = 60_000,
) -> RuleEnsemble:
    """Fit a classifier on the `with_quality_features` rows labelled 0 or 1 in ``labels``.

    Samples at most ``max_rows`` labels, taking those with the smallest id hashes. Null labels and
    labels with a null id or no matching document are ignored. Labels are deduplicated, but an id
    with conflicting labels counts towards both classes. See `fit_rule_ensemble` for the fallback
    when there is insufficient training data.
    """
    valid = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    valid = valid.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1)).distinct()
    # Downsample first, or every task would send its top rows to the one task applying the limit.
    sample_key = F.shiftrightunsigned(F.xxhash64("id"), 1) / float(2**63)
    downsampled = valid.filter(sample_key * valid.count() < 2 * max_rows + 100)
    sample = downsampled.orderBy(sample_key, "label").limit(max_rows)
    train_df = features.select(F.col(doc_id).alias("id"), *FEATURES).join(
        F.broadcast(sample), "id"
    )
    return fit_rule_ensemble(train_df.distinct(), FEATURES, "label")
