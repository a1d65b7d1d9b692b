"""Bloom-filtered semi-join that selects documents by key without shuffling the whole corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import unique_column_name
from forecourt.llm.steps import Store
from forecourt.session import settings

_BLOOM_FILTER_CONFIG_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
_BITS_PER_KEY = 16


@contextmanager
def rows_with_keys(
    rows: DataFrame, wanted: DataFrame, key: str, store: Store
) -> Iterator[DataFrame]:
    """Yield ``rows`` semi-joined to ``wanted`` on ``key``. Evaluate the result inside the block.

    When the keys are too large to broadcast, Spark's runtime Bloom filter drops nearly all
    unmatched rows at the scan, before the shuffle. The result is still exact. Spark caps the filter
    at 8 MB by default, so above 64 MB of stored keys it would be saturated and is skipped.
    Null keys never match, and duplicate keys in ``wanted`` do not duplicate rows.
    """
    count_col = unique_column_name(wanted, "_mentions")
    keys = store(wanted.groupBy(key).agg(F.count(key).alias(count_col)))
    expected_items = max(keys.count(), 1)
    options = {
        # Text is so much wider than the keys that the filter is worthwhile at any table size.
        f"{_BLOOM_FILTER_CONFIG_PREFIX}.applicationSideScanSizeThreshold": "0",
        f"{_BLOOM_FILTER_CONFIG_PREFIX}.creationSideThreshold": "64m",
        f"{_BLOOM_FILTER_CONFIG_PREFIX}.expectedNumItems": expected_items,
        f"{_BLOOM_FILTER_CONFIG_PREFIX}.numBits": _BITS_PER_KEY * expected_items,
    }
    with settings(rows.sparkSession, options):
        # Spark only builds a filter from a side with a selective predicate. This drops null keys.
        yield rows.join(keys.filter(F.col(count_col) > 0), key, "left_semi")
