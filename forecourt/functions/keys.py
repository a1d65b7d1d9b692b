"""Helpers for building and normalizing identifiers."""

import hashlib
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column

_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def zero_pad(number: ColumnOrName, width: int, prefix: str = "") -> Column:
    """Zero-pad a number to ``width`` digits, without truncating, and prepend ``prefix``."""
    digits = as_column(number).cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))
    return F.concat(F.lit(prefix), padded) if prefix else padded


def strip_padding(key: ColumnOrName) -> Column:
    """Strip surrounding spaces and leading zeros from a key."""
    return F.ltrim(F.trim(key), F.lit("0"))


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the key parts joined by ``|``."""
    return F.sha2(F.concat_ws("|", *parts), 256)


def sort_prefix(*keys: ColumnOrName) -> Column:
    """Return a hash to use as the leading sort key when Spark sorts only to group equal keys.

    Spark sorts fastest when the first eight bytes of the leading key differ. This is rare for
    client codes and zero-padded numbers, but almost always true for hashes. The hash is computed
    on raw bytes, so do not use it with collated strings.
    """
    return F.xxhash64(*keys)


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's, is sensitive to null positions."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def row_digest(df: DataFrame) -> Column:
    """Return a 32-byte digest of all columns, for comparing rows without shuffling them in full."""
    # Adding 0 normalizes -0.0 to 0.0, since Spark treats them as equal.
    columns = (
        (F.col(name) + 0.0 if dtype == "double" else F.col(name)).alias(name)
        for name, dtype in df.dtypes
    )
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), _FULL_PRECISION_TIMESTAMP_OPTIONS), 256)
    )


def hmac_sha256(value: ColumnOrName, secret: str) -> Column:
    """Return a string's hex HMAC-SHA-256. It cannot be computed or reversed without the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.sha2(F.concat(inner_key, as_column(value).cast("binary")), 256)
    return F.sha2(F.concat(outer_key, F.unhex(inner_hash)), 256)


def is_usable_vin(vin: ColumnOrName) -> Column:
    """Check whether the VIN is neither blank nor the all-zero placeholder."""
    return strip_padding(vin) != ""


def normalize_vin(vin: ColumnOrName) -> Column:
    """Trim surrounding spaces from a VIN and uppercase its ASCII letters."""
    trimmed = F.trim(vin)
    upper = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(trimmed.rlike("[a-z]"), upper).otherwise(trimmed)
