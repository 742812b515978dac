"""Hash functions for article deduplication."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    isnotnull,
    java_method,
    lit,
    lower,
    sha2,
    when,
)

from presslake.functions.columns import ColumnOrName, fill_null
from presslake.functions.text import normalize_title


def title_hash(title: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the normalized title."""
    return sha2(normalize_title(title), 256)


def content_hash(title: ColumnOrName, body: ColumnOrName) -> Column:
    """Return a short base-36 hash of the title and body, or null if the title is null.

    This is the absolute value of the 32-bit polynomial hash with multiplier 31 over UTF-16 code
    units. Java's ``String.hashCode`` uses the same algorithm, so the JVM computes it directly.
    """
    text = concat(title, fill_null(body, ""))
    hash_code = java_method(lit("java.util.Objects"), lit("hashCode"), text).cast(
        "bigint"
    )
    return when(isnotnull(title), lower(conv(F.abs(hash_code), 10, 36)))


def detect_hash_algorithm(digest: ColumnOrName) -> Column:
    """Infer the hash algorithm from the length of a hex digest."""
    length = F.length(digest)
    return (
        when(length == 32, "MD5")
        .when(length == 64, "SHA256")
        .when(length.isNotNull(), "Custom")
    )
