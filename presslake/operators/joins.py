"""Joins that handle skewed and null join keys.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
straight from a shuffle. A side that was just grouped by the join key needs no further shuffle, so
the common "aggregate, then join back" pattern would send all rows of a hot key to one task. The
joins here use null-safe equality, so Spark partitions by a different expression, reshuffles the
small aggregated side, and can split. Broadcasting is left to Spark's size threshold.

AQE detects skew by compressed size, so it can miss a hot key in narrow rows that compress well.
``salted_join`` counts rows instead and salts the hot keys explicitly.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Cap the number of salted keys at N to bound their broadcast. Any other key holds less than
# 1/N of the rows, as does each salt bucket of the largest key.
_MAX_SALTED_KEYS = _MOST_SALTS = 4096
_ROWS_PER_SALT = 16


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, treating null keys as equal."""
    key_aliases = {name: f"_joined_{name}" for name in join_keys}
    join_conditions = [equal_null(name, alias) for name, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def find_skewed_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and their salt counts (``_salts``), with a broadcast hint."""
    num_salts = ceil(count("*") / _ROWS_PER_SALT).alias("_salts")
    skewed_keys = df.groupBy(*join_keys).agg(num_salts).filter(col("_salts") > 1)
    top_keys = skewed_keys.orderBy(desc("_salts"), *join_keys).limit(_MAX_SALTED_KEYS)
    return broadcast(top_keys.withColumn("_salts", least("_salts", lit(_MOST_SALTS))))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Like ``null_safe_join``, but salt skewed keys and replicate their lookup rows per salt.

    Finding the skewed keys takes an extra scan of ``df``, unless they are passed as ``crowded``.
    """
    crowded = find_skewed_keys(df, join_keys) if crowded is None else crowded
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, crowded, join_keys)
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(xxhash64(*df.columns), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``."""
    return null_safe_join(df, keys_df.select(*join_keys), join_keys, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``."""
    return null_safe_join(df, keys_df.select(*join_keys), join_keys, "left_anti")


def with_membership_flag(
    df: DataFrame, keys_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the key is in ``keys_df``, whose keys must be unique."""
    flagged_df = null_safe_join(
        df, keys_df.select(join_key, lit(True).alias(flag_col)), [join_key]
    )
    return flagged_df.withColumn(flag_col, isnotnull(flag_col))


def lookup_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of a large table that share a non-null key with a batch.

    If the batch's keys are small enough to broadcast, the table is scanned but not shuffled.
    """
    return semi_join(
        history_df, batch_df.select(join_key).dropna().distinct(), [join_key]
    )


def filter_new_rows(
    batch_df: DataFrame, history_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of a batch whose key is not yet in a large table."""
    return anti_join(
        batch_df,
        lookup_by_batch_keys(history_df.select(join_key), batch_df, join_key),
        [join_key],
    )


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, merge_keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing matched rows and appending the rest."""
    return anti_join(target_df, updates_df, merge_keys).unionByName(updates_df)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
