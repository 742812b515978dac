"""Top-N rows, overall or per group. Each task applies the limit locally before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from presslake.functions.columns import ColumnOrName
from presslake.sources.scratch import materialize

_SHORTLIST_FACTOR = 100


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. The limit is applied before the window."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark applies a limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) on
    the map side, so even the largest group shuffles only ``limit`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def top_n_filtered(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the top ``limit`` rows that pass ``filter_fn``, which typically joins large tables.

    ``filter_fn`` must evaluate each row independently. It is first applied to a shortlist of top
    rows that is small enough to broadcast, avoiding a large shuffle. If enough of those pass, no
    later row can outrank them; otherwise, it falls back to filtering the full DataFrame.
    """
    shortlist_size = limit * _SHORTLIST_FACTOR
    shortlist = materialize(df.orderBy(*order_by).limit(shortlist_size))
    top_rows = materialize(filter_fn(shortlist).orderBy(*order_by).limit(limit))
    if top_rows.count() < limit and shortlist.count() == shortlist_size:
        top_rows = materialize(filter_fn(df).orderBy(*order_by).limit(limit))
    return top_rows.orderBy(*order_by).limit(limit)
