"""Window calculations for groups too large for one task.

A plain window sorts each group in a single task, and the whole table if there are no groups.
These operators first split the rows into range partitions of about equal size, regardless of
group boundaries, and run the window within each one. A group's carry-over from preceding
partitions is computed from one summary row per partition and applied afterwards. Only groups that
cross a partition boundary have one, so carry-overs are fewer than partitions and are broadcast.

``order_by`` must uniquely order the rows of a group. Pass only the columns needed downstream:
the rows are shuffled twice and written once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from presslake.functions.columns import ColumnOrName, fill_null
from presslake.operators.joins import null_safe_join
from presslake.sources.scratch import materialize

_PARTITION_ID = "_slice"


def with_running_sums(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add a per-group running sum of each named measure, including the current row (null as 0)."""
    filled_df = df.withColumns(
        {name: fill_null(measure, 0) for name, measure in measures.items()}
    )
    partitioned_df = _range_partition(filled_df, group, order_by)
    carry_window = _preceding_partitions_window(group)
    carry_df = (
        partitioned_df.groupBy(_PARTITION_ID, *group)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            _PARTITION_ID,
            *group,
            *[
                F.sum(name).over(carry_window).alias(f"_carry_{name}")
                for name in measures
            ],
        )
        .dropna(subset=[f"_carry_{name}" for name in measures])
    )
    running_window = _within_partition_window(group, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = partitioned_df.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
    return (
        null_safe_join(partial_df, broadcast(carry_df), [_PARTITION_ID, *group])
        .withColumns(
            {name: col(name) + fill_null(f"_carry_{name}", 0) for name in measures}
        )
        .select(*filled_df.columns)
    )


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group, as a bigint."""
    return with_running_sums(df, group, order_by, **{output_col: lit(1)})


def with_previous_non_null(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the last non-null value of each named expression among the group's preceding rows."""
    values_df = df.withColumns(values)
    partitioned_df = _range_partition(values_df, group, order_by)
    carry_cols = {name: f"_carry_{name}" for name in values}
    last_per_partition = [
        max_by(n, when(isnotnull(n), struct(*order_by))).alias(n) for n in values
    ]
    last_non_null = {name: last(name, ignorenulls=True) for name in values}
    carry_window = _preceding_partitions_window(group)
    carry_df = (
        partitioned_df.groupBy(_PARTITION_ID, *group)
        .agg(*last_per_partition)
        .select(
            _PARTITION_ID,
            *group,
            *[
                last_non_null[name].over(carry_window).alias(carry_cols[name])
                for name in values
            ],
        )
        .dropna("all", subset=list(carry_cols.values()))
    )
    preceding_window = _within_partition_window(group, order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_df = partitioned_df.withColumns(
        {name: last_non_null[name].over(preceding_window) for name in values}
    )
    return (
        null_safe_join(partial_df, broadcast(carry_df), [_PARTITION_ID, *group])
        .withColumns({name: coalesce(name, carry_cols[name]) for name in values})
        .select(*values_df.columns)
    )


def with_lag(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's value of ``input_col``, even if it is null."""
    wrapped_df = with_previous_non_null(
        df, group, order_by, **{output_col: struct(input_col)}
    )
    return wrapped_df.withColumn(output_col, col(output_col)[input_col])


def with_rolling_sums_by_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    window_size: int,
    **measures: Column,
) -> DataFrame:
    """Add each measure's sum over the current row and the ``window_size - 1`` preceding rows.

    Computed as the current running sum minus the running sum ``window_size`` rows earlier.
    """
    running_df = with_running_sums(df, [], order_by, _position=lit(1), **measures)
    lagged_df = running_df.select(
        (col("_position") + window_size).alias("_position"),
        *[col(name).alias(f"_earlier_{name}") for name in measures],
    )
    return (
        running_df.join(lagged_df, "_position", "left")
        .withColumns(
            {name: col(name) - fill_null(f"_earlier_{name}", 0) for name in measures}
        )
        .select(*df.columns, *measures)
    )


def with_rolling_sums_by_time(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    duration: timedelta,
    **measures: Column,
) -> DataFrame:
    """Add each measure's sum over the current row and preceding rows less than ``duration`` older.

    The first column of ``order_by`` is the timestamp. Each row becomes two events: one adds its
    value at that timestamp and the other subtracts it ``duration`` later. The running sum of
    these events equals the window total, regardless of how many rows the window holds.
    """
    time_col, *tiebreakers = order_by
    is_entry = col("_enters")
    events_df = df.withColumn("_enters", explode(lit([False, True]))).withColumn(
        "_step_time",
        when(is_entry, col(time_col)).otherwise(col(time_col) + lit(duration)),
    )
    deltas = {
        name: when(is_entry, measure).otherwise(-measure)
        for name, measure in measures.items()
    }
    running_df = with_running_sums(
        events_df, group, ["_step_time", "_enters", *tiebreakers], **deltas
    )
    return running_df.filter(is_entry).drop("_step_time", "_enters")


def _range_partition(
    df: DataFrame, group: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries come from a sample. Materialize the partitions so that every later read,
    # and every retry after a lost executor, sees the same boundaries.
    partitioned_df = df.repartitionByRange(*group, *order_by)
    return materialize(partitioned_df.withColumn(_PARTITION_ID, spark_partition_id()))


def _within_partition_window(
    group: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return Window.partitionBy(_PARTITION_ID, *group).orderBy(*order_by)


def _preceding_partitions_window(group: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
