"""State and table helpers that store a stream's history with little I/O per micro-batch."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, substring_index
from pyspark.sql.types import StructType

from presslake.functions.times import format_iso_timestamp
from presslake.operators.joins import union_by_name
from presslake.sources.store import Change, Store, Table

# The partition column of hourly partitioned tables, with values such as "2025-03-13T09".
HOUR_COLUMN = "hour"

# A merge-on-read table is compacted to one row per key after this many batches.
BATCHES_PER_REWRITE = 256


def aggregate_with_state(
    stream: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute running aggregates by key, with ``is_new`` marking keys first seen in this batch."""
    # All rows of a micro-batch share one timestamp, even when the batch is replayed.
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return timestamped.groupBy(*key).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )


class MergeOnReadTable:
    """A keyed table to which each batch appends its changes without reading existing rows.

    ``aggregates`` maps each non-key column to the aggregate that computes its current value.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        **aggregates: Column,
    ) -> None:
        self._table = store.table(name, initial=schema)
        self._key, self._combine = key, aggregates

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key, keeping only the table's columns."""
        aggregates = [
            aggregate.alias(name) for name, aggregate in self._combine.items()
        ]
        table_columns = [
            name for name in df.columns if name in (*self._key, *self._combine)
        ]
        return df.groupBy(*self._key).agg(*aggregates).select(table_columns)

    def upsert(self, df: DataFrame) -> Change:
        """Upsert ``df``, which has one row per key, merging it with any existing values."""
        if self._table.part_count < BATCHES_PER_REWRITE:
            return self._table.append(df)
        return self._table.replace(self.combined(self._table.read().unionByName(df)))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self._table.read()
        return self.combined(df) if self._table.part_count > 1 else df


def with_hour(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add the ``HOUR_COLUMN`` partition column, derived from ``timestamp_column``."""
    return df.withColumn(
        HOUR_COLUMN, substring_index(format_iso_timestamp(timestamp_column), ":", 1)
    )


def get_hour_partitions_between(
    table: Table, since: datetime, until: datetime = datetime.max
) -> set[str]:
    """Return the table's hourly partitions that overlap the range from ``since`` to ``until``."""
    first_hour, last_hour = (
        bound.isoformat(timespec="hours") for bound in (since, until)
    )
    return {hour for hour in table.partition_names() if first_hour <= hour <= last_hour}


def collect_hour_partitions(*dfs: DataFrame) -> set[str]:
    """Collect the distinct non-null ``HOUR_COLUMN`` values of the given DataFrames."""
    hours = union_by_name(df.select(HOUR_COLUMN) for df in dfs).dropna().distinct()
    return {hour for (hour,) in hours.collect()}


def get_min_timestamp(df: DataFrame, timestamp_column: str) -> datetime:
    """Return the earliest value of ``timestamp_column``, or ``datetime.max`` if there is none."""
    return df.agg(F.min(timestamp_column)).first()[0] or datetime.max
