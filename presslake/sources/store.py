"""A file-based table store with atomic multi-table commits.

Overwriting a Parquet directory corrupts it if the job fails midway, and cannot update two
tables atomically. Instead, Spark writes each change to a new directory, a *part*, and a commit
then publishes a small JSON manifest that lists the parts of all tables::

    <store>/<table>/store_part=<commit>-<random>/...
    <store>/_commits/<commit>.json

Readers never see a partial commit. A commit also records progress markers (*marks*), such as
the last micro-batch ID, so that a rerun can skip completed work. Files are never overwritten or
deleted. Jobs may write to different tables of a store concurrently; if two change the same
table, the second commit fails with a conflict.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from presslake.operators.joins import union_by_name, semi_join, anti_join
from presslake.sources.exports import SchemaMismatchError
from presslake.sources.files import HadoopPath
from presslake.sources.scratch import (
    materialize,
    create_scratch_folder,
    run_concurrently,
)

# Target bucket size for keyed tables, which are hash-partitioned by key.
BUCKET_BYTES = 32 << 20

_EMPTY_COMMIT = {"version": 0, "tables": {}, "marks": {}}
_PARTITION_COLUMN = "store_part"
_BUCKET_COLUMN = "key_bucket"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
}


class CommitConflictError(RuntimeError):
    """A concurrent writer changed a table or mark while a commit was being prepared."""


@dataclass(frozen=True)
class Change:
    """A pending change: ``write`` writes the data and returns the table's new manifest entry."""

    table: str
    write: Callable[[], dict]


class Store:
    """The tables in a directory (a scratch one by default), as of the last loaded commit."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            HadoopPath(spark, folder) if folder else create_scratch_folder(spark)
        )
        self._commits = self.folder / "_commits"
        self._adopt(_EMPTY_COMMIT)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit. Versions are contiguous, so no directory listing is needed."""
        bound = 1
        while self._commit_file(bound).exists():
            bound *= 2
        offset = bisect_left(
            range(1, bound), True, key=lambda n: not self._commit_file(n).exists()
        )
        if offset:
            self._adopt(json.loads(self._commit_file(offset).read_text()))

    def table(self, name: str, **layout: Any) -> Table:
        """Return a new or existing table. ``layout`` (see ``Table``) overrides stored options."""
        return Table(
            self, name, **{**self.entries.get(name, {}).get("layout", {}), **layout}
        )

    def commit(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Write the changes concurrently, then publish them and the marks atomically."""
        entries = run_concurrently(self.spark, [change.write for change in changes])
        self._publish(
            {change.table: entry for change, entry in zip(changes, entries)},
            marks or {},
        )

    def unused_folders(self) -> list[str]:
        """List the parts not referenced by the latest commit, for a retention job to delete.

        These include superseded versions and the output of failed or still-running jobs.
        """
        used = {
            f"{name}/{p['folder']}"
            for name, t in self.entries.items()
            for p in t["parts"]
        }
        parents = {*self.entries, *(folder.rpartition("/")[0] for folder in used)}
        existing = {
            f"{parent}/{name}"
            for parent in parents
            for name in (self.folder / parent).names()
            if "=" in name
        }
        return [
            f"{self.folder.uri}/{folder}"
            for folder in sorted(existing - used - parents)
        ]

    def _publish(self, entries: Mapping[str, dict], marks: Mapping[str, Any]) -> None:
        """Publish the next commit, retrying as long as concurrent commits do not conflict."""

        def get_current_values() -> list:
            return [*map(self.entries.get, entries), *map(self.marks.get, marks)]

        expected = get_current_values()
        while get_current_values() == expected:
            manifest = {
                "version": self.version + 1,
                "tables": {**self.entries, **entries},
                "marks": {**self.marks, **marks},
            }
            staging_path = self._commits / f"{uuid4().hex}.draft"
            staging_path.write_text(json.dumps(manifest))
            if staging_path.publish_as(self._commit_file(1)):
                return self._adopt(manifest)
            self.refresh()
        raise CommitConflictError(
            f"another writer changed one of {[*entries, *marks]} meanwhile"
        )

    def _commit_file(self, version_offset: int) -> HadoopPath:
        return self._commits / f"{self.version + version_offset:012d}.json"

    def _adopt(self, manifest: dict) -> None:
        self.version: int = manifest["version"]
        self.entries: dict[str, dict] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]


@dataclass(frozen=True)
class Table:
    """A table in a store. Write operations return a ``Change`` to commit.

    ``initial`` is the content before the first commit: a DataFrame, or a schema for an empty table.
    ``key`` enables upserts and lookups and hash-partitions the table; key comparisons are
    null-safe. Without a key, ``partition_by`` names the column to partition the table by.
    ``sort_by`` orders the rows within each file. Reading a table is always a plain scan.
    """

    store: Store
    name: str
    initial: DataFrame | StructType | str | None = None
    key: Sequence[str] = ()
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"

    @property
    def exists(self) -> bool:
        return self.name in self.store.entries

    @property
    def part_count(self) -> int:
        """The number of part directories that make up the table."""
        return len(self._parts)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        if not self.exists:
            return self._initial_rows()
        parts = [
            p for p in self._parts if partitions is None or p["partition"] in partitions
        ]
        if not parts:
            return self._no_rows(self._schema)
        read_schema = StructType([*self._schema]).add(_PARTITION_COLUMN, "string")
        base_path = self._folder.uri
        df = self.store.spark.read.load(
            # "}" is the only glob character that Spark does not escape in partition paths.
            [f"{base_path}/{part['folder']}".replace("}", r"\}") for part in parts],
            format=self.file_format,
            schema=(
                read_schema.add(_BUCKET_COLUMN, "long")
                if self._buckets
                else read_schema
            ),
            basePath=base_path,
            **_FORMAT_OPTIONS[self.file_format],
        )
        if partitions is not None:
            df = df.filter(col(self._partition_column).cast("string").isin(*partitions))
        return df.select(*self._schema.names)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Look up rows by key, scanning only the relevant buckets. ``keys`` is evaluated twice."""
        distinct_keys = keys.select(*self.key).distinct()
        df = self.read(self._buckets_of(distinct_keys) if self._buckets else None)
        return semi_join(df, distinct_keys, self.key)

    def partitions(self) -> dict[str, HadoopPath]:
        """Return the latest directory for each partition."""
        return {
            part["partition"]: self._folder / part["folder"] for part in self._parts
        }

    def partition_names(self) -> set[str]:
        """Return the partition values as they appear in directory names."""
        return {part["partition"] for part in self._parts}

    def size_in_bytes(self) -> int:
        """Return the total size of the files in the table's current snapshot."""
        return sum(
            (self._folder / part["folder"]).size_in_bytes() for part in self._parts
        )

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the table in a separate commit and read it back."""
        self.store.commit(self.replace(df))
        return self.read()

    def replace(self, df: DataFrame) -> Change:
        """Overwrite the entire table with ``df``."""
        return Change(self.name, lambda: self._written(df))

    def append(self, df: DataFrame) -> Change:
        """Append ``df``, writing only the new rows unless the table needs a rewrite."""
        df = self._conformed(df)
        if self._needs_rewrite:
            return self.replace(self.read().unionByName(df))
        return Change(self.name, lambda: self._written(df, self._parts))

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> Change:
        """Upsert ``df`` (one row per key) and delete any other keys listed in ``deleted``.

        Only the buckets containing those keys are rewritten. If the buckets have grown too large,
        the whole table is rewritten with a higher bucket count.
        """
        if not self.key:
            raise ValueError(f"table {self.name} has no key to upsert by")
        df = self._conformed(df)
        if not self._parts and not self._needs_rewrite:
            return self.replace(df)

        def write() -> dict:
            updates = materialize(df)
            buckets = self._fitting_buckets()
            keys = union_by_name(
                source.select(*self.key)
                for source in (updates, deleted)
                if source is not None
            )
            affected_buckets = (
                self._buckets_of(keys) if buckets == self._buckets else None
            )
            retained_parts = (
                []
                if affected_buckets is None
                else self._parts_outside(affected_buckets)
            )
            merged = anti_join(self.read(affected_buckets), keys, self.key).unionByName(
                updates
            )
            return self._written(merged, retained_parts, buckets)

        return Change(self.name, write)

    def replace_partitions(
        self, df: DataFrame, drop: Collection[str] = (), ensure: Collection[str] = ()
    ) -> Change:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Partitions in ``drop`` are removed from the table; those in ``ensure`` are then
        created empty if they are missing. Partition values must be valid directory names.
        """

        def write() -> dict:
            new_parts = self._write(
                df, ensure=set(ensure) - (self.partition_names() - set(drop))
            )
            retained_parts = self._parts_outside(
                {*drop, *(part["partition"] for part in new_parts)}
            )
            return self._entry(
                df,
                sorted(retained_parts + new_parts, key=lambda part: part["partition"]),
            )

        return Change(self.name, write)

    @property
    def _folder(self) -> HadoopPath:
        return self.store.folder / self.name

    @property
    def _parts(self) -> list[dict]:
        return self.store.entries[self.name]["parts"] if self.exists else []

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self.store.entries[self.name]["schema"])

    @property
    def _buckets(self) -> int:
        """The stored bucket count, or 0 if the table is not bucketed by key."""
        return self.store.entries[self.name]["buckets"] if self.exists else 0

    @property
    def _partition_column(self) -> str | None:
        return _BUCKET_COLUMN if self.key else self.partition_by

    @property
    def _needs_rewrite(self) -> bool:
        """Whether stored rows still need bucketing by key, or initial rows are not yet written."""
        if self.exists:
            return bool(self.key) and not self._buckets
        return isinstance(self.initial, DataFrame)

    def _parts_outside(self, partitions: Collection[str]) -> list[dict]:
        return [part for part in self._parts if part["partition"] not in partitions]

    def _bucket(self, schema: StructType, buckets: int) -> Column:
        key_columns = [col(name).cast(schema[name].dataType) for name in self.key]
        return pmod(xxhash64(*key_columns), lit(buckets)) if buckets > 1 else lit(0)

    def _buckets_of(self, keys: DataFrame) -> set[str]:
        if self._buckets == 1:
            return self.partition_names()
        bucket_rows = (
            keys.select(self._bucket(self._schema, self._buckets)).distinct().collect()
        )
        return {str(bucket) for (bucket,) in bucket_rows}

    def _fitting_buckets(self) -> int:
        """Return the bucket count, increased if buckets exceed twice the target size.

        Keys are evenly distributed, so sampling one bucket is enough.
        """
        if not self._buckets:
            return 1
        sample = [
            part
            for part in self._parts
            if part["partition"] == self._parts[0]["partition"]
        ]
        size_ratio = (
            sum((self._folder / part["folder"]).size_in_bytes() for part in sample)
            / BUCKET_BYTES
        )
        return ceil(self._buckets * size_ratio) if size_ratio > 2 else self._buckets

    def _initial_rows(self) -> DataFrame:
        if self.initial is None:
            raise LookupError(f"{self.store.folder.uri} holds no table {self.name}")
        return (
            self.initial
            if isinstance(self.initial, DataFrame)
            else self._no_rows(self.initial)
        )

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it eliminates joins with it.
        return self.store.spark.createDataFrame([], schema).limit(0)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema: null-fill missing columns, reject other mismatches."""
        if not self.exists and self.initial is None:
            return df
        schema = self._schema if self.exists else self._initial_rows().schema
        expected_types = {field.name: field.dataType.simpleString() for field in schema}
        actual_types = dict(df.dtypes)
        if mismatches := sorted(actual_types.items() - expected_types.items()):
            raise SchemaMismatchError(f"table {self.name} has no columns {mismatches}")
        return df.select(
            *[
                name if name in actual_types else lit(None).cast(type_name).alias(name)
                for name, type_name in expected_types.items()
            ]
        )

    def _written(
        self, df: DataFrame, kept: Sequence[dict] = (), buckets: int = 0
    ) -> dict:
        """Write ``df`` and return a manifest entry listing the ``kept`` parts and the new ones."""
        if not self.key:
            return self._entry(df, [*kept, *self._write(df)])
        buckets = buckets or self._buckets or 1
        new_parts = self._write(
            df.withColumn(_BUCKET_COLUMN, self._bucket(df.schema, buckets)), buckets > 1
        )
        return self._entry(df, [*kept, *new_parts], buckets)

    def _entry(self, df: DataFrame, parts: list[dict], buckets: int = 0) -> dict:
        layout = {
            "key": list(self.key),
            "partition_by": self.partition_by,
            "sort_by": list(self.sort_by),
            "file_format": self.file_format,
        }
        schema = df.schema.jsonValue()
        return {"schema": schema, "layout": layout, "parts": parts, "buckets": buckets}

    def _write(
        self, df: DataFrame, rebalance: bool = True, ensure: Collection[str] = ()
    ) -> list:
        """Write ``df`` to a new directory and return its parts.

        There is one part per non-empty or ensured partition, or a single part if unpartitioned.
        """
        name = f"{_PARTITION_COLUMN}={self.store.version + 1:012d}-{uuid4().hex}"
        column = self._partition_column
        folder = self._folder / name
        partition_columns = [column] if column else []
        if column and rebalance:
            # Rebalancing coalesces a small partition into one task and splits up a large one.
            df = df.hint("rebalance", column)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        writer = df.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(partition_columns).save(folder.uri)
        if not column:
            return [{"folder": name}]
        prefix = f"{column}="
        written_partitions = {
            entry.removeprefix(prefix)
            for entry in folder.names()
            if entry.startswith(prefix)
        }
        for value in set(ensure) - written_partitions:
            (folder / f"{prefix}{value}").make_folder()
        values = sorted(written_partitions.union(ensure))
        return [
            {"folder": f"{name}/{prefix}{value}", "partition": value}
            for value in values
        ]
