"""Helpers for reading and writing Parquet exports without Spark."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from presslake.sources.schemas import EXPORT_SCHEMAS

# Snapshot timestamp of the sample exports.
AS_OF = datetime(2025, 3, 15)


def write_exports(folder: Path, **tables: Sequence[dict]) -> str:
    """Append a Parquet file to each named export and return the data directory.

    Missing fields are written as null.
    """
    for name, rows in tables.items():
        export_dir = folder / f"{name}.parquet"
        export_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(EXPORT_SCHEMAS[name]))
        # Stage the file, then rename it so a running stream never sees a partial write.
        staging_path = folder / f"{name}.draft"
        pq.write_table(table, staging_path)
        staging_path.rename(
            export_dir / f"{len(list(export_dir.iterdir())):04d}.parquet"
        )
    return str(folder)


def read_export_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an export as dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
