"""Read tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from presslake.sources.exports import read_export
from presslake.sources.store import Store


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's latest committed version, falling back to the export of the same name."""
    table = Store(spark, data_dir).table(name)
    return table.read() if table.exists else read_export(spark, data_dir, name)
