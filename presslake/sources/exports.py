"""Readers for site exports at ``<data_dir>/<name>.parquet`` (a single file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from presslake.sources.schemas import EXPORT_SCHEMAS

# Session settings with this prefix are passed as options to every streaming source.
STREAM_OPTION_PREFIX = "spark.presslake.stream."


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the declared schema."""


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_validated_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export, raising ``SchemaMismatchError`` if it does not match its declared schema."""
    inferred_df = spark.read.option("mergeSchema", True).parquet(
        f"{data_dir}/{name}.parquet"
    )
    actual = set(inferred_df.dtypes)
    expected = {
        (field.name, field.dataType.simpleString()) for field in EXPORT_SCHEMAS[name]
    }
    if actual != expected:
        raise SchemaMismatchError(
            f"export {name} lacks {sorted(expected - actual)} "
            f"and has the undeclared {sorted(actual - expected)}"
        )
    return read_export(spark, data_dir, name)


def stream_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an export, starting with the oldest file and picking up new files as they arrive."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return (
        create_stream_reader(spark)
        .schema(EXPORT_SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader with the session's stream options, such as a micro-batch size limit."""
    options = {
        setting.removeprefix(STREAM_OPTION_PREFIX): value
        for setting, value in spark.conf.getAll.items()
        if setting.startswith(STREAM_OPTION_PREFIX)
    }
    return spark.readStream.options(**options)
