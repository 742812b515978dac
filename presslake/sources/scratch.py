"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from presslake.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty directory in shared storage, kept by default until the application exits."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams do not leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, to avoid recomputing a reused result.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so later joins broadcast the result if and only if it is small enough.
    """
    path = f"{create_scratch_folder(df.sparkSession).uri}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, writes: Iterable[Callable]) -> list:
    """Run independent writes concurrently with the caller's context and return their results."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(write))
            for write in writes
        ]
    return [future.result() for future in futures]
