"""Helpers for collecting Spark task metrics from the session's event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[dict[int, list[dict]]]:
    """Yield a dict of task metrics keyed by stage ID, populated when the block exits."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    stage_metrics = defaultdict(list)
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield stage_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_bytes().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            stage_metrics[event["Stage ID"]].append(event["Task Metrics"])


def rows_read_and_written(stage_metrics: dict[int, list[dict]]) -> int:
    """Return the total number of rows read from and written to files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        + task["Output Metrics"]["Records Written"]
        for tasks in stage_metrics.values()
        for task in tasks
    )


def max_task_shuffle_share(
    stage_metrics: dict[int, list[dict]], least_rows: int
) -> float:
    """Return the largest fraction of a stage's shuffle rows read by a single task.

    Stages that read fewer than ``least_rows`` shuffle rows are ignored.
    """
    shuffle_reads = (
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
        for tasks in stage_metrics.values()
    )
    return max(
        max(counts) / sum(counts)
        for counts in shuffle_reads
        if sum(counts) >= least_rows
    )
