"""Log the steps of tuning runs and report their progress and speedups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    regexp_replace,
    when,
)

from presslake.functions.columns import fill_null
from presslake.functions.ratios import half_away
from presslake.functions.times import now
from presslake.plans.speedups import compare_timings, count_verdicts
from presslake.site import STEP_STATUSES
from presslake.sources.store import Store, Table
from presslake.sources.tables import read_table

STEP_LOG = "tuning_steps"
OVERALL_PROGRESS = "tuning_overall_progress"
LATEST_STEPS = "tuning_latest_steps"
VERDICT_COUNTS = "tuning_verdict_counts"


def open_step_log(store: Store, data_dir: str) -> Table:
    """Open the step log table, which contains the exported steps until its first write."""
    return store.table(
        STEP_LOG, initial=read_table(store.spark, data_dir, "tuning_steps")
    )


def log_step(
    log: Table,
    run_name: str,
    step_name: str,
    status: str,
    execution_time_ms: int | None = None,
    records_affected: int | None = None,
) -> None:
    """Append a step to the log table with the next ``step_id`` and the current timestamp."""
    if status not in STEP_STATUSES:
        raise ValueError(f"status must be one of {STEP_STATUSES}, not {status!r}")
    entry = log.read().agg(
        (fill_null(F.max("step_id"), 0) + 1).alias("step_id"),
        lit(run_name).alias("optimization_name"),
        lit(step_name).alias("step_name"),
        lit(status).alias("status"),
        lit(execution_time_ms).cast("int").alias("execution_time_ms"),
        lit(records_affected).cast("bigint").alias("records_affected"),
        now().alias("created_at"),
    )
    log.store.commit(log.append(entry))


def tuning_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    finished_run: str = "nightly_tuning",
) -> DataFrame:
    """Mark the started steps of ``finished_run`` as completed, then report progress per run.

    Also writes the overall progress and the latest steps for the dashboard.
    """
    store = Store(spark, out_dir)
    log = open_step_log(store, data_dir)
    should_complete = (col("optimization_name") == finished_run) & (
        col("status") == "started"
    )
    status = when(should_complete, "completed").otherwise(col("status"))
    steps = log.read().withColumn("status", status)
    store.commit(
        log.replace(steps),
        store.table(OVERALL_PROGRESS).replace(summarize_progress(steps)),
        store.table(LATEST_STEPS).replace(_get_latest_steps(steps)),
    )
    return summarize_progress(log.read(), "optimization_name")


def summarize_progress(steps: DataFrame, *keys: str) -> DataFrame:
    """Aggregate step counts, mean time, records and completion rate, per group or overall."""
    completed_count = count_if(col("status") == "completed")
    return steps.groupBy(*keys).agg(
        count("*").alias("total_steps"),
        completed_count.alias("completed_steps"),
        count_if(col("status") == "failed").alias("failed_steps"),
        avg("execution_time_ms").alias("avg_execution_time"),
        F.sum("records_affected").alias("total_records_affected"),
        half_away.percent(completed_count, count("*"), 1).alias("progress_percent"),
    )


def tuning_before_after(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the timings of completed ``_before`` and ``_after`` steps per run and test.

    Also writes the counts of faster and slower tests.
    """
    step_name = col("step_name")
    timings = (
        read_table(spark, data_dir, "tuning_steps")
        .filter((col("status") == "completed") & isnotnull("execution_time_ms"))
        .filter(step_name.endswith("_before") | step_name.endswith("_after"))
        .withColumn("test_name", regexp_replace(step_name, r"_(before|after)\z", ""))
    )
    comparison = compare_timings(
        timings, ["optimization_name", "test_name"], step_name.endswith("_after")
    )
    Store(spark, out_dir).table(VERDICT_COUNTS).rebuild(count_verdicts(comparison))
    return comparison


def latest_tuning_steps(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most recently logged steps."""
    return _get_latest_steps(read_table(spark, data_dir, "tuning_steps"), limit)


def costliest_tuning_steps(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the (run, step) pairs with the highest total time across their timed executions."""
    return (
        read_table(spark, data_dir, "tuning_steps")
        .filter(isnotnull("execution_time_ms"))
        .groupBy("optimization_name", "step_name")
        .agg(
            count("*").alias("total_calls"),
            F.sum("execution_time_ms").alias("total_time_ms"),
            avg("execution_time_ms").alias("mean_time_ms"),
            F.sum("records_affected").alias("total_rows"),
        )
        .orderBy(desc("total_time_ms"), "optimization_name", "step_name")
        .limit(limit)
    )


def _get_latest_steps(steps: DataFrame, limit: int = 5) -> DataFrame:
    return steps.orderBy(desc("created_at"), desc("step_id")).limit(limit)
