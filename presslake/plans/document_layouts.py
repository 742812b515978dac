"""Benchmark partitioning documents by category and sorting them by views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from presslake.documents.filters import build_saved_filters
from presslake.plans.measure import examined, benchmark_interleaved, verdict
from presslake.plans.speedups import compare_timings
from presslake.sources.store import Store
from presslake.sources.tables import read_table

TUNED_COPY = "experiment_documents_by_category"
FILTER_TIMINGS = "experiment_filter_timings"

_TIMING_SCHEMA = """
    filter_name string, is_tuned boolean, documents_found bigint, documents_read bigint,
    execution_time_ms bigint, verdict string
"""


def document_layout_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Compare documents scanned and execution time per saved filter, before and after tuning.

    The tuned copy is partitioned by category and sorted by views, so filters on either column
    can skip files and row groups, much like an index. The job fails if a filter's match count
    differs between the copies. Each timing is the median of ``runs`` warm runs, and differences
    that may be noise get the verdict 'same'.
    """
    store = Store(spark, out_dir)
    baseline_df = read_table(spark, data_dir, "article_docs")
    tuned_table = store.table(
        TUNED_COPY, partition_by="category", sort_by=["metrics.views"]
    )
    tuned_df = tuned_table.rebuild(baseline_df)

    measurements = []
    for name, condition in build_saved_filters().items():
        queries = (
            partial(examined, df.filter(condition)) for df in (baseline_df, tuned_df)
        )
        before, after = benchmark_interleaved(*queries, runs)
        if before.answer[0] != after.answer[0]:
            raise RuntimeError(
                f"{name} finds {before.answer[0]}, but {after.answer[0]} once tuned"
            )
        for is_tuned, timing in ((False, before), (True, after)):
            measurements.append(
                (name, is_tuned, *timing.answer, timing.median, verdict(before, after))
            )
    timings = store.table(FILTER_TIMINGS).rebuild(
        spark.createDataFrame(measurements, _TIMING_SCHEMA)
    )

    is_tuned = col("is_tuned")
    documents_read = col("documents_read")
    scan_counts = timings.groupBy("filter_name", "documents_found").agg(
        F.max(when(~is_tuned, documents_read)).alias("read_before"),
        F.max(when(is_tuned, documents_read)).alias("read_after"),
    )
    comparison = compare_timings(timings, ["filter_name"], is_tuned).drop("verdict")
    verdicts = timings.filter(is_tuned).select("filter_name", "verdict")
    return scan_counts.join(comparison, "filter_name").join(verdicts, "filter_name")
