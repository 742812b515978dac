"""Benchmark partitioning articles by month against an unpartitioned layout."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from presslake.functions.ratios import half_away
from presslake.functions.times import at, month_label, now
from presslake.operators.joins import union_by_name
from presslake.plans.measure import (
    examined,
    get_file_scans,
    benchmark_interleaved,
    verdict,
)
from presslake.sources.store import Store
from presslake.sources.tables import read_table
from presslake.warehouse.audit import profile_articles
from presslake.warehouse.partitions import partition_usage

PLAIN_COPY = "experiment_news_plain"
PARTITIONED_COPY = "experiment_news_by_month"
EXPERIMENT_RESULTS = "experiment_results"

# Below this average row count per partition, the overhead of partitioning outweighs the benefit.
MIN_ROWS_PER_PARTITION = 1000
# A query benefits from partitioning if it scans less than this fraction of the baseline rows.
MIN_IMPROVED_RATIO = 0.5

_MONTH_COLUMN = "publish_month"
_RESULT_SCHEMA = """
    test_name string, table_type string, rows_returned bigint, earliest_date timestamp_ntz,
    latest_date timestamp_ntz, categories_count bigint, sources_count bigint,
    execution_time_ms bigint, query_condition string, partitions_pruned boolean, rows_read bigint,
    verdict string
"""


@dataclass(frozen=True)
class ArticleFilter:
    """Article filter criteria for a benchmark query. Both ``period`` bounds are inclusive."""

    period: tuple[datetime, datetime] | None = None
    category: str | None = None
    only_active: bool = False

    def of(self, news: DataFrame, categories: DataFrame) -> DataFrame:
        """Apply the filter to either the partitioned or the unpartitioned copy."""
        if self.period:
            news = news.filter(col("publish_date").between(*map(at, self.period)))
            if _MONTH_COLUMN in news.columns:
                # Required for partition pruning: Spark cannot infer the month from the timestamp.
                news = news.filter(
                    col(_MONTH_COLUMN).between(
                        *[f"{bound:%Y-%m}" for bound in self.period]
                    )
                )
        if self.category:
            matching_categories = categories.filter(
                col("category_name") == self.category
            )
            news = news.join(matching_categories, "category_id", "left_semi")
        return news.filter("is_active") if self.only_active else news

    def __str__(self) -> str:
        conditions = [
            self.period and "publish_date BETWEEN '{}' AND '{}'".format(*self.period),
            self.category and f"category_name = '{self.category}'",
            self.only_active and "is_active",
        ]
        return " AND ".join(filter(None, conditions)) or "TRUE"


_ONE_MONTH = (datetime(2023, 6, 1), datetime(2023, 6, 30))
ARTICLE_FILTERS = {
    "full_table": ArticleFilter(),
    "date_range": ArticleFilter(period=_ONE_MONTH),
    "category_query": ArticleFilter(category="technology"),
    "complex_filter": ArticleFilter(
        period=_ONE_MONTH, category="technology", only_active=True
    ),
}


def partition_layout_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Profile and time the same queries on an unpartitioned and a month-partitioned copy.

    The job fails if the copies return different results. Each timing is the median of ``runs``
    warm runs. Results and their filter conditions are appended to the experiment table.
    """
    results = _run_experiment(Store(spark, out_dir), data_dir, runs)
    return results.drop("query_condition", "partitions_pruned", "rows_read", "verdict")


def partition_experiment_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Run the experiment and report speedups, partition stats, storage size and recommendations.

    Speedups that may be noise are reported as 'same'. Recommendations are based on rows scanned
    per query, which, unlike execution time, is deterministic.
    """
    store = Store(spark, out_dir)
    results = _run_experiment(store, data_dir, runs)
    comparison = results.groupBy("test_name", "verdict").agg(
        *[
            F.max(when(col("table_type") == table_type, col(metric))).alias(
                f"{table_type}_{unit}"
            )
            for table_type in ("normal", "partitioned")
            for unit, metric in (("ms", "execution_time_ms"), ("rows", "rows_read"))
        ]
    )
    unpartitioned = store.table(PLAIN_COPY)
    partitioned = store.table(PARTITIONED_COPY)
    partition_stats = partition_usage(
        partitioned.read().groupBy(_MONTH_COLUMN).agg(count("*").alias("row_count"))
    )

    test_name = col("test_name")
    timing_summary = format_string(
        "%s: %d ms plain, %d by month", "verdict", "normal_ms", "partitioned_ms"
    )
    scan_summary = format_string(
        "%d rows plain, %d by month", "normal_rows", "partitioned_rows"
    )
    is_improved = col("partitioned_rows") < MIN_IMPROVED_RATIO * col("normal_rows")
    improved_tests = comparison.filter(is_improved).agg(
        sort_array(collect_list(test_name)).alias("tests")
    )
    layout_recommendation = when(
        size("tests") > 0,
        concat(lit("partition by month for "), array_join("tests", ", ")),
    )
    size_recommendation = when(
        col("avg_rows") > MIN_ROWS_PER_PARTITION, "months are large enough"
    )
    return union_by_name(
        [
            _explode_findings(
                comparison,
                _finding_struct(
                    "speedup",
                    test_name,
                    half_away.ratio("normal_ms", "partitioned_ms", 2),
                    timing_summary,
                ),
                _finding_struct(
                    "read",
                    test_name,
                    half_away.ratio("partitioned_rows", "normal_rows", 4),
                    scan_summary,
                ),
            ),
            _explode_findings(
                partition_stats,
                _finding_struct("layout", "partitions", col("total_partitions")),
                _finding_struct("layout", "least_rows_per_partition", col("min_rows")),
                _finding_struct("layout", "most_rows_per_partition", col("max_rows")),
                _finding_struct("layout", "plain_bytes", unpartitioned.size_in_bytes()),
                _finding_struct(
                    "layout", "partitioned_bytes", partitioned.size_in_bytes()
                ),
                _finding_struct(
                    "recommendation",
                    "mean_rows_per_partition",
                    col("avg_rows"),
                    size_recommendation.otherwise(
                        "months are too small: partition by year or not at all"
                    ),
                ),
            ),
            _explode_findings(
                improved_tests,
                _finding_struct(
                    "recommendation",
                    "selections_that_read_less",
                    size("tests"),
                    layout_recommendation.otherwise(
                        "keep the plain table: no selection reads much less"
                    ),
                ),
            ),
        ]
    )


def _run_experiment(store: Store, data_dir: str, runs: int) -> DataFrame:
    news = read_table(store.spark, data_dir, "news")
    categories = read_table(store.spark, data_dir, "categories")
    unpartitioned = store.table(PLAIN_COPY)
    partitioned = store.table(PARTITIONED_COPY, partition_by=_MONTH_COLUMN)
    news_with_month = news.withColumn(_MONTH_COLUMN, month_label("publish_date"))
    store.commit(unpartitioned.replace(news), partitioned.replace(news_with_month))
    layouts = {"normal": unpartitioned.read(), "partitioned": partitioned.read()}

    def run_query(article_filter: ArticleFilter, df: DataFrame) -> tuple:
        return profile_articles(article_filter.of(df, categories)).first()

    measurements = []
    for test_name, article_filter in ARTICLE_FILTERS.items():
        timings = benchmark_interleaved(
            *(partial(run_query, article_filter, df) for df in layouts.values()), runs
        )
        if timings[0].answer != timings[1].answer:
            raise RuntimeError(f"the two copies disagree on {test_name}: {timings}")
        for (table_type, df), timing in zip(layouts.items(), timings):
            is_pruned = any(
                scan.partition_filters
                for scan in get_file_scans(article_filter.of(df, categories))
            )
            # Omit the category filter: it is applied by a join and does not affect data skipping.
            _, rows_read = examined(
                replace(article_filter, category=None).of(df, categories)
            )
            details = (
                timing.median,
                str(article_filter),
                is_pruned,
                rows_read,
                verdict(*timings),
            )
            measurements.append((test_name, table_type, *timing.answer, *details))

    results = store.spark.createDataFrame(measurements, _RESULT_SCHEMA)
    results_table = store.table(EXPERIMENT_RESULTS)
    experiment_id = store.version
    audit_cols = {"experiment": lit(experiment_id), "measured_at": now()}
    store.commit(results_table.append(results.withColumns(audit_cols)))
    return (
        results_table.read()
        .filter(col("experiment") == experiment_id)
        .drop(*audit_cols)
    )


def _finding_struct(
    section: str,
    subject: Column | str,
    value: Column | int,
    conclusion: Column | None = None,
) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(subject).alias("subject"),
        lit(value).cast("double").alias("figure"),
        lit(conclusion).cast("string").alias("conclusion"),
    )


def _explode_findings(df: DataFrame, *findings: Column) -> DataFrame:
    return df.select(inline(array(*findings)))
