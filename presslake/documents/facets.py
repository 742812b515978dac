"""Faceted aggregation of recent documents."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from presslake.documents.collection import (
    read_active_documents,
    aggregate_document_totals,
)
from presslake.functions.columns import total
from presslake.functions.ratios import half_even
from presslake.site import get_current_time
from presslake.sources.scratch import materialize
from presslake.sources.store import Store

OVERVIEW = "faceted_overview"

# View count bucket boundaries, and the default bucket for values outside them.
VIEW_BUCKET_BOUNDS = (0, 5000, 10000, 20000, 30000, 50000, 100000)
DEFAULT_VIEW_BUCKET = "100k+"

_DIMENSIONS = ("source_name", "category", "bucket")
_FACETS = {
    "source": ("source_name",),
    "category": ("category",),
    "source_category": ("source_name", "category"),
    "views_bucket": ("bucket",),
    "total": (),
}
_METRIC_COLUMNS = ("articles_count", "total_views", "avg_views")


def faceted_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Aggregate recent active documents by source, category, both, view bucket and overall.

    The facets are also stored together as one nested JSON report.
    """
    as_of = as_of or get_current_time()
    facets = materialize(
        aggregate_facets(
            read_active_documents(spark, data_dir, as_of - timedelta(days=days))
        )
    )
    Store(spark, out_dir).table(OVERVIEW, file_format="json").rebuild(
        _build_nested_report(facets)
    )
    return facets


def aggregate_facets(documents: DataFrame) -> DataFrame:
    """Return one row per facet and group, rolled up from one aggregation at the finest grain."""
    base_totals = aggregate_document_totals(
        documents,
        col("outlet.name").alias("source_name"),
        "category",
        views_bucket(col("metrics.views")).alias("bucket"),
    )
    grouping_sets = [
        struct(
            lit(facet).alias("facet"),
            *[
                when(lit(name in group_keys), col(name)).alias(name)
                for name in _DIMENSIONS
            ],
        )
        for facet, group_keys in _FACETS.items()
    ]
    return (
        base_totals.select(
            inline(array(*grouping_sets)), "articles_count", "total_views"
        )
        .groupBy("facet", *_DIMENSIONS)
        .agg(*[F.sum(name).alias(name) for name in ("articles_count", "total_views")])
        .withColumn("avg_views", half_even.whole("total_views", "articles_count"))
    )


def views_bucket(views: Column) -> Column:
    """Return a view count's bucket label: the lower bound as a string, or the default bucket."""
    bucket_cases = [
        when(views.between(lower, upper - 1), str(lower))
        for lower, upper in pairwise(VIEW_BUCKET_BOUNDS)
    ]
    return coalesce(*bucket_cases, lit(DEFAULT_VIEW_BUCKET))


def _build_nested_report(facets: DataFrame) -> DataFrame:
    """Build the single-row report. Its arrays grow with the number of sources and categories."""
    facet = col("facet")
    facet_arrays = [
        sort_array(
            collect_list(when(facet == name, struct(*group_keys, *_METRIC_COLUMNS)))
        ).alias(name)
        for name, group_keys in _FACETS.items()
        if group_keys
    ]
    totals = [
        total(when(facet == "total", col(name))).alias(name) for name in _METRIC_COLUMNS
    ]
    return facets.agg(struct(*totals).alias("total"), *facet_arrays)
