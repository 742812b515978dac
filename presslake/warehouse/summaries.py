"""Pre-aggregated summary tables that let reports avoid scanning the article table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from presslake.operators.joins import union_by_name
from presslake.operators.top import top_n_per_group
from presslake.reports.authors import author_summary
from presslake.reports.categories import category_summary
from presslake.reports.outlets import source_summary
from presslake.sources.store import Store

_SUMMARIES = {
    "category": category_summary,
    "author": author_summary,
    "source": source_summary,
}


def summary_tables_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the category, author and source summaries and return all their rows.

    The three tables are replaced atomically; a failed refresh leaves the previous versions intact.
    """
    store = Store(spark, out_dir)
    _refresh_summaries(store, data_dir)
    return read_summaries(store)


def summary_leaders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Return the top categories by article count, authors by total views and sources by mean views.

    Reads the summary tables, rebuilding them first if any is missing.
    """
    store = Store(spark, out_dir)
    if not all(
        store.table(f"{entity_type}_summary").exists for entity_type in _SUMMARIES
    ):
        _refresh_summaries(store, data_dir)
    entity_type = col("summary")
    ranking_metric = (
        when(entity_type == "category", col("articles_count"))
        .when(entity_type == "author", col("total_views"))
        .otherwise(col("avg_views"))
    )
    return top_n_per_group(
        read_summaries(store), ["summary"], [ranking_metric.desc(), "entity_id"], limit
    )


def read_summaries(store: Store) -> DataFrame:
    """Return the union of all summary tables under common column names."""
    return union_by_name(
        store.table(f"{entity_type}_summary")
        .read()
        .withColumnsRenamed(
            {f"{entity_type}_id": "entity_id", f"{entity_type}_name": "entity_name"}
        )
        .select(lit(entity_type).alias("summary"), "*")
        for entity_type in _SUMMARIES
    )


def _refresh_summaries(store: Store, data_dir: str) -> None:
    store.commit(
        *[
            store.table(f"{entity_type}_summary").replace(
                summarize(store.spark, data_dir)
            )
            for entity_type, summarize in _SUMMARIES.items()
        ]
    )
