"""The editors' saved document filters."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, explode

from presslake.documents.collection import is_published_since
from presslake.functions.columns import nan_to_null, matching_condition_names
from presslake.sources.tables import read_table


def build_saved_filters() -> dict[str, Column]:
    """Return the saved filter predicates, keyed by filter name."""
    category = col("category")
    views = col("metrics.views")
    is_active = col("metadata.is_active")
    country = col("outlet.country")
    return {
        "discussed_technology": (
            (category == "technology")
            & (views > 1000)
            & (col("metrics.comments_count") > 5)
            & array_contains("reader_comments.is_approved", True)
        ),
        "approved_recent": (
            is_published_since(datetime(2024, 1, 1))
            & category.isin("technology", "science")
            & col("status.is_published")
            & col("status.is_approved")
        ),
        "well_rated_abroad": (
            category.isin("politics", "business")
            & (country.isNull() | ~country.isin("USA", "UK"))
            & col("metadata.sentiment").isin("positive", "neutral")
            & (nan_to_null("ratings.average") >= 4)
        ),
        "active_technology": (
            is_active
            & (category == "technology")
            & is_published_since(datetime(2023, 1, 1))
        ),
        "tagged_ai": is_active & array_contains("metadata.tags", "ai"),
        "author_pattern": (views > 15000) & col("author.email").rlike("1[0-9]@"),
    }


def saved_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that match each saved filter."""
    return matches(read_table(spark, data_dir, "article_docs"), build_saved_filters())


def matches(documents: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Return one row per filter and matching document, evaluating all filters in one scan."""
    filter_name = explode(matching_condition_names(filters)).alias("filter_name")
    return documents.select(filter_name, "doc_id", "title", "metrics.views")
