"""Profile the raw exports and audit them for constraint violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from presslake.functions.columns import total
from presslake.operators.joins import union_by_name
from presslake.site import STEP_STATUSES
from presslake.sources.schemas import EXPORT_SCHEMAS
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

VIOLATIONS = "constraint_violations"
CONSTRAINT_RESULTS = "constraint_verdicts"

UNIQUE_COLUMNS = ("news.url", "authors.email", "tags.tag_name")
FOREIGN_KEYS = {
    "news.category_id": "categories.category_id",
    "news.source_id": "sources.source_id",
    "news.author_id": "authors.author_id",
    "authors.source_id": "sources.source_id",
    "news_tags.news_id": "news.news_id",
    "news_tags.tag_id": "tags.tag_id",
    "news_comments.news_id": "news.news_id",
    "news_comments.parent_comment_id": "news_comments.comment_id",
}
ALLOWED_VALUES = {"tuning_steps.status": STEP_STATUSES}


def constraint_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every uniqueness, foreign key and allowed-value violation with its row count.

    Stores the violations along with a pass or fail result for each checked column.
    """
    violations = materialize(_find_violations(spark, data_dir))
    checked_columns = lit([*UNIQUE_COLUMNS, *FOREIGN_KEYS, *ALLOWED_VALUES])
    results = (
        union_by_name(
            [
                violations,
                spark.range(1).select(explode(checked_columns).alias("checked_column")),
            ]
        )
        .groupBy("checked_column")
        .agg(
            count("bad_value").alias("bad_values"), total("row_count").alias("bad_rows")
        )
        .withColumn("verdict", when(col("bad_values") == 0, "pass").otherwise("fail"))
    )
    store = Store(spark, out_dir)
    store.commit(
        store.table(VIOLATIONS).replace(violations),
        store.table(CONSTRAINT_RESULTS).replace(results),
    )
    return store.table(VIOLATIONS).read()


def _find_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a constraint. Pre-aggregates so that a hot key joins as one row."""

    def read_values(column: str) -> DataFrame:
        table, name = column.split(".")
        return read_table(spark, data_dir, table).select(col(name).alias("value"))

    def count_by_value(column: str) -> DataFrame:
        return read_values(column).filter("value IS NOT NULL").groupBy("value").count()

    def build_violations(
        column: str, violation_type: str, invalid_values: DataFrame
    ) -> DataFrame:
        return invalid_values.select(
            lit(column).alias("checked_column"),
            col("value").cast("string").alias("bad_value"),
            lit(violation_type).alias("violation"),
            col("count").alias("row_count"),
        )

    duplicates = [
        build_violations(column, "repeated", count_by_value(column).filter("count > 1"))
        for column in UNIQUE_COLUMNS
    ]
    orphans = [
        build_violations(
            column,
            "orphan",
            count_by_value(column).join(
                read_values(referenced_column), "value", "left_anti"
            ),
        )
        for column, referenced_column in FOREIGN_KEYS.items()
    ]
    disallowed = [
        build_violations(
            column,
            "not_allowed",
            count_by_value(column).filter(~col("value").isin(*allowed)),
        )
        for column, allowed in ALLOWED_VALUES.items()
    ]
    return union_by_name([*duplicates, *orphans, *disallowed])


def profile_articles(news: DataFrame) -> DataFrame:
    """Return one row with the article count, date range and distinct category and source counts."""
    group_stats = news.groupBy("category_id", "source_id").agg(
        count("*").alias("articles"),
        F.min("publish_date").alias("earliest"),
        F.max("publish_date").alias("latest"),
    )
    return group_stats.agg(
        total("articles").alias("total_news"),
        F.min("earliest").alias("earliest_date"),
        F.max("latest").alias("latest_date"),
        count_distinct("category_id").alias("categories_count"),
        count_distinct("source_id").alias("sources_count"),
    )


def news_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the article table's size, date range and cardinality to help choose its layout."""
    return profile_articles(read_table(spark, data_dir, "news"))


def export_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every export to help detect empty or truncated ones."""
    return union_by_name(
        read_table(spark, data_dir, name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in EXPORT_SCHEMAS
    )


def show_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return the current rows of any export or stored table, such as a quarantine or a mart."""
    return read_table(spark, folder, name)
