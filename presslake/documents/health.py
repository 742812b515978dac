"""Health checks for the document store."""

import logging
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from presslake.documents.collection import publish_day, is_published_since
from presslake.functions.text import count_occurrences
from presslake.operators.joins import union_by_name
from presslake.sources.schemas import EXPORT_SCHEMAS
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

SCORECARD = "health_scorecard"
SCORE = "health_score"

MIN_RECORDS = 500
PROBE_WORD = "technology"
_CHECKED_TABLES = ("article_docs", "news_comments", "categories")
_EXPECTED_ZERO_CHECKS = ("missing_title_hashes", "repeated_title_hashes")

log = logging.getLogger(__name__)


def store_health_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ten checks that the store is populated, free of duplicates and able to serve the site.

    Checks are evaluated independently, so one failure does not mask another. A missing table is
    treated as empty, but never causes a check to pass. The scorecard is stored with the number
    of passed checks.
    """
    tables = {
        name: _read_table_if_exists(spark, data_dir, name) for name in _CHECKED_TABLES
    }
    metrics = _compute_health_metrics(
        *[
            spark.createDataFrame([], EXPORT_SCHEMAS[name]) if table is None else table
            for name, table in tables.items()
        ]
    )
    check_name = col("check_name")
    observed = col("observed")
    passed = (
        when(check_name == "size", observed >= MIN_RECORDS)
        .when(
            check_name.isin(*_EXPECTED_ZERO_CHECKS),
            (observed == 0) & (tables["article_docs"] is not None),
        )
        .otherwise(observed > 0)
    )
    scorecard = materialize(metrics.withColumn("passed", passed))
    score = scorecard.agg(
        count_if("passed").alias("passed_checks"), count("*").alias("total_checks")
    )
    store = Store(spark, out_dir)
    store.commit(
        store.table(SCORECARD).replace(scorecard), store.table(SCORE).replace(score)
    )
    return store.table(SCORECARD).read()


def _read_table_if_exists(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("%s has no table %s", data_dir, name)
        return None


def _compute_health_metrics(
    documents: DataFrame, comments: DataFrame, categories: DataFrame
) -> DataFrame:
    match_all = lit(True)
    active_docs = documents.filter("metadata.is_active")
    search_text = concat_ws(" ", "title", "body", "metadata.tags")
    tags = active_docs.select(explode("metadata.tags").alias("tag")).distinct()
    category_days = active_docs.filter(is_published_since(datetime(2024, 1, 1))).select(
        publish_day(), "category"
    )
    counts = [
        _count_rows_per_check(
            documents,
            size=match_all,
            missing_title_hashes=isnull("title_hash"),
            active_articles=col("metadata.is_active"),
            filter=col("category").isin("technology", "science")
            & (col("metrics.views") > 10),
            text_search=count_occurrences(search_text, [PROBE_WORD]) > 0,
        ),
        _count_rows_per_check(comments, size=match_all),
        _count_rows_per_check(categories, size=match_all, categories=match_all),
        _count_rows_per_check(
            documents.groupBy("title_hash").count(),
            repeated_title_hashes=isnotnull("title_hash") & (col("count") > 1),
        ),
        _count_rows_per_check(
            documents.select("author.email").distinct(), authors=isnotnull("email")
        ),
        _count_rows_per_check(tags, tags=isnotnull("tag")),
        _count_rows_per_check(category_days.distinct(), daily_mart=match_all),
    ]
    return (
        union_by_name(counts)
        .groupBy("check_name")
        .agg(F.sum("observed").alias("observed"))
    )


def _count_rows_per_check(df: DataFrame, **checks: Column) -> DataFrame:
    """Count the rows that satisfy each check's condition."""
    counts = df.agg(
        *[count_if(condition).alias(name) for name, condition in checks.items()]
    )
    return counts.unpivot([], None, "check_name", "observed")
