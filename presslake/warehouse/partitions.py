"""The article table partitioned by publication month, with a catch-all for later dates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from presslake.functions.columns import fill_null
from presslake.functions.ratios import half_away
from presslake.functions.times import add_months, at, month_label, month_start
from presslake.reports.measures import grand_total
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

MONTHLY_ARTICLES = "news_by_month"
PARTITION_USAGE = "news_partition_usage"

# The partition for all articles published on or after the cutoff date.
CATCH_ALL_PARTITION = "news_future"
CATCH_ALL_START = datetime(2025, 1, 1)

_PARTITION_COLUMN = "partition_name"


class MonthlyArticles:
    """The partitioned table. Once the catch-all is split, later dates get monthly partitions."""

    def __init__(
        self, store: Store, catch_all_from: datetime = CATCH_ALL_START
    ) -> None:
        self._store = store
        self._catch_all_from = month_start(catch_all_from)
        self.table = store.table(MONTHLY_ARTICLES, partition_by=_PARTITION_COLUMN)

    @property
    def has_catch_all(self) -> bool:
        return not self.table.exists or CATCH_ALL_PARTITION in self.table.partitions()

    def load(self, news: DataFrame) -> None:
        """Overwrite the table, with a partition per month from the first article to the cutoff."""
        (min_date,) = news.agg(F.min("publish_date")).first()
        partition_names = []
        month = month_start(min_date or self._catch_all_from)
        while month < self._catch_all_from:
            partition_names.append(self._name_of(month))
            month = add_months(month, 1)
        self._replace(news, drop=list(self.table.partitions()), ensure=partition_names)

    def load_month(self, news: DataFrame, month: datetime) -> None:
        """Overwrite one month's articles with those in ``news``, leaving other months unchanged."""
        start = month_start(month)
        partition_name = self._name_of(month)
        publish_date = col("publish_date")
        in_month = (publish_date >= at(start)) & (
            publish_date < at(add_months(start, 1))
        )
        partition_df = news.filter(in_month)
        if partition_name == CATCH_ALL_PARTITION and self.table.exists:
            partition_df = partition_df.unionByName(
                self._catch_all_rows().filter(~in_month)
            )
        self._replace(partition_df, drop=[partition_name], ensure=[partition_name])

    def create_partition(self, month: datetime) -> bool:
        """Add an empty partition if none covers the month, and return whether one was added.

        The table must already be loaded.
        """
        partition_name = self._name_of(month)
        is_missing = partition_name not in self.table.partitions()
        if is_missing:
            self._replace(self.table.read().limit(0), drop=[], ensure=[partition_name])
        return is_missing

    def split_catch_all(self) -> None:
        """Move the catch-all's rows to monthly partitions and drop it in the same commit."""
        if self.has_catch_all:
            reassigned_df = self._catch_all_rows().withColumn(
                _PARTITION_COLUMN, _monthly_partition_name()
            )
            self._store.commit(
                self.table.replace_partitions(reassigned_df, drop=[CATCH_ALL_PARTITION])
            )

    def distribution(self) -> DataFrame:
        """Return each partition's row count and percent of the total, including empty ones."""
        partition_names = lit(list(self.table.partitions())).cast("array<string>")
        partitions_df = self._store.spark.range(1).select(
            explode(partition_names).alias(_PARTITION_COLUMN)
        )
        counts_df = self.table.read().groupBy(_PARTITION_COLUMN).count()
        percent_of_total = half_away.percent("row_count", grand_total("row_count"), 2)
        return (
            partitions_df.join(counts_df, _PARTITION_COLUMN, "left")
            .select(_PARTITION_COLUMN, fill_null("count", 0).alias("row_count"))
            .withColumn("percent_of_total", percent_of_total)
        )

    def _name_of(self, month: datetime) -> str:
        if self.has_catch_all and month >= self._catch_all_from:
            return CATCH_ALL_PARTITION
        return f"news_{month.year:04d}_{month.month:02d}"

    def _catch_all_rows(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col(_PARTITION_COLUMN) == CATCH_ALL_PARTITION)
            .drop(_PARTITION_COLUMN)
        )

    def _replace(self, news: DataFrame, drop: list[str], ensure: list[str]) -> None:
        partition_expr = _monthly_partition_name()
        if self.has_catch_all:
            in_catch_all = col("publish_date") >= at(self._catch_all_from)
            partition_expr = when(in_catch_all, CATCH_ALL_PARTITION).otherwise(
                partition_expr
            )
            ensure = [*ensure, CATCH_ALL_PARTITION]
        partitioned_df = news.withColumn(_PARTITION_COLUMN, partition_expr)
        self._store.commit(self.table.replace_partitions(partitioned_df, drop, ensure))


def _monthly_partition_name() -> Column:
    return month_label("publish_date", "'news'_yyyy_MM")


def partition_usage(distribution_df: DataFrame) -> DataFrame:
    """Return a one-row summary of total and non-empty partitions and their row count statistics."""
    total_partitions = count("*")
    used_partitions = count_if(col("row_count") > 0)
    return distribution_df.agg(
        total_partitions.alias("total_partitions"),
        used_partitions.alias("used_partitions"),
        half_away.percent(used_partitions, total_partitions, 1).alias("used_percent"),
        half_away.whole(F.sum("row_count"), total_partitions).alias("avg_rows"),
        F.min("row_count").alias("min_rows"),
        F.max("row_count").alias("max_rows"),
    )


def monthly_partition_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: datetime | None = None,
) -> DataFrame:
    """Load all articles, or one month, into the monthly table and return its row distribution.

    A partition usage summary is stored alongside the table.
    """
    store = Store(spark, out_dir)
    articles = MonthlyArticles(store)
    news = read_table(spark, data_dir, "news")
    if month:
        articles.load_month(news, month)
    else:
        articles.load(news)
    distribution_df = materialize(articles.distribution())
    store.table(PARTITION_USAGE).rebuild(partition_usage(distribution_df))
    return distribution_df


def future_partition_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the catch-all into monthly partitions and return each article's old and new partition.

    The table is loaded first if it does not exist yet.
    """
    articles = MonthlyArticles(Store(spark, out_dir))
    if not articles.table.exists:
        articles.load(read_table(spark, data_dir, "news"))
    original_partitions = list(articles.table.partitions())
    articles.split_catch_all()
    partition_col = col(_PARTITION_COLUMN)
    return articles.table.read().select(
        "news_id",
        "publish_date",
        "title",
        when(partition_col.isin(original_partitions), partition_col)
        .otherwise(CATCH_ALL_PARTITION)
        .alias("partition_before"),
        partition_col.alias("partition_after"),
    )
