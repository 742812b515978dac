"""Load, partition, audit and export the relational tables."""

from presslake.warehouse.assembly import article_document_assembly
from presslake.warehouse.audit import (
    constraint_audit,
    export_row_counts,
    news_table_profile,
    show_table,
)
from presslake.warehouse.cache import article_cache_snapshot, cache_leaderboard
from presslake.warehouse.live_counters import live_counter_merge
from presslake.warehouse.load import news_warehouse_load
from presslake.warehouse.partitions import (
    future_partition_split,
    monthly_partition_load,
)
from presslake.warehouse.summaries import summary_leaders, summary_tables_refresh

__all__ = [
    "article_cache_snapshot",
    "article_document_assembly",
    "cache_leaderboard",
    "constraint_audit",
    "export_row_counts",
    "future_partition_split",
    "live_counter_merge",
    "monthly_partition_load",
    "news_table_profile",
    "news_warehouse_load",
    "show_table",
    "summary_leaders",
    "summary_tables_refresh",
]
