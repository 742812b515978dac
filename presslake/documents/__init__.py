"""Jobs that query and update the collection of nested article documents."""

from presslake.documents.authors import (
    article_publish_author_upsert,
    author_stats_build,
    category_catalogue,
)
from presslake.documents.backfills import article_hash_backfill, comment_link_backfill
from presslake.documents.breakdowns import (
    author_engagement_lookup,
    category_tag_usage,
    monthly_category_trends,
    source_category_breakdown,
    top_document_tags,
)
from presslake.documents.bulk_write import article_bulk_write
from presslake.documents.comments import (
    comment_thread_depths,
    embedded_comment_engagement,
    first_comment_per_reader,
    most_liked_discussions,
)
from presslake.documents.duplicates import (
    content_lookalike_groups,
    duplicate_article_clusters,
    duplicate_article_removal,
    duplicate_hash_groups,
    duplication_stats,
)
from presslake.documents.facets import faceted_overview
from presslake.documents.filters import saved_document_filters
from presslake.documents.health import store_health_scorecard
from presslake.documents.intake import (
    article_ingest_unique_hash,
    article_schema_validation,
)
from presslake.documents.list_edits import article_label_append, embedded_comment_edits
from presslake.documents.listings import (
    category_teasers,
    recent_category_stats,
    top_articles_listing,
    top_authors_listing,
)
from presslake.documents.maintenance import article_purge, category_mass_update

__all__ = [
    "article_bulk_write",
    "article_hash_backfill",
    "article_ingest_unique_hash",
    "article_label_append",
    "article_publish_author_upsert",
    "article_purge",
    "article_schema_validation",
    "author_engagement_lookup",
    "author_stats_build",
    "category_catalogue",
    "category_mass_update",
    "category_tag_usage",
    "category_teasers",
    "comment_link_backfill",
    "comment_thread_depths",
    "content_lookalike_groups",
    "duplicate_article_clusters",
    "duplicate_article_removal",
    "duplicate_hash_groups",
    "duplication_stats",
    "embedded_comment_edits",
    "embedded_comment_engagement",
    "faceted_overview",
    "first_comment_per_reader",
    "monthly_category_trends",
    "most_liked_discussions",
    "recent_category_stats",
    "saved_document_filters",
    "source_category_breakdown",
    "store_health_scorecard",
    "top_articles_listing",
    "top_authors_listing",
    "top_document_tags",
]
