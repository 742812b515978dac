"""Read-only reports over the relational tables."""

from presslake.reports.activity import (
    headline_watch,
    hourly_publication_share,
    monthly_activity,
    monthly_cumulative_views,
    tag_popularity,
    weekly_publication_stats,
)
from presslake.reports.authors import (
    author_output_stats,
    author_summary,
    most_prolific_authors,
    most_viewed_authors,
)
from presslake.reports.categories import (
    category_activity_last_month,
    category_growth_trends,
    category_kpi_board,
    category_last_day_activity,
    category_summary,
    weekly_category_stats,
)
from presslake.reports.comparisons import (
    article_share_of_category,
    article_view_ranks,
    author_previous_article_diff,
    views_moving_average,
)
from presslake.reports.headlines import (
    latest_approved_comments,
    latest_articles_feed,
    latest_bylines,
    latest_tagged_articles,
    most_viewed_articles,
    top_articles_of_month,
    top_articles_of_week,
    top_commented_article_cards,
    top_recent_article_cards,
)
from presslake.reports.management import management_summary_report
from presslake.reports.outlets import (
    source_efficiency,
    source_engagement_ranking,
    source_summary,
    source_weekly_market_share,
)

__all__ = [
    "article_share_of_category",
    "article_view_ranks",
    "author_output_stats",
    "author_previous_article_diff",
    "author_summary",
    "category_activity_last_month",
    "category_growth_trends",
    "category_kpi_board",
    "category_last_day_activity",
    "category_summary",
    "headline_watch",
    "hourly_publication_share",
    "latest_approved_comments",
    "latest_articles_feed",
    "latest_bylines",
    "latest_tagged_articles",
    "management_summary_report",
    "monthly_activity",
    "monthly_cumulative_views",
    "most_prolific_authors",
    "most_viewed_articles",
    "most_viewed_authors",
    "source_efficiency",
    "source_engagement_ranking",
    "source_summary",
    "source_weekly_market_share",
    "tag_popularity",
    "top_articles_of_month",
    "top_articles_of_week",
    "top_commented_article_cards",
    "top_recent_article_cards",
    "views_moving_average",
    "weekly_category_stats",
    "weekly_publication_stats",
]
