"""Structured Streaming jobs over the event topics and the document feeds.

A job processes all available input and returns its table. Given a trigger interval in ``every``,
such as "30 seconds", it keeps running instead. Restarting with the same ``out_dir`` resumes from
the checkpoint. Output topics go to the ``feeds`` address, by default a directory in ``out_dir``.
"""

from presslake.streaming.author_mart import author_mart_change_stream
from presslake.streaming.cache_expiry import cache_expiry_stream
from presslake.streaming.connectors import export_changed_counters, sink_view_totals
from presslake.streaming.consumers import (
    article_counters_consumer,
    publish_notifications_consumer,
    run_consumer_group,
)
from presslake.streaming.dead_letters import dead_letter_log_stream
from presslake.streaming.document_history import (
    document_history_stream,
    replicated_collection,
)
from presslake.streaming.first_hour import first_hour_engagement_stream
from presslake.streaming.ingest import event_schema_ingest_stream
from presslake.streaming.producer import article_event_publish
from presslake.streaming.sessions import reader_sessions_stream
from presslake.streaming.titles import title_dedup_stream
from presslake.streaming.totals import (
    category_minute_windows_stream,
    like_totals_stream,
    view_leaderboard_stream,
)
from presslake.streaming.views import views_stream_app

__all__ = [
    "article_counters_consumer",
    "article_event_publish",
    "author_mart_change_stream",
    "cache_expiry_stream",
    "category_minute_windows_stream",
    "dead_letter_log_stream",
    "document_history_stream",
    "event_schema_ingest_stream",
    "export_changed_counters",
    "first_hour_engagement_stream",
    "like_totals_stream",
    "publish_notifications_consumer",
    "reader_sessions_stream",
    "replicated_collection",
    "run_consumer_group",
    "sink_view_totals",
    "title_dedup_stream",
    "view_leaderboard_stream",
    "views_stream_app",
]
