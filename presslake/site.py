"""News site constants and helpers shared across jobs."""

import os
from datetime import datetime, timedelta, timezone

# Environment variable that overrides the current time (UTC), for processing historical exports.
NOW_ENV_VAR = "PRESSLAKE_NOW"

# Standard categories by ID, used to validate documents and label events.
STANDARD_CATEGORIES = {
    1: "politics",
    2: "sports",
    3: "technology",
    4: "entertainment",
    5: "business",
    6: "health",
    7: "science",
}

# Valid statuses for a logged tuning step.
STEP_STATUSES = ("started", "completed", "failed")

# Key prefix and TTL for cached articles. The TTL is measured from the last write.
CACHE_KEY_PREFIX = "article:"
CACHE_TTL = timedelta(seconds=3600)


def get_current_time() -> datetime:
    """Return the default ``as_of`` for jobs: the current UTC time, or ``PRESSLAKE_NOW`` if set."""
    if override := os.environ.get(NOW_ENV_VAR):
        return datetime.fromisoformat(override)
    return datetime.now(timezone.utc).replace(tzinfo=None)
