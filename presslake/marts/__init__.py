"""Data marts: persisted document aggregates for dashboards."""

from presslake.marts.authors import (
    author_category_day_mart,
    author_category_mart,
    author_day_mart_refresh,
)
from presslake.marts.check import check_author_day_mart
from presslake.marts.daily import daily_category_listing, daily_category_mart
from presslake.marts.inventory import mart_inventory, mart_totals_check

__all__ = [
    "author_category_day_mart",
    "author_category_mart",
    "author_day_mart_refresh",
    "check_author_day_mart",
    "daily_category_listing",
    "daily_category_mart",
    "mart_inventory",
    "mart_totals_check",
]
