"""Approximate aggregations, forecasting and category classification."""

from presslake.estimates.classifier import category_classifier
from presslake.estimates.forecast import category_views_forecast
from presslake.estimates.sketches import approx_unique_readers, approx_view_percentiles

__all__ = [
    "approx_unique_readers",
    "approx_view_percentiles",
    "category_classifier",
    "category_views_forecast",
]
