"""Query benchmarking: storage layout experiments and the tuning run log."""

from presslake.plans.document_layouts import document_layout_comparison
from presslake.plans.layouts import (
    partition_experiment_report,
    partition_layout_comparison,
)
from presslake.plans.tuning import (
    costliest_tuning_steps,
    latest_tuning_steps,
    tuning_before_after,
    tuning_progress_metrics,
)

__all__ = [
    "costliest_tuning_steps",
    "document_layout_comparison",
    "latest_tuning_steps",
    "partition_experiment_report",
    "partition_layout_comparison",
    "tuning_before_after",
    "tuning_progress_metrics",
]
