"""Query plan inspection and benchmarking utilities."""

import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from statistics import median

from pyspark.sql import DataFrame

# Two timings are treated as equal unless they differ by more than this fraction of the slower one.
NOISE_MARGIN = 0.2


@dataclass(frozen=True)
class FileScan:
    """A file scan node in a physical plan, as reported by ``explain``."""

    partition_filters: str
    pushed_filters: str
    read_schema: str


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, or the executed plan after an action on ``df``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_file_scans(df: DataFrame) -> list[FileScan]:
    """Return a query's file scans, for inspecting filter pushdown and column pruning."""

    def extract_field(node: str, name: str) -> str:
        match = re.search(rf"^{name}: (.*)$", node, re.MULTILINE)
        return match[1] if match else ""

    return [
        FileScan(
            *(
                extract_field(node, name)
                for name in ("PartitionFilters", "PushedFilters", "ReadSchema")
            )
        )
        for node in get_physical_plan(df).split("\n\n")
        if "\nReadSchema: " in node
    ]


@dataclass(frozen=True)
class Timing:
    """A query's result and the duration of each timed run in milliseconds."""

    answer: tuple
    runs: list[int]

    @property
    def median(self) -> int:
        return round(median(self.runs))


def benchmark_interleaved(
    before: Callable[[], tuple], after: Callable[[], tuple], runs: int
) -> tuple[Timing, Timing]:
    """Time two variants of a query, alternating execution order after one warm-up run each."""
    variants = [(query, Timing(tuple(query()), [])) for query in (before, after)]
    for run in range(runs):
        for query, timing in reversed(variants) if run % 2 else variants:
            timing.runs.append(milliseconds(query))
    return variants[0][1], variants[1][1]


def milliseconds(query: Callable[[], tuple]) -> int:
    """Run the query once and return the elapsed milliseconds, including planning."""
    start_time = time.perf_counter()
    query()
    return round((time.perf_counter() - start_time) * 1000)


def verdict(before: Timing, after: Timing) -> str:
    """Classify ``after`` as 'faster', 'slower' or 'same' relative to ``before``.

    Returns 'same' if the medians are within ``NOISE_MARGIN`` or the timing ranges overlap.
    """
    if after.median < (1 - NOISE_MARGIN) * before.median and max(after.runs) < min(
        before.runs
    ):
        return "faster"
    if before.median < (1 - NOISE_MARGIN) * after.median and max(before.runs) < min(
        after.runs
    ):
        return "slower"
    return "same"


def examined(selection: DataFrame) -> tuple[int, int]:
    """Execute a simple filter query and return its output and scanned row counts."""
    execution = selection.select()._jdf.queryExecution()
    rows_returned = execution.toRdd().count()
    scan = execution.executedPlan().collectLeaves().head()
    return rows_returned, scan.metrics().apply("numOutputRows").value()
