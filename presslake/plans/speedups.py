"""Compare test execution times before and after a change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from presslake.functions.ratios import half_away, zero_unless_positive


def compare_timings(
    timings: DataFrame, test_keys: Sequence[str], is_after: Column
) -> DataFrame:
    """Return each test's maximum ``execution_time_ms`` before and after, speedup and verdict."""
    time_ms = col("execution_time_ms")
    before = col("before_ms")
    after = col("after_ms")
    is_complete = before.isNotNull() & after.isNotNull()
    speedup = zero_unless_positive("after_ms", half_away.ratio(before, after, 2))
    improvement_percent = half_away.percent(before.cast("bigint") - after, before, 1)
    verdict = (
        when(after < before, "faster")
        .when(after > before, "slower")
        .when(is_complete, "same")
        .otherwise("incomplete")
    )
    return (
        timings.groupBy(*test_keys)
        .agg(
            F.max(when(~is_after, time_ms)).alias("before_ms"),
            F.max(when(is_after, time_ms)).alias("after_ms"),
        )
        .select(
            "*",
            when(is_complete, speedup).alias("speedup"),
            when(
                is_complete, zero_unless_positive("before_ms", improvement_percent)
            ).alias("improvement_percent"),
            verdict.alias("verdict"),
        )
    )


def count_verdicts(comparison: DataFrame) -> DataFrame:
    """Return one row with the total, faster and slower test counts and an ``any_faster`` flag."""
    faster_count = count_if(col("verdict") == "faster")
    return comparison.agg(
        count("*").alias("total_tests"),
        faster_count.alias("faster_tests"),
        count_if(col("verdict") == "slower").alias("slower_tests"),
        (faster_count > 0).alias("any_faster"),
    )
