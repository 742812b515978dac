"""Detect increments that would overflow a 64-bit counter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    isnull,
    sort_array,
    struct,
    try_add,
    when,
    zip_with,
)

from presslake.functions.columns import fill_null
from presslake.operators.joins import union_by_name, semi_join
from presslake.operators.ordered import with_row_number
from presslake.sources.scratch import materialize

# Wide enough to sum 64-bit values without overflow.
WIDE_DECIMAL_TYPE = "decimal(38, 0)"

_MAX_BIGINT = 2**63 - 1
_STEPS_PER_PASS = 10_000


def find_overflowing_steps(
    steps: DataFrame, group: Sequence[str], step_id: str, counters: Sequence[str]
) -> DataFrame:
    """Return the ids of steps that overflow when applied in order per group, skipping failures.

    For each counter, a step has ``start_<counter>``, its group's initial value, and
    ``added_<counter>``. Only groups whose increments could exceed the limit are checked.
    Their steps depend on each other, so they are replayed sequentially in bounded batches.
    """

    def abs_decimal(column: str) -> Column:
        return F.abs(fill_null(column, 0).cast(WIDE_DECIMAL_TYPE))

    def to_counter_array(prefix: str) -> Column:
        return array(*[fill_null(f"{prefix}_{name}", 0) for name in counters])

    upper_bounds = [
        F.max(abs_decimal(f"start_{name}")) + F.sum(abs_decimal(f"added_{name}"))
        for name in counters
    ]
    states = (
        steps.groupBy(*group, to_counter_array("start").alias("values"))
        .agg(count("*").alias("length"), array_max(array(*upper_bounds)).alias("reach"))
        .filter(col("reach") > _MAX_BIGINT)
    )
    failures = [steps.select(step_id).limit(0)]
    if max_group_size := states.agg(F.max("length")).first()[0]:
        numbered_steps = materialize(
            with_row_number(semi_join(steps, states, group), group, [step_id], "place")
        )
        step = struct(
            col(step_id).alias("id"), to_counter_array("added").alias("amounts")
        )
        for offset in range(0, max_group_size, _STEPS_PER_PASS):
            batch_df = numbered_steps.filter(
                col("place").between(offset + 1, offset + _STEPS_PER_PASS)
            )
            step_queues = batch_df.groupBy(*group).agg(
                sort_array(collect_list(step)).alias("queue")
            )
            initial_state = struct(
                "values", array().cast("array<bigint>").alias("failed")
            )
            next_state = inline(array(aggregate("queue", initial_state, _apply_step)))
            states = materialize(
                states.join(step_queues, list(group)).select(*group, next_state)
            )
            failures.append(states.select(explode("failed").alias(step_id)))
    return union_by_name(failures)


def _apply_step(state: Column, step: Column) -> Column:
    new_values = zip_with(
        state["values"], step["amounts"], lambda value, delta: try_add(value, delta)
    )
    failed_state = state.withField("failed", array_append(state["failed"], step["id"]))
    return when(exists(new_values, isnull), failed_state).otherwise(
        state.withField("values", new_values)
    )
