"""Distinguish random strings from ordinary identifiers with two character-level Markov chains."""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    greatest,
    instr,
    length,
    lit,
    split,
    transform,
)

from presslake.llm.expressions import bind_once

# State 0 represents both the start of a token and any character outside this alphabet.
_ALPHABET = string.ascii_letters + string.digits + "+/_-="
_NUM_STATES = len(_ALPHABET) + 1
# Total pseudocount that smooths each state's transitions towards the chain's character frequencies.
_SMOOTHING = 20


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log2 likelihood ratios of random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Train both chains on rows of ``token`` and ``is_random``; rows with a null are ignored.

        Only transition counts, at most two per state pair, are collected to the driver.
        With no samples the chains are identical and every token scores 0.
        """
        transitions = samples.select(
            "is_random", explode(_transitions(col("token"))).alias("step")
        )
        counts = {label: [0] * _NUM_STATES**2 for label in (True, False)}
        for label, transition, count in (
            transitions.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[label][transition] = count
        probabilities = zip(
            _smoothed_probabilities(counts[True]),
            _smoothed_probabilities(counts[False]),
        )
        return cls(
            tuple(log2(p_random / p_ordinary) for p_random, p_ordinary in probabilities)
        )

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits per character; above 0 suggests a random string."""
        ratios_csv = ",".join(f"{ratio:.4f}" for ratio in self.log_ratios)
        ratios = split(lit(ratios_csv), ",").cast("array<double>")
        transitions = _transitions(token)
        bits = aggregate(
            transitions, lit(0.0), lambda acc, transition: acc + ratios[transition]
        )
        return bits / greatest(length(token), lit(1))


def _transitions(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    characters = array_remove(split(token, ""), "")
    return bind_once(
        transform(characters, lambda char: instr(lit(_ALPHABET), char)),
        encode_transitions,
    )


def _smoothed_probabilities(counts: list[int]) -> list[float]:
    state_counts = [sum(counts[state::_NUM_STATES]) + 1 for state in range(_NUM_STATES)]
    prior = [
        _SMOOTHING * state_count / sum(state_counts) for state_count in state_counts
    ]
    rows = (
        counts[start : start + _NUM_STATES]
        for start in range(0, len(counts), _NUM_STATES)
    )
    return [
        (count + pseudocount) / (sum(row) + _SMOOTHING)
        for row in rows
        for count, pseudocount in zip(row, prior, strict=True)
    ]
