"""Format-preserving encryption of arrays of bounded integers, as a column expression."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from presslake.llm.expressions import bind_once

_ROUNDS = 10


def field(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a cipher input field for an integer ``value`` in the range ``[low, low + size)``."""
    parts = {"value": value, "low": low, "size": size}
    return struct(
        *[lit(part).cast("bigint").alias(name) for name, part in parts.items()]
    )


@dataclass(frozen=True, repr=False)
class FeistelCipher:
    """A mixed-radix Feistel network whose halves are the even- and odd-indexed fields.

    Each round shifts the fields in one half, modulo their sizes, by a SHA-256 hash of the key and
    the other half. The network therefore permutes exactly the format's domain, so no cycle walking
    is needed. Set ``inverse`` to decrypt.
    """

    secret: str
    inverse: bool = False

    def permuted(self, fields: Column, tweak: str) -> Column:
        """Return the permuted values of ``fields``. Each ``tweak`` selects its own permutation."""
        key = hashlib.sha256(f"{tweak}\0{self.secret}".encode()).hexdigest()
        rounds = sequence(lit(1), lit(_ROUNDS))
        rounds, sign = (reverse(rounds), -1) if self.inverse else (rounds, 1)

        def apply_network(fields: Column) -> Column:
            def apply_round(state: Column, round_number: Column) -> Column:
                def shift(seed: Column, offset: Column, i: Column) -> Column:
                    amount = conv(substring(_digest(seed, i), 1, 15), 16, 10).cast(
                        "bigint"
                    )
                    shifted = pmod(offset + sign * amount, fields[i]["size"])
                    return when(i % 2 == round_number % 2, shifted).otherwise(offset)

                fixed_half = F.filter(state, lambda _, i: i % 2 != round_number % 2)
                return bind_once(
                    _digest(lit(key), round_number, fields["size"], fixed_half),
                    lambda seed: transform(
                        state, lambda offset, i: shift(seed, offset, i)
                    ),
                )

            offsets = transform(fields, lambda x: x["value"] - x["low"])
            permuted_offsets = aggregate(rounds, offsets, apply_round)
            return zip_with(
                fields, permuted_offsets, lambda x, offset: x["low"] + offset
            )

        return bind_once(fields, apply_network)


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws(":", *[part.cast("string") for part in parts]), 256)
