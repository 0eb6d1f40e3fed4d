"""A keyed permutation of mixed-radix symbol sequences, implemented as a column expression.

This is an alternating Feistel network (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
Symbols at even indices form one half and those at odd indices form the other. Each round adds element-wise
offsets to one half, derived from a keyed SHA-256 of the other half.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.expressions import bind

ROUNDS = 12


@dataclass(frozen=True)
class FeistelCipher:
    """Applies the permutations defined by `key`, or their inverses if `inverse` is set."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Map an array of integers, each below its radix, to another such array. `tweak` selects the permutation."""
        subkey = F.lit(hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest())
        rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        round_order, sign = (F.reverse(rounds), -1) if self.inverse else (rounds, 1)

        def apply_round(state: Column, round_index: Column, moduli: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column, digest: Column) -> Column:
                shifted = F.pmod(
                    symbol + sign * F.pmod(F.xxhash64(digest, index), moduli[index]),
                    moduli[index],
                )
                return F.when(
                    index % 2 == round_index % 2, shifted.cast("int")
                ).otherwise(symbol)

            other_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
            message = F.concat(F.array(round_index, F.size(state)), other_half).cast(
                "array<string>"
            )
            return bind(
                F.sha2(F.concat_ws(",", subkey, message), 256),
                lambda digest: F.transform(
                    state, lambda symbol, index: shift_symbol(symbol, index, digest)
                ),
            )

        initial = symbols.cast("array<int>")
        return bind(
            radices,
            lambda moduli: F.aggregate(
                round_order, initial, lambda state, i: apply_round(state, i, moduli)
            ),
        )
