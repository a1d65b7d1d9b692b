"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network whose two halves are the even and odd positions.

    Each round shifts the symbols of one half, modulo their radices, by offsets derived from the
    SHA-256 of the key and the other half. Every round is invertible, so the network is a
    permutation of exactly the domain defined by the radices. This is not a NIST-standardized
    cipher.
    """

    key: str
    backwards: bool = False

    def permute(self, tweak: Column | str, symbols: Column, radices: Column) -> Column:
        """Permute an array of symbols, each below its radix. The tweak selects the permutation."""
        rounds = list(range(_NUM_ROUNDS))[:: -1 if self.backwards else 1]

        def apply_rounds(radices: Column) -> Column:
            return F.aggregate(
                F.array(*map(F.lit, rounds)),
                symbols.cast("array<long>"),
                lambda state, round_num: self._step(
                    F.lit(tweak), state, radices, round_num
                ),
            )

        return let(radices, apply_rounds)

    def _step(
        self, tweak: Column, state: Column, radices: Column, round_num: Column
    ) -> Column:
        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            offset = F.pmod(F.xxhash64(seed, i), radices[i])
            shifted = F.pmod(
                symbol - offset if self.backwards else symbol + offset, radices[i]
            )
            return F.when(i % 2 == round_num % 2, shifted).otherwise(symbol)

        unchanged_half = F.filter(state, lambda _, i: i % 2 != round_num % 2)
        message = [
            tweak,
            round_num,
            radices.cast("string"),
            unchanged_half.cast("string"),
        ]
        return let(
            F.sha2(F.concat_ws("|", F.lit(self.key), *message), 256),
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )
