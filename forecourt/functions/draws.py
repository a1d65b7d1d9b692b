"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` returns different values when partitioning changes, or even when a failed task is
retried with rows in a different order. Hashing the key avoids both problems.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName

_FRACTION_BITS = 53


class RandomColumnGenerator:
    """Generate deterministic random columns. Draws with different names are independent."""

    def __init__(self, seed: int, namespace: str, *key: ColumnOrName):
        self._stream = f"{seed}/{namespace}"
        self._key = key

    def fraction(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        key_hash = F.xxhash64(*self._key, F.lit(f"{self._stream}/{name}"))
        return (
            F.shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) * 2.0**-_FRACTION_BITS
        )

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction(name) < probability

    def below(self, name: str, upper_bound: int) -> Column:
        """Return a random bigint from 0 to ``upper_bound - 1``."""
        return F.floor(self.fraction(name) * upper_bound)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random int from ``low`` to ``high``, inclusive."""
        return (self.below(name, high - low + 1) + low).cast("int")

    def number(
        self, name: str, low: float, high: float, places: int | None = None
    ) -> Column:
        """Return a random double between ``low`` and ``high``, rounded if ``places`` is given."""
        value = self.fraction(name) * (high - low) + low
        return value if places is None else F.rint(value * 10**places) / 10**places

    def day(self, name: str, start_date: date, num_days: int) -> Column:
        """Return a random date within the ``num_days`` days beginning on ``start_date``."""
        return F.date_add(F.lit(start_date), self.integer(name, 0, num_days - 1))

    def weighted(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a label with probability proportional to its weight."""
        *labels, last_label = weights
        sample = self.fraction(name) * sum(weights.values())
        cutoffs = accumulate(weights[label] for label in labels)
        cases = [
            F.when(sample < cutoff, label)
            for label, cutoff in zip(labels, cutoffs, strict=True)
        ]
        return F.coalesce(*cases, F.lit(last_label))
