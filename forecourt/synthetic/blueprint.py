"""Synthetic dataset specification: row counts and column values for each table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import (
    CUSTOMERS,
    DEALERS,
    HEADERS,
    INVENTORY,
    MATERIALS,
    ORDERS,
    SALES,
    Table,
)
from forecourt.synthetic.retail import dealer_cities
from forecourt.synthetic.vocabulary import Vocabulary

# Row counts at the default scale, before defects are injected.
DEFAULT_ROW_COUNTS = {
    SALES.name: 150_000,
    ORDERS.name: 120_000,
    INVENTORY.name: 80_000,
    CUSTOMERS.name: 5_000,
    MATERIALS.name: 2_000,
    HEADERS.name: 20_000,
}


@dataclass(frozen=True)
class Variety:
    """The number of distinct locations and labels to generate when there is no reference data.

    Values are named ``<column>-<number>``. Cities are assigned round-robin to countries, and
    countries to regions; the first ``hubs`` cities get more dealers. Every other vocabulary has
    ``labels`` entries.
    """

    cities: int = 19
    countries: int = 7
    regions: int = 2
    hubs: int = 3
    labels: int = 9


class Blueprint:
    """Row counts and values from the reference tables in ``model``, or synthetic defaults.

    ``sizes`` overrides row counts by table name, and ``scale`` multiplies the remaining counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Inputs | None = None,
        sizes: Mapping[str, int] | None = None,
        scale: float = 1.0,
        variety: Variety = Variety(),
    ):
        if unknown_tables := set(sizes or ()).difference(DEFAULT_ROW_COUNTS):
            raise ValueError(
                f"No size can be set for {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._model = model
        self._sizes = dict(sizes or {})
        self._scale = scale
        self._variety = variety

    def size(self, table: Table) -> int:
        """Return the number of rows to generate for a table."""
        if table.name not in self._sizes:
            row_count = (
                self._model[table].count()
                if self._model
                else DEFAULT_ROW_COUNTS[table.name]
            )
            self._sizes[table.name] = round(row_count * self._scale)
        return self._sizes[table.name]

    def values(self, table: Table, column: str) -> Vocabulary:
        """Return the vocabulary to sample a column's values from."""
        if self._model:
            return Vocabulary.of_column(self._model[table], column)
        return Vocabulary(
            [f"{column}-{index}" for index in range(self._variety.labels)]
        )

    def cities(self) -> DataFrame:
        """Return the cities that dealers can be assigned to."""
        if self._model:
            return dealer_cities(self._model[DEALERS])
        city_id = F.col("id")
        cardinalities = self._variety
        country_id = city_id % cardinalities.countries
        ids = {
            "country": country_id,
            "city": city_id,
            "region": country_id % cardinalities.regions,
        }
        name_cols = (
            F.concat_ws("-", F.lit(column), ids[column]).alias(column) for column in ids
        )
        is_hub = (city_id < cardinalities.hubs).alias("is_hub")
        return self.spark.range(cardinalities.cities).select(*name_cols, is_hub)
