"""Generate clean synthetic tables from a dataset spec."""

from pyspark.sql import DataFrame

from forecourt.sources.tables import (
    CUSTOMERS,
    DEALERS,
    HEADERS,
    INVENTORY,
    ITEMS,
    MATERIALS,
    ORDERS,
    SALES,
)
from forecourt.synthetic import erp, retail
from forecourt.synthetic.blueprint import Blueprint
from forecourt.synthetic.vocabulary import Vocabulary


class Generator:
    """Generates the eight source tables. Output is deterministic for a given spec and seed."""

    def __init__(self, spec: Blueprint, seed: int = retail.SEED):
        self._blueprint = spec
        self._spark = spec.spark
        self._size = spec.size
        self._values = spec.values
        self._seed = seed

    def dealers(self) -> DataFrame:
        """Generate five dealers per hub city and three per non-hub city."""
        dealer_types = self._values(DEALERS, "dealer_type")
        brands = self._values(DEALERS, "oem_brand")
        return retail.make_dealers(
            self._blueprint.cities(), dealer_types, brands, self._seed
        )

    def sales(self, dealers_df: DataFrame) -> DataFrame:
        """Generate sales, sampling dealer IDs and brands from the given dealers."""
        return retail.make_sales(
            self._spark,
            self._size(SALES),
            Vocabulary.of_column(dealers_df, "dealer_id"),
            Vocabulary.of_column(dealers_df, "oem_brand"),
            self._values(SALES, "segment"),
            self._seed,
        )

    def service_orders(self, dealers_df: DataFrame) -> DataFrame:
        """Generate service orders for the given dealers."""
        dealer_ids = Vocabulary.of_column(dealers_df, "dealer_id")
        service_types = self._values(ORDERS, "service_type")
        return retail.make_service_orders(
            self._spark, self._size(ORDERS), dealer_ids, service_types, self._seed
        )

    def inventory(self, dealers_df: DataFrame) -> DataFrame:
        """Generate inventory snapshots for the given dealers."""
        dealer_ids = Vocabulary.of_column(dealers_df, "dealer_id")
        categories = self._values(INVENTORY, "part_category")
        return retail.make_inventory(
            self._spark, self._size(INVENTORY), dealer_ids, categories, self._seed
        )

    def customers(self) -> DataFrame:
        """Generate the customer master table."""
        countries = self._values(CUSTOMERS, "land1")
        return erp.make_customers(
            self._spark, self._size(CUSTOMERS), countries, self._seed
        )

    def materials(self) -> DataFrame:
        """Generate the material master table."""
        material_types = self._values(MATERIALS, "mtart")
        return erp.make_materials(
            self._spark, self._size(MATERIALS), material_types, self._seed
        )

    def headers(self) -> DataFrame:
        """Generate document headers that reference the generated customers."""
        return erp.make_headers(
            self._spark,
            self._size(HEADERS),
            self._size(CUSTOMERS),
            self._values(HEADERS, "auart"),
            self._values(HEADERS, "vkorg"),
            self._seed,
        )

    def items(self, headers_df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """Generate three line items per header that reference the generated materials."""
        plants = self._values(ITEMS, "werks")
        return erp.make_items(
            headers_df, self._size(MATERIALS), plants, self._seed, carry=carry
        )
