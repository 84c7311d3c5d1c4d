"""The frames most jobs start from, derived lazily from one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sievekit.operators.classify import classify, quarantine, valid
from sievekit.operators.enrich import enrich
from sievekit.operators.latest import latest_per_key
from sievekit.sources import tables


class SalesInputs:
    """Sales, customers and what the quality rules make of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def sales(self) -> DataFrame:
        """Every sales row as stored."""
        return tables.sales(self.spark, self.folder)

    @cached_property
    def customers(self) -> DataFrame:
        """Every customer version as stored."""
        return tables.customer_versions(self.spark, self.folder)

    @cached_property
    def classified(self) -> DataFrame:
        """Every sale with its quarantine reason (NULL when valid)."""
        return classify(self.sales)

    @cached_property
    def valid(self) -> DataFrame:
        """Sales that break no rule."""
        return valid(self.sales)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Sales that break a rule, with the reason."""
        return quarantine(self.sales)

    @cached_property
    def current_customers(self) -> DataFrame:
        """The newest version of each customer."""
        return latest_per_key(self.customers)

    @property
    def trusted_facts(self) -> DataFrame:
        """The trusted rows when no customer attribute is needed.

        Enrichment is a left join to a dimension with one row per key, so it
        keeps exactly one row per valid sale; a report that reads no customer
        attribute can therefore read the valid sales and skip the join.
        """
        return self.valid

    @cached_property
    def trusted(self) -> DataFrame:
        """Valid sales enriched with the current customer's attributes."""
        return enrich(self.valid, self.current_customers)
