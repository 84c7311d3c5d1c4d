"""Approximate screens over the trusted sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.jobs.inputs import SalesInputs
from sievekit.operators import approx
from sievekit.operators.enrich import enrich


def approx_distinct_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted rows against an estimate of distinct sale keys."""
    return approx.distinct_screen(SalesInputs(spark, folder).trusted_facts, "sale_id")


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile sale amount per category."""
    return approx.quantiles_by(SalesInputs(spark, folder).trusted_facts, "category")


def approx_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per customer state."""
    inputs = SalesInputs(spark, folder)
    sales = inputs.valid.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return approx.distinct_by(enrich(sales, inputs.current_customers, columns=("state",)), "customer_state")
