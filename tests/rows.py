"""Small made-up sales and customer rows for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sievekit.schemas import CUSTOMER_SCHEMA, SALES_SCHEMA

DAY = dt.date(2026, 8, 1)
AT = dt.datetime(2026, 8, 1, 12, 0, 0)


def sale(sale_id, customer_id, total="10.00", quantity=1, category="home", payment="card",
         status="approved", day=DAY, at=AT, price=None, product="Lamp"):
    total = None if total is None else Decimal(total)
    price = Decimal(price) if price is not None else total
    return (sale_id, customer_id, product, category, quantity, price, total, payment, status, day,
            at, "f.csv")


def sales_df(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def customer(customer_id, name="Ana", email=None, city="Porto", state="SP", updated_at=DAY):
    return (customer_id, name, email or f"{name.lower()}@example.com", city, state, updated_at)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)
