import pytest

from sievekit.jobs import quality
from tests.oracle import assert_same_rows

CASES = [
    (quality.classified_sales, quality.CLASSIFIED_SALES_SQL),
    (quality.quarantine_sales, quality.QUARANTINE_SALES_SQL),
    (quality.valid_sales, quality.VALID_SALES_SQL),
    (quality.rejected_null_customer, quality.REJECTED_NULL_CUSTOMER_SQL),
    (quality.rejected_negative_total, quality.REJECTED_NEGATIVE_TOTAL_SQL),
    (quality.current_customers, quality.CURRENT_CUSTOMERS_SQL),
    (quality.trusted_sales, quality.TRUSTED_SALES_SQL),
    (quality.orphan_sales, quality.ORPHAN_SALES_SQL),
    (quality.unknown_customer_keys, quality.UNKNOWN_CUSTOMER_KEYS_SQL),
    (quality.customer_version_ties, quality.CUSTOMER_VERSION_TIES_SQL),
    (quality.undated_customer_versions, quality.UNDATED_CUSTOMER_VERSIONS_SQL),
    (quality.first_customers_by_key, quality.FIRST_CUSTOMERS_BY_KEY_SQL),
    (quality.amount_mismatch_sales, quality.AMOUNT_MISMATCH_SALES_SQL),
    (quality.late_landing_sales, quality.LATE_LANDING_SALES_SQL),
    (quality.label_variants, quality.LABEL_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_tables(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, sf_odd, job, sql):
    assert_same_rows(job(spark, sf_odd), sf_odd, sql)
