"""Each job against its SQL statement of the same result, run by DuckDB over
the same Parquet tables."""

import pytest

from sievekit.jobs import checks, history, layers, profile, quality, repairs, reports
from tests.oracle import assert_same_rows

CASES = [
    (quality.historical_enrichment, quality.HISTORICAL_ENRICHMENT_SQL),
    (reports.normalized_revenue_by_category, reports.NORMALIZED_REVENUE_BY_CATEGORY_SQL),
    (history.run_regressions, history.RUN_REGRESSIONS_SQL),
    (repairs.quarantine_reprocess, repairs.QUARANTINE_REPROCESS_SQL),
    (reports.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    (reports.revenue_by_state, reports.REVENUE_BY_STATE_SQL),
    (reports.revenue_by_payment, reports.REVENUE_BY_PAYMENT_SQL),
    (reports.daily_revenue, reports.DAILY_REVENUE_SQL),
    (reports.quarantine_by_day, reports.QUARANTINE_BY_DAY_SQL),
    (reports.quarantine_by_file, reports.QUARANTINE_BY_FILE_SQL),
    (reports.sale_dates_touched_since, reports.SALE_DATES_TOUCHED_SINCE_SQL),
    (reports.trusted_totals, reports.TRUSTED_TOTALS_SQL),
    (reports.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (profile.stage_counts, profile.STAGE_COUNTS_SQL),
    (profile.null_counts, profile.NULL_COUNTS_SQL),
    (profile.duplicate_customer_keys, profile.DUPLICATE_CUSTOMER_KEYS_SQL),
    (profile.duplicate_sale_ids, profile.DUPLICATE_SALE_IDS_SQL),
    (profile.repeated_sale_rows, profile.REPEATED_SALE_ROWS_SQL),
    (profile.ranked_reasons, profile.RANKED_REASONS_SQL),
    (profile.rejections_by_reason, profile.REJECTIONS_BY_REASON_SQL),
    (profile.run_metrics, profile.RUN_METRICS_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.check_join_fanout, checks.CHECK_JOIN_FANOUT_SQL),
    (checks.check_rejection_rate, checks.CHECK_REJECTION_RATE_SQL),
    (history.run_status, history.RUN_STATUS_SQL),
    (history.check_duration, history.CHECK_DURATION_SQL),
    (history.run_history_grading, history.RUN_HISTORY_GRADING_SQL),
    (history.run_log_reconciliation, history.RUN_LOG_RECONCILIATION_SQL),
    (history.daily_run_summary, history.DAILY_RUN_SUMMARY_SQL),
    (history.log_name_collisions, history.LOG_NAME_COLLISIONS_SQL),
    (history.run_log_json_roundtrip, history.RUN_LOG_JSON_ROUNDTRIP_SQL),
    (layers.write_layers, layers.WRITE_LAYERS_SQL),
    (layers.read_back_layers, layers.READ_BACK_LAYERS_SQL),
    (layers.check_reconciliation, layers.CHECK_RECONCILIATION_SQL),
    (layers.quality_checks_enforced, layers.QUALITY_CHECKS_ENFORCED_SQL),
    (layers.register_trusted_table, layers.REGISTER_TRUSTED_TABLE_SQL),
    (layers.report_refresh, layers.REPORT_REFRESH_SQL),
    (layers.backfill_sale_dates, layers.BACKFILL_SALE_DATES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, sf_odd, job, sql):
    assert_same_rows(job(spark, sf_odd), sf_odd, sql)
