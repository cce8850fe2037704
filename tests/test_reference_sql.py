"""Each job against its DuckDB statement, on the small tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from clvspark.plans import churn, cleaning, eda, models, rfm_jobs, streaming_jobs
from clvspark.plans import reference_sql as ref
from tests.compare import assert_same

CASES = {
    "load_union": (cleaning.load_union, ref.LOAD_UNION_SQL),
    "cancellation_flag": (cleaning.cancellation_flag, ref.CANCELLATION_FLAG_SQL),
    "standardize": (cleaning.standardize, ref.STANDARDIZE_SQL),
    "remove_cancellations": (cleaning.remove_cancellations, ref.REMOVE_CANCELLATIONS_SQL),
    "remove_invalid_quantities": (cleaning.remove_invalid_quantities, ref.REMOVE_INVALID_QUANTITIES_SQL),
    "remove_invalid_prices": (cleaning.remove_invalid_prices, ref.REMOVE_INVALID_PRICES_SQL),
    "remove_missing_customers": (cleaning.remove_missing_customers, ref.REMOVE_MISSING_CUSTOMERS_SQL),
    "add_total_price": (cleaning.add_total_price, ref.ADD_TOTAL_PRICE_SQL),
    "observation_window": (rfm_jobs.observation_window, ref.OBSERVATION_WINDOW_SQL),
    "calibration_holdout_split": (rfm_jobs.calibration_holdout_split, ref.CALIBRATION_HOLDOUT_SPLIT_SQL),
    "holdout_actuals": (rfm_jobs.holdout_actuals, ref.HOLDOUT_ACTUALS_SQL),
    "clean_transactions": (cleaning.clean_transactions, ref.CLEAN_TRANSACTIONS_SQL),
    "rejected_lines": (cleaning.rejected_lines, ref.REJECTED_LINES_SQL),
    "cleaning_report": (cleaning.cleaning_report, ref.CLEANING_REPORT_SQL),
    "quality_counts": (cleaning.quality_counts, ref.QUALITY_COUNTS_SQL),
    "missing_profile": (cleaning.missing_profile, ref.MISSING_PROFILE_SQL),
    "headline_stats": (cleaning.headline_stats, ref.HEADLINE_STATS_SQL),
    "split_summary": (rfm_jobs.split_summary, ref.SPLIT_SUMMARY_SQL),
    "invoice_rollup": (rfm_jobs.invoice_rollup, ref.INVOICE_ROLLUP_SQL),
    "calibration_rfm": (rfm_jobs.calibration_rfm, ref.CALIBRATION_RFM_SQL),
    "rfm_daily": (rfm_jobs.rfm_daily, ref.RFM_DAILY_SQL),
    "rfm_home_country": (rfm_jobs.rfm_home_country, ref.RFM_HOME_COUNTRY_SQL),
    "rfm_summary": (rfm_jobs.rfm_summary, ref.RFM_SUMMARY_SQL),
    "repeat_customers": (rfm_jobs.repeat_customers, ref.REPEAT_CUSTOMERS_SQL),
    "zero_frequency_share": (rfm_jobs.zero_frequency_share, ref.ZERO_FREQUENCY_SHARE_SQL),
    "rfm_fit_input": (rfm_jobs.rfm_fit_input, ref.RFM_FIT_INPUT_SQL),
    "customer_frequency": (eda.customer_frequency, ref.CUSTOMER_FREQUENCY_SQL),
    "one_time_share": (eda.one_time_share, ref.ONE_TIME_SHARE_SQL),
    "monthly_invoices": (eda.monthly_invoices, ref.MONTHLY_INVOICES_SQL),
    "monthly_revenue": (eda.monthly_revenue, ref.MONTHLY_REVENUE_SQL),
    "top_countries": (eda.top_countries, ref.TOP_COUNTRIES_SQL),
    "describe_frequency": (eda.describe_frequency, ref.DESCRIBE_FREQUENCY_SQL),
    "gaps_line_level": (eda.gaps_line_level, ref.GAPS_LINE_LEVEL_SQL),
    "gaps_invoice_level": (eda.gaps_invoice_level, ref.GAPS_INVOICE_LEVEL_SQL),
    "describe_gaps": (eda.describe_gaps, ref.DESCRIBE_GAPS_SQL),
    "describe_rfm": (eda.describe_rfm, ref.DESCRIBE_RFM_SQL),
    "describe_holdout": (eda.describe_holdout, ref.DESCRIBE_HOLDOUT_SQL),
    "repeat_customer_rows": (eda.repeat_customer_rows, ref.REPEAT_CUSTOMER_ROWS_SQL),
    "hist_invoices_capped": (eda.hist_invoices_capped, ref.HIST_INVOICES_CAPPED_SQL),
    "hist_invoices_uncapped": (eda.hist_invoices_uncapped, ref.HIST_INVOICES_UNCAPPED_SQL),
    "hist_gaps": (eda.hist_gaps, ref.HIST_GAPS_SQL),
    "hist_rfm_frequency": (eda.hist_rfm_frequency, ref.HIST_RFM_FREQUENCY_SQL),
    "hist_recency": (eda.hist_recency, ref.HIST_RECENCY_SQL),
    "hist_monetary": (eda.hist_monetary, ref.HIST_MONETARY_SQL),
    "bgnbd_log_likelihood": (models.bgnbd_log_likelihood, ref.BGNBD_LOG_LIKELIHOOD_SQL),
    "p_alive": (models.p_alive, ref.P_ALIVE_SQL),
    "independence_check": (models.independence_check, ref.INDEPENDENCE_CHECK_SQL),
    "gamma_gamma_log_likelihood": (models.gamma_gamma_log_likelihood, ref.GAMMA_GAMMA_LOG_LIKELIHOOD_SQL),
    "expected_spend": (models.expected_spend, ref.EXPECTED_SPEND_SQL),
    "pseudo_label": (models.pseudo_label, ref.PSEUDO_LABEL_SQL),
    "inactivity_label": (models.inactivity_label, ref.INACTIVITY_LABEL_SQL),
    "at_risk_top_decile": (models.at_risk_top_decile, ref.AT_RISK_TOP_DECILE_SQL),
    "compare_approaches": (models.compare_approaches, ref.COMPARE_APPROACHES_SQL),
    "merge_overlapping_sheets": (cleaning.merge_overlapping_sheets, ref.MERGE_OVERLAPPING_SHEETS_SQL),
    "cohort_retention": (eda.cohort_retention, ref.COHORT_RETENTION_SQL),
    "repeat_purchase_spend": (models.repeat_purchase_spend, ref.REPEAT_PURCHASE_SPEND_SQL),
    "churn_label_errors": (models.churn_label_errors, ref.CHURN_LABEL_ERRORS_SQL),
    "health_snapshots": (models.health_snapshots, ref.HEALTH_SNAPSHOTS_SQL),
    "rfm_streaming": (streaming_jobs.rfm_streaming, ref.RFM_STATE_SQL),
    "monthly_revenue_streaming": (streaming_jobs.monthly_revenue_streaming, ref.MONTHLY_REVENUE_STREAMING_SQL),
}

# Slow paths covered on the small tables only.
SMALL_ONLY = {"rfm_streaming", "monthly_revenue_streaming"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(set(CASES) - SMALL_ONLY))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_customer_features(spark, request, folder):
    data = request.getfixturevalue(folder)
    # slopes over two purchases a minute apart run into millions a week
    assert_same(churn.customer_features(spark, data), data, ref.CUSTOMER_FEATURES_SQL, digits=3)
