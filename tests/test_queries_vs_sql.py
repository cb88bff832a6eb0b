"""Each named query returns the same rows as its independent SQL statement."""

from __future__ import annotations

import pytest

from parcelwise.plans import expected_sql as X
from parcelwise.plans import jobs as J
from parcelwise.plans import modeling as M
from parcelwise.plans import monitoring as MON
from parcelwise.plans import queries as Q
from tests.duckdb_compare import assert_same_rows

PAIRS = [
    (Q.stage_customers, X.STAGE_CUSTOMERS),
    (Q.stage_sellers, X.STAGE_SELLERS),
    (Q.stage_products, X.STAGE_PRODUCTS),
    (Q.stage_orders, X.STAGE_ORDERS),
    (Q.stage_order_items, X.STAGE_ORDER_ITEMS),
    (Q.stage_payments, X.STAGE_PAYMENTS),
    (Q.stage_reviews, X.STAGE_REVIEWS),
    (Q.dim_customers, X.DIM_CUSTOMERS),
    (Q.dim_sellers, X.DIM_SELLERS),
    (Q.orders_with_delivery_delay, X.ORDERS_WITH_DELIVERY_DELAY),
    (Q.orders_with_reviews, X.ORDERS_WITH_REVIEWS),
    (Q.fct_order_items, X.FCT_ORDER_ITEMS),
    (Q.order_item_summary, X.ORDER_ITEM_SUMMARY),
    (Q.fct_seller_performance, X.FCT_SELLER_PERFORMANCE),
    (Q.fct_delivery_performance, X.FCT_DELIVERY_PERFORMANCE),
    (Q.fct_delivery_performance_order_grain, X.FCT_DELIVERY_PERFORMANCE_ORDER_GRAIN),
    (Q.late_delivery_review_impact, X.LATE_DELIVERY_REVIEW_IMPACT),
    (Q.delay_impact_on_reviews, X.DELAY_IMPACT_ON_REVIEWS),
    (Q.delivery_kpis, X.DELIVERY_KPIS),
    (Q.review_by_bucket, X.REVIEW_BY_BUCKET),
    (Q.delay_rate_by_state, X.DELAY_RATE_BY_STATE),
    (Q.delay_rate_by_state_top10, X.DELAY_RATE_BY_STATE_TOP10),
    (Q.delay_rate_by_seller_state, X.DELAY_RATE_BY_SELLER_STATE),
    (Q.bi_measures_by_slice, X.BI_MEASURES_BY_SLICE),
    (Q.bi_measures_state_bucket, X.BI_MEASURES_STATE_BUCKET),
    (Q.delay_rate_alert, X.DELAY_RATE_ALERT),
    (Q.top_sellers_by_state, X.TOP_SELLERS_BY_STATE),
    (Q.top_sellers, X.TOP_SELLERS),
    (Q.top_categories, X.TOP_CATEGORIES),
    (Q.payment_type_counts, X.PAYMENT_TYPE_COUNTS),
    (Q.cohort_ltv, X.COHORT_LTV),
    (Q.cohort_ltv_by_person, X.COHORT_LTV_BY_PERSON),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)

PROFILE_PAIRS = [
    (Q.not_null_violations, X.NOT_NULL_VIOLATIONS),
    (Q.unique_violations, X.UNIQUE_VIOLATIONS),
    (Q.accepted_values_violations, X.ACCEPTED_VALUES_VIOLATIONS),
    (Q.relationship_violations, X.RELATIONSHIP_VIOLATIONS),
    (Q.run_data_checks, X.RUN_DATA_CHECKS),
    (Q.null_profile, X.NULL_PROFILE),
    (Q.describe_numeric, X.DESCRIBE_NUMERIC),
    (Q.class_balance, X.CLASS_BALANCE),
    (Q.delay_histogram, X.DELAY_HISTOGRAM),
    (Q.review_score_box_by_bucket, X.REVIEW_SCORE_BOX_BY_BUCKET),
    (Q.order_value_box, X.ORDER_VALUE_BOX),
    (Q.freight_box, X.FREIGHT_BOX),
    (Q.correlation_matrix, X.CORRELATION_MATRIX),
    (Q.tail_quantiles, X.TAIL_QUANTILES),
]


@pytest.mark.parametrize("query,sql", PROFILE_PAIRS, ids=[q.__name__ for q, _ in PROFILE_PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_and_profile_queries_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


MODEL_INPUT_PAIRS = [
    (M.training_frame_query, X.TRAINING_FRAME),
    (M.class_weights, X.CLASS_WEIGHTS),
    (M.validate_score_requests, X.VALIDATE_SCORE_REQUESTS),
    (M.request_error_counts, X.REQUEST_ERROR_COUNTS),
    (J.delivery_snapshot, X.DELIVERY_SNAPSHOT),
    (J.seller_snapshot, X.SELLER_SNAPSHOT),
    (J.training_snapshot, X.TRAINING_SNAPSHOT),
    (J.build_dashboard_snapshots, X.BUILD_DASHBOARD_SNAPSHOTS),
    (J.ingest_raw_tables, X.INGEST_RAW_TABLES),
    (J.build_marts, X.BUILD_MARTS),
]


@pytest.mark.parametrize("query,sql", MODEL_INPUT_PAIRS, ids=[q.__name__ for q, _ in MODEL_INPUT_PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inputs_and_extracts_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


DRIFT_PAIRS = [
    (MON.drift_by_purchase_period, X.DRIFT_BY_PURCHASE_PERIOD),
    (MON.dataset_drift_by_purchase_period, X.DATASET_DRIFT_BY_PURCHASE_PERIOD),
    (MON.drift_requests_vs_history, X.DRIFT_REQUESTS_VS_HISTORY),
]


@pytest.mark.parametrize("query,sql", DRIFT_PAIRS, ids=[q.__name__ for q, _ in DRIFT_PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_drift_matches_sql(spark, request, folder, query, sql):
    # sf0.001 has small baselines (p-value tests), sf0.01 large ones (distances).
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)
