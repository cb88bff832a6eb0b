"""Every named job of the library, by name, for the command line and schedulers."""

from __future__ import annotations

from parcelwise.plans import jobs, modeling, monitoring, upkeep
from parcelwise.plans import queries as Q

JOBS = {
    "late_delivery_review_impact": Q.late_delivery_review_impact,
    "delay_impact_on_reviews": Q.delay_impact_on_reviews,
    "delivery_kpis": Q.delivery_kpis,
    "review_by_bucket": Q.review_by_bucket,
    "delay_rate_by_state": Q.delay_rate_by_state,
    "delay_rate_by_state_top10": Q.delay_rate_by_state_top10,
    "delay_rate_by_seller_state": Q.delay_rate_by_seller_state,
    "bi_measures_by_slice": Q.bi_measures_by_slice,
    "bi_measures_state_bucket": Q.bi_measures_state_bucket,
    "delay_rate_alert": Q.delay_rate_alert,
    "top_sellers_by_state": Q.top_sellers_by_state,
    "top_sellers": Q.top_sellers,
    "top_categories": Q.top_categories,
    "payment_type_counts": Q.payment_type_counts,
    "cohort_ltv": Q.cohort_ltv,
    "cohort_ltv_by_person": Q.cohort_ltv_by_person,
    "stage_customers": Q.stage_customers,
    "stage_sellers": Q.stage_sellers,
    "stage_products": Q.stage_products,
    "stage_orders": Q.stage_orders,
    "stage_order_items": Q.stage_order_items,
    "stage_payments": Q.stage_payments,
    "stage_reviews": Q.stage_reviews,
    "dim_customers": Q.dim_customers,
    "dim_sellers": Q.dim_sellers,
    "orders_with_delivery_delay": Q.orders_with_delivery_delay,
    "orders_with_reviews": Q.orders_with_reviews,
    "fct_order_items": Q.fct_order_items,
    "order_item_summary": Q.order_item_summary,
    "fct_seller_performance": Q.fct_seller_performance,
    "fct_delivery_performance": Q.fct_delivery_performance,
    "fct_delivery_performance_order_grain": Q.fct_delivery_performance_order_grain,
    "not_null_violations": Q.not_null_violations,
    "unique_violations": Q.unique_violations,
    "accepted_values_violations": Q.accepted_values_violations,
    "relationship_violations": Q.relationship_violations,
    "run_data_checks": Q.run_data_checks,
    "null_profile": Q.null_profile,
    "describe_numeric": Q.describe_numeric,
    "class_balance": Q.class_balance,
    "delay_histogram": Q.delay_histogram,
    "review_score_box_by_bucket": Q.review_score_box_by_bucket,
    "order_value_box": Q.order_value_box,
    "freight_box": Q.freight_box,
    "correlation_matrix": Q.correlation_matrix,
    "tail_quantiles": Q.tail_quantiles,
    "tail_quantiles_approx": Q.tail_quantiles_approx,
    "delay_quantiles_by_state_approx": Q.delay_quantiles_by_state_approx,
    "stratified_sample": Q.stratified_sample,
    "training_frame": modeling.training_frame_query,
    "stratified_split": modeling.stratified_split,
    "class_weights": modeling.class_weights,
    "feature_encoding": modeling.feature_encoding,
    "logistic_coefficients": modeling.logistic_coefficients,
    "fit_logistic_model": modeling.fit_logistic_model,
    "fit_boosted_trees_model": modeling.fit_boosted_trees_model,
    "cross_validated_auc": modeling.cross_validated_auc,
    "train_delay_model": modeling.train_delay_model,
    "cross_validated_auc_weighted": modeling.cross_validated_auc_weighted,
    "score_delivered_orders": modeling.score_delivered_orders,
    "fairness_by_state": modeling.fairness_by_state,
    "validate_score_requests": modeling.validate_score_requests,
    "request_error_counts": modeling.request_error_counts,
    "score_valid_requests": modeling.score_valid_requests,
    "score_request_stream": modeling.score_request_stream,
    "drift_by_purchase_period": monitoring.drift_by_purchase_period,
    "dataset_drift_by_purchase_period": monitoring.dataset_drift_by_purchase_period,
    "drift_requests_vs_history": monitoring.drift_requests_vs_history,
    "score_drift_by_week": monitoring.score_drift_by_week,
    "drift_open_orders": monitoring.drift_open_orders,
    "ingest_raw_tables": jobs.ingest_raw_tables,
    "build_marts": jobs.build_marts,
    "build_dashboard_snapshots": jobs.build_dashboard_snapshots,
    "delivery_snapshot": jobs.delivery_snapshot,
    "seller_snapshot": jobs.seller_snapshot,
    "training_snapshot": jobs.training_snapshot,
    "refresh_all": jobs.refresh_all,
    "refresh_repaired_tables": upkeep.refresh_repaired_tables,
    "update_delivery_mart": upkeep.update_delivery_mart,
    "prioritise_open_orders": upkeep.prioritise_open_orders,
}
