"""Named queries over one raw extract folder.

Each query takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame.  They are the entry points a scheduler or a
notebook calls; the logic lives in :mod:`parcelwise.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators import analytics as A
from parcelwise.operators import profiling as P
from parcelwise.operators import sampling
from parcelwise.operators import quality as V
from parcelwise.plans.catalog import OrderData


def _data(spark: SparkSession, raw_dir: str) -> OrderData:
    return OrderData(spark, raw_dir)


# ---------------------------------------------------------------- staging

def stage_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["stg_customers"]


def stage_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["stg_sellers"]


def stage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["stg_products"]


def stage_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["stg_orders"]


def stage_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["stg_order_items"]


def stage_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["stg_order_payments"]


def stage_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["stg_order_reviews"]


# ------------------------------------------------------ marts and relations

def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["dim_customers"]


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["dim_sellers"]


def orders_with_delivery_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["int_orders_with_delivery_delay"]


def orders_with_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["int_order_reviews_joined"]


def fct_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["fct_order_items"]


def order_item_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["order_item_summary"]


def fct_seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir)["fct_seller_performance"]


def fct_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir).fact


def fct_delivery_performance_order_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _data(spark, raw_dir).fact_order_grain


# ---------------------------------------------------------------- analytics

def late_delivery_review_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Do late deliveries lower review scores?  Orders and reviews alone."""
    return A.review_impact_by_bucket(_data(spark, raw_dir)["int_order_reviews_joined"])


def delay_impact_on_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.review_impact_by_bucket(_data(spark, raw_dir).fact)


def delivery_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.delivery_kpis(_data(spark, raw_dir).fact)


def review_by_bucket(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.review_by_bucket(_data(spark, raw_dir).fact)


def delay_rate_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.delay_rate_by(_data(spark, raw_dir).fact, "customer_state", min_orders=20)


def delay_rate_by_state_top10(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.delay_rate_by(_data(spark, raw_dir).fact, "customer_state", min_orders=10, k=10)


def delay_rate_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delay rate and mean delay per primary seller state: does lateness start at the origin?"""
    return A.delay_by_origin(_data(spark, raw_dir).fact, "primary_seller_state", min_orders=20)


def bi_measures_by_slice(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.sliced_measures(_data(spark, raw_dir).fact)


def bi_measures_state_bucket(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.measures_by(_data(spark, raw_dir).fact, "customer_state", "delay_bucket")


def delay_rate_alert(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.delay_rate_alert(_data(spark, raw_dir).fact)


def top_sellers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.top_sellers_by_state(_data(spark, raw_dir)["fct_seller_performance"], n=5)


def top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.top_sellers(_data(spark, raw_dir)["fct_seller_performance"], k=10)


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.value_counts(_data(spark, raw_dir).fact, "primary_product_category", k=10,
                          with_position=True)


def payment_type_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.value_counts(_data(spark, raw_dir).fact, "payment_type")


def cohort_ltv(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.cohort_ltv(_data(spark, raw_dir).fact, "customer_id")


def cohort_ltv_by_person(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = _data(spark, raw_dir)
    return A.cohort_ltv(A.with_person_key(data.fact, data.accounts), "customer_unique_id")


# ------------------------------------------------------------- data checks

def not_null_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.not_null_violations(_data(spark, raw_dir).check_tables)


def unique_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.unique_violations(_data(spark, raw_dir).check_tables)


def accepted_values_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.accepted_values_violations(_data(spark, raw_dir).check_tables)


def relationship_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.relationship_violations(_data(spark, raw_dir).check_tables)


def run_data_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.run_checks(_data(spark, raw_dir).check_tables)


# ---------------------------------------------------------------- profile

DESCRIBED_COLUMNS = ("delay_days", "total_delivery_days", "estimated_delivery_days",
                     "order_total_value", "avg_freight_value", "n_items", "payment_installments",
                     "review_score")
CORRELATED_COLUMNS = ("delay_days", "total_delivery_days", "estimated_delivery_days",
                      "order_total_value", "avg_freight_value", "n_items", "payment_installments",
                      "is_delayed")
TAIL_COLUMNS = ("order_total_value", "avg_freight_value")


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.null_profile(_data(spark, raw_dir).fact)


def describe_numeric(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.describe_numeric(_data(spark, raw_dir).fact, DESCRIBED_COLUMNS)


def class_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.class_balance(_data(spark, raw_dir).fact, "is_delayed")


def delay_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.histogram(_data(spark, raw_dir).fact, "delay_days", bins=45, lo_clip=-15.0, hi_clip=30.0)


def review_score_box_by_bucket(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.box_stats(_data(spark, raw_dir).fact, "review_score", by="delay_bucket")


def order_value_box(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.box_stats(_data(spark, raw_dir).fact, "order_total_value", upper=1000.0)


def freight_box(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.box_stats(_data(spark, raw_dir).fact, "avg_freight_value", upper=150.0)


def correlation_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.correlation_matrix(_data(spark, raw_dir).fact, CORRELATED_COLUMNS)


def tail_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.tail_quantiles(_data(spark, raw_dir).fact, TAIL_COLUMNS, q=0.99)


def tail_quantiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.tail_quantiles_approx(_data(spark, raw_dir).fact, TAIL_COLUMNS, q=0.99)


def delay_quantiles_by_state_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.approx_quantiles_by(_data(spark, raw_dir).fact, "delay_days", "customer_state",
                                 {"p50": 0.5, "p90": 0.9})


def stratified_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sampling.stratified_sample(_data(spark, raw_dir).fact, "is_delayed", n=10_000, seed=42)
