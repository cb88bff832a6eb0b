"""Names, value domains and column lists shared by the jobs.

The raw extract consists of seven order-system tables plus the stream of
scoring requests.  Everything else is derived from them.
"""

from __future__ import annotations

# The seven raw tables of the order system, in load order.
RAW_TABLES = (
    "shoppers",
    "merchants",
    "catalog_products",
    "order_headers",
    "order_lines",
    "order_payments",
    "order_reviews",
)

# Scoring requests arrive separately from the order-system extract.
SCORE_REQUESTS = "score_requests"

# Markers that make the loader parse a column as a wall-clock time
# (case-sensitive substring test on the column name).
TIME_NAME_MARKERS = ("date", "timestamp")

# Wall-clock text format of every raw time column.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# The 27 Brazilian state codes accepted by the customer-state check.
STATES = (
    "SP RJ MG RS PR SC BA GO PE CE PA MA ES DF AM MT MS PB RN AL AC AP PI RO RR SE TO"
).split()

# Order statuses accepted by the order-status check.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "processing",
    "invoiced",
    "approved",
    "unavailable",
    "created",
)

# Accepted review scores and late flags.
REVIEW_SCORES = (1, 2, 3, 4, 5)
LATE_FLAGS = (0, 1)

# Delay buckets from earliest to latest delivery.  Labels are kept in the
# source system's language: delivered early, on time, slightly late, very late.
BUCKET_EARLY = "entregue_adiantado"
BUCKET_ON_TIME = "no_prazo"
BUCKET_SLIGHT = "atraso_leve"
BUCKET_SEVERE = "atraso_grave"
BUCKET_ORDER = (BUCKET_EARLY, BUCKET_ON_TIME, BUCKET_SLIGHT, BUCKET_SEVERE)

# Upper edges (in days) of the early, on-time and slightly-late buckets;
# each edge belongs to the earlier bucket.
DELAY_EDGES = (-3.0, 0.0, 7.0)

# Risk tiers of a delay probability: high, medium, low.
RISK_HIGH = "alto"
RISK_MEDIUM = "medio"
RISK_LOW = "baixo"
RISK_HIGH_AT = 0.7
RISK_MEDIUM_AT = 0.4

# Model features, in training-frame order, and the label.
NUMERIC_FEATURES = (
    "estimated_delivery_days",
    "order_total_value",
    "avg_freight_value",
    "n_items",
    "payment_installments",
    "purchase_month",
    "purchase_day_of_week",
)
CATEGORICAL_FEATURES = (
    "customer_state",
    "primary_seller_state",
    "primary_product_category",
    "payment_type",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "is_delayed"

# Delivery-fact columns, in mart order.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_state",
    "customer_city",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delay_days",
    "is_delayed",
    "delay_bucket",
    "total_delivery_days",
    "estimated_delivery_days",
    "purchase_month",
    "purchase_day_of_week",
    "review_score",
    "n_items",
    "order_total_value",
    "avg_freight_value",
    "primary_seller_state",
    "primary_product_category",
    "payment_type",
    "payment_installments",
    "payment_value",
)

MARTS = (
    "dim_customers",
    "dim_sellers",
    "fct_order_items",
    "fct_seller_performance",
    "fct_delivery_performance",
)
