"""Independent SQL statements of what the named queries return.

They are written for DuckDB over the raw tables registered as views under
their own names, and serve as a second implementation to test the Spark
jobs against.  Each constant is named for the query it restates.
"""

from __future__ import annotations


def _rounded(num: str, den: str, digits: int, scale: int = 1) -> str:
    """Exact ``round(scale * num / den, digits)`` half away from zero, as SQL."""
    factor = scale * 10**digits
    whole = f"((abs(CAST({num} AS HUGEINT)) * {2 * factor} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)))"
    return (f"(CASE WHEN CAST({den} AS HUGEINT) > 0 THEN "
            f"(CASE WHEN CAST({num} AS HUGEINT) < 0 THEN -1 ELSE 1 END) * CAST({whole} AS DOUBLE) / {float(10**digits)!r} END)")


def _time(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END AS {col}")


def _days(later: str, earlier: str) -> str:
    return f"CAST(date_diff('microsecond', {earlier}, {later}) AS DOUBLE) / CAST(86400000000 AS DOUBLE)"


def _money_mean(col: str) -> str:
    return f"CAST(sum(CAST({col} * 100 AS BIGINT)) AS DOUBLE) / (CAST(count({col}) AS DOUBLE) * 100.0)"


def _mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / CAST(nullif(count({col}), 0) AS DOUBLE)"


STAGED_RELATIONS = f"""
stg_customers AS (
    SELECT customer_id, customer_unique_id,
           CAST(customer_zip_code_prefix AS INTEGER) AS customer_zip_code_prefix,
           lower(trim(customer_city, ' ')) AS customer_city,
           upper(trim(customer_state, ' ')) AS customer_state
    FROM shoppers),
stg_sellers AS (
    SELECT seller_id, seller_name,
           CAST(seller_zip_code_prefix AS INTEGER) AS seller_zip_code_prefix,
           lower(trim(seller_city, ' ')) AS seller_city,
           upper(trim(seller_state, ' ')) AS seller_state
    FROM merchants),
stg_products AS (
    SELECT product_id, lower(trim(product_category_name, ' ')) AS product_category_name,
           CAST(product_weight_g AS DECIMAL(18,2)) AS product_weight_g,
           CAST(product_length_cm AS DECIMAL(18,2)) AS product_length_cm,
           CAST(product_height_cm AS DECIMAL(18,2)) AS product_height_cm,
           CAST(product_width_cm AS DECIMAL(18,2)) AS product_width_cm
    FROM catalog_products),
stg_orders AS (
    SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
           {_time('order_purchase_timestamp')},
           {_time('order_approved_at')},
           {_time('order_delivered_carrier_date')},
           {_time('order_delivered_customer_date')},
           {_time('order_estimated_delivery_date')}
    FROM order_headers),
stg_order_items AS (
    SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
           CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
    FROM order_lines),
stg_order_payments AS (
    SELECT order_id, lower(trim(payment_type, ' ')) AS payment_type,
           CAST(payment_installments AS INTEGER) AS payment_installments,
           CAST(payment_value AS DECIMAL(18,2)) AS payment_value
    FROM order_payments),
stg_order_reviews AS (
    SELECT order_id, review_id, CAST(review_score AS INTEGER) AS review_score,
           {_time('review_creation_date')}
    FROM order_reviews),
int_orders_with_delivery_delay AS (
    SELECT *,
           CAST(CASE WHEN delay_days > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_delayed,
           CASE WHEN delay_days > 7 THEN 'atraso_grave'
                WHEN delay_days > 0 THEN 'atraso_leve'
                WHEN delay_days > -3 THEN 'no_prazo'
                ELSE 'entregue_adiantado' END AS delay_bucket
    FROM (
        SELECT order_id, customer_id, order_purchase_timestamp, order_approved_at,
               order_delivered_carrier_date, order_delivered_customer_date,
               order_estimated_delivery_date,
               {_days('order_delivered_customer_date', 'order_estimated_delivery_date')} AS delay_days,
               {_days('order_delivered_customer_date', 'order_purchase_timestamp')} AS total_delivery_days,
               {_days('order_estimated_delivery_date', 'order_purchase_timestamp')} AS estimated_delivery_days,
               CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
               CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS purchase_day_of_week
        FROM stg_orders
        WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) d),
int_order_reviews_joined AS (
    SELECT d.*, r.review_score, r.review_creation_date
    FROM int_orders_with_delivery_delay d JOIN stg_order_reviews r ON r.order_id = d.order_id),
fct_order_items AS (
    SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.seller_id,
           s.seller_name, s.seller_state, s.seller_city, i.price, i.freight_value,
           CAST(i.price + i.freight_value AS DECIMAL(19,2)) AS item_total_value
    FROM stg_order_items i
    LEFT JOIN stg_sellers s ON s.seller_id = i.seller_id
    LEFT JOIN stg_products p ON p.product_id = i.product_id),
order_item_summary AS (
    SELECT order_id, count(*) AS n_items,
           CAST(sum(item_total_value) AS DECIMAL(28,2)) AS order_total_value,
           {_money_mean('freight_value')} AS avg_freight_value,
           min(seller_state) AS primary_seller_state,
           min(product_category_name) AS primary_product_category
    FROM fct_order_items GROUP BY order_id),
fct_seller_performance AS (
    SELECT seller_id, seller_name, seller_state, seller_city,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(item_total_value) AS DECIMAL(29,2)) AS total_revenue,
           {_money_mean('price')} AS avg_item_price
    FROM fct_order_items GROUP BY seller_id, seller_name, seller_state, seller_city),
dim_customers AS (
    SELECT customer_id, customer_unique_id, customer_city, customer_state FROM stg_customers),
dim_sellers AS (
    SELECT seller_id, seller_name, seller_city, seller_state FROM stg_sellers),
fct_delivery_performance AS (
    SELECT b.order_id, b.customer_id, c.customer_state, c.customer_city,
           b.order_purchase_timestamp, b.order_delivered_customer_date,
           b.order_estimated_delivery_date, b.delay_days, b.is_delayed, b.delay_bucket,
           b.total_delivery_days, b.estimated_delivery_days, b.purchase_month,
           b.purchase_day_of_week, b.review_score, oi.n_items, oi.order_total_value,
           oi.avg_freight_value, oi.primary_seller_state, oi.primary_product_category,
           p.payment_type, p.payment_installments, p.payment_value
    FROM int_order_reviews_joined b
    LEFT JOIN dim_customers c ON c.customer_id = b.customer_id
    LEFT JOIN order_item_summary oi ON oi.order_id = b.order_id
    LEFT JOIN stg_order_payments p ON p.order_id = b.order_id)
"""


def _with(body: str, extra: str = "") -> str:
    more = f",\n{extra}" if extra else ""
    return f"WITH {STAGED_RELATIONS}{more}\n{body}"


STAGE_CUSTOMERS = _with("SELECT * FROM stg_customers")
STAGE_SELLERS = _with("SELECT * FROM stg_sellers")
STAGE_PRODUCTS = _with("SELECT * FROM stg_products")
STAGE_ORDERS = _with("SELECT * FROM stg_orders")
STAGE_ORDER_ITEMS = _with("SELECT * FROM stg_order_items")
STAGE_PAYMENTS = _with("SELECT * FROM stg_order_payments")
STAGE_REVIEWS = _with("SELECT * FROM stg_order_reviews")
DIM_CUSTOMERS = _with("SELECT * FROM dim_customers")
DIM_SELLERS = _with("SELECT * FROM dim_sellers")
ORDERS_WITH_DELIVERY_DELAY = _with("SELECT * FROM int_orders_with_delivery_delay")
ORDERS_WITH_REVIEWS = _with("SELECT * FROM int_order_reviews_joined")
FCT_ORDER_ITEMS = _with("SELECT * FROM fct_order_items")
ORDER_ITEM_SUMMARY = _with("SELECT * FROM order_item_summary")
FCT_SELLER_PERFORMANCE = _with("SELECT * FROM fct_seller_performance")
FCT_DELIVERY_PERFORMANCE = _with("SELECT * FROM fct_delivery_performance")

FCT_DELIVERY_PERFORMANCE_ORDER_GRAIN = _with("""
SELECT b.order_id, b.customer_id, c.customer_state, c.customer_city,
       b.order_purchase_timestamp, b.order_delivered_customer_date,
       b.order_estimated_delivery_date, b.delay_days, b.is_delayed, b.delay_bucket,
       b.total_delivery_days, b.estimated_delivery_days, b.purchase_month,
       b.purchase_day_of_week, r.review_score, oi.n_items, oi.order_total_value,
       oi.avg_freight_value, oi.primary_seller_state, oi.primary_product_category,
       p.payment_type, p.payment_installments, p.payment_value
FROM int_orders_with_delivery_delay b
JOIN latest_review r ON r.order_id = b.order_id
LEFT JOIN one_customer c ON c.customer_id = b.customer_id
LEFT JOIN order_item_summary oi ON oi.order_id = b.order_id
LEFT JOIN one_payment p ON p.order_id = b.order_id
""", extra="""
latest_review AS (
    SELECT order_id, review_score FROM (
        SELECT order_id, review_score, row_number() OVER (
            PARTITION BY order_id
            ORDER BY review_creation_date DESC NULLS LAST, review_id DESC, review_score DESC NULLS LAST) AS rn
        FROM stg_order_reviews) WHERE rn = 1),
one_customer AS (
    SELECT DISTINCT customer_id, customer_state, customer_city FROM dim_customers),
one_payment AS (
    SELECT order_id, payment_type, payment_installments, payment_value FROM (
        SELECT order_id, payment_type, payment_installments,
               CAST(sum(payment_value) OVER (PARTITION BY order_id) AS DECIMAL(18,2)) AS payment_value,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY payment_value DESC, payment_type, payment_installments) AS rn
        FROM stg_order_payments) WHERE rn = 1)
""")

_BUCKET_ORDINAL = ("CASE delay_bucket WHEN 'entregue_adiantado' THEN 1 WHEN 'no_prazo' THEN 2 "
                   "WHEN 'atraso_leve' THEN 3 WHEN 'atraso_grave' THEN 4 END")


def _review_impact(source: str) -> str:
    micros = "date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)"
    return _with(f"""
SELECT delay_bucket, total_orders,
       {_rounded('score_sum', 'score_n', 2)} AS avg_review_score,
       {_rounded('micros_sum', 'micros_n * 86400000000', 1)} AS avg_delay_days,
       {_rounded('bad', 'total_orders', 1, 100)} AS pct_bad_reviews,
       {_rounded('five', 'total_orders', 1, 100)} AS pct_five_star
FROM (
    SELECT delay_bucket, count(*) AS total_orders,
           sum(review_score) AS score_sum, count(review_score) AS score_n,
           sum(CAST({micros} AS HUGEINT)) AS micros_sum, count({micros}) AS micros_n,
           count_if(review_score <= 2) AS bad, count_if(review_score = 5) AS five
    FROM {source} GROUP BY delay_bucket) t
ORDER BY {_BUCKET_ORDINAL}
""")


LATE_DELIVERY_REVIEW_IMPACT = _review_impact("int_order_reviews_joined")
DELAY_IMPACT_ON_REVIEWS = _review_impact("fct_delivery_performance")

DELIVERY_KPIS = _with(f"""
SELECT count(*) AS total_rows,
       {_mean('is_delayed')} AS delay_rate,
       {_mean('review_score')} AS avg_review_score,
       {_mean('CASE WHEN is_delayed = 1 THEN review_score END')} AS avg_score_late,
       {_mean('CASE WHEN is_delayed = 0 THEN review_score END')} AS avg_score_on_time,
       {_mean('CASE WHEN is_delayed = 1 THEN review_score END')}
         - {_mean('CASE WHEN is_delayed = 0 THEN review_score END')} AS score_gap
FROM fct_delivery_performance
""")

REVIEW_BY_BUCKET = _with(f"""
SELECT b.bucket_order, b.delay_bucket, s.avg_review_score, s.n_scores
FROM (VALUES (1, 'entregue_adiantado'), (2, 'no_prazo'), (3, 'atraso_leve'), (4, 'atraso_grave'))
     AS b(bucket_order, delay_bucket)
LEFT JOIN (SELECT delay_bucket, {_mean('review_score')} AS avg_review_score,
                  count(review_score) AS n_scores
           FROM fct_delivery_performance GROUP BY delay_bucket) s
  ON s.delay_bucket = b.delay_bucket
ORDER BY b.bucket_order
""")


def _delay_rate_by_state(min_orders: int, k: int | None) -> str:
    limit = f"WHERE rank <= {k}" if k else ""
    return _with(f"""
SELECT * FROM (
    SELECT customer_state, delay_rate, total_orders,
           CAST(row_number() OVER (ORDER BY delay_rate DESC, customer_state) AS INTEGER) AS rank
    FROM (SELECT customer_state, {_mean('is_delayed')} AS delay_rate, count(*) AS total_orders
          FROM fct_delivery_performance WHERE customer_state IS NOT NULL
          GROUP BY customer_state HAVING count(*) >= {min_orders}) g) r
{limit}
ORDER BY rank
""")


DELAY_RATE_BY_STATE = _delay_rate_by_state(20, None)
DELAY_RATE_BY_STATE_TOP10 = _delay_rate_by_state(10, 10)

DELAY_RATE_BY_SELLER_STATE = _with(f"""
SELECT primary_seller_state, total_orders, delay_rate,
       {_rounded('micros_sum', 'micros_n * 86400000000', 1)} AS avg_delay_days
FROM (SELECT primary_seller_state, count(*) AS total_orders, {_mean('is_delayed')} AS delay_rate,
             sum(CAST(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)
                      AS HUGEINT)) AS micros_sum,
             count(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date))
               AS micros_n
      FROM fct_delivery_performance WHERE primary_seller_state IS NOT NULL
      GROUP BY primary_seller_state HAVING count(*) >= 20) g
ORDER BY delay_rate DESC, primary_seller_state
""")

_MEASURES = f"""
       CAST(sum(is_delayed) AS DOUBLE) / CAST(nullif(count(*), 0) AS DOUBLE) AS delay_rate,
       {_mean('review_score')} AS avg_review_score,
       count(*) AS total_orders,
       {_mean('CASE WHEN is_delayed = 0 THEN review_score END')}
         - {_mean('CASE WHEN is_delayed = 1 THEN review_score END')} AS score_impact"""

BI_MEASURES_BY_SLICE = _with(f"""
SELECT CASE WHEN grouping(customer_state, delay_bucket, primary_product_category) = 7 THEN 'all'
            WHEN grouping(customer_state) = 0 THEN 'customer_state'
            WHEN grouping(delay_bucket) = 0 THEN 'delay_bucket'
            ELSE 'primary_product_category' END AS slice_type,
       CASE WHEN grouping(customer_state) = 0 THEN customer_state
            WHEN grouping(delay_bucket) = 0 THEN delay_bucket
            WHEN grouping(primary_product_category) = 0 THEN primary_product_category END AS slice_value,
       {_MEASURES}
FROM fct_delivery_performance
GROUP BY GROUPING SETS ((), (customer_state), (delay_bucket), (primary_product_category))
""")

BI_MEASURES_STATE_BUCKET = _with(f"""
SELECT customer_state, delay_bucket, {_MEASURES}
FROM fct_delivery_performance GROUP BY customer_state, delay_bucket
""")

DELAY_RATE_ALERT = _with(f"""
SELECT coalesce({_mean('is_delayed')}, 0.0) AS delay_rate,
       coalesce({_mean('is_delayed')}, 0.0) > 0.15 AS alert
FROM fct_delivery_performance
""")

TOP_SELLERS_BY_STATE = _with(f"""
SELECT seller_id, seller_state, total_revenue, total_orders, rank_in_state,
       CASE WHEN state_cents <> 0 THEN {_rounded('cents', 'state_cents', 2, 100)} END AS pct_of_state_revenue
FROM (
    SELECT seller_id, seller_state, total_revenue, total_orders,
           CAST(rank() OVER (PARTITION BY seller_state ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
             AS rank_in_state,
           CAST(total_revenue * 100 AS HUGEINT) AS cents,
           CAST(sum(total_revenue) OVER (PARTITION BY seller_state) * 100 AS HUGEINT) AS state_cents
    FROM fct_seller_performance) r
WHERE rank_in_state <= 5
ORDER BY seller_state NULLS LAST, rank_in_state, seller_id
""")

TOP_SELLERS = _with("""
SELECT position, seller_id,
       CASE WHEN max(CASE WHEN seller_name IS NOT NULL THEN 1 ELSE 0 END) OVER () = 0
            THEN 'Vendedor ' || substr(seller_id, 1, 6)
            ELSE coalesce(seller_name, substr(seller_id, 1, 6)) END AS seller_label,
       coalesce(seller_state, 'N/D') AS seller_state, total_revenue
FROM (SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER)
                  AS position
      FROM fct_seller_performance) t
WHERE position <= 10
ORDER BY position
""")

TOP_CATEGORIES = _with("""
SELECT position, primary_product_category, rows FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, primary_product_category) AS INTEGER) AS position,
           primary_product_category, count(*) AS rows
    FROM fct_delivery_performance WHERE primary_product_category IS NOT NULL
    GROUP BY primary_product_category) t
WHERE position <= 10 ORDER BY position
""")

PAYMENT_TYPE_COUNTS = _with("""
SELECT payment_type, count(*) AS rows FROM fct_delivery_performance
WHERE payment_type IS NOT NULL GROUP BY payment_type ORDER BY rows DESC, payment_type
""")


def _cohorts(keyed_rows: str) -> str:
    return _with("""
SELECT cohort_month, month_number, active_customers, revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS cumulative_revenue
FROM (
    SELECT cohort_month, order_month,
           CAST((year(order_month) - year(cohort_month)) * 12
                + (month(order_month) - month(cohort_month)) AS INTEGER) AS month_number,
           count(DISTINCT k) AS active_customers,
           CAST(sum(order_total_value) AS DECIMAL(38,2)) AS revenue
    FROM (SELECT r.k, f.cohort_month, CAST(date_trunc('month', r.order_purchase_timestamp) AS TIMESTAMP)
                   AS order_month, r.order_total_value
          FROM keyed r
          JOIN (SELECT k, CAST(date_trunc('month', min(order_purchase_timestamp)) AS TIMESTAMP) AS cohort_month
                FROM keyed GROUP BY k) f ON f.k = r.k) x
    GROUP BY cohort_month, order_month) m
ORDER BY cohort_month NULLS LAST, month_number NULLS LAST
""", extra=f"keyed AS ({keyed_rows})")


COHORT_LTV = _cohorts(
    "SELECT customer_id AS k, order_purchase_timestamp, order_total_value FROM fct_delivery_performance")
COHORT_LTV_BY_PERSON = _cohorts("""
    SELECT p.customer_unique_id AS k, f.order_purchase_timestamp, f.order_total_value
    FROM fct_delivery_performance f
    JOIN (SELECT customer_id, min(customer_unique_id) AS customer_unique_id
          FROM dim_customers GROUP BY customer_id) p ON p.customer_id = f.customer_id""")


# ------------------------------------------------------------- data checks

def _checks():
    from parcelwise.operators.quality import DECLARED_CHECKS

    return DECLARED_CHECKS


def _sql_list(values) -> str:
    return ", ".join(repr(v) if isinstance(v, str) else str(v) for v in values)


def _null_rows(c) -> str:
    return (f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, "
            f"count_if({c.column} IS NULL) AS null_rows FROM {c.table}")


def _unique_values(c) -> str:
    return (f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, "
            f"CAST({c.column} AS VARCHAR) AS value, count(*) AS occurrences FROM {c.table} "
            f"WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1")


def _outside_values(c) -> str:
    return (f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, "
            f"CAST({c.column} AS VARCHAR) AS value, count(*) AS occurrences FROM {c.table} "
            f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({_sql_list(c.values)}) GROUP BY {c.column}")


def _orphans(c) -> str:
    return (f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, "
            f"CAST(t.{c.column} AS VARCHAR) AS value, count(*) AS rows FROM {c.table} t "
            f"WHERE t.{c.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {c.parent} p WHERE p.{c.parent_field} = t.{c.column}) GROUP BY t.{c.column}")


def _of_kind(kind: str):
    return [c for c in _checks() if c.kind == kind]


NOT_NULL_VIOLATIONS = _with("SELECT * FROM (" + " UNION ALL ".join(
    _null_rows(c) for c in _of_kind("not_null")) + ") t WHERE null_rows >= 1")
UNIQUE_VIOLATIONS = _with(" UNION ALL ".join(_unique_values(c) for c in _of_kind("unique")))
ACCEPTED_VALUES_VIOLATIONS = _with(" UNION ALL ".join(
    _outside_values(c) for c in _of_kind("accepted_values")))
RELATIONSHIP_VIOLATIONS = _with(" UNION ALL ".join(_orphans(c) for c in _of_kind("relationships")))


def _failures(c) -> str:
    head = f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
    if c.kind == "not_null":
        return head + f"count_if({c.column} IS NULL) AS failures FROM {c.table}"
    if c.kind == "unique":
        return head + f"count(*) AS failures FROM ({_unique_values(c)})"
    if c.kind == "accepted_values":
        return head + f"count(*) AS failures FROM ({_outside_values(c)})"
    return head + f"coalesce(sum(rows), 0) AS failures FROM ({_orphans(c)})"


RUN_DATA_CHECKS = _with("SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, "
                        "failures = 0 AS passed FROM (" + " UNION ALL ".join(
                            _failures(c) for c in _checks()) + ") t")


# ---------------------------------------------------------------- profile

_FACT_TYPES = (
    ("order_id", "string"), ("customer_id", "string"), ("customer_state", "string"),
    ("customer_city", "string"), ("order_purchase_timestamp", "timestamp_ntz"),
    ("order_delivered_customer_date", "timestamp_ntz"), ("order_estimated_delivery_date", "timestamp_ntz"),
    ("delay_days", "double"), ("is_delayed", "int"), ("delay_bucket", "string"),
    ("total_delivery_days", "double"), ("estimated_delivery_days", "double"), ("purchase_month", "int"),
    ("purchase_day_of_week", "int"), ("review_score", "int"), ("n_items", "bigint"),
    ("order_total_value", "decimal(28,2)"), ("avg_freight_value", "double"),
    ("primary_seller_state", "string"), ("primary_product_category", "string"),
    ("payment_type", "string"), ("payment_installments", "int"), ("payment_value", "decimal(18,2)"),
)

NULL_PROFILE = _with(
    "SELECT column_name, data_type, null_count, "
    f"{_rounded('null_count', 'total_rows', 2, 100)} AS null_pct, total_rows FROM (" + " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, '{t}' AS data_type, count_if({c} IS NULL) AS null_count, "
        f"count(*) AS total_rows FROM fct_delivery_performance" for i, (c, t) in enumerate(_FACT_TYPES))
    + ") t WHERE null_count > 0 ORDER BY null_count DESC, pos")


def _long(columns) -> str:
    return " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM fct_delivery_performance "
        f"WHERE {c} IS NOT NULL" for i, c in enumerate(columns))


_DESCRIBED = ("delay_days", "total_delivery_days", "estimated_delivery_days", "order_total_value",
              "avg_freight_value", "n_items", "payment_installments", "review_score")

DESCRIBE_NUMERIC = _with(f"""
SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM ({_long(_DESCRIBED)}) t GROUP BY pos, column_name ORDER BY pos
""")

CLASS_BALANCE = _with("""
SELECT is_delayed, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM fct_delivery_performance GROUP BY is_delayed ORDER BY is_delayed
""")

DELAY_HISTOGRAM = _with("""
SELECT b.bin, s.lo + b.bin * s.w AS bin_start, s.lo + (b.bin + 1) * s.w AS bin_end,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM span s
CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(45)) b
LEFT JOIN (
    SELECT bin, count(*) AS rows FROM (
        SELECT least(greatest(CASE WHEN v < s.lo + g * s.w THEN g - 1
                                   WHEN v >= s.lo + (g + 1) * s.w THEN g + 1 ELSE g END, 0), 44) AS bin
        FROM (SELECT v, CAST(floor((v - s.lo) / s.w) AS INTEGER) AS g FROM clipped, span s) x, span s) y
    GROUP BY bin) c ON c.bin = b.bin
WHERE s.lo IS NOT NULL
ORDER BY b.bin
""", extra="""
clipped AS (
    SELECT CASE WHEN delay_days < -15 THEN -15.0 WHEN delay_days > 30 THEN 30.0
                ELSE delay_days END AS v
    FROM fct_delivery_performance WHERE delay_days IS NOT NULL),
span AS (
    SELECT lo, hi, (hi - lo) / 45.0 AS w FROM (
        SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM clipped) m)
""")


def _box(value_sql: str, by: str | None) -> str:
    keys = f"{by}, " if by else ""
    join = f"ON v.{by} IS NOT DISTINCT FROM q.{by}" if by else "ON TRUE"
    group = f"GROUP BY q.{by}, q.n, q.q1, q.median, q.q3" if by else "GROUP BY q.n, q.q1, q.median, q.q3"
    sel_key = f"q.{by}, " if by else ""
    return _with(f"""
SELECT {sel_key}q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END)
         AS lower_whisker,
       max(CASE WHEN v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END)
         AS upper_whisker,
       count_if(NOT (v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
FROM vals v JOIN (
    SELECT {keys}count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM vals {'GROUP BY ' + by if by else ''}) q {join}
{group}
""", extra=f"vals AS ({value_sql})")


REVIEW_SCORE_BOX_BY_BUCKET = _box(
    "SELECT delay_bucket, CAST(review_score AS DOUBLE) AS v FROM fct_delivery_performance "
    "WHERE review_score IS NOT NULL", "delay_bucket")
ORDER_VALUE_BOX = _box(
    "SELECT CASE WHEN CAST(order_total_value AS DOUBLE) > 1000 THEN 1000.0 "
    "ELSE CAST(order_total_value AS DOUBLE) END AS v FROM fct_delivery_performance "
    "WHERE order_total_value IS NOT NULL", None)
FREIGHT_BOX = _box(
    "SELECT CASE WHEN avg_freight_value > 150 THEN 150.0 ELSE avg_freight_value END AS v "
    "FROM fct_delivery_performance WHERE avg_freight_value IS NOT NULL", None)

_CORRELATED = ("delay_days", "total_delivery_days", "estimated_delivery_days", "order_total_value",
               "avg_freight_value", "n_items", "payment_installments", "is_delayed")


def _corr(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xm, ym = f"CASE WHEN {both} THEN {x} END", f"CASE WHEN {both} THEN {y} END"
    sd = f"(stddev_samp({xm}) * stddev_samp({ym}))"
    r = f"CASE WHEN {sd} <> 0 THEN covar_samp({xm}, {ym}) / {sd} END"
    if a == b:
        r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0 END"
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({r} AS DOUBLE) AS corr FROM fct_delivery_performance"


CORRELATION_MATRIX = _with(" UNION ALL ".join(_corr(a, b) for a in _CORRELATED for b in _CORRELATED))

TAIL_QUANTILES = _with(f"""
SELECT column_name, round_even(quantile_cont(value, 0.99) * 100.0, 0) / 100.0 AS p99
FROM ({_long(("order_total_value", "avg_freight_value"))}) t GROUP BY pos, column_name ORDER BY pos
""")



# ------------------------------------------------------ training and extracts

TRAINING_FRAME_CTE = """
training_frame AS (
    SELECT order_id, estimated_delivery_days, CAST(order_total_value AS DOUBLE) AS order_total_value,
           avg_freight_value, n_items, payment_installments, purchase_month, purchase_day_of_week,
           customer_state, primary_seller_state, primary_product_category, payment_type, is_delayed
    FROM fct_delivery_performance
    WHERE estimated_delivery_days IS NOT NULL AND order_total_value IS NOT NULL
      AND avg_freight_value IS NOT NULL AND n_items IS NOT NULL AND payment_installments IS NOT NULL
      AND purchase_month IS NOT NULL AND purchase_day_of_week IS NOT NULL AND customer_state IS NOT NULL
      AND primary_seller_state IS NOT NULL AND primary_product_category IS NOT NULL
      AND payment_type IS NOT NULL AND is_delayed IS NOT NULL)"""

TRAINING_FRAME = _with("SELECT * FROM training_frame", extra=TRAINING_FRAME_CTE)


def _even(x: str, digits: int) -> str:
    scale = float(10**digits)
    return f"(round_even(CAST({x} AS DOUBLE) * {scale!r}, 0) / {scale!r})"


DELIVERY_SNAPSHOT = _with(f"""
SELECT r.order_id, c.customer_state, {_even('r.delay_days', 2)} AS delay_days, r.is_delayed,
       r.delay_bucket, r.review_score
FROM int_order_reviews_joined r LEFT JOIN dim_customers c ON c.customer_id = r.customer_id
""")

_TITLE_CITY = ("array_to_string(list_transform(range(1, length(seller_city) + 1), "
               "lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(seller_city, i - 1, 1), '\\p{L}') "
               "THEN upper(substring(seller_city, i, 1)) ELSE lower(substring(seller_city, i, 1)) END), '')")

SELLER_SNAPSHOT = _with(f"""
SELECT seller_id, seller_state, seller_city, total_orders,
       {_even('revenue', 2)} AS total_revenue, {_even('avg_price', 2)} AS avg_item_price,
       CASE WHEN seller_city IS NOT NULL THEN
         'Vendedor ' || substr(seller_id, 1, 6) || ' (' || {_TITLE_CITY} || ')' END AS seller_name
FROM (
    SELECT i.seller_id, s.seller_state, s.seller_city, count(DISTINCT i.order_id) AS total_orders,
           sum(i.price + i.freight_value) AS revenue, {_money_mean('i.price')} AS avg_price
    FROM stg_order_items i LEFT JOIN stg_sellers s ON s.seller_id = i.seller_id
    GROUP BY i.seller_id, s.seller_state, s.seller_city) g
""")

TRAINING_SNAPSHOT = _with(f"""
SELECT {_even('estimated_delivery_days', 2)} AS estimated_delivery_days,
       {_even('order_total_value', 2)} AS order_total_value,
       {_even('avg_freight_value', 2)} AS avg_freight_value,
       n_items, payment_installments, purchase_month, purchase_day_of_week, customer_state,
       primary_seller_state, primary_product_category, payment_type, is_delayed
FROM training_frame
""", extra=TRAINING_FRAME_CTE)

BUILD_DASHBOARD_SNAPSHOTS = _with(f"""
SELECT d.delay_bucket,
       (SELECT count(DISTINCT order_id) FROM order_headers) AS raw_orders,
       (SELECT count(*) FROM delivery) AS delivery_rows,
       (SELECT {_even('CAST(sum(is_delayed) AS DOUBLE) / count(*)', 3)} FROM delivery) AS delay_rate,
       count(*) AS n,
       {_even('CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0)', 3)} AS mean_score,
       {_even('CAST(count_if(review_score <= 2) AS DOUBLE) / nullif(count(review_score), 0)', 3)} AS share_bad
FROM delivery d GROUP BY d.delay_bucket
""", extra="""
delivery AS (
    SELECT r.order_id, c.customer_state, r.is_delayed, r.delay_bucket, r.review_score
    FROM int_order_reviews_joined r LEFT JOIN dim_customers c ON c.customer_id = r.customer_id)""")

INGEST_RAW_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("shoppers", "merchants", "catalog_products", "order_headers", "order_lines",
              "order_payments", "order_reviews"))

BUILD_MARTS = _with(" UNION ALL ".join(
    f"SELECT '{t}' AS mart, count(*) AS rows FROM {t}"
    for t in ("dim_customers", "dim_sellers", "fct_order_items", "fct_seller_performance",
              "fct_delivery_performance")))


# ------------------------------------------------------- scoring requests

_DOUBLE_FIELDS = ("estimated_delivery_days", "order_total_value", "avg_freight_value")
_INT_FIELDS = ("n_items", "payment_installments", "purchase_month", "purchase_day_of_week")
_TEXT_FIELDS = ("customer_state", "primary_seller_state", "primary_product_category", "payment_type")
_RANGES = {"purchase_month": (1, 12), "purchase_day_of_week": (0, 6)}


def _field_value(f: str) -> str:
    t = f"json_type(body, '$.{f}')"
    s = f"json_extract_string(body, '$.{f}')"
    if f in _TEXT_FIELDS:
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    if f in _DOUBLE_FIELDS:
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({s} AS DOUBLE) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
                f"THEN TRY_CAST({s} AS DOUBLE) END")
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER) "
            f"WHEN {t} = 'DOUBLE' AND TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS INTEGER) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END")


def _field_error(f: str) -> str:
    t = f"json_type(body, '$.{f}')"
    v = f"v_{f}"
    err = f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 'missing:{f}' WHEN {v} IS NULL THEN 'type:{f}'"
    if f in _RANGES:
        lo, hi = _RANGES[f]
        err += f" WHEN {v} < {lo} OR {v} > {hi} THEN 'range:{f}'"
    return err + " END"


_FIELDS = _DOUBLE_FIELDS + _INT_FIELDS + _TEXT_FIELDS

_VALIDATED = f"""
validated AS (
    SELECT request_id, received_at, errors, len(errors) = 0 AS valid,
           {", ".join(f"CASE WHEN is_object AND e_{f} IS NULL THEN v_{f} END AS {f}" for f in _FIELDS)}
    FROM (
        SELECT *, CASE WHEN is_object THEN list_sort(list_filter([{", ".join(f"e_{f}" for f in _FIELDS)}],
                                                             lambda x: x IS NOT NULL))
                       ELSE ['invalid_json'] END AS errors
        FROM (
            SELECT *, {", ".join(f"{_field_error(f)} AS e_{f}" for f in _FIELDS)}
            FROM (
                SELECT request_id, received_at, body,
                       coalesce(json_valid(body) AND json_type(body) = 'OBJECT', FALSE) AS is_object,
                       {", ".join(f"{_field_value(f)} AS v_{f}" for f in _FIELDS)}
                FROM (SELECT request_id, received_at,
                             CASE WHEN json_valid(body) THEN body END AS body FROM score_requests) r) a) b) c)"""

VALIDATE_SCORE_REQUESTS = f"""WITH {_VALIDATED}
SELECT request_id, received_at, valid, errors, {", ".join(_FIELDS)} FROM validated"""

REQUEST_ERROR_COUNTS = f"""WITH {_VALIDATED}
SELECT error, count(*) AS rows FROM (
    SELECT DISTINCT request_id, rn, unnest(errors) AS error
    FROM (SELECT *, row_number() OVER () AS rn FROM validated) v) e
GROUP BY error ORDER BY rows DESC, error"""


# ------------------------------------------------------------------- drift

_TEXT_COLUMNS = _TEXT_FIELDS


def _upper_gamma_sql(a: str, y: str) -> str:
    """Regularised upper incomplete gamma Q(a, y): series below a + 1, continued fraction above."""
    front = f"exp(-({y}) + ({a}) * ln({y}) - lgamma({a}))"
    series = (f"greatest(0.0, 1.0 - (SELECT sum(exp(-({y}) + (({a}) + n) * ln({y}) - lgamma(({a}) + n + 1))) "
              f"FROM range(0, 600) t(n)))")
    depth = 300
    fraction = (f"least(1.0, {front} / list_reduce(range({depth}, 0, -1), "
                f"lambda acc, i: ({y}) + 2 * i - 1 - ({a}) + (-i * (i - ({a}))) / acc, "
                f"CAST(({y}) + 2 * {depth} + 1 - ({a}) AS DOUBLE)))")
    return (f"(CASE WHEN ({y}) <= 0 THEN 1.0 WHEN ({y}) < ({a}) + 1 THEN {series} "
            f"ELSE {fraction} END)")


def _ks_sf_sql(lam: str) -> str:
    small = (f"greatest(0.0, least(1.0, 1.0 - sqrt(2 * pi()) / ({lam}) * (SELECT sum(exp(-((2 * k - 1) ** 2) "
             f"* pi() ** 2 / (8 * ({lam}) * ({lam})))) FROM range(1, 50) t(k))))")
    large = (f"greatest(0.0, least(1.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END "
             f"* exp(-2 * k * k * ({lam}) * ({lam}))) FROM range(1, 101) t(k))))")
    return f"(CASE WHEN ({lam}) <= 0 THEN 1.0 WHEN ({lam}) < 1.18 THEN {small} ELSE {large} END)"


def _drift(base: str, cur: str, columns, numeric) -> str:
    long_parts = []
    for i, c in enumerate(columns):
        num = f"CAST({c} AS DOUBLE)" if c in numeric else "CAST(NULL AS DOUBLE)"
        for side, src in ((0, "base"), (1, "cur")):
            long_parts.append(f"SELECT {i} AS pos, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
                              f"{num} AS num, {side} AS side FROM {src} WHERE {c} IS NOT NULL")
    text = ", ".join(f"'{c}'" for c in columns if c not in numeric) or "''"
    return f"""
base AS ({base}),
cur AS ({cur}),
long AS ({" UNION ALL ".join(long_parts)}),
counts AS (
    SELECT pos, column_name, value, count_if(side = 0) AS c0, count_if(side = 1) AS c1, any_value(num) AS num
    FROM long GROUP BY pos, column_name, value),
sizes AS (
    SELECT pos, column_name, sum(c0) AS n0, sum(c1) AS n1, count(*) AS n_values,
           count_if(c0 > 0) AS base_values, count_if(c0 = 0 AND c1 > 0) AS unseen
    FROM counts GROUP BY pos, column_name),
discrete AS (
    SELECT c.pos,
           sqrt(greatest(0.0, 0.5 * sum(CASE WHEN c.c0 > 0 THEN (c.c0 / s.n0) * ln((c.c0 / s.n0)
                    / ((c.c0 / s.n0 + c.c1 / s.n1) / 2)) ELSE 0.0 END)
                + 0.5 * sum(CASE WHEN c.c1 > 0 THEN (c.c1 / s.n1) * ln((c.c1 / s.n1)
                    / ((c.c0 / s.n0 + c.c1 / s.n1) / 2)) ELSE 0.0 END))) AS js,
           sum(CASE WHEN c.c0 > 0 THEN (c.c1 - s.n1 * (c.c0 / s.n0)) ** 2 / (s.n1 * (c.c0 / s.n0)) END) AS chi2,
           arg_max(c.c0, c.value) AS x0, arg_max(c.c1, c.value) AS x1
    FROM counts c JOIN sizes s ON s.pos = c.pos GROUP BY c.pos),
ordered AS (
    SELECT pos, num, abs(sum(c0) OVER w / sum(c0) OVER a - sum(c1) OVER w / sum(c1) OVER a) AS gap,
           lead(num) OVER (PARTITION BY pos ORDER BY num) AS next_num
    FROM counts WHERE num IS NOT NULL
    WINDOW w AS (PARTITION BY pos ORDER BY num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           a AS (PARTITION BY pos)),
continuous AS (
    SELECT pos, max(gap) AS ks_d, sum(CASE WHEN next_num IS NOT NULL THEN gap * (next_num - num) END) AS w1
    FROM ordered GROUP BY pos),
spread AS (SELECT pos, stddev_pop(num) AS sd0 FROM long WHERE side = 0 AND num IS NOT NULL GROUP BY pos),
stats AS (
    SELECT s.*, d.js, d.chi2, d.x0, d.x1, k.ks_d, k.w1, p.sd0,
           CASE WHEN s.n0 > 1000 AND NOT (s.column_name IN ({text}) OR s.n_values <= 5) THEN 'wasserstein'
                WHEN s.n0 > 1000 THEN 'jensen_shannon'
                WHEN NOT (s.column_name IN ({text}) OR s.n_values <= 5) THEN 'ks'
                WHEN s.n_values >= 3 THEN 'chi_square' ELSE 'z_test' END AS method
    FROM sizes s LEFT JOIN discrete d ON d.pos = s.pos LEFT JOIN continuous k ON k.pos = s.pos
    LEFT JOIN spread p ON p.pos = s.pos),
tested AS (
    SELECT *, CASE
        WHEN method = 'ks' THEN {_ks_sf_sql('sqrt(n0 * n1 / (n0 + n1)) * ks_d')}
        WHEN method = 'chi_square' THEN CASE WHEN unseen > 0 THEN 0.0 WHEN base_values - 1 < 1 THEN 1.0
             ELSE {_upper_gamma_sql('(base_values - 1) / 2.0', 'coalesce(chi2, 0.0) / 2.0')} END
        WHEN method = 'z_test' THEN {_upper_gamma_sql('0.5', 'z * z / 2.0')} END AS p
    FROM (SELECT *, CASE WHEN (x0 + x1) / (n0 + n1) * (1 - (x0 + x1) / (n0 + n1)) * (1.0 / n0 + 1.0 / n1) > 0
                         THEN (x0 / n0 - x1 / n1) / sqrt((x0 + x1) / (n0 + n1) * (1 - (x0 + x1) / (n0 + n1))
                                                           * (1.0 / n0 + 1.0 / n1))
                         ELSE 0.0 END AS z
          FROM stats) z),
drift AS (
    SELECT pos, column_name, method,
           CASE WHEN method = 'wasserstein' THEN coalesce(w1 / greatest(coalesce(sd0, 0.0), 0.001), 0.0)
                WHEN method = 'jensen_shannon' THEN js ELSE p END AS score,
           CAST(CASE WHEN method IN ('wasserstein', 'jensen_shannon') THEN 0.1 ELSE 0.05 END AS DOUBLE)
             AS threshold
    FROM tested)"""


def _drift_select(extra_cols: str = "") -> str:
    return (f"SELECT column_name, method, score, threshold, "
            f"CASE WHEN method IN ('wasserstein', 'jensen_shannon') THEN score >= threshold "
            f"ELSE score < threshold END AS drifted{extra_cols} FROM drift ORDER BY pos")


_TRAINING_COLUMNS = _FIELDS[:7] + _TEXT_FIELDS + ("is_delayed",)
_NUMERIC_COLUMNS = set(_FIELDS[:7]) | {"is_delayed"}

_PERIODS = _drift(
    "SELECT t.* FROM training_frame t JOIN (SELECT order_id, min(order_purchase_timestamp) AS ts "
    "FROM stg_orders GROUP BY order_id) o ON o.order_id = t.order_id WHERE o.ts < TIMESTAMP '2023-01-01'",
    "SELECT t.* FROM training_frame t JOIN (SELECT order_id, min(order_purchase_timestamp) AS ts "
    "FROM stg_orders GROUP BY order_id) o ON o.order_id = t.order_id WHERE NOT (o.ts < TIMESTAMP '2023-01-01')",
    _TRAINING_COLUMNS, _NUMERIC_COLUMNS)

DRIFT_BY_PURCHASE_PERIOD = _with(_drift_select(), extra=TRAINING_FRAME_CTE + "," + _PERIODS)

DATASET_DRIFT_BY_PURCHASE_PERIOD = _with(
    "SELECT count(*) AS n_columns, count_if(drifted) AS n_drifted, count_if(drifted) / count(*) AS share_drifted, "
    "count_if(drifted) / count(*) >= 0.5 AS dataset_drift FROM (" + _drift_select() + ") d",
    extra=TRAINING_FRAME_CTE + "," + _PERIODS)

_REQUESTS_VS_HISTORY = _drift(
    "SELECT * FROM training_frame", "SELECT * FROM validated WHERE valid", _FIELDS[:7] + _TEXT_FIELDS,
    set(_FIELDS[:7]))

DRIFT_REQUESTS_VS_HISTORY = _with(
    "SELECT d.*, (SELECT count_if(drifted) / count(*) >= 0.5 FROM (" + _drift_select() + ") v) AS dataset_drift "
    "FROM (" + _drift_select() + ") d",
    extra=TRAINING_FRAME_CTE + "," + _VALIDATED + "," + _REQUESTS_VS_HISTORY)

# Train-side class sizes do not depend on which rows the split picks: each class keeps
# n_c - ceil(0.2 n_c) rows.
CLASS_WEIGHTS = _with("""
SELECT is_delayed, rows, CAST(sum(rows) OVER () AS DOUBLE) / (count(*) OVER () * rows) AS weight
FROM (SELECT is_delayed, CAST(count(*) - ceil(0.2 * count(*)) AS BIGINT) AS rows
      FROM training_frame GROUP BY is_delayed) c
ORDER BY is_delayed
""", extra=TRAINING_FRAME_CTE)
