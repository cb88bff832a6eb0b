"""Declarative data checks over staged relations and marts.

Four kinds of check, with the usual semantics of generic column tests:

* ``not_null``: rows whose column is NULL;
* ``unique``: non-null values occurring more than once;
* ``accepted_values``: distinct non-null values outside a list (NULL passes);
* ``relationships``: child rows whose non-null key has no parent row.

Each kind has a *violations* operator returning the offending values and a
failure count used by :func:`run_checks`.  Not-null counts of one table are
computed in a single aggregation; uniqueness and accepted values are grouped
aggregations (map-side combined); relationships are anti-joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import schemas as S

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED = "accepted_values"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    values: tuple = field(default=())
    parent: str | None = None
    parent_field: str | None = None


# The declared suite: 14 not-null, 8 unique, 5 accepted-values, 5 relationships.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("stg_customers", "customer_id", UNIQUE),
    Check("stg_customers", "customer_id", NOT_NULL),
    Check("stg_customers", "customer_state", NOT_NULL),
    Check("stg_customers", "customer_state", ACCEPTED, tuple(S.STATES)),
    Check("stg_sellers", "seller_id", UNIQUE),
    Check("stg_sellers", "seller_id", NOT_NULL),
    Check("stg_products", "product_id", UNIQUE),
    Check("stg_products", "product_id", NOT_NULL),
    Check("stg_orders", "order_id", UNIQUE),
    Check("stg_orders", "order_id", NOT_NULL),
    Check("stg_orders", "customer_id", NOT_NULL),
    Check("stg_orders", "customer_id", RELATIONSHIPS, parent="stg_customers", parent_field="customer_id"),
    Check("stg_orders", "order_status", ACCEPTED, S.ORDER_STATUSES),
    Check("stg_order_items", "order_id", NOT_NULL),
    Check("stg_order_items", "order_id", RELATIONSHIPS, parent="stg_orders", parent_field="order_id"),
    Check("stg_order_items", "price", NOT_NULL),
    Check("stg_order_payments", "order_id", NOT_NULL),
    Check("stg_order_payments", "order_id", RELATIONSHIPS, parent="stg_orders", parent_field="order_id"),
    Check("stg_order_reviews", "review_score", NOT_NULL),
    Check("stg_order_reviews", "review_score", ACCEPTED, S.REVIEW_SCORES),
    Check("fct_delivery_performance", "order_id", UNIQUE),
    Check("fct_delivery_performance", "order_id", NOT_NULL),
    Check("fct_delivery_performance", "customer_id", RELATIONSHIPS, parent="dim_customers",
          parent_field="customer_id"),
    Check("fct_delivery_performance", "is_delayed", ACCEPTED, S.LATE_FLAGS),
    Check("fct_delivery_performance", "review_score", ACCEPTED, S.REVIEW_SCORES),
    Check("fct_seller_performance", "seller_id", UNIQUE),
    Check("fct_seller_performance", "seller_id", NOT_NULL),
    Check("fct_seller_performance", "seller_id", RELATIONSHIPS, parent="dim_sellers",
          parent_field="seller_id"),
    Check("dim_customers", "customer_id", UNIQUE),
    Check("dim_customers", "customer_id", NOT_NULL),
    Check("dim_sellers", "seller_id", UNIQUE),
    Check("dim_sellers", "seller_id", NOT_NULL),
)


def _label(check: Check, df: DataFrame) -> DataFrame:
    return df.select(F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                     *df.columns)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-null values of ``column`` outside ``values``, with their counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_field: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no equal ``parent_field`` in ``parent``."""
    keys = parent.select(F.col(parent_field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def not_null_violations(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """``(table_name, column_name, null_rows)`` of each failing not-null check."""
    return _union(
        [r for r in _null_counts(tables, checks)]
    ).filter(F.col("null_rows") >= 1)


def _null_counts(tables: dict[str, DataFrame], checks) -> list[DataFrame]:
    by_table: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == NOT_NULL:
            by_table.setdefault(c.table, []).append(c.column)
    out = []
    for table, columns in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
        out.append(counts.select(F.lit(table).alias("table_name"),
                                 stack.alias("column_name", "null_rows")))
    return out


def unique_violations(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """``(table_name, column_name, value, occurrences)`` for repeated key values."""
    parts = []
    for c in checks:
        if c.kind == UNIQUE:
            v = check_unique(tables[c.table], c.column)
            parts.append(_label(c, v.select(F.col(c.column).cast("string").alias("value"), "occurrences")))
    return _union(parts)


def accepted_values_violations(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """``(table_name, column_name, value, occurrences)`` for values outside their list."""
    parts = []
    for c in checks:
        if c.kind == ACCEPTED:
            v = check_accepted_values(tables[c.table], c.column, c.values)
            parts.append(_label(c, v.select(F.col(c.column).cast("string").alias("value"), "occurrences")))
    return _union(parts)


def relationship_violations(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """``(table_name, column_name, value, rows)`` for child keys without a parent."""
    parts = []
    for c in checks:
        if c.kind == RELATIONSHIPS:
            v = check_relationship(tables[c.table], c.column, tables[c.parent], c.parent_field)
            grouped = v.groupBy(F.col(c.column).cast("string").alias("value")).agg(
                F.count(F.lit(1)).alias("rows"))
            parts.append(_label(c, grouped))
    return _union(parts)


def run_checks(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """``(table_name, column_name, check_name, failures, passed)`` for the whole suite.

    Failures: NULL rows; repeated non-null values; distinct values outside
    the list; child rows without a parent.
    """
    parts = []
    for nulls in _null_counts(tables, checks):
        parts.append(nulls.select("table_name", "column_name", F.lit(NOT_NULL).alias("check_name"),
                                  F.col("null_rows").alias("failures")))
    for c in checks:
        if c.kind == UNIQUE:
            n = check_unique(tables[c.table], c.column).groupBy().count()
        elif c.kind == ACCEPTED:
            n = check_accepted_values(tables[c.table], c.column, c.values).groupBy().count()
        elif c.kind == RELATIONSHIPS:
            n = check_relationship(tables[c.table], c.column, tables[c.parent], c.parent_field).groupBy().count()
        else:
            continue
        parts.append(n.select(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                              F.lit(c.kind).alias("check_name"), F.col("count").alias("failures")))
    result = _union(parts)
    return result.withColumn("passed", F.col("failures") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
