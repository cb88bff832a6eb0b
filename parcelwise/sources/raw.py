"""Reading the raw order-system extract and loading it into the raw namespace.

Raw tables arrive as Parquet (``<name>.parquet``) or as CSV files with a
header (``<name>.csv`` or ``*_<name>_dataset.csv``).  CSV text is read as
strings and cast by column name, never by position, so reordered columns
cannot be swapped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelwise import schemas as S
from parcelwise.functions import parse_wall_clock
from parcelwise.session import list_files, path_exists
from parcelwise.sources.warehouse import Warehouse

# Declared column types of the raw tables.  Time columns are declared as text;
# the loader parses them by the name rule.  Extra columns are kept as read.
RAW_TYPES: dict[str, dict[str, str]] = {
    "shoppers": {
        "customer_id": "string", "customer_unique_id": "string",
        "customer_zip_code_prefix": "int", "customer_city": "string", "customer_state": "string",
    },
    "merchants": {
        "seller_id": "string", "seller_name": "string", "seller_zip_code_prefix": "int",
        "seller_city": "string", "seller_state": "string",
    },
    "catalog_products": {
        "product_id": "string", "product_category_name": "string", "product_weight_g": "double",
        "product_length_cm": "double", "product_height_cm": "double", "product_width_cm": "double",
    },
    "order_headers": {
        "order_id": "string", "customer_id": "string", "order_status": "string",
        "order_purchase_timestamp": "string", "order_approved_at": "string",
        "order_delivered_carrier_date": "string", "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "order_lines": {
        "order_id": "string", "order_item_id": "int", "product_id": "string", "seller_id": "string",
        "shipping_limit_date": "string", "price": "double", "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string", "payment_sequential": "int", "payment_type": "string",
        "payment_installments": "int", "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string", "order_id": "string", "review_score": "int",
        "review_comment_title": "string", "review_comment_message": "string",
        "review_creation_date": "string", "review_answer_timestamp": "string",
    },
    "score_requests": {
        "request_id": "bigint", "sent_at": "timestamp", "received_at": "timestamp", "body": "string",
    },
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``folder`` (Parquet preferred, else CSV)."""
    parquet = f"{folder.rstrip('/')}/{name}.parquet"
    if path_exists(spark, parquet):
        return spark.read.parquet(parquet)
    csv = _csv_path(spark, folder, name)
    if csv is None:
        raise FileNotFoundError(f"raw table {name!r} not found in {folder}")
    return read_csv_table(spark, csv, name)


def read_raw(spark: SparkSession, folder: str, names=S.RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables by name."""
    return {name: read_table(spark, folder, name) for name in names}


def read_csv_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a headed CSV file as text, honouring quoted line breaks and doubled quotes.

    Declared columns of ``name`` are then cast by header name with ``try_cast``
    semantics: text that is not a number becomes NULL.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    declared = RAW_TYPES.get(name or "", {})
    cols = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        c = F.col(f"`{field.name}`")
        if target and target != "string":
            c = F.trim(c).try_cast(target)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def coerce_temporal(df: DataFrame, markers=S.TIME_NAME_MARKERS) -> DataFrame:
    """Parse every column whose name contains a marker (case-sensitive) as a time.

    Text that is not a valid ``yyyy-MM-dd HH:mm:ss`` time becomes NULL; other
    columns are untouched.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if any(m in field.name for m in markers):
            c = parse_wall_clock(c, field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def with_optional_columns(df: DataFrame, name: str) -> DataFrame:
    """Add declared optional columns that the input lacks, as typed NULLs."""
    if name == "merchants" and "seller_name" not in df.columns:
        df = df.withColumn("seller_name", F.lit(None).cast(StringType()))
    return df


def ingest_raw_tables(spark: SparkSession, raw_dir: str, warehouse: Warehouse,
                      namespace: str = "raw", names=S.RAW_TABLES) -> DataFrame:
    """Load each raw table found in ``raw_dir`` into ``namespace``, replacing it.

    Returns ``(table_name, rows)`` counted on the written tables.  Fails when
    none of the tables exists.
    """
    present = [n for n in names if _exists(spark, raw_dir, n)]
    if not present:
        raise FileNotFoundError(f"no raw table found in {raw_dir}")
    warehouse.create_namespace(namespace)
    counts = []
    for name in present:
        df = coerce_temporal(with_optional_columns(read_table(spark, raw_dir, name), name))
        warehouse.save(df, namespace, name)
        counts.append(warehouse.load(namespace, name).groupBy().count()
                      .select(F.lit(name).alias("table_name"), F.col("count").alias("rows")))
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def _csv_path(spark: SparkSession, folder: str, name: str) -> str | None:
    for fname in list_files(spark, folder, ".csv"):
        if fname == f"{name}.csv" or fname.endswith(f"_{name}_dataset.csv"):
            return f"{folder.rstrip('/')}/{fname}"
    return None


def _exists(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{name}.parquet") or _csv_path(spark, folder, name) is not None
