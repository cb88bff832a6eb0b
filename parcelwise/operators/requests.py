"""Validation of scoring-request bodies into typed model features.

Bodies are parsed once into Spark's semi-structured ``VARIANT`` type, which
keeps each JSON value's own type (integer, decimal, double, string, null),
so the rules below are plain column expressions evaluated in the JVM:

* a body that is not a JSON object fails with ``invalid_json``;
* an absent or null field gives ``missing:<field>``;
* double fields take a JSON number or the text of a decimal number;
* integer fields take a JSON integer, a number with no fraction (``3.0``)
  or the text of an integer;
* text fields take only a JSON string, kept exactly;
* anything else gives ``type:<field>``; an accepted month outside 1..12 or
  weekday outside 0..6 gives ``range:<field>``.

Errors are sorted; a row is valid when it has none, and each feature column
holds its value only when that feature has no error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise import schemas as S

DOUBLE_FIELDS = ("estimated_delivery_days", "order_total_value", "avg_freight_value")
INT_FIELDS = ("n_items", "payment_installments", "purchase_month", "purchase_day_of_week")
TEXT_FIELDS = ("customer_state", "primary_seller_state", "primary_product_category", "payment_type")
RANGES = {"purchase_month": (1, 12), "purchase_day_of_week": (0, 6)}

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def _field(doc: Column, name: str) -> tuple[Column, Column]:
    value = F.try_variant_get(doc, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    return value, kind


def _parse(doc: Column, name: str) -> tuple[Column, Column]:
    """(typed value or NULL, error text or NULL) of one field of an object body."""
    value, kind = _field(doc, name)
    missing = value.isNull() | (kind == "VOID")
    text = F.try_variant_get(value, "$", "string")
    if name in TEXT_FIELDS:
        parsed = F.when(kind == "STRING", text)
    elif name in DOUBLE_FIELDS:
        parsed = (F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))
                  .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double")))
    else:
        exact = F.try_variant_get(value, "$", "decimal(38,10)")
        # The digits decide: a cast to a fixed scale would cut a small fraction off.
        whole = F.when(_is_number(kind) & text.rlike(r"^-?[0-9]+(\.0*)?$"), exact.try_cast("int"))
        from_double = F.try_variant_get(value, "$", "double")
        whole_double = F.when((kind.isin("DOUBLE", "FLOAT")) & (from_double == F.floor(from_double)),
                              from_double.try_cast("int"))
        parsed = (F.when(kind.isin("DOUBLE", "FLOAT"), whole_double)
                  .when(_is_number(kind), whole)
                  .when((kind == "STRING") & text.rlike(_INTEGER_TEXT), text.try_cast("int")))
    error = (F.when(missing, F.lit(f"missing:{name}"))
             .when(parsed.isNull(), F.lit(f"type:{name}")))
    if name in RANGES:
        lo, hi = RANGES[name]
        error = error.when((parsed < lo) | (parsed > hi), F.lit(f"range:{name}"))
    return parsed, error


def validate_requests(requests: DataFrame, body: str = "body", keep=("request_id", "received_at")) -> DataFrame:
    """One row per request: ``valid``, sorted ``errors`` and the eleven typed features."""
    # The parser stops after the first value.  A body with anything behind it can't be
    # valid both as the item of an array and as the field of an object.
    item = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    doc = F.when(field.isNotNull(), F.try_variant_get(item, "$[0]", "variant"))
    # A generator keeps later filters above it, so that each body is parsed once.
    parsed = requests.select(*keep, F.inline(F.array(F.struct(doc.alias("_doc")))))
    is_object = F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False))
    values, errors = {}, []
    for name in S.FEATURES:
        v, e = _parse(F.col("_doc"), name)
        values[name] = v
        errors.append(e)
    field_errors = F.array_sort(F.array_compact(F.array(*errors)))
    all_errors = F.when(is_object, field_errors).otherwise(F.array(F.lit("invalid_json")))
    staged = parsed.select(*keep, is_object.alias("_obj"), all_errors.alias("errors"),
                           *[F.when(is_object & e.isNull(), v).alias(n)
                             for (n, v), e in zip(values.items(), errors)])
    return staged.select(*keep, (F.size("errors") == 0).alias("valid"), "errors", *S.FEATURES)


def error_counts(validated: DataFrame) -> DataFrame:
    """How many requests carry each distinct error, most frequent first."""
    exploded = validated.select(F.explode(F.array_distinct("errors")).alias("error"))
    return exploded.groupBy("error").agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.col("rows").desc(), "error")
