"""Build small raw extracts from hand-written rows, for tests."""

from __future__ import annotations

from parcelwise.sources.raw import RAW_TYPES

DEFAULTS = {
    "shoppers": [],
    "merchants": [],
    "catalog_products": [],
    "order_headers": [],
    "order_lines": [],
    "order_payments": [],
    "order_reviews": [],
    "score_requests": [],
}


def _schema(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_TYPES[name].items())


def write_extract(spark, folder: str, **tables) -> str:
    """Write each table (a list of dicts) as ``folder/<name>.parquet``; missing tables are empty."""
    for name in DEFAULTS:
        rows = tables.get(name, [])
        cols = list(RAW_TYPES[name])
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, _schema(name)).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def customer(cid, state="SP", city="sao paulo", unique=None):
    return {"customer_id": cid, "customer_unique_id": unique or f"u-{cid}", "customer_zip_code_prefix": 1000,
            "customer_city": city, "customer_state": state}


def seller(sid, state="SP", city="sao paulo", name=None):
    return {"seller_id": sid, "seller_name": name, "seller_zip_code_prefix": 1000, "seller_city": city,
            "seller_state": state}


def product(pid, category="cat_a"):
    return {"product_id": pid, "product_category_name": category, "product_weight_g": 100.0,
            "product_length_cm": 10.0, "product_height_cm": 10.0, "product_width_cm": 10.0}


def order(oid, cid, purchase="2024-01-07 10:00:00", delivered="2024-01-10 10:00:00",
          estimated="2024-01-15 00:00:00", status="delivered"):
    return {"order_id": oid, "customer_id": cid, "order_status": status, "order_purchase_timestamp": purchase,
            "order_approved_at": purchase, "order_delivered_carrier_date": purchase,
            "order_delivered_customer_date": delivered, "order_estimated_delivery_date": estimated}


def line(oid, item, pid, sid, price=10.0, freight=1.0):
    return {"order_id": oid, "order_item_id": item, "product_id": pid, "seller_id": sid,
            "shipping_limit_date": "2024-01-08 10:00:00", "price": price, "freight_value": freight}


def payment(oid, seq=1, kind="credit_card", installments=1, value=11.0):
    return {"order_id": oid, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": value}


def review(rid, oid, score=5, created="2024-01-11 00:00:00"):
    return {"review_id": rid, "order_id": oid, "review_score": score, "review_comment_title": None,
            "review_comment_message": None, "review_creation_date": created,
            "review_answer_timestamp": created}
