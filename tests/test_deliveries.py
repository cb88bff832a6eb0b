"""Delivery questions, dashboard figures and model assessment on hand-worked rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from parcelwise.plans import dashboard, insights, jobs
from parcelwise.plans.catalog import OrderData
from tests import raw_tables as R


def shipped(oid, cid, carrier, delivered, estimated="2024-01-15 00:00:00", purchase="2024-01-07 10:00:00"):
    return {**R.order(oid, cid, purchase, delivered, estimated), "order_delivered_carrier_date": carrier}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return R.write_extract(
        spark, str(tmp_path_factory.mktemp("deliveries")),
        shoppers=[R.customer("c1"), R.customer("c1"), R.customer("c2", "RJ", unique="u-c1"), R.customer("c3", "RJ")],
        merchants=[R.seller("s1", "SP", name='  "A", b '), R.seller("s2", "MG", city="belo, horizonte ")],
        catalog_products=[R.product("p1")],
        order_headers=[
            shipped("o1", "c1", "2024-01-08 10:00:00", "2024-01-16 10:00:00"),           # handed over at the limit: carrier
            shipped("o2", "c1", "2024-01-08 10:00:01", "2024-01-20 10:00:00"),           # a second late: seller
            shipped("o3", "c1", None, "2024-01-20 10:00:00"),                            # no carrier time
            shipped("o4", "c2", "2024-01-09 10:00:00", "2024-01-10 10:00:00"),           # on time
            shipped("o5", "gone", "2024-01-08 09:00:00", "2024-01-20 10:00:00"),         # no lines, no account
            R.order("o6", "c2", purchase="2024-01-20 10:00:00", delivered=None, status="shipped"),
            R.order("o7", "c3", purchase="2025-01-01 00:00:00", delivered=None, status="created")],
        order_lines=[R.line("o1", 1, "p1", "s1"), R.line("o1", 1, "p1", "s1"), R.line("o2", 1, "p1", "s1"),
                     R.line("o3", 1, "p1", "s2"), R.line("o4", 1, "p1", "s2"), R.line("o6", 1, "p1", "s2", price=None)],
        order_payments=[R.payment("o1"), R.payment("o1"), R.payment("o2", value=11.01), R.payment("o3", value=11.02),
                        R.payment("o4", value=5.0), R.payment("o4", 2, value=4.0), R.payment("o6"), R.payment("lost", value=1.0)],
        order_reviews=[R.review("r1", "o1", 2), R.review("r2", "o2", 1), R.review("r3", "o3", 3), R.review("r4", "o4", 5)])


def rows(df, *key):
    return {tuple(r[k] for k in key): tuple(v for n, v in r.asDict().items() if n not in key) for r in df.collect()}


def test_causes_of_late_orders_add_up(spark, small):
    got = rows(insights.late_delivery_causes(spark, small), "seller_state", "customer_state")
    assert {k: v[:5] for k, v in got.items()} == {
        ("SP", "SP"): (2, 2, 1, 1, 0), ("MG", "SP"): (1, 1, 0, 0, 1), ("MG", "RJ"): (1, 0, 0, 0, 0), (None, None): (1, 1, 0, 0, 1)}
    assert got["MG", "RJ"][5:] == (2.0, 1.0) and got["MG", "SP"][5:] == (None, None)
    assert got["SP", "SP"][5] == pytest.approx(1 + 0.5 / 86400)


def test_sellers_against_their_routes(spark, small, sf0001):
    data = OrderData(spark, small)
    args = [data["int_orders_with_delivery_delay"], data["stg_order_items"], data["stg_sellers"], data.accounts]
    got = rows(insights.D.sellers_later_than_expected(*args, min_orders=1), "seller_id")
    assert got == {("s1",): ("SP", 2, 2, 2.0, 1.0), ("s2",): ("MG", 2, 1, 1.0, 1.0)}
    assert insights.sellers_later_than_expected(spark, small).isEmpty()
    data = OrderData(spark, sf0001)
    args = [data["int_orders_with_delivery_delay"], data["stg_order_items"], data["stg_sellers"], data.accounts]
    late, expected = insights.D.sellers_later_than_expected(*args, min_orders=1).agg(F.sum("late_orders"), F.sum("expected_late")).first()
    assert late > 0 and expected == pytest.approx(late)


def test_returning_persons(spark, small):
    # o1 is the first order of the person behind c1 and c2; o6 follows its delivery, o2 to o4 were bought before it.
    # o6 has no price, so the return has no known value.
    assert rows(insights.repeat_purchase_after_delay(spark, small), "delay_bucket") == {("atraso_leve",): (1, 1, 1.0, 0)}


def test_orders_out_of_balance(spark, small):
    got = {k[0]: (v[-2] if v[-2] is None else float(v[-2]), v[-1]) for k, v in rows(insights.orders_out_of_balance(spark, small), "order_id").items()}
    assert got == {"o3": (0.02, "overpaid"), "o4": (-2.0, "underpaid"), "o6": (None, "amount_missing"), "lost": (1.0, "no_items")}


def test_late_orders_against_comparable_ones(spark):
    kinds = [("SP", 5, 0.0), ("SP", 4, -3.0), ("SP", 2, 2.0), (None, 3, -1.0), (None, 1, 2.0), ("RJ", 1, 3.0)]
    fact = spark.createDataFrame(kinds, "customer_state string, review_score int, delay_days double").selectExpr(
        "*", "int(delay_days > 0) is_delayed", "if(delay_days > 0, 'atraso_leve', 'no_prazo') delay_bucket",
        "'SP' primary_seller_state", "string(null) primary_product_category", "'boleto' payment_type")
    got = rows(insights.D.late_effect_on_comparable_orders(fact), "delay_bucket")
    assert got["atraso_grave",] == (0, 0, None, None)
    late, matched, raw, gap = got["atraso_leve",]
    assert (late, matched) == (3, 2) and raw == pytest.approx(4 / 3 - 4) and gap == pytest.approx((2 - 4.5 + 1 - 3) / 2)


def test_dashboard_reads_snapshots_or_marts(spark, small, tmp_path):
    figures = rows(dashboard.dashboard_figures(spark, small), "panel", "position")
    # The repeated row of account c1 repeats its three orders.
    assert figures["kpi", 1] == ("delay_rate", None, 6 / 7, 7) and figures["alert", 1] == ("delay_rate", "true", 6 / 7, 7)
    assert [figures["bucket", i][2] for i in range(1, 5)].count(None) <= 2 and len([k for k in figures if k[0] == "bucket"]) == 4
    # Blanks and commas of a city survive the snapshot file.
    labels = {v[0] for k, v in figures.items() if k[0] == "seller"}
    assert labels == {r["seller_name"] for r in jobs.seller_snapshot_frame(OrderData(spark, small)).collect()}
    assert any(", " in label for label in labels)
    data = OrderData(spark, small)
    assert dashboard.dashboard_tables(data, str(tmp_path))[0] is data.fact
    spark.conf.set(dashboard.SOURCE, "marts")
    try:
        marts = rows(dashboard.dashboard_figures(spark, small), "panel", "position")
        # The mart also has a row per payment: o1 and o4 have two.
        assert '  "A", b ' in {v[0] for v in marts.values()} and marts["kpi", 1][3] == 10
        spark.conf.set(dashboard.SOURCE, "elsewhere")
        with pytest.raises(ValueError):
            dashboard.dashboard_tables(data, str(tmp_path))
    finally:
        spark.conf.unset(dashboard.SOURCE)
