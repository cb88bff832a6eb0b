"""Grain and join rules of the marts on small hand-written extracts."""

from __future__ import annotations

import datetime as dt


from parcelwise.plans import queries as Q
from tests.raw_tables import customer, line, order, payment, product, review, seller, write_extract


def test_fan_out_grain_and_order_grain(spark, tmp_path):
    folder = write_extract(
        spark, str(tmp_path),
        shoppers=[customer("c1")],
        merchants=[seller("s1", "SP"), seller("s2", "MG")],
        catalog_products=[product("p1", "b"), product("p2", "a")],
        order_headers=[order("o1", "c1"), order("o2", "c1"), order("o3", "c1")],
        order_lines=[line("o1", 1, "p2", "s1"), line("o1", 2, "p1", "s2")],
        order_payments=[payment("o1", 1, "credit_card", 3, 20.0), payment("o1", 2, "voucher", 1, 10.0),
                        payment("o2", 1, "boleto", 1, 5.0)],
        order_reviews=[review("r1", "o1", 5, "2024-01-11 00:00:00"), review("r2", "o1", 2, "2024-01-12 00:00:00"),
                       review("r3", "o2", 4)],
    )
    fact = Q.fct_delivery_performance(spark, folder)
    rows = fact.collect()
    assert sum(r.order_id == "o1" for r in rows) == 4  # two reviews x two payments
    o2 = [r for r in rows if r.order_id == "o2"]
    assert len(o2) == 1 and o2[0].n_items is None  # an order without items keeps a NULL summary
    assert not any(r.order_id == "o3" for r in rows)  # no review: dropped
    o1 = [r for r in rows if r.order_id == "o1"][0]
    # Primary values are independent minima: state MG (of p1's seller), category 'a' (of p2).
    assert (o1.primary_seller_state, o1.primary_product_category) == ("MG", "a")

    grain = {r.order_id: r for r in Q.fct_delivery_performance_order_grain(spark, folder).collect()}
    assert set(grain) == {"o1", "o2"}
    assert grain["o1"].review_score == 2  # the latest review
    assert grain["o1"].payment_type == "credit_card" and grain["o1"].payment_installments == 3
    assert float(grain["o1"].payment_value) == 30.0

    checks = {(r.table_name, r.column_name, r.check_name): r for r in Q.run_data_checks(spark, folder).collect()}
    assert checks[("fct_delivery_performance", "order_id", "unique")].failures == 1
    assert not checks[("fct_delivery_performance", "order_id", "unique")].passed


def test_status_cleaning_and_missing_delivery(spark, tmp_path):
    folder = write_extract(
        spark, str(tmp_path),
        shoppers=[customer("c1")],
        order_headers=[order("o1", "c1", status=" Delivered "), order("o2", "c1", delivered=None),
                       order("o3", "c1", estimated=None)],
    )
    delays = {r.order_id: r for r in Q.orders_with_delivery_delay(spark, folder).collect()}
    assert set(delays) == {"o1", "o3"}
    assert delays["o3"].delay_days is None and delays["o3"].is_delayed == 0
    assert delays["o3"].delay_bucket == "entregue_adiantado"
    assert delays["o1"].purchase_day_of_week == 0  # 2024-01-07 is a Sunday


def test_top_sellers_by_state_keeps_ties_and_null_share(spark, tmp_path):
    sellers = [seller(f"s{i}", "SP") for i in range(7)] + [seller("z0", "RJ")]
    prices = [100, 90, 80, 70, 60, 60, 10]
    lines = [line(f"o{i}", 1, "p1", f"s{i}", price=float(p), freight=0.0) for i, p in enumerate(prices)]
    lines.append(line("oz", 1, "p1", "z0", price=0.0, freight=0.0))
    folder = write_extract(spark, str(tmp_path), merchants=sellers, catalog_products=[product("p1")],
                           order_lines=lines)
    rows = Q.top_sellers_by_state(spark, folder).collect()
    sp = [r for r in rows if r.seller_state == "SP"]
    assert [r.rank_in_state for r in sp] == [1, 2, 3, 4, 5, 5]
    assert sp[0].pct_of_state_revenue == round(100 * 100 / 470, 2)
    rj = [r for r in rows if r.seller_state == "RJ"]
    assert len(rj) == 1 and rj[0].pct_of_state_revenue is None


def test_cohort_months_skip_empty_months(spark, tmp_path):
    folder = write_extract(
        spark, str(tmp_path),
        shoppers=[customer("c1")],
        order_headers=[order("o1", "c1", purchase="2023-12-05 10:00:00", delivered="2023-12-09 10:00:00",
                             estimated="2023-12-20 00:00:00"),
                       order("o2", "c1", purchase="2024-02-05 10:00:00", delivered="2024-02-09 10:00:00",
                             estimated="2024-02-20 00:00:00")],
        order_lines=[line("o1", 1, "p1", "s1", 10.0, 0.0), line("o2", 1, "p1", "s1", 5.0, 0.0)],
        order_reviews=[review("r1", "o1"), review("r2", "o2")],
    )
    rows = Q.cohort_ltv(spark, folder).orderBy("month_number").collect()
    assert [(r.cohort_month, r.month_number) for r in rows] == [
        (dt.datetime(2023, 12, 1), 0), (dt.datetime(2023, 12, 1), 2)]
    assert [float(r.cumulative_revenue) for r in rows] == [10.0, 15.0]


def test_plans_prune_columns_and_push_filters(spark, sf001):
    plan = Q.orders_with_delivery_delay(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "order_headers.parquet" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    text = Q.late_delivery_review_impact(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The review scan reads only the columns the answer needs.
    scan = [ln for ln in text.splitlines() if "order_reviews.parquet" in ln]
    assert scan and all("review_comment_message" not in ln for ln in scan)


def test_no_row_at_a_time_python_in_any_query(spark, sf001):
    import inspect

    names = [n for n, f in inspect.getmembers(Q, inspect.isfunction)
             if f.__module__ == Q.__name__ and not n.startswith("_")]
    assert len(names) >= 49
    for name in names:
        plan = getattr(Q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
