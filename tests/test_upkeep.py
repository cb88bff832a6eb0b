"""Mart upkeep, repair of dirty extracts and the ranking of open orders, on hand-worked rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.operators.ordered import gapless_rank
from parcelwise.plans import modeling, upkeep
from parcelwise.plans.catalog import OrderData
from tests import raw_tables as R


def answered(rid, oid, score, created, answer):
    return {**R.review(rid, oid, score, created), "review_answer_timestamp": answer}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    reviews = [
        answered("r1", "o1", 5, "2024-01-11 00:00:00", "2024-01-12 08:00:00"),
        answered("r1", "o1", 5, "2024-01-11 00:00:00", "2024-01-12 08:00:00"),   # a repeat
        answered("r2", "o2", 4, "2024-01-12 00:00:00", "2024-01-31 23:59:59"),
        answered("r3", "o9", 1, "2024-01-12 00:00:00", "2024-01-13 00:00:00"),   # not delivered
        answered("r4", "o1", 1, "2024-02-02 00:00:00", "2024-02-03 00:00:00"),   # changes o1
        answered("r5", "o2", 4, "2024-02-02 00:00:00", "2024-02-03 00:00:00"),   # later, but the same row
        answered("r6", "o3", 3, "2024-02-05 00:00:00", "2024-02-06 00:00:00"),
        answered("r0", "o3", 2, "2024-01-01 00:00:00", "n/a"),                   # older than what o3 shows
        answered("r7", "o4", 2, "2024-01-01 00:00:00", ""),
    ]
    return R.write_extract(
        spark, str(tmp_path_factory.mktemp("upkeep")),
        shoppers=[R.customer("c1"), R.customer("c1"), R.customer("c2", "XX"), R.customer("c3", None)],
        merchants=[R.seller("s1")], catalog_products=[R.product("p1")],
        order_headers=[R.order(f"o{i}", "c1") for i in range(1, 5)] + [
            R.order("o5", "c2"), R.order("o6", "none"), R.order("o7", "c1", status="in_transit"),
            R.order("o9", "c1", status="shipped", delivered=None)],
        order_lines=[R.line("o1", 1, "p1", "s1"), R.line("o1", 1, "p1", "s1"), R.line("o1", 2, "unknown", "s1"),
                     R.line("o2", 1, "p1", "gone"), R.line("o5", 1, "p1", "s1"), R.line("o3", 1, "p1", "s1", price=None)],
        order_payments=[R.payment("o1"), R.payment("o6"), R.payment("o9")], order_reviews=reviews)


def test_mart_follows_the_reviews_month_by_month(spark, small):
    got = [tuple(r) for r in upkeep.update_delivery_mart(spark, small).collect()]
    assert got == [(date(2024, 1, 1), 4, 2, 0, 2), (date(2024, 2, 1), 3, 1, 1, 3), (None, 2, 1, 0, 4)]


def test_mart_equals_a_full_build_after_each_batch_and_ignores_repeats(spark, sf0001, tmp_path):
    data = OrderData(spark, sf0001)
    reviews = data.staged["stg_order_reviews"].withColumn("batch", F.pmod(F.xxhash64("review_id"), F.lit(3))).cache()
    mart = upkeep.delivery_mart(data, str(tmp_path))
    assert mart.rows().count() == 0
    for batch in range(3):
        rows = reviews.where(F.col("batch") == batch)
        new, _ = mart.apply(rows)
        assert new > 0 and mart.apply(rows) == (0, 0)
        whole = upkeep.marts.fct_delivery_performance_order_grain(
            data.relations["int_orders_with_delivery_delay"], reviews.where(F.col("batch") <= batch), data.accounts,
            data.relations["order_item_summary"], data.staged["stg_order_payments"])
        now = mart.rows()
        assert now.exceptAll(whole).isEmpty() and whole.exceptAll(now).isEmpty()


def test_a_batch_shuffles_only_its_reviews(spark, sf0001, tmp_path):
    data = OrderData(spark, sf0001)
    reviews = data.staged["stg_order_reviews"]
    mart = upkeep.delivery_mart(data, str(tmp_path))
    mart.apply(reviews.where("review_score < 3"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mart.changes(reviews)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # The reviews meet the mart and the orders, dealt out by order for each.
    assert plan.count("Exchange hashpartitioning(order_id") == plan.count("Exchange") == 2


def test_quarantine_cascades_and_leaves_clean_rows(spark, small, tmp_path):
    data = OrderData(spark, small)
    kept, counts = upkeep.quarantine(data.raw_tables, str(tmp_path))
    assert {r["table_name"]: tuple(r)[1:] for r in counts.collect()} == {
        "shoppers": (4, 1, 2, 1),        # a state that does not exist, and none
        "merchants": (1, 0, 0, 1), "catalog_products": (1, 0, 0, 1),
        "order_headers": (8, 0, 3, 5),   # two without a kept account, one status that is not declared
        "order_lines": (6, 1, 3, 2),     # unknown seller, order of a dropped account, no price
        "order_payments": (3, 0, 1, 2), "order_reviews": (9, 1, 0, 8)}
    again = upkeep.quarantine(kept, str(tmp_path))[1]
    assert again.where("repeated_rows + quarantined_rows > 0").isEmpty() and again.count() == 7
    empty = {name: df.limit(0) for name, df in data.raw_tables.items()}
    assert upkeep.quarantine(empty, str(tmp_path))[1].where("input_rows = 0").count() == 7


def test_repaired_extract_gets_through_to_training(spark, sf0001):
    counts = upkeep.refresh_repaired_tables(spark, sf0001, trees=2)
    assert counts.where("input_rows = repeated_rows + quarantined_rows + kept_rows").count() == 7
    store = modeling.ModelStore(spark, sf0001, f"{upkeep.work_dir(spark)}/repaired")
    assert store.has_model() and store.base != modeling.ModelStore(spark, sf0001).base


def test_gapless_rank_equals_a_plain_sort(spark):
    rows = [(i, (i * 37) % 11 if i % 5 else None) for i in range(500)]
    got = gapless_rank(spark.createDataFrame(rows, "id long, v int"), [F.desc_nulls_last("v"), F.asc("id")], "place").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r["id"], r["v"]) for r in sorted(got, key=lambda r: r["place"])] == want
    assert sorted(r["place"] for r in got) == list(range(1, 501))


def test_open_orders_are_ranked_by_risk(spark, sf0001):
    if not modeling.ModelStore(spark, sf0001).has_model():
        modeling.train_delay_model(spark, sf0001, trees=2)
    rows = sorted(upkeep.prioritise_open_orders(spark, sf0001).collect(), key=lambda r: r["priority"])
    status = OrderData(spark, sf0001).staged["stg_orders"].where(~F.col("order_status").isin(*upkeep.CLOSED))
    assert [r["priority"] for r in rows] == list(range(1, status.count() + 1))
    scored = [r for r in rows if not r["missing"]]
    assert scored == rows[:len(scored)] and all(r["delay_probability"] is None for r in rows[len(scored):])
    chances = [r["delay_probability"] for r in scored]
    assert scored and chances == sorted(chances, reverse=True)
    late = [r["order_id"] for r in rows[len(scored):]]
    assert late == sorted(late)


def test_split_follows_the_raw_tables(spark, tmp_path):
    def write(n):
        return R.write_extract(
            spark, f"{tmp_path}/extract", shoppers=[R.customer("c1")], merchants=[R.seller("s1")], catalog_products=[R.product("p1")],
            order_headers=[R.order(f"o{i}", "c1") for i in range(n)], order_lines=[R.line(f"o{i}", 1, "p1", "s1") for i in range(n)],
            order_payments=[R.payment(f"o{i}") for i in range(n)], order_reviews=[R.review(f"r{i}", f"o{i}") for i in range(n)])

    for n in (10, 10, 25):
        folder = write(n)
        split = modeling.stored_split(OrderData(spark, folder), modeling.ModelStore(spark, folder))
        assert split.count() == n and modeling.class_weights(spark, folder).first()["rows"] == n * 4 // 5
    assert set(S.FEATURES) <= set(split.columns)
