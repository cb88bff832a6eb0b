"""CSV ingestion, the table warehouse, snapshots and the end-to-end refresh."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from parcelwise.plans import jobs
from parcelwise.sources.raw import ingest_raw_tables, read_csv_table
from parcelwise.sources.warehouse import Warehouse
from tests.raw_tables import customer, line, order, payment, product, review, seller, write_extract

# A made-up review extract with a quoted line break, a doubled quote and a bad date.
REVIEWS_CSV = (
    'review_id,order_id,review_score,review_comment_title,review_comment_message,'
    'review_creation_date,review_answer_timestamp\n'
    'r1,o1,5,,"Chegou ""rápido""\r\nobrigado",2024-01-11 00:00:00,2024-01-12 10:00:00\n'
    'r2,o2,3,,,2022-02-30 10:00:00,2024-01-12 10:00:00\n'
)


def test_csv_reads_quoted_line_breaks_and_bad_dates(spark, tmp_path):
    path = tmp_path / "raw"
    path.mkdir()
    (path / "shop_order_reviews_dataset.csv").write_text(REVIEWS_CSV, encoding="utf-8")
    df = read_csv_table(spark, str(path / "shop_order_reviews_dataset.csv"), "order_reviews")
    rows = df.orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'Chegou "rápido"\r\nobrigado'
    assert rows[0].review_score == 5
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    counts = {r.table_name: r.rows for r in
              ingest_raw_tables(spark, str(path), warehouse, "raw", names=("order_reviews",)).collect()}
    assert counts == {"order_reviews": 2}
    loaded = warehouse.load("raw", "order_reviews").orderBy("review_id").collect()
    assert loaded[0].review_creation_date is not None and loaded[1].review_creation_date is None
    assert spark.table("raw.order_reviews").count() == 2


def test_ingest_fails_without_raw_tables(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        ingest_raw_tables(spark, str(tmp_path / "empty"), Warehouse(spark, str(tmp_path / "wh")))


def _clean_extract(spark, folder):
    return write_extract(
        spark, folder,
        shoppers=[customer("c1"), customer("c2", "RJ")],
        merchants=[seller("s1", name="Loja Um"), seller("s2", "MG", city="belo horizonte")],
        catalog_products=[product("p1")],
        order_headers=[order("o1", "c1"), order("o2", "c2", delivered="2024-01-20 10:00:00")],
        order_lines=[line("o1", 1, "p1", "s1"), line("o2", 1, "p1", "s2", 20.0, 2.0)],
        order_payments=[payment("o1"), payment("o2", value=22.0)],
        order_reviews=[review("r1", "o1", 5), review("r2", "o2", 1)],
    )


def test_refresh_runs_every_step_on_clean_data(spark, tmp_path):
    folder = _clean_extract(spark, str(tmp_path / "raw"))
    trained = []
    status = {r.step: r.status for r in jobs.refresh_all(
        spark, folder, train=lambda s, d: trained.append(d) or s.range(1)).collect()}
    assert status == {"ingest": "ok", "build": "ok", "check": "ok", "train": "ok"}
    assert trained == [folder]


def test_refresh_stops_at_failed_checks(spark, tmp_path):
    folder = _clean_extract(spark, str(tmp_path / "raw"))
    write_extract(spark, folder, shoppers=[customer("c1"), customer("c1")],
                  order_headers=[order("o1", "c1")], order_reviews=[review("r1", "o1")])
    trained = []
    status = {r.step: r.status for r in jobs.refresh_all(
        spark, folder, train=lambda s, d: trained.append(d) or s.range(1)).collect()}
    assert status == {"ingest": "ok", "build": "ok", "check": "failed", "train": "skipped"}
    assert trained == []
    missing = {r.step: r.status for r in jobs.refresh_all(spark, str(tmp_path / "nothing")).collect()}
    assert missing == {"ingest": "failed", "build": "skipped", "check": "skipped", "train": "skipped"}


def test_snapshots_are_gzip_csv_with_header(spark, tmp_path):
    folder = _clean_extract(spark, str(tmp_path / "raw"))
    summary = jobs.build_dashboard_snapshots(spark, folder).collect()
    assert {r.delay_bucket for r in summary} == {"entregue_adiantado", "atraso_leve"}  # 5.4 days late
    assert all(r.raw_orders == 2 and r.delivery_rows == 2 for r in summary)
    sellers = {r.seller_id: r.seller_name for r in jobs.seller_snapshot(spark, folder).collect()}
    assert sellers["s2"] == "Vendedor s2 (Belo Horizonte)"
    root = Path(jobs.warehouse_for(spark, folder).root.removeprefix("file:")) / "snapshots"
    for name in ("delivery_snapshot", "seller_snapshot", "training_snapshot"):
        parts = sorted((root / name).rglob("*.csv.gz"))
        assert parts, name
        with gzip.open(parts[0], "rt") as fh:
            assert fh.readline().strip()


def test_training_frame_from_a_fact_snapshot_round_trips(spark, tmp_path):
    from parcelwise.plans import modeling, queries

    folder = _clean_extract(spark, str(tmp_path / "raw"))
    snapshot = str(tmp_path / "fact_snapshot")
    jobs.write_snapshot(queries.fct_delivery_performance(spark, folder), snapshot)
    from_file = modeling.training_frame_query(spark, folder, snapshot=snapshot).collect()
    from_mart = modeling.training_frame_query(spark, folder).collect()
    assert sorted(map(tuple, from_file)) == sorted(map(tuple, from_mart))


def test_time_name_rule_is_a_case_sensitive_substring(spark):
    from parcelwise.sources.raw import coerce_temporal

    df = spark.createDataFrame(
        [("2024-01-02 03:04:05", "2024-01-02 03:04:05", "2024-01-02 03:04:05", "alice")],
        "order_purchase_timestamp string, order_approved_at string, Shipping_Date string, updated_by string")
    out = coerce_temporal(df)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"order_purchase_timestamp": "timestamp_ntz", "order_approved_at": "string",
                     "Shipping_Date": "string", "updated_by": "timestamp_ntz"}
    assert out.first().updated_by is None  # matched by name, but not a time


def test_snapshot_keeps_white_space_and_quotes(spark, tmp_path):
    from parcelwise.sources.marts import read_snapshot

    rows = [("a", "Recife\t", 1), ("b", ' the "big", one ', 2), ("c", None, 3)]
    df = spark.createDataFrame(rows, "id string, city string, n int")
    jobs.write_snapshot(df, f"{tmp_path}/snapshot")
    assert sorted(map(tuple, read_snapshot(spark, f"{tmp_path}/snapshot", df.schema).collect())) == rows


def test_request_stream_reads_a_table_of_several_files(spark, tmp_path):
    from parcelwise.streaming.scoring import request_stream

    df = spark.range(40).repartition(4)
    df.write.parquet(f"{tmp_path}/score_requests.parquet")
    query = (request_stream(spark, f"{tmp_path}/score_requests.parquet", df.schema).writeStream.format("parquet")
             .option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start(f"{tmp_path}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 40
