"""Request validation rules, and streaming scoring equal to batch scoring with restarts."""

from __future__ import annotations

import datetime as dt
import json
import random

from parcelwise.operators import training as T
from parcelwise.operators.requests import error_counts, validate_requests
from parcelwise.operators.scoring import score_features
from parcelwise.streaming import scoring as stream_scoring
from tests.test_models import SCHEMA, _train_rows

# A request made up for these tests, with values from the middle of the documented ranges.
GOOD = {"estimated_delivery_days": 31.0, "order_total_value": 64.05, "avg_freight_value": 9.75, "n_items": 2,
        "payment_installments": 6, "purchase_month": 5, "purchase_day_of_week": 1, "customer_state": "BA",
        "primary_seller_state": "PR", "primary_product_category": "brinquedos", "payment_type": "boleto"}


def _body(**changes):
    doc = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


CASES = [
    (_body(), []),
    (_body(customer_state=KeyError), ["missing:customer_state"]),
    (_body(purchase_month=13), ["range:purchase_month"]),
    (_body(purchase_day_of_week=-1, n_items=None), ["missing:n_items", "range:purchase_day_of_week"]),
    (_body(n_items="2", estimated_delivery_days="14.7"), []),
    (_body(payment_installments=3.0), []),
    (_body(payment_installments=2.5), ["type:payment_installments"]),
    (_body(order_total_value="cento e vinte"), ["type:order_total_value"]),
    (_body(customer_state=35), ["type:customer_state"]),
    (_body(n_items=True), ["type:n_items"]),
    (_body(extra_field="x"), []),
    (_body(customer_state="São"), []),
    ('{"estimated_delivery_days": 1', ["invalid_json"]),
    ("[" + _body() + "]", ["invalid_json"]),
    ("", ["invalid_json"]),
    (_body() + " trailing", ["invalid_json"]),
    (_body() + "}", ["invalid_json"]),
    (_body() + "] {}", ["invalid_json"]),
    (_body() + "," + _body(), ["invalid_json"]),
    (" " + _body() + "\n", []),
    (_body().replace('"n_items": 2', '"n_items": 3.00000000001'), ["type:n_items"]),
]


def _requests(spark, bodies):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i, seconds=1), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, sent_at timestamp, received_at timestamp, body string")


def test_validation_rules(spark):
    got = validate_requests(_requests(spark, [b for b, _ in CASES])).orderBy("request_id").collect()
    for row, (_, errors) in zip(got, CASES):
        assert row.errors == errors, (row.body if hasattr(row, "body") else row, errors)
        assert row.valid == (not errors)
    ok = got[4]
    assert (ok.n_items, ok.estimated_delivery_days, got[5].payment_installments) == (2, 14.7, 3)
    assert got[1].customer_state is None and got[1].primary_seller_state == GOOD["primary_seller_state"]
    counts = {r.error: r.rows for r in error_counts(validate_requests(_requests(spark, [b for b, _ in CASES])))
              .collect()}
    assert counts["invalid_json"] == sum(errors == ["invalid_json"] for _, errors in CASES)


def test_stream_equals_batch_and_restarts_without_repeats(spark, tmp_path):
    train = spark.createDataFrame(_train_rows(200), SCHEMA)
    encoder, _ = T.fit_encoding(train)
    model = T.fit_pipeline(encoder, T.logistic_candidate(200.0, weighted=False), train)
    rng = random.Random(2)
    bodies = [_body(estimated_delivery_days=round(rng.uniform(5, 30), 2)) for _ in range(60)]
    bodies += [b for b, _ in CASES]
    requests = _requests(spark, bodies)
    landing = tmp_path / "landing"
    first, second = requests.filter("request_id < 40"), requests.filter("request_id >= 40")
    first.coalesce(1).write.parquet(str(landing / "a"))
    paths = stream_scoring.StreamPaths(str(tmp_path / "scored"), str(tmp_path / "rejected"),
                                       str(tmp_path / "checkpoints"))

    def run():
        stream = stream_scoring.request_stream(spark, str(landing), requests.schema, "*.parquet")
        stream_scoring.run_until_caught_up(stream, model, paths)

    # Files land in one flat folder, as a producer would drop them.
    for part in (landing / "a").glob("*.parquet"):
        part.rename(landing / f"a-{part.name}")
    run()
    run()  # a restart with nothing new adds nothing
    second.coalesce(1).write.parquet(str(landing / "b"))
    for part in (landing / "b").glob("*.parquet"):
        part.rename(landing / f"b-{part.name}")
    run()

    streamed = sorted(tuple(r) for r in spark.read.parquet(paths.scored).collect())
    validated = validate_requests(requests)
    batch = sorted(tuple(r) for r in score_features(validated.filter("valid"), model,
                                                    keep=("request_id", "received_at")).collect())
    assert streamed == batch
    rejected = spark.read.parquet(paths.rejected).collect()
    assert sorted(r.request_id for r in rejected) == sorted(
        r.request_id for r in validated.filter("NOT valid").collect())
    assert all(r.errors for r in rejected)
