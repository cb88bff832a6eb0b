"""Column expressions: delay rules, wall-clock parsing, title case, exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelwise.functions import (
    delay_bucket, is_late, parse_wall_clock, risk_level, round_half_even, title_case,
    weekday_sunday_zero,
)
from parcelwise.functions.exact import rounded_ratio


def test_bucket_edges_belong_to_the_earlier_bucket(spark):
    second = 1 / 86400
    rows = [(-3.0,), (0.0,), (7.0,), (-3.0 + second,), (second,), (7.0 + second,), (None,)]
    df = spark.createDataFrame(rows, "d double")
    got = [(r.b, r.late) for r in df.select(delay_bucket(F.col("d")).alias("b"),
                                              is_late(F.col("d")).alias("late")).collect()]
    assert got == [("entregue_adiantado", 0), ("no_prazo", 0), ("atraso_leve", 1), ("no_prazo", 0),
                   ("atraso_leve", 1), ("atraso_grave", 1), ("entregue_adiantado", 0)]


def test_wall_clock_text_is_strict(spark):
    texts = ["2024-01-07 10:00:00", "", "n/a", "NULL", "0000-00-00 00:00:00", "2022-02-30 10:00:00",
             "31/12/2022 10:00", "2024-01-07", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_wall_clock(F.col("t"), df.schema["t"].dataType).alias("ts")).collect()]
    assert got[0] == dt.datetime(2024, 1, 7, 10, 0, 0)
    assert got[1:] == [None] * (len(texts) - 1)


def test_sunday_is_day_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 12, 0),), (dt.datetime(2024, 1, 13, 12, 0),)],
                               "ts timestamp_ntz")
    assert [r.d for r in df.select(weekday_sunday_zero(F.col("ts")).alias("d")).collect()] == [0, 6]


def test_title_case_capitalises_after_non_letters(spark):
    df = spark.createDataFrame([("são paulo",), ("SANTA-BÁRBARA d'oeste",), ("1abc",), (None,)], "c string")
    got = [r.t for r in df.select(title_case(F.col("c")).alias("t")).collect()]
    assert got == ["São Paulo", "Santa-Bárbara D'Oeste", "1Abc", None]


def test_ratio_rounding_is_exact_at_ties(spark):
    # 817 / 200 = 4.085 exactly; a double mean would round it down.
    df = spark.createDataFrame([(817, 200), (-817, 200), (2, 3), (1, 0)], "n long, d long")
    got = [r.v for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == [4.09, -4.09, 0.67, None]


def test_half_even_rounding_follows_the_double_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,), (None,)], "x double")
    got = [r.v for r in df.select(round_half_even(F.col("x"), 2).alias("v")).collect()]
    assert got == [1.01, 2.5, 0.12, None]


def test_risk_tiers_use_the_unrounded_probability(spark):
    df = spark.createDataFrame([(0.39996,), (0.4,), (0.5,), (0.7,)], "p double")
    got = [r.t for r in df.select(risk_level(F.col("p")).alias("t")).collect()]
    assert got == ["baixo", "medio", "medio", "alto"]


def test_durations_ignore_the_session_time_zone(spark):
    from parcelwise.functions import days_between

    # 2023-03-12 02:30 does not exist in New York; wall-clock arithmetic must not care.
    rows = [(dt.datetime(2023, 3, 11, 12, 0, 0), dt.datetime(2023, 3, 13, 12, 0, 0, 500000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(days_between(F.col("b"), F.col("a")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == (2 * 86400 + 0.5) / 86400
