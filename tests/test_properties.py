"""Property tests of the exact helpers against plain-Python statements of the same rules."""

from __future__ import annotations

import unicodedata
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelwise.functions import title_case
from parcelwise.functions.exact import rounded_ratio


def _half_away(num: int, den: int, digits: int, scale: int) -> float:
    q = Fraction(scale * num, den) * 10**digits
    whole = int(abs(q) + Fraction(1, 2))
    return (-whole if q < 0 else whole) / 10**digits


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=60),
       st.integers(0, 3), st.sampled_from([1, 100]))
def test_rounded_ratio_is_exact(spark, pairs, digits, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(rounded_ratio(F.col("n"), F.col("d"), digits, scale).alias("v")).collect()]
    assert got == [_half_away(n, d, digits, scale) for n, d in pairs]


def _title(text: str) -> str:
    out, prev_letter = [], False
    for ch in text:
        is_letter = unicodedata.category(ch).startswith("L")
        out.append((ch.lower() if prev_letter else ch.upper()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ éÃç-' 1\t", max_size=12), min_size=1, max_size=40))
def test_title_case_follows_the_letter_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(title_case(F.col("t")).alias("c")).collect()]
    assert got == [_title(t) for t in texts]
