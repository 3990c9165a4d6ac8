"""Property checks of the scalar expressions against plain Python."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from draftscope.functions.expressions import match_bucket, rounded_percentage, whole_number_param


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(1, 10_000)), min_size=1, max_size=30))
def test_rounded_percentage_is_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "part int, total int")
    got = [r[0] for r in df.select(rounded_percentage("part", "total")).collect()]
    want = [int((Decimal(100 * p) / Decimal(t)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for p, t in pairs]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 2**62), min_size=1, max_size=30))
def test_bucket_is_md5_prefix(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "match_id bigint")
    got = [r[0] for r in df.select(match_bucket("match_id")).collect()]
    assert got == [int(hashlib.md5(f"1234:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]


def test_skill_parameter(spark):
    reqs = ["skill=2&x=1", "x=1&skill=3.0", "skill=abc", "skill=", "x=1", "skill=1.5", "skills=2", None]
    df = spark.createDataFrame([(r,) for r in reqs], "request string")
    got = [r[0] for r in df.select(whole_number_param("request", "skill")).collect()]
    assert got == [2, 3, None, None, None, None, None, None]
