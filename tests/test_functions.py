"""Column functions agree with plain-Python versions on generated values."""

from __future__ import annotations

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadgate.functions import columns as c

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

finite = st.floats(min_value=-1e7, max_value=1e7, allow_nan=False, allow_infinity=False)
two_dec = st.integers(min_value=-10**7, max_value=10**7).map(lambda i: i / 100)


def _deviation(prev, cur):
    if prev is None or cur is None:
        return None
    diff = prev - cur
    if cur == 0:
        return math.inf if diff > 0 else (-math.inf if diff < 0 else None)
    return diff / cur * 100


@SETTINGS
@given(st.lists(finite, min_size=1, max_size=60))
def test_round2_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(c.round2("x").alias("y")).collect()]
    want = [float(np.round(v * 100) / 100) + 0.0 for v in values]
    assert got == want
    assert all(math.copysign(1.0, g) == 1.0 for g in got if g == 0)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), two_dec), st.one_of(st.none(), two_dec, st.just(0.0))),
                min_size=1, max_size=60))
def test_deviation_and_status(spark, pairs):
    df = spark.createDataFrame(pairs, "prev double, cur double")
    out = df.select(c.deviation_pct("prev", "cur").alias("d"),
                    c.label_status(F.lit(0), c.deviation_pct("prev", "cur")).alias("s")).collect()
    for (prev, cur), r in zip(pairs, out):
        want = _deviation(prev, cur)
        if want is None:
            assert r.d is None and r.s == "FAIL"
        else:
            assert r.d == want or math.isclose(r.d, want, rel_tol=1e-12)
            assert r.s == ("PASS" if want >= -10 else "FAIL")


def _template(url):
    if "://" in url:
        rest = url.split("://", 1)[1]
        path = rest[rest.index("/"):] if "/" in rest else ""
    else:
        path = url
    path = path.split("?", 1)[0]
    path = "/".join("{id}" if seg and seg.isascii() and seg.isdigit() else seg
                    for seg in path.split("/"))
    return path or "/"


segment = st.one_of(st.integers(0, 10**6).map(str), st.sampled_from(["v1", "Users", "a-b", "x9", ""]))
urls = st.builds(lambda scheme, host, segs, q: f"{scheme}{host}" + "".join("/" + s for s in segs) + q,
                 st.sampled_from(["https://", "http://", ""]),
                 st.sampled_from(["h.test", "h.test:8080", ""]),
                 st.lists(segment, max_size=4),
                 st.sampled_from(["", "?a=1", "?b=2/3"]))


@SETTINGS
@given(st.lists(urls, min_size=1, max_size=40))
def test_url_template_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    got = [r.t for r in df.select(c.url_template("u").alias("t")).collect()]
    assert got == [_template(v) for v in values]


messages = st.text(alphabet=st.sampled_from(list("ab 12\t\n\rX:#.9")), max_size=30)


@SETTINGS
@given(st.lists(messages, min_size=1, max_size=40))
def test_message_key_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [r.k for r in df.select(c.message_key("m").alias("k")).collect()]
    want = [re.sub("[0-9]+", "#", re.split(r"[\r\n]", v, maxsplit=1)[0].strip(" \t\n\r\x0b\f"))
            for v in values]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=2, max_value=2**40), min_size=1, max_size=60))
def test_power_of_two_floor_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.p for r in df.select(c.power_of_two_floor("v").alias("p")).collect()]
    assert got == [1 << (v.bit_length() - 1) for v in values]
