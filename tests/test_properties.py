"""Property tests of the text rules against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings, strategies as st
from pyspark.sql.types import StringType

from flowforest.functions import port_number, read_number

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

TOKENS = st.lists(
    st.sampled_from(["1", "0", "9", "7", ".", "e", "E", "+", "-", " ", "x", "0x", "a", "F", "NaN", "inf", ""]),
    max_size=6,
).map("".join)


def expected_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def expected_port(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[0-9]+", t):
        v = int(t)
    elif re.fullmatch(r"0[xX][0-9a-fA-F]+", t):
        v = int(t[2:], 16)
    else:
        return None
    return v if v <= 65535 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TOKENS), min_size=1, max_size=40))
def test_number_reading_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(read_number("v", StringType())).collect()]
    assert got == [expected_number(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TOKENS, st.integers(0, 70000).map(str),
                          st.integers(0, 70000).map(lambda i: f"0x{i:04x}")), min_size=1, max_size=40))
def test_port_parsing_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(port_number("p")).collect()]
    assert got == [expected_port(t) for t in texts]
