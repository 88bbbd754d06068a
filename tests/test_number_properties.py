"""Random dirty text: the Column functions agree with a plain-Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiforge.functions import extract_number, to_number

WITH_COMMA = re.compile(r"[-+]?\d{1,3}(?:,\d{3})*(?:\.\d*)?", re.ASCII)
PLAIN = re.compile(r"[-+]?\d+(?:\.\d*)?|[-+]?\.\d+", re.ASCII)
WHOLE = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?", re.ASCII)


def first_number(text):
    if text is None:
        return None
    m = (WITH_COMMA if "," in text else PLAIN).search(text)
    return float(m.group(0).replace(",", "")) if m else None


def whole_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if WHOLE.fullmatch(t) else None


pieces = st.sampled_from(["1", "23", "456", "7,890", ",", ".", "-", "+", " ", "e", "E5", "?", "!", "kg", "ñ", "—", "0"])
dirty = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dirty, min_size=1, max_size=60))
def test_numbers_match_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(extract_number("t").alias("x"), to_number("t").alias("w")).collect()
    assert [r.x for r in got] == [first_number(t) for t in texts]
    assert [r.w for r in got] == [whole_number(t) for t in texts]
