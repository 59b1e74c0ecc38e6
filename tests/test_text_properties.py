"""Property tests of the text functions against small Python models of the JVM parsers."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from bidscope.functions.text import not_blank, parse_double, parse_int

# Characters that make interesting numbers and blanks: digits, signs, dots,
# exponent and suffix letters, words, and several kinds of white space.
_ALPHABET = "0123456789+-.eEfFdDxXpPaNIinfty \t\r\n　 \x0b\x1f,"
_TEXTS = st.lists(st.text(alphabet=_ALPHABET, max_size=10), min_size=1, max_size=300)
_WORDS = st.sampled_from(["NaN", "Infinity", "-Infinity", "+NaN", "inf", "nan", "1e400", "0x1p3", "2147483647",
                          "-2147483648", "2147483648", "1.5f", " 7 ", "1_0"])

_INT = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)")
_HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?")


def model_int(s: str) -> int:
    if not _INT.fullmatch(s):
        return 0
    v = int(s)
    return v if -(2 ** 31) <= v < 2 ** 31 else 0


def model_double(s: str) -> float:
    t = s.strip("".join(chr(i) for i in range(33)))
    if _HEX.fullmatch(t):
        return float.fromhex(t.rstrip("fFdD"))
    if not _DOUBLE.fullmatch(t):
        return 0.0
    t = t.rstrip("fFdD") if not t.endswith("Infinity") else t
    if t.lstrip("+-") == "NaN":
        return math.nan
    if t.lstrip("+-") == "Infinity":
        return -math.inf if t.startswith("-") else math.inf
    return float(t)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.v for r in df.select(fn("s").alias("v")).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=_ALPHABET, max_size=10), _WORDS), min_size=1, max_size=300))
def test_parse_int_matches_model(spark, values):
    assert _eval(spark, values, parse_int) == [model_int(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=_ALPHABET, max_size=10), _WORDS), min_size=1, max_size=300))
def test_parse_double_matches_model(spark, values):
    got = _eval(spark, values, parse_double)
    want = [model_double(v) for v in values]
    for v, g, w in zip(values, got, want):
        assert (math.isnan(g) and math.isnan(w)) or g == w, (v, g, w)


@settings(max_examples=8, deadline=None)
@given(_TEXTS)
def test_blank_matches_python_whitespace(spark, values):
    assert _eval(spark, values, not_blank) == [v.strip() != "" for v in values]
