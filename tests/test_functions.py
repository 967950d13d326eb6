"""Column functions against brute-force Python versions, including odd inputs."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecraft.functions.fields import (
    decimal_number,
    float32,
    non_empty_pieces,
    split_fields,
    strict_int,
    trim_controls,
)
from linecraft.functions.text import initial_bucket, split_lines, tokens
from linecraft.sources.lines import lines_with_offsets

# Characters that matter to the parsers: separators, blanks of every kind, line
# breaks, digits, signs and a few multi-byte letters.
ALPHABET = list(" \t\n\r\f\x0b\xa0\u3000,:-+.eE0123456789aZ\u00e9\U0001f600")
texts = st.text(alphabet=ALPHABET, max_size=40)


def python_tokens(s: str) -> list[str]:
    return [t for t in re.split("[ \t\n\r\f]+", s) if t]


def python_lines(s: str) -> list[str]:
    if s == "":
        return []
    parts = re.split("\r\n|\n|\r", s)
    return parts[:-1] if s[-1] in "\r\n" else parts


def python_offsets(s: str) -> list[tuple[int, str]]:
    out, offset = [], 0
    for m in re.finditer("([^\r\n]*)(\r\n|\n|\r|$)", s):
        if m.start() == len(s) and m.group(0) == "":
            break
        out.append((offset, m.group(1)))
        offset += len(m.group(0).encode("utf-8"))
    return out


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_tokens_split_lines_and_fields_match_python(spark, values):
    assert _apply(spark, values, tokens) == [python_tokens(v) for v in values]
    assert _apply(spark, values, split_lines) == [python_lines(v) for v in values]
    assert _apply(spark, values, lambda c: split_fields(c, ",")) == [v.split(",") for v in values]
    assert _apply(spark, values, lambda c: non_empty_pieces(c, ",")) == [
        [p for p in v.split(",") if p] for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=10))
def test_offsets_match_python(spark, bodies):
    files = spark.createDataFrame([(f"p{i}", b) for i, b in enumerate(bodies)], "path string, body string")
    got = sorted(tuple(r) for r in lines_with_offsets(files).collect())
    want = sorted((f"p{i}", off, line) for i, b in enumerate(bodies) for off, line in python_offsets(b))
    assert got == want


def test_strict_int_cases(spark):
    values = ["12", "-3", "007", " 12 ", "+12", "12.5", "NA", "", "2147483647", "2147483648",
              "-2147483648", "1e2", "12\n", None]
    assert _apply(spark, values, strict_int) == [12, -3, 7, None, None, None, None, None, 2147483647,
                                                  None, -2147483648, None, None, None]


def test_decimal_and_float_cases(spark):
    values = ["12", " 12 ", "12.5", "-3", "1e2", ".5", "5.", "NA", "", "NaN", "\t7\x0b", None]
    assert _apply(spark, values, decimal_number) == [12.0, 12.0, 12.5, -3.0, 100.0, 0.5, 5.0, None, None,
                                                      None, 7.0, None]
    floats = _apply(spark, ["11.00", "NaN", "", "abc", " 2.5 "], float32)
    assert floats[0] == 11.0 and floats[1] != floats[1] and floats[2:4] == [None, None] and floats[4] == 2.5


def test_trim_and_bucket_cases(spark):
    # A no-break space is not among U+0000..U+0020, so it stays.
    got = _apply(spark, ["\x00\t 1956 \x0b", " 1956", "\xa01956", "1956"], trim_controls)
    assert got == ["1956", "1956", "\xa01956", "1956"]
    assert _apply(spark, ["AB", "abc", "3Q", "NEG", "Zed", "é"], lambda c: initial_bucket(c)) == [
        0, 6, 12, 13, 25, (ord("é") - 65) % 26]
