"""Delimited records addressed by position: schemaless, projected and typed loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions.fields import (
    decimal_number,
    field,
    float32,
    non_empty_pieces,
    nullify,
    split_fields,
    strict_int,
)

# How a field's text becomes a typed value; anything unparsable becomes null.
_CONVERTERS = {
    "string": lambda c: c,
    "int": strict_int,
    "double": decimal_number,
    "float": float32,
}

Layout = Mapping[str, tuple[int, str]]


def typed(value: Column, kind: str) -> Column:
    """Convert field text to ``kind`` (string, int, double or float); null when invalid."""
    try:
        return _CONVERTERS[kind](value)
    except KeyError:
        raise ValueError(f"unknown field type {kind!r}; use one of {sorted(_CONVERTERS)}") from None


def read_fields(
    lines: DataFrame, sep: str = ",", line: str = "line", keep: Sequence[str] = ("file", "line_no")
) -> DataFrame:
    """Schemaless load: each line as its array of fields, empty fields kept, no quoting.

    Joining the fields with ``sep`` gives back the line exactly.
    """
    return lines.select(*keep, split_fields(line, sep).alias("fields"))


def project_fields(
    lines: DataFrame,
    layout: Layout,
    sep: str = ",",
    line: str = "line",
    keep: Sequence[str] = (),
    collapse_empty: bool = False,
) -> DataFrame:
    """Pick, name and type fields by 0-based position.

    ``layout`` maps an output name to ``(position, type)``. A position past the
    end of a line gives null. With ``collapse_empty`` the empty fields are
    skipped before counting positions, so later fields shift left, as a
    tokenizer that ignores empty tokens would read the line.
    """
    parts = non_empty_pieces(line, sep) if collapse_empty else split_fields(line, sep)
    return lines.select(
        *keep,
        *[typed(field(parts, pos), kind).alias(name) for name, (pos, kind) in layout.items()],
    )


def extract_columns(
    lines: DataFrame, patterns: Mapping[str, tuple[str, str]], line: str = "line", keep: Sequence[str] = ("file", "line_no")
) -> DataFrame:
    """Typed columns captured by pattern from lines that are not delimited.

    ``patterns`` maps an output name to ``(regular expression with one group,
    SQL type)``. Each column holds what its group captures at the leftmost match.
    Without a match a text column is '' and any other type null, as is a
    value that does not fit its type; the columns don't affect each other.
    """
    found = {name: F.regexp_extract(line, pattern, 1) for name, (pattern, _) in patterns.items()}
    return lines.select(*keep, *[(found[name] if kind == "string" else found[name].try_cast(kind)).alias(name)
                                 for name, (_, kind) in patterns.items()])


def read_delimited(
    lines: DataFrame,
    columns: Sequence[tuple[str, str]],
    sep: str = ":",
    line: str = "line",
    null_marker: str = "\\N",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed load of a delimited-table file, the way a text-backed SQL table reads it.

    Field i fills column i; a missing field is null, a field equal to
    ``null_marker`` is null, extra fields are ignored, an empty string stays
    empty for text columns, and a value that does not parse is null.
    ``split`` is used instead of the CSV reader, which would turn empty strings
    into nulls and honour quotes.
    """
    parts = split_fields(line, sep)
    return lines.select(
        *keep,
        *[typed(nullify(field(parts, i), null_marker), kind).alias(name)
          for i, (name, kind) in enumerate(columns)],
    )
