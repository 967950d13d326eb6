"""Column expressions that split delimited lines and type their fields.

All of these stay inside the JVM (no Python UDFs), so they fuse into
whole-stage code generation with the scan and the aggregations after them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters U+0000 through U+0020, which a Java-style trim() strips from both ends.
ASCII_CONTROLS_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Anchored with \z: Java's $ would also match before a final line terminator.
_STRICT_INT = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split at every separator, keeping leading, inner and trailing empty fields.

    No quoting: quotes and blanks are ordinary characters. An empty line gives
    ``['']`` and a line of n separators gives n + 1 fields.
    """
    return F.split(_col(line), re.escape(sep), -1)


def non_empty_pieces(line: ColumnOrName, sep: str = ",") -> Column:
    """The non-empty substrings between separators, in order.

    This is how a tokenizer that skips empty tokens reads a delimited line:
    later fields shift left whenever a field is empty.
    """
    if len(sep) == 1:
        return F.regexp_extract_all(_col(line), F.lit(f"[^{re.escape(sep)}]+"), 0)
    return F.filter(split_fields(line, sep), lambda piece: piece != "")


def field(fields: ColumnOrName, position: int) -> Column:
    """0-based field; null when the line has no such field (never an error)."""
    return F.get(_col(fields), position)


def trim_controls(value: ColumnOrName) -> Column:
    """Remove leading and trailing characters U+0000..U+0020 (Java ``String.trim``).

    Spark's own ``trim`` removes only spaces, leaving tabs and other controls.
    """
    return F.btrim(_col(value), F.lit(ASCII_CONTROLS_AND_SPACE))


def strict_int(value: ColumnOrName) -> Column:
    """32-bit integer when the text is an optional minus sign and ASCII digits only.

    Anything else (blanks, a plus sign, decimals, overflow, null) gives null,
    unlike a plain cast, which trims blanks and accepts ``+``.
    """
    v = _col(value)
    return F.when(v.rlike(_STRICT_INT), v.try_cast("int"))


def decimal_number(value: ColumnOrName) -> Column:
    """Double from a decimal number with optional surrounding blanks.

    Accepts forms such as ``12``, `` 12 ``, ``12.5``, ``-3`` and ``1e2``;
    anything else, including empty text and ``NA``, gives null.
    """
    v = trim_controls(value)
    return F.when(v.rlike(_DECIMAL), v.try_cast("double"))


def float32(value: ColumnOrName) -> Column:
    """32-bit float from a decimal number or ``NaN`` (surrounding blanks allowed).

    Empty or other text gives null, which callers treat as an unparsable line.
    """
    v = trim_controls(value)
    return F.when(v.rlike(_DECIMAL) | (v == "NaN"), v.try_cast("float"))


def nullify(value: ColumnOrName, marker: str = "\\N") -> Column:
    """Null where a delimited-table field holds the null marker (``\\N`` by default)."""
    v = _col(value)
    return F.when(v != marker, v)


def calendar_date(value: ColumnOrName) -> Column:
    """Date from text written yyyy-MM-dd; null if it isn't, or names no day of the calendar."""
    v = _col(value)
    return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(v, "yyyy-MM-dd"))


def plain_decimal(value: ColumnOrName, signed: bool = False) -> Column:
    """Double from digits, optionally with a point and digits after; with ``signed`` a minus sign may come first."""
    v = _col(value)
    return F.when(v.rlike(rf"^{'-?' if signed else ''}[0-9]+(\.[0-9]+)?\z"), v.try_cast("double"))
