"""Column expressions over free text: tokens, lines and initial-letter buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecraft.functions.fields import ColumnOrName, _col

# The token separators of a classic string tokenizer: space, tab, line feed,
# carriage return and form feed. Vertical tab, no-break and ideographic spaces
# are not separators and stay inside tokens.
TOKEN_SEPARATORS = " \t\n\r\f"
_TOKEN = "[^ \\t\\n\\r\\f]+"

# A line ends at CRLF, LF or a lone CR; CRLF is tried first so it counts once.
_LINE_BREAK = "\\r\\n|\\n|\\r"
_ENDS_WITH_BREAK = "[\\r\\n]\\z"


def tokens(text: ColumnOrName) -> Column:
    """Array of the maximal runs of non-separator characters, case kept.

    Matching the tokens directly keeps the work in one compiled regular
    expression; splitting on ``\\s+`` would be wrong, as it also breaks at
    vertical tabs and leaves an empty first token when the text starts with a
    separator.
    """
    return F.regexp_extract_all(_col(text), F.lit(_TOKEN), 0)


def split_lines(body: ColumnOrName) -> Column:
    """Array of the lines of a text body, terminators removed.

    A terminator at the very end of the body does not start another line and
    an empty body has no lines, as a line reader sees a file.
    """
    return trim_last_line(body, line_parts(body))


def line_parts(body: ColumnOrName) -> Column:
    """The body split at every line break, keeping a last empty piece (see ``trim_last_line``)."""
    return F.split(_col(body), _LINE_BREAK, -1)


def trim_last_line(body: ColumnOrName, parts: ColumnOrName) -> Column:
    """Drop the empty piece after a final terminator; an empty body has no lines."""
    b, p = _col(body), _col(parts)
    return (
        F.when(b == "", F.array().cast("array<string>"))
        .when(b.rlike(_ENDS_WITH_BREAK), F.slice(p, 1, F.size(p) - 1))
        .otherwise(p)
    )


def lines_with_terminators(body: ColumnOrName) -> Column:
    """Array of the lines of a body, each with its own terminator still attached.

    Used to measure byte offsets: the offset of a line is the byte length of
    everything before it.
    """
    return F.regexp_extract_all(_col(body), F.lit("[^\\r\\n]*(?:\\r\\n|\\n|\\r)|[^\\r\\n]+\\z"), 0)


def initial_bucket(key: ColumnOrName, buckets: int = 26) -> Column:
    """Bucket of a key by its first character: (code point - 'A') mod n, never negative.

    'A' files into 0, 'a' into 6 and '3' into 12 when n is 26.
    """
    return F.pmod(F.ascii(_col(key)) - F.lit(65), F.lit(buckets)).cast("int")
