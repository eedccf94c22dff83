"""Column expressions for delimited text records.

Every helper returns a ``pyspark.sql.Column`` built only from built-in
functions, so it runs inside whole-stage code generation and never calls
back into Python.

The delimited format is deliberately *not* quoted CSV: every delimiter
splits, quotes are ordinary characters, trailing empty fields are dropped
and extra fields are ignored.  Spark's own ``split`` keeps trailing empty
fields, so the helpers strip them first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: the set a classic ``String.trim`` removes
# (space, tab, CR, LF and the other ASCII control characters).  Unicode
# spaces such as U+2003 are not in the set and are kept.
ASCII_CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# ASCII digits only, no sign.
UNSIGNED_DIGITS = r"\A[0-9]+\z"
# Optional sign, digits with an optional fraction (at least one digit in
# all), optional exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, delimiter: str = ",") -> Column:
    """Split at every ``delimiter`` and drop trailing empty fields.

    ``"a,b,,"`` gives ``[a, b]``; ``"a,,b"`` gives ``[a, "", b]``; a line of
    delimiters only gives an empty array.  A CR at the end of a line is an
    ordinary character, so ``"a,b,\\r"`` keeps its last field ``"\\r"``.
    """
    line = _col(line)
    d = re.escape(delimiter)
    if len(delimiter) == 1:
        stripped = F.rtrim(line, F.lit(delimiter))
    else:
        stripped = F.regexp_replace(line, f"(?:{d})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d, -1))
    )


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, or null when absent."""
    return F.get(fields, index)


def trim_control(value: Column | str) -> Column:
    """Trim characters U+0000 to U+0020 from both ends."""
    return F.trim(_col(value), F.lit(ASCII_CONTROL_AND_SPACE))


def parse_int32(text: Column | str) -> Column:
    """Optional sign and ASCII digits within the 32-bit range, else null.

    ``text`` must already be trimmed of U+0000..U+0020 (see :func:`trim_control`):
    on such text ``try_cast`` accepts exactly ``[+-]?[0-9]+`` in range (no
    fraction, exponent, inner space or non-ASCII digit), so no regular
    expression is needed.  The cast would also strip a DEL (U+007F) at either
    end, which the trimming rule keeps, so text holding one is rejected.
    """
    text = _col(text)
    return F.when(~text.contains("\x7f"), text.try_cast("int"))


def parse_unsigned(text: Column | str, data_type: str) -> Column:
    """ASCII digits only (no sign, no spaces) that fit ``data_type``, else null."""
    text = _col(text)
    return F.when(text.rlike(UNSIGNED_DIGITS), text.try_cast(data_type))


def parse_decimal(text: Column | str) -> Column:
    """A plain decimal number (optional fraction and exponent) as a double, else null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def join_first(fields: Column, n: int, separator: str = ",") -> Column:
    """The first ``n`` fields joined with ``separator``, untouched (no trimming)."""
    return F.array_join(F.slice(fields, 1, n), separator)


def render_line(*values: Column | str, separator: str = ",", null_text: str = "null") -> Column:
    """Join values as text, printing a null value as ``null_text``.

    ``concat_ws`` would silently skip nulls and ``concat`` would null the whole
    line; ``array_join`` with a null replacement keeps every position.
    """
    return F.array_join(
        F.array(*[_col(v).cast("string") for v in values]), separator, null_text
    )


def is_header_or_blank(line: Column | str, header: str) -> Column:
    """True for the empty string and for any line containing ``header`` verbatim."""
    line = _col(line)
    return (line == "") | line.contains(header)
