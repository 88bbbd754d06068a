"""Numbers in dirty text.

``extract_number`` finds the first number inside a value such as ``" 1,064,298 "``
or ``"2022?"``; ``to_number`` casts a whole value; ``clean_cell`` is the cell rule
used when grids are recovered from CSV files.  Patterns use ASCII digits only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First number when the text holds a comma: digit groups of three after the first.
NUMBER_WITH_THOUSANDS = r"[-+]?\d{1,3}(?:,\d{3})*(?:\.\d*)?"
# First number otherwise: digits with an optional fraction, or a bare fraction.
NUMBER_PLAIN = r"[-+]?\d+(?:\.\d*)?|[-+]?\.\d+"
# A whole value that is a number: sign, digits with at most one point, optional exponent.
NUMERIC_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
# White space stripped from both ends of a value: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (tabs and line ends included)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def blank_text(c: Column | str) -> Column:
    """True when the value is null or empty once trimmed."""
    t = trim_ws(_col(c).cast("string"))
    return t.isNull() | (t == "")


def without_nan(c: Column | str) -> Column:
    """A double column with NaN read as missing."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def extract_number(c: Column | str) -> Column:
    """First number in the text, honouring thousands commas; null when there is none."""
    c = _col(c).cast("string")
    match = F.when(
        c.contains(","), F.regexp_extract(c, NUMBER_WITH_THOUSANDS, 0)
    ).otherwise(F.regexp_extract(c, NUMBER_PLAIN, 0))
    return F.nullif(F.replace(match, F.lit(","), F.lit("")), F.lit("")).try_cast("double")


def is_numeric_text(c: Column | str) -> Column:
    """True when the trimmed value is a plain number; null input gives null."""
    return trim_ws(_col(c).cast("string")).rlike(NUMERIC_TEXT)


def to_number(c: Column | str) -> Column:
    """Lenient whole-value cast: anything that is not a plain number becomes null."""
    t = trim_ws(_col(c).cast("string"))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def strict_number(c: Column | str, name: str) -> Column:
    """Whole-value cast that fails the job on the first non-blank value that is not a number."""
    t = trim_ws(_col(c).cast("string"))
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("double"))
        .when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"column {name} holds a value that is not a number: "), t)).cast("double"))
    )


def clean_cell(cell: Column) -> Column:
    """Clean one raw CSV cell struct(text, num).

    Trimmed text; blank gives nulls; ``-`` gives 0; text made of digits once
    ``,`` and ``.`` are removed becomes the number read with commas dropped, so
    ``12,5`` is 125 while ``-3,502`` and ``1.2.3`` stay text.
    """
    t = trim_ws(cell["text"])
    digits_only = F.translate(t, ",.", "").rlike(r"^[0-9]+$")
    as_number = F.replace(t, F.lit(","), F.lit("")).try_cast("double")
    null_text = F.lit(None).cast("string")
    null_num = F.lit(None).cast("double")
    return (
        F.when(
            t.isNull() | (t == ""),
            F.struct(null_text.alias("text"), null_num.alias("num")),
        )
        .when(t == "-", F.struct(null_text.alias("text"), F.lit(0.0).alias("num")))
        .when(
            digits_only & as_number.isNotNull(),
            F.struct(null_text.alias("text"), as_number.alias("num")),
        )
        .otherwise(F.struct(t.alias("text"), null_num.alias("num")))
    )
