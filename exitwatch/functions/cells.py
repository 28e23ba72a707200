"""Column expressions that read dirty survey cells.

Survey files carry numbers as text: ``123``, ``123.0``, padded ``  123 ``,
``1.23e+02``, blanks and junk tokens such as ``NA`` or ``#VALUE!``.  These
expressions classify and parse such cells on the JVM, inside whole-stage
codegen, without any Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent numeral, after trimming white space.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same numeral with any surrounding white space, matched on the raw cell.
NUMERAL_CELL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_numeral(c: Column | str) -> Column:
    """True when the trimmed cell is a decimal or exponent numeral; null stays null."""
    return _col(c).rlike(NUMERAL_CELL_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Parse a cell into a double: numerals become numbers, anything else null.

    The cell is matched untrimmed against a pattern that allows surrounding
    white space; Spark's string-to-number cast trims that white space itself,
    so no trimmed copy of the text is ever built.
    """
    col = _col(c)
    return F.when(col.rlike(NUMERAL_CELL_PATTERN), col.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Parse a cell into an int: only numerals with a whole value, anything else null."""
    v = parse_number(c)
    return F.when((v == F.floor(v)) & (F.abs(v) < 2147483648.0), v.cast("int"))


def is_blank(c: Column | str) -> Column:
    """True for a null cell or a cell of white space only."""
    col = _col(c)
    return col.isNull() | col.rlike(r"^\s*$")


def cell_kind(c: Column | str, whole: bool = False) -> Column:
    """Classify a cell as 'parsed', 'blank' or 'junk'."""
    parsed = parse_whole(c) if whole else parse_number(c)
    return (F.when(is_blank(c), F.lit("blank"))
            .when(parsed.isNotNull(), F.lit("parsed"))
            .otherwise(F.lit("junk")))


def is_reported(flag: Column | str | None, codes=("R", "A")) -> Column:
    """True when the flag is exactly one of the reported codes; null or absent is false."""
    if flag is None:
        return F.lit(False)
    return F.coalesce(_col(flag).isin(*codes), F.lit(False))


def parse_mdy_date(c: Column | str) -> Column:
    """Parse month/day/year text (one- or two-digit month and day, four-digit year).

    The cell is not trimmed: padded text, the ``-2`` sentinel and impossible
    dates give null.
    """
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                  F.try_to_date(col, "M/d/yyyy"))
