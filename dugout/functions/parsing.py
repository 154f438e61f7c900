"""Lenient parsing of numeric-looking text, all on the JVM.

The landed feed keeps numbers as text and carries junk such as ``n/a``,
``NaN``, ``null`` or the empty string.  A value parses only when it is
plain decimal notation: optional sign, digits, optional fraction and
surrounding white space.  Anything else becomes NULL instead of failing the
job (Spark's ANSI casts would raise, and a bare cast accepts forms like
``1.5d`` or ``NaN``).  Parsing goes through an exact decimal, so rounding to
the target scale is half away from zero and never suffers binary error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation with optional surrounding white space.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
# The characters Java's \s matches: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeric_text(text: Column) -> Column:
    """The trimmed text when it is plain decimal notation, else NULL."""
    s = text.cast("string")
    return F.when(s.rlike(NUMERIC_TEXT), F.btrim(s, F.lit(WHITESPACE)))


def lenient_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Parse text to ``decimal(precision, scale)``, rounding half away from zero.

    The cast from text to decimal is exact and rounds half-up on the
    magnitude; junk and values too large for the type become NULL.
    """
    return _numeric_text(_as_col(c)).try_cast(f"decimal({precision},{scale})")


def lenient_int(c: Column | str) -> Column:
    """Parse text to int; ``'3.0'`` gives 3, fractions round half away from zero."""
    return _numeric_text(_as_col(c)).try_cast("decimal(38,0)").try_cast("int")


def strip_all_whitespace(c: Column | str) -> Column:
    """Remove every white-space character, inside the text as well as around it."""
    return F.translate(_as_col(c), WHITESPACE, "")


def date_from_text(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date; other shapes or impossible dates give NULL."""
    s = _as_col(c).cast("string")
    return F.when(s.rlike(ISO_DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))
