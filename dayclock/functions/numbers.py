"""Strict number parsing for text fields.

Spark's string-to-double cast follows Java and also accepts forms such as
``8f`` or ``0x1p3``; the readings grammar does not. Every field is therefore
checked against a regular expression first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around a numeric field: the C0 and C1 control
# characters, DEL, and every Unicode space separator, line and paragraph
# separator (general categories Cc, Zs, Zl and Zp).
EDGE_BLANKS = (
    "".join(chr(c) for c in range(0x00, 0x21))
    + "".join(chr(c) for c in range(0x7F, 0xA1))
    + "\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# An optionally signed run of ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Decimal with optional sign, fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NOT_A_NUMBER = r"^[+-]?nan\z"
POSITIVE_INFINITY = r"^\+?inf(inity)?\z"
NEGATIVE_INFINITY = r"^-inf(inity)?\z"


# Java-regex class of the same characters, for whole-line patterns.
BLANK_CLASS = r"[\x00-\x20\x7f-\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The number grammar as a pattern fragment (no anchors).
NUMBER_FRAGMENT = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"


def strip_blanks(text: Column) -> Column:
    """Remove blanks and control characters at both ends of ``text``.

    A character-set trim rather than a regular expression: it runs once per
    field on every raw message.
    """
    return F.btrim(text, F.lit(EDGE_BLANKS))


def whole_number(text: Column) -> Column:
    """``text`` as a bigint when it is a whole number within 64 bits, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """``text`` as a double when it is a number, else null.

    A number is a decimal with optional sign, fraction and exponent, or
    ``NaN``, ``inf`` or ``Infinity`` with an optional sign, case ignored.
    """
    low = F.lower(text)
    return (
        F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
        .when(low.rlike(NOT_A_NUMBER), F.lit(float("nan")))
        .when(low.rlike(POSITIVE_INFINITY), F.lit(float("inf")))
        .when(low.rlike(NEGATIVE_INFINITY), F.lit(float("-inf")))
    )


def gated_number(text: Column) -> Column:
    """``text`` as a double, for text already known to be a number.

    Spark's cast reads decimals and most spellings of the special values;
    the remaining spellings (such as ``-nan``) are mapped only when the cast
    gives null, so the common path is a single cast.
    """
    cast = text.try_cast("double")
    low = F.lower(text)
    return F.when(cast.isNotNull(), cast).otherwise(
        F.when(low.rlike(NOT_A_NUMBER), F.lit(float("nan")))
        .when(low.rlike(NEGATIVE_INFINITY), F.lit(float("-inf")))
        .when(low.rlike(POSITIVE_INFINITY), F.lit(float("inf"))))


def number_text(text: Column) -> Column:
    """A stored value text read as a number (blanks ignored), else null."""
    return number(strip_blanks(text))
