"""Column expressions that decode the coded text fields of the demographics.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation. Casts use the
``try_`` forms: a malformed value becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text made only of ASCII digits. ``\z`` anchors at the very end, so a trailing line break does not pass.
ONLY_DIGITS = r"^[0-9]+\z"

# An optionally signed integer with surrounding spaces allowed.
SIGNED_INTEGER = r"^ *[+-]?[0-9]+ *\z"

# Income band letters and the numbers they stand for.
INCOME_LETTERS = {"A": 10, "B": 11, "C": 12, "D": 13}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def household_number(household_id: Column | str) -> Column:
    """Reads a household id text as the integer the other tables use.

    ``'0000000647'`` gives 647; text that is not only ASCII digits, or does not fit in 64 bits, gives NULL.
    """
    c = _col(household_id)
    return F.when(c.rlike(ONLY_DIGITS), c.try_cast("bigint"))


def _letter_income(c: Column) -> Column:
    expr = None
    for letter, value in INCOME_LETTERS.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(letter), F.lit(value))
    return expr


def strict_income(income: Column | str) -> Column:
    """Income code as a number: A-D give 10-13, ASCII digits give their value, anything else NULL."""
    c = _col(income)
    return _letter_income(c).when(c.rlike(ONLY_DIGITS), c.try_cast("int")).otherwise(F.lit(None).cast("int"))


def lenient_income(income: Column | str) -> Column:
    """Income code as a number: A-D give 10-13, any optionally signed integer (spaces around allowed) its value."""
    c = _col(income)
    return (
        _letter_income(c)
        .when(c.rlike(SIGNED_INTEGER), F.trim(c).try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def digits_or_null(text: Column | str, kind: str = "int") -> Column:
    """The value of a field made only of ASCII digits, else NULL."""
    c = _col(text)
    return F.when(c.rlike(ONLY_DIGITS), c.try_cast(kind))


def signed_or_null(text: Column | str, kind: str = "int") -> Column:
    """The value of a field that is an optionally signed integer, else NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(kind))
