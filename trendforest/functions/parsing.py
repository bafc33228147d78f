"""Strict parsing of numbers delivered as text.

A value that is NULL, empty or only white space is missing.  Surrounding white space is
ignored.  Anything else must be a plain decimal number (optional sign, digits, optional
fraction, optional exponent).  An integer column accepts whole numbers only, written with
an optional all-zero fraction (``"12.0"`` is a valid integer, ``"12.5"`` is not) and within
the integer range.  Words such as ``NaN`` or ``Infinity`` and suffixed forms such as ``12d``
are not numbers.

Each value gets a small status code (0 missing, 1 number, 2 not a number) computed with
cheap expressions, so that filters on the result stay small after Catalyst pushes them
below the projection.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# Most values: a number of every type, known without trimming or casting.
PLAIN_PATTERN = r"^[0-9]{1,9}\z"
# Characters trimmed from both ends: space, tab, line feed, carriage return, vertical tab
# and form feed.
EDGE_SPACE = " \t\n\r\x0b\x0c"

INT_MAX = 2**31 - 1

MISSING, NUMBER, NOT_A_NUMBER = 0, 1, 2


def stripped(text: Column) -> Column:
    """Text without surrounding white space; NULL when nothing is left."""
    t = F.trim(text, F.lit(EDGE_SPACE))
    return F.when(t != F.lit(""), t)


def _valid(t: Column, data_type: T.DataType) -> Column:
    """Whether trimmed text is a number of the type; NULL for NULL."""
    if isinstance(data_type, T.IntegerType):
        return t.rlike(INTEGER_PATTERN) & (F.abs(t.try_cast("double")) <= F.lit(float(INT_MAX)))
    return t.rlike(NUMBER_PATTERN)


def number_status(text: Column, data_type: T.DataType) -> Column:
    """Status code of raw ``text``: missing, a number of the type, or not a number."""
    t = F.trim(text, F.lit(EDGE_SPACE))
    return (
        F.when(text.rlike(PLAIN_PATTERN), F.lit(NUMBER))
        .when(text.isNull() | (t == F.lit("")), F.lit(MISSING))
        .when(_valid(t, data_type), F.lit(NUMBER))
        .otherwise(F.lit(NOT_A_NUMBER))
    )


def number_value(text: Column, data_type: T.DataType) -> Column:
    """The typed value of raw ``text`` when it is a number of the type, else NULL."""
    t = F.trim(text, F.lit(EDGE_SPACE))
    value = F.when(_valid(t, data_type), t.try_cast("double"))
    return value.try_cast("int") if isinstance(data_type, T.IntegerType) else value


def any_status(types: dict[str, T.DataType], status: int) -> Column:
    """Whether some column has the status; one test for all columns of a type, not one for each."""

    def test(data_type: T.DataType) -> Column:
        texts = F.array(*[F.col(n) for n in types if types[n] == data_type])
        return F.exists(texts, lambda text: number_status(text, data_type) == F.lit(status))

    return reduce(or_, map(test, dict.fromkeys(types.values())))


def parse_columns(df: DataFrame, types: dict[str, T.DataType], keep: list[str]) -> DataFrame:
    """Parse several text columns at once.

    Returns ``keep`` columns, each parsed column under its own name, ``_bad`` (some present
    value is not a number of its type) and ``_missing`` (some value is NULL or blank).
    Everything is one projection without intermediate aliases: a filter on ``_bad`` is
    pushed into the scan as a plain predicate, and the optimizer has no aliased
    sub-expressions to multiply while it infers constraints.  It is kept short, as the JVM
    never compiles a generated method of more than 8,000 bytes and then runs it many times slower.
    """
    return df.select(
        *keep,
        *[number_value(F.col(n), types[n]).alias(n) for n in types],
        any_status(types, NOT_A_NUMBER).alias("_bad"),
        any_status(types, MISSING).alias("_missing"),
    )
