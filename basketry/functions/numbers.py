"""Lenient readings of the numeric text found in the retail feeds.

Every feed column is text, so ids and quantities arrive as typed at the till:
``'007'``, ``' 4 '``, ``'2.5'``, ``'1e2'``, ``'3 pcs'``. These column expressions
turn such text into numbers without ever raising, so they stay inside Spark's
generated code even with ANSI mode on. Each reading has a DuckDB twin (the
``*_SQL`` templates) used by the tests as an independent statement of the rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces, optional sign, digits, optional '.digits', optional spaces.
# Group 1 is the whole part, which is what a lenient integer cast keeps.
WHOLE_NUMBER_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]+)? *\z"

# Optional spaces, a decimal number with optional sign, fraction and exponent,
# optional spaces. Group 1 is the number itself.
DECIMAL_NUMBER_PATTERN = r"^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *\z"

# Only digits once surrounding spaces are removed: the spelling of a plain id.
PLAIN_ID_PATTERN = r"^ *([0-9]+) *\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column) -> Column:
    """Whole part of a lenient number as a 32-bit int; NULL when malformed or out of range.

    ``'007'`` gives 7, ``'-2.7'`` gives -2, ``' 4 '`` gives 4; ``'1e2'``, ``'1,5'``,
    ``'x'``, ``''`` and ``'3000000000'`` give NULL.
    """
    return F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def whole_number64(c: str | Column) -> Column:
    """The same reading as :func:`whole_number`, within 64 bits; used for ids."""
    return F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def decimal_number(c: str | Column) -> Column:
    """A decimal number with optional sign, fraction and exponent, as a double; else NULL.

    ``'2.5'`` gives 2.5, ``'1e2'`` 100.0, ``'3000000000'`` 3.0e9; ``'1,5'``, ``'x'``,
    ``'3 pcs'`` and ``''`` give NULL.
    """
    return F.regexp_extract(_col(c), DECIMAL_NUMBER_PATTERN, 1).try_cast("double")


def plain_id(c: str | Column) -> Column:
    """The whole number an id spells when it is only digits around optional spaces (64 bits)."""
    return F.regexp_extract(_col(c), PLAIN_ID_PATTERN, 1).try_cast("bigint")


# SQL twins of the readings above, valid in both Spark SQL and DuckDB; ``{text}`` is
# the SQL text of the input column. Spark's '$' also matches before a final line
# break, so line breaks become a letter first, which no number holds.
WHOLE_NUMBER_SQL = (
    "TRY_CAST(NULLIF(regexp_extract({text}, '^ *([+-]?[0-9]+)([.][0-9]+)? *$', 1), '') AS INTEGER)"
)
WHOLE_NUMBER64_SQL = (
    "TRY_CAST(NULLIF(regexp_extract({text}, '^ *([+-]?[0-9]+)([.][0-9]+)? *$', 1), '') AS BIGINT)"
)
DECIMAL_NUMBER_SQL = (
    "TRY_CAST(NULLIF(regexp_extract({text}, "
    "'^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$', 1), '') AS DOUBLE)"
)
PLAIN_ID_SQL = "TRY_CAST(NULLIF(regexp_extract({text}, '^ *([0-9]+) *$', 1), '') AS BIGINT)"


def _one_line(x: str) -> str:
    return f"translate({x}, chr(10) || chr(13) || chr(133), 'xxx')"


def sql_whole(x: str) -> str:
    return WHOLE_NUMBER_SQL.format(text=_one_line(x))


def sql_whole64(x: str) -> str:
    return WHOLE_NUMBER64_SQL.format(text=_one_line(x))


def sql_decimal(x: str) -> str:
    return DECIMAL_NUMBER_SQL.format(text=_one_line(x))


def sql_plain_id(x: str) -> str:
    return PLAIN_ID_SQL.format(text=_one_line(x))
