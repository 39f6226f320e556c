"""Missing-value normalization, numeric string parsing and constant lookups.

Spark's aggregates and comparisons treat NaN as a value, so every measurement is first normalized
with `present` or `measured`. Downstream, missing values are always represented as null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def present(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs(double({column})) < double('inf'), {column}, NULL)")


def measured(column: str) -> Column:
    """Like `present`, but also replace 0, the receivers' sentinel for a missing measurement."""
    return expr(
        f"IF({column} != 0 AND abs(double({column})) < double('inf'), {column}, NULL)"
    )


def _parse_number_sql(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    is_number = (
        rf"{text} RLIKE r'^ *{NUMBER_PATTERN} *\z' AND abs({value}) < double('inf')"
    )
    return f"IF({is_number}, {value}, NULL)"


def to_number(text: str) -> Column:
    """Parse a decimal string as a double; null for anything else, including `nan`, `inf` and `1d`."""
    return expr(_parse_number_sql(text))


def to_bigint(text: str) -> Column:
    """Parse a decimal string as a bigint; null unless it is a whole number."""
    number = _parse_number_sql(text)
    return expr(f"IF({number} % 1 = 0, try_cast({number} AS BIGINT), NULL)")


def _sql_literal(value: str | int | float | None) -> str:
    if value is None:
        return "NULL"
    return f"{value!r}D" if isinstance(value, float) else repr(value)


def lookup(column: str, mapping: Mapping) -> Column:
    """Look up a column in a constant mapping keyed by strings or small ints; null if not found."""
    if all(isinstance(key, int) for key in mapping):
        entries = ", ".join(
            _sql_literal(mapping.get(code)) for code in range(max(mapping) + 1)
        )
        return expr(f"get(array({entries}), try_cast({column} AS INT))")
    cases = " ".join(
        f"WHEN {key!r} THEN {_sql_literal(value)}" for key, value in mapping.items()
    )
    return expr(f"CASE {column} {cases} END")
