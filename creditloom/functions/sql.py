"""SQL string builders for expressions applied to many columns.

Every Column operation is a call into the JVM. Across the 72 columns of a loan book those calls take longer
than a small job does, so wide projections are built as SQL strings and parsed once.
"""

import math
import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[^'\"\\$]*")


def quoted(column: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python scalar, list or mapping as an SQL literal, preserving its exact value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Hex encoding stops the parser from interpreting quotes, backslashes and ${...} in the data.
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Mapping):
        return (
            "map("
            + ", ".join(
                f"{literal(key)}, {literal(item)}" for key, item in value.items()
            )
            + ")"
        )
    return "array(" + ", ".join(map(literal, value)) + ")"


def as_double(column: str) -> str:
    """Cast a numeric column to double, replacing NaN with null."""
    return f"nanvl(CAST({quoted(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def as_double_array(columns: Iterable[str]) -> str:
    """Combine zero or more numeric columns into an array of doubles."""
    return f"CAST(array({', '.join(f'double({quoted(column)})' for column in columns)}) AS ARRAY<DOUBLE>)"


def value_or_null(column: str, data_type: str) -> str:
    """Replace NaN with null in a column of any type, preserving the type."""
    if data_type in ("double", "float"):
        return f"nanvl({quoted(column)}, CAST(NULL AS {data_type}))"
    return quoted(column)


def is_in(value: str, options: Iterable) -> str:
    """Build an IN predicate for ``value``, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def lookup(mapping: Mapping[str, object], key: str, data_type: str = "double") -> str:
    """Look up the string expression ``key`` in a small map literal; missing keys yield null."""
    return (
        f"try_element_at(CAST({literal(mapping)} AS MAP<STRING, {data_type}>), {key})"
    )


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip ``value`` to the given bounds. Nulls are preserved, and a bound of None is ignored."""
    cases = [
        f"WHEN {value} {op} {literal(bound)} THEN {literal(bound)}"
        for op, bound in (("<", lower), (">", upper))
        if bound is not None
    ]
    return f"CASE {' '.join(cases)} ELSE {value} END" if cases else value
