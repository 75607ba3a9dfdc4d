"""Helpers for building Spark SQL expressions in Python."""

from collections.abc import Iterable

Scalar = str | int | float | None

# The dollar sign is escaped because Spark substitutes ``${name}`` anywhere in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal with exactly the same value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that special characters are treated literally."""
    return f"`{name.replace('`', '``')}`"


def struct(**fields: object) -> str:
    """Build a struct from named SQL expressions."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def pushdown_barrier(value: str) -> str:
    """Wrap an expensive expression so that predicate pushdown cannot cause it to be recomputed.

    Spark inlines a regular column's expression into every filter on that column, but does not inline
    generators. Use at most one such column per projection.
    """
    return f"explode(array({value}))"
