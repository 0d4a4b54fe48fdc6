"""SQL string builders for wide expressions with one term per model or vector element.

A parameter sweep has hundreds of such terms. A SQL string reaches the JVM in a single call, whereas
the Column API needs several calls per operator.
"""

from collections.abc import Iterable


def double(value: float | None) -> str:
    """Format `value` as a SQL double literal that round-trips exactly."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def doubles(values: Iterable[float]) -> str:
    """Build a SQL array literal of doubles."""
    return array(map(double, values))


def sums(exprs: Iterable[str], where: str | None = None) -> str:
    """Build a SQL array with the sum of each expression, optionally filtered by `where`."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return array(f"sum({expr}){filter_clause}" for expr in exprs)
