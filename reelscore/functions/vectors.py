"""Arithmetic on short, fixed-size `array<double>` columns.

Each operation is unrolled per element. This keeps it in codegen, whereas higher-order functions
would be interpreted, and allows partial aggregation of vector sums before a shuffle. Expressions
are built as SQL strings because hundreds of `Column` calls would each cost a JVM round trip.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(value: float) -> str:
    """Format the value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def build_vector(elements: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(elements)})")


def vector_sum(vector: str, size: int, weight: str | None = None) -> Column:
    """Aggregate vectors into an element-wise sum, optionally weighting each row by `weight`."""
    factor = f"{weight} * " if weight else ""
    return build_vector(f"sum({factor}{vector}[{i}])" for i in range(size))


def scale_vector(vector: str, size: int, factor: str) -> Column:
    """Multiply the vector by the SQL expression `factor`."""
    return build_vector(f"{vector}[{i}] * ({factor})" for i in range(size))


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two vectors."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size)))


def weighted_sum(vector: str, weights: Iterable[float]) -> Column:
    """Return the dot product of the vector and constant weights."""
    return F.expr(
        " + ".join(f"{vector}[{i}] * {sql_double(w)}" for i, w in enumerate(weights))
    )
