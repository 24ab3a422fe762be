"""Dense vector expressions over ``ARRAY<FLOAT>`` columns, in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def squared_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def usable(vec: Column, dims: int) -> Column:
    """Non-null, ``dims`` long, every element finite, and not all zero."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    nonzero = F.exists(vec, lambda x: x != 0)
    return F.coalesce(vec.isNotNull() & (F.size(vec) == dims) & finite & nonzero, F.lit(False))


def invalid_reason(vec: Column, dims: int) -> Column:
    """The first problem of a vector, or NULL when it is usable."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (F.when(vec.isNull(), "vector_missing")
            .when(F.size(vec) != dims, "vector_length")
            .when(~finite, "vector_invalid")
            .when(~F.exists(vec, lambda x: x != 0), "vector_zero"))


def with_each(arr: Column, value: Column, fn) -> Column:
    """``fn(element, value)`` for every element, evaluating ``value`` once per row.

    A per-row expression written inside a lambda is evaluated again for each
    element (and Catalyst inlines a precomputed column back into the lambda),
    so the value is paired with the elements through ``array_repeat``.
    """
    return F.zip_with(arr, F.array_repeat(value, F.size(arr)), fn)


def unit(vec: Column) -> Column:
    """The vector scaled to length one, as doubles."""
    return with_each(vec, F.sqrt(squared_norm(vec)), lambda x, n: x.cast("double") / n)
