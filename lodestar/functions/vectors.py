"""Dense vector expressions on ``array<float>`` / ``array<double>`` columns.

Everything is computed in double with higher-order functions, so it stays in
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSION = 32


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_finite(vec: Column | str) -> Column:
    """No element is null, NaN or infinite."""
    return F.forall(
        _c(vec),
        lambda x: x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf"))),
    )


def is_all_zero(vec: Column | str) -> Column:
    return F.forall(_c(vec), lambda x: x == F.lit(0.0))


def usable_vector(vec: Column | str, dim: int = DIMENSION) -> Column:
    """Non-null, exactly ``dim`` elements, all finite."""
    c = _c(vec)
    return F.coalesce(c.isNotNull() & (F.size(c) == F.lit(dim)) & all_finite(c), F.lit(False))


def l2_norm(vec: Column | str) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(
        F.aggregate(_c(vec), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def scale_to_unit(vec: Column | str) -> Column:
    """Divide by the norm in double; a zero vector stays all zeros.

    The squared norm is accumulated once and handed to the scaling lambda; an
    expression referenced inside a lambda would be evaluated per element.
    """
    c = _c(vec)
    return F.aggregate(
        c,
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda acc: F.transform(
            c,
            lambda x: F.when(acc == F.lit(0.0), F.lit(0.0)).otherwise(x.cast("double") / F.sqrt(acc)),
        ),
    )


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product of two vectors of one size."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
