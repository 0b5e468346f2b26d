"""Per-group least-squares regression on two features, without an intercept.

The fit needs only five sums per group. They are partially aggregated before the shuffle and are
additive, so sums over subsets, such as days, can be combined into the overall sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL_EQUATION_COLUMNS = ["s11", "s12", "s22", "t1", "t2"]

# Features are treated as collinear when their squared cosine similarity is this close to 1.
SINGULAR_TOLERANCE = 1e-12


def normal_equation_sums(x1: Column, x2: Column, y: Column) -> list[Column]:
    """Return the aggregates for the normal equations, named as in ``NORMAL_EQUATION_COLUMNS``."""
    products = [x1 * x1, x1 * x2, x2 * x2, x1 * y, x2 * y]
    return [
        F.sum(product).alias(name)
        for name, product in zip(NORMAL_EQUATION_COLUMNS, products)
    ]


def solve_normal_equations(
    s11: Column, s12: Column, s22: Column, t1: Column, t2: Column
) -> tuple[Column, Column]:
    """Return the two coefficients, both null if the features are collinear."""
    is_nonsingular = s12 * s12 < (1 - SINGULAR_TOLERANCE) * s11 * s22
    determinant = F.when(is_nonsingular, s11 * s22 - s12 * s12)
    return (
        F.try_divide(s22 * t1 - s12 * t2, determinant),
        F.try_divide(s11 * t2 - s12 * t1, determinant),
    )
