"""Grouped Huber regression with two features and no intercept.

Each pass is one join and one aggregation per group, so groups of any size stay distributed across
the cluster. A pass evaluates several candidate steps from the current best coefficients. They range
from reweighted least squares (IRLS), which never increases the loss, to a Newton step, which reaches
the minimum once the outliers are identified. Converged groups are excluded from later passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.numeric import NotConvergedError, holds
from sunledger.functions.regression import (
    NORMAL_EQUATION_COLUMNS,
    normal_equation_sums,
    solve_normal_equations,
)
from sunledger.scratch import checkpoint

# Weight of outliers in the Hessian of each candidate step: 1 is IRLS, 0 would be Newton's method.
OUTLIER_WEIGHTS = [1.0, 0.25, 0.05, 0.005, 1e-4, 1e-7]
# A group converges when the most aggressive step predicts a relative loss reduction below this.
TOLERANCE = 1e-8
MEAN_LOSS_EPSILON = 1e-12
# Regularization that keeps a step defined when the features are collinear (no unique minimum).
RIDGE = 1e-11
# Filter out converged groups' points once the active groups hold less than this fraction of them.
SHRINK_THRESHOLD = 0.02
MAX_PASSES = 500

FEATURE_PRODUCTS = {"11": ("x1", "x1"), "12": ("x1", "x2"), "22": ("x2", "x2")}


def fit_huber(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Minimize the Huber loss per group, returning ``n_rows``, ``b1``, ``b2`` and ``mean_loss``.

    ``points`` has the features ``x1`` and ``x2``, the target ``y`` and the residual threshold
    ``delta`` between quadratic and linear loss. It is scanned once per pass, so checkpoint it.
    """
    sums = points.groupBy(*group_cols).agg(
        *normal_equation_sums(F.col("x1"), F.col("x2"), F.col("y"))
    )
    b1, b2 = _ridge_solve(*map(F.col, NORMAL_EQUATION_COLUMNS))
    least_squares = checkpoint(sums.select(*group_cols, b1.alias("b1"), b2.alias("b2")))
    fits = checkpoint(
        _select_best_candidate(points, least_squares, group_cols).withColumn(
            "done", _has_converged()
        )
    )

    n_scanned_rows = None
    for _ in range(MAX_PASSES):
        active_fits = fits.filter(~F.col("done"))
        (n_active_rows,) = active_fits.agg(F.sum("n_rows")).first()
        if not n_active_rows:
            break
        n_scanned_rows = n_scanned_rows or n_active_rows
        if n_active_rows < SHRINK_THRESHOLD * n_scanned_rows:
            points = checkpoint(
                attach(
                    points,
                    active_fits.select(*group_cols),
                    group_cols,
                    "left_semi",
                    "y",
                )
            )
            n_scanned_rows = n_active_rows
        updated_fits = (
            _select_best_candidate(
                points,
                checkpoint(_generate_candidates(active_fits, group_cols)),
                group_cols,
            )
            .join(
                active_fits.select(*group_cols, F.col("loss").alias("loss_before")),
                group_cols,
            )
            .withColumn(
                "done", _has_converged() | (F.col("loss") >= F.col("loss_before"))
            )
            .drop("loss_before")
        )
        fits = checkpoint(fits.filter("done").unionByName(updated_fits))
    else:
        raise NotConvergedError(
            f"The Huber fit is still improving after {MAX_PASSES} passes"
        )
    mean_loss = F.col("loss") / F.col("n_rows")
    return fits.select(*group_cols, "n_rows", "b1", "b2", mean_loss.alias("mean_loss"))


def _ridge_solve(
    s11: Column, s12: Column, s22: Column, t1: Column, t2: Column
) -> tuple[Column, Column]:
    ridge = RIDGE * (s11 + s22)
    return solve_normal_equations(s11 + ridge, s12, s22 + ridge, t1, t2)


def _select_best_candidate(
    points: DataFrame, candidates: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return each group's lowest-loss candidate, with its negative gradient and Hessian terms."""
    residual = F.col("y") - F.col("b1") * F.col("x1") - F.col("b2") * F.col("x2")
    abs_residual = F.abs(residual)
    delta = F.col("delta")
    is_inlier = abs_residual <= delta
    clipped_residual = F.when(is_inlier, residual).otherwise(F.signum(residual) * delta)
    outlier_weight = F.when(is_inlier, 0.0).otherwise(delta / abs_residual)
    agg_exprs = {
        "loss": F.sum(clipped_residual * (residual - clipped_residual / 2)),
        "n_rows": F.count("*"),
        "pull1": F.sum(clipped_residual * F.col("x1")),
        "pull2": F.sum(clipped_residual * F.col("x2")),
    }
    for suffix, (left, right) in FEATURE_PRODUCTS.items():
        product = F.col(left) * F.col(right)
        agg_exprs[f"inliers{suffix}"] = F.sum(F.when(is_inlier, product).otherwise(0.0))
        agg_exprs[f"outliers{suffix}"] = F.sum(outlier_weight * product)
    return (
        attach(points, candidates, group_cols, spread_by="y")
        .groupBy(*group_cols, "b1", "b2")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .groupBy(*group_cols)
        .agg(F.min(F.struct(*agg_exprs, "b1", "b2")).alias("best"))
        .select(*group_cols, "best.*")
    )


def _compute_newton_step(outlier_weight: Column | float) -> tuple[Column, Column]:
    hessian = [
        F.col(f"inliers{suffix}") + outlier_weight * F.col(f"outliers{suffix}")
        for suffix in FEATURE_PRODUCTS
    ]
    return _ridge_solve(*hessian, F.col("pull1"), F.col("pull2"))


def _generate_candidates(fits: DataFrame, group_cols: list[str]) -> DataFrame:
    step1, step2 = _compute_newton_step(F.col("outlier_weight"))
    return (
        fits.withColumn("outlier_weight", F.explode(F.lit(OUTLIER_WEIGHTS)))
        .select(
            *group_cols,
            (F.col("b1") + step1).alias("b1"),
            (F.col("b2") + step2).alias("b2"),
        )
        .distinct()
    )


def _has_converged() -> Column:
    step1, step2 = _compute_newton_step(min(OUTLIER_WEIGHTS))
    predicted_reduction = step1 * F.col("pull1") + step2 * F.col("pull2")
    threshold = TOLERANCE * F.col("loss") + MEAN_LOSS_EPSILON * F.col("n_rows")
    return ~holds(predicted_reduction > threshold)
