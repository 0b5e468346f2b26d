"""Model fits that replace assumptions of the standard analysis with estimates from the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.huber import fit_huber
from sunledger.functions.joins import attach
from sunledger.functions.numeric import NotConvergedError, clamp
from sunledger.functions.regression import NORMAL_EQUATION_COLUMNS, normal_equation_sums
from sunledger.operators.capacity import select_capacity_samples
from sunledger.operators.models import regression_features, gamma_estimate
from sunledger.schemas import INVERTER_KEY, PLANT_KEY
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings

# Physically plausible range of the module temperature coefficient, per degree.
GAMMA_RANGE = (-0.01, 0.0)
# Grid points evaluated on each side of the current best gamma before the grid is refined.
GAMMA_STEPS = 16
# The search converges when every plant's step is within this tolerance or its gain is negligible.
GAMMA_TOLERANCE = 1e-7
MIN_IMPROVEMENT = 1e-14
MAX_ZOOMS = 20


def robust_power_model(
    readings: DataFrame, delta_fraction: float = 0.03, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each plant's power model by Huber regression on all producing inverters, healthy or not.

    ``readings`` comes from ``with_expected_kw``. The Huber delta is ``delta_fraction`` of an
    inverter's capacity: a larger residual has no more influence than one at that threshold.
    """
    capacity = F.col("capacity_kwp_per_inverter")
    x1, x2 = regression_features(settings)
    samples = readings.filter((F.col("ac_power") > 0) & (capacity > 0)).select(
        *PLANT_KEY,
        x1.alias("x1"),
        x2.alias("x2"),
        F.col("ac_power").alias("y"),
        (delta_fraction * capacity).alias("delta"),
    )
    fits = fit_huber(checkpoint(samples), PLANT_KEY)
    return fits.select(*PLANT_KEY, "n_rows", "b1", "b2", gamma_estimate(), "mean_loss")


def capacity_gamma_calibration(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly fit inverter capacities and one temperature coefficient per plant by least squares.

    For a given gamma, each inverter's optimal capacity follows from five normal-equation sums, so
    the gamma search runs on one row per inverter. The samples are scanned only twice: for those
    sums, and for the final RMSE, which would lose precision on a close fit if derived from the
    sums. The samples are checkpointed so that the weather join runs only once.
    """
    x1, x2 = regression_features(settings)
    valid_readings = select_capacity_samples(readings, settings).filter(
        F.col("module_temperature").isNotNull()
    )
    samples = checkpoint(
        valid_readings.select(
            *INVERTER_KEY, "irradiation", "module_temperature", "dc_power"
        )
    )
    inverter_sums = checkpoint(
        samples.groupBy(*INVERTER_KEY).agg(
            F.count("*").alias("n_samples"),
            *normal_equation_sums(x1, x2, F.col("dc_power")),
        )
    )

    low, high = GAMMA_RANGE
    candidates = inverter_sums.withColumn("gamma", F.lit((low + high) / 2))
    grid_spacing = (high - low) / 2
    for _ in range(MAX_ZOOMS):
        grid_spacing = max(grid_spacing / GAMMA_STEPS, 2 * GAMMA_TOLERANCE)
        plant_gammas = checkpoint(_refine_gamma(candidates, grid_spacing))
        candidates = attach(inverter_sums, plant_gammas.drop("settled"), PLANT_KEY)
        if plant_gammas.filter(~F.col("settled")).isEmpty():
            break
    else:
        raise NotConvergedError(f"Gamma is still moving after {MAX_ZOOMS} zooms")
    fitted = checkpoint(
        candidates.select(
            *INVERTER_KEY,
            "n_samples",
            _least_squares_capacity().alias("capacity_kwp"),
            "gamma",
        )
    )

    residual = F.col("dc_power") - F.col("capacity_kwp") * (x1 + F.col("gamma") * x2)
    plant_rmse = (
        samples.join(fitted, INVERTER_KEY)
        .groupBy(*PLANT_KEY)
        .agg(F.sqrt(F.avg(residual * residual)).alias("plant_rmse_kw"))
    )
    return attach(fitted, plant_rmse, PLANT_KEY)


def _predictor_sum_of_squares() -> Column:
    """The sum of squares of the model's shape, irradiation times the temperature factor."""
    gamma = F.col("gamma")
    return F.col("s11") + 2 * gamma * F.col("s12") + gamma * gamma * F.col("s22")


def _least_squares_capacity() -> Column:
    sum_xy = F.col("t1") + F.col("gamma") * F.col("t2")
    return F.when(
        _predictor_sum_of_squares() > 0, sum_xy / _predictor_sum_of_squares()
    ).otherwise(0.0)


def _refine_gamma(inverter_sums: DataFrame, grid_spacing: float) -> DataFrame:
    """Grid-search around each plant's gamma, then take a Gauss-Newton step from the best point."""
    _, s12, s22, t1, t2 = map(F.col, NORMAL_EQUATION_COLUMNS)
    gamma = F.col("gamma")
    capacity = F.col("capacity")
    cross_term = s12 + gamma * s22
    explained_ss = F.sum(capacity * (t1 + gamma * t2))
    gradient = F.sum(capacity * (t2 - capacity * cross_term))
    curvature = F.sum(
        capacity
        * capacity
        * (s22 - F.try_divide(cross_term * cross_term, _predictor_sum_of_squares()))
    )
    step = F.when(
        curvature > 0, clamp(gradient / curvature, -grid_spacing, grid_spacing)
    ).otherwise(0.0)
    next_gamma = clamp(gamma + step, *GAMMA_RANGE)
    delta = next_gamma - gamma
    has_converged = (F.abs(delta) <= GAMMA_TOLERANCE) | (
        delta * gradient <= MIN_IMPROVEMENT * explained_ss
    )
    result = F.struct(next_gamma.alias("gamma"), has_converged.alias("settled"))
    grid_offsets = F.sequence(F.lit(-GAMMA_STEPS), F.lit(GAMMA_STEPS))
    return (
        inverter_sums.withColumn("trial", F.explode(grid_offsets))
        .withColumn("gamma", clamp(gamma + F.col("trial") * grid_spacing, *GAMMA_RANGE))
        .withColumn("capacity", _least_squares_capacity())
        .groupBy(*PLANT_KEY, "trial", "gamma")
        .agg(explained_ss.alias("explained"), result.alias("outcome"))
        .groupBy(*PLANT_KEY)
        .agg(F.max_by("outcome", "explained").alias("outcome"))
        .select(*PLANT_KEY, "outcome.*")
    )
