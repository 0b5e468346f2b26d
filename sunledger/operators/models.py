"""Fit a regression to healthy inverters as an independent check of the physics model.

The two features, irradiation and irradiation times excess temperature, match the physics model,
so the ratio of their coefficients estimates the temperature coefficient. The regression is not
used in loss calculations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import day_of
from sunledger.functions.joins import attach
from sunledger.functions.regression import (
    NORMAL_EQUATION_COLUMNS,
    normal_equation_sums,
    solve_normal_equations,
)
from sunledger.operators.availability import INTERVAL_COLUMNS
from sunledger.operators.capacity import excess_temperature
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, PLANT_DAY_KEY
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings


def regression_features(settings: Settings = DEFAULTS) -> tuple[Column, Column]:
    return F.col("irradiation"), F.col("irradiation") * excess_temperature(settings)


def regression_prediction(settings: Settings = DEFAULTS) -> Column:
    x1, x2 = regression_features(settings)
    return F.col("b1") * x1 + F.col("b2") * x2


def gamma_estimate() -> Column:
    return F.try_divide("b2", "b1").alias("gamma_estimate")


def select_healthy_inverters(kpi_inverter: DataFrame) -> DataFrame:
    """Select the top half of each plant's inverters by PR rank, rounding up."""
    inverter_counts = kpi_inverter.groupBy(*PLANT_KEY).count()
    is_top_half = F.col("pr_rank") <= F.ceil(F.col("count") / 2)
    return (
        attach(kpi_inverter, inverter_counts, PLANT_KEY)
        .filter(is_top_half)
        .select(*INVERTER_KEY)
    )


def healthy_readings(power: DataFrame, kpi_inverter: DataFrame) -> DataFrame:
    """Return healthy inverters' intervals with positive AC power, for training and evaluation."""
    producing = power.filter(F.col("ac_power") > 0)
    healthy = producing.join(
        checkpoint(select_healthy_inverters(kpi_inverter)), INVERTER_KEY, "left_semi"
    )
    return healthy.select(*INTERVAL_COLUMNS, "expected_kw")


def power_model_fit(healthy: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit least-squares coefficients per plant. They are null if its temperature is constant."""
    fit_stats = healthy.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("n_rows"),
        *normal_equation_sums(*regression_features(settings), F.col("ac_power")),
    )
    b1, b2 = solve_normal_equations(*map(F.col, NORMAL_EQUATION_COLUMNS))
    coefficients = fit_stats.withColumns({"b1": b1, "b2": b2})
    return coefficients.select(*PLANT_KEY, "n_rows", "b1", "b2", gamma_estimate())


def _compute_daily_fit_stats(healthy: DataFrame, settings: Settings) -> DataFrame:
    """Compute sufficient statistics per plant-day to fit any subset of days without a rescan."""
    return healthy.groupBy(*PLANT_KEY, day_of()).agg(
        F.count("*").alias("n_readings"),
        *normal_equation_sums(*regression_features(settings), F.col("ac_power")),
    )


def _sample_test_days(daily_stats: DataFrame, settings: Settings) -> DataFrame:
    """Sample each plant's test days by seeded hash, so the split is independent of row order."""
    plant_window = Window.partitionBy(*PLANT_KEY)
    day_hash = F.md5(F.concat_ws(":", F.lit(settings.holdout_seed), *PLANT_DAY_KEY))
    n_days = F.count("*").over(plant_window)
    n_test_days = F.floor(F.round(n_days * settings.holdout_share, 9))
    is_test = F.row_number().over(plant_window.orderBy(day_hash)) <= n_test_days
    return daily_stats.withColumns(
        {"n_days": n_days, "n_test_days": n_test_days, "is_test": is_test}
    )


def holdout_days(healthy: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Split each plant's days into training and test days.

    Whole days are held out to avoid leakage, since same-day readings are highly correlated.
    """
    split_days = _sample_test_days(
        _compute_daily_fit_stats(healthy, settings), settings
    )
    return split_days.select(
        *PLANT_DAY_KEY, "n_readings", "n_days", "n_test_days", "is_test"
    )


def fit_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregates for mean absolute error (MAE), normalized MAE, bias and R2."""
    error = actual - predicted
    variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))
    return [
        F.avg(F.abs(error)).alias("mae_kw"),
        F.try_divide(F.avg(F.abs(error)), F.avg(actual)).alias("nmae"),
        F.avg(error).alias("bias_kw"),
        (1 - F.try_divide(F.avg(error * error), variance)).alias("r2"),
    ]


def model_validation(
    healthy: DataFrame,
    settings: Settings = DEFAULTS,
    test_days: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the physics and regression models on the same test days.

    The regression is trained on the remaining days. ``test_days`` (plant_id, day) overrides the
    random split. Plants without test days are omitted from the result.
    """
    daily_stats = _compute_daily_fit_stats(healthy, settings)
    if test_days is None:
        daily_stats = _sample_test_days(daily_stats, settings)
    else:
        test_flags = (
            test_days.select(*PLANT_DAY_KEY)
            .distinct()
            .withColumn("is_test", F.lit(True))
        )
        daily_stats = daily_stats.join(test_flags, PLANT_DAY_KEY, "left").fillna(
            False, "is_test"
        )

    plant_window = Window.partitionBy(*PLANT_KEY)
    is_training = ~F.col("is_test")
    b1, b2 = solve_normal_equations(
        *[
            F.sum(F.when(is_training, F.col(name))).over(plant_window)
            for name in NORMAL_EQUATION_COLUMNS
        ]
    )
    coefficients = (
        daily_stats.withColumns({"b1": b1, "b2": b2})
        .filter("is_test")
        .select(*PLANT_DAY_KEY, "b1", "b2")
    )
    coefficients = checkpoint(coefficients)

    def score_model(model_name: str, predicted: Column, gamma: Column) -> Column:
        return F.struct(
            F.lit(model_name).alias("model"),
            F.count("*").alias("n_test"),
            *fit_metrics(F.col("ac_power"), predicted),
            gamma.alias("gamma_estimate"),
        )

    model_scores = F.array(
        score_model("physics", F.col("expected_kw"), F.lit(settings.gamma)),
        score_model(
            "regression", regression_prediction(settings), F.max(gamma_estimate())
        ),
    )
    test_rows = attach(healthy.select("*", day_of()), coefficients, PLANT_DAY_KEY)
    test_dates = F.sort_array(F.collect_list("day")).cast("array<string>")
    test_day_summary = coefficients.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("n_test_days"),
        F.concat_ws(",", test_dates).alias("test_days"),
    )
    return (
        test_rows.groupBy(*PLANT_KEY)
        .agg(model_scores.alias("models"))
        .join(test_day_summary, PLANT_KEY)
        .select(*PLANT_KEY, F.inline("models"), "n_test_days", "test_days")
    )


def daily_cross_validation(
    healthy: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run leave-one-day-out cross-validation, computing all folds in two scans of the readings."""

    def sum_other_days(name: str) -> Column:
        # Sum the other days directly; subtracting this day from the total would lose precision.
        windows = [
            Window.partitionBy(*PLANT_KEY)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
            for order in (F.asc("day"), F.desc("day"))
        ]
        preceding_sum, following_sum = (
            F.coalesce(F.sum(name).over(window), F.lit(0)) for window in windows
        )
        return preceding_sum + following_sum

    training_stats = _compute_daily_fit_stats(healthy, settings).select(
        *PLANT_DAY_KEY,
        sum_other_days("n_readings").alias("n_train"),
        *[sum_other_days(name).alias(name) for name in NORMAL_EQUATION_COLUMNS],
    )
    b1, b2 = solve_normal_equations(*map(F.col, NORMAL_EQUATION_COLUMNS))
    folds = checkpoint(
        training_stats.select(*PLANT_DAY_KEY, "n_train", b1.alias("b1"), b2.alias("b2"))
    )

    actual = F.col("ac_power")
    return (
        attach(healthy.select("*", day_of()), folds, PLANT_DAY_KEY)
        .groupBy(*PLANT_DAY_KEY, "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.max("b1").alias("b1"),
            F.max("b2").alias("b2"),
            F.avg(F.abs(actual - regression_prediction(settings))).alias(
                "regression_mae_kw"
            ),
            F.avg(F.abs(actual - F.col("expected_kw"))).alias("physics_mae_kw"),
        )
    )
