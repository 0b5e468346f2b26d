"""Valuation of energy shortfall at the market price in effect for each interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import asof_join, attach
from sunledger.functions.numeric import total
from sunledger.schemas import PLANT_KEY


def get_prices_as_of(timestamps: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the latest price as of each distinct ``date_time``; null before the first price.

    All plants share one market and time grid, so the result grows only with the time range.
    """
    market_key = F.lit("fleet").alias("market")
    valid_prices = prices.filter(F.col("eur_per_mwh").isNotNull()).select(
        "*", market_key
    )
    distinct_timestamps = timestamps.select("date_time", market_key).distinct()
    interval_prices = asof_join(
        distinct_timestamps, valid_prices, ["market"], "date_time", "valid_from"
    )
    return interval_prices.select("date_time", "eur_per_mwh")


def compute_loss_value_eur(
    expected_power: DataFrame, interval_prices: DataFrame
) -> DataFrame:
    """Sum the signed shortfall by plant and category, in kWh and in euros."""
    shortfall = F.col("shortfall_kwh")
    price = F.col("eur_per_mwh")
    return (
        attach(expected_power, interval_prices, ["date_time"], "left")
        .groupBy(*PLANT_KEY, "category")
        .agg(
            total(shortfall).alias("shortfall_kwh"),
            total(F.when(price.isNull(), shortfall)).alias("unpriced_kwh"),
            total(shortfall * price / 1000).alias("shortfall_eur"),
        )
    )
