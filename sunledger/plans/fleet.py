"""A fleet's raw telemetry and the tables lazily derived from it."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.concurrency import locked_cached_property, run_concurrently
from sunledger.functions.clock import Period
from sunledger.functions.series import Extent
from sunledger.operators import (
    availability,
    capacity,
    cleaning,
    gaps,
    kpis,
    losses,
    models,
)
from sunledger.operators.audits import Evidence
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, TELEMETRY_TABLES
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.inputs import has_input, read_input

log = logging.getLogger(__name__)

RAW_TABLES = ["generation", "weather", "dc_scale_factors"]
# These intermediates exist only because they are cheaper than the full table, which can replace them.
INTERMEDIATE_TABLES = {
    "data_gaps": ["gap_events"],
    "kpi_inverter": ["inverter_kpis", "inverter_yields", "pr_ranks"],
}


@dataclass
class Fleet:
    """Lazily derives tables from the raw tables, computing only the required dependencies.

    Results shared by several steps are checkpointed on first use. To persist tables across
    sessions, run the jobs in ``plans.stages``.
    """

    generation: DataFrame
    weather: DataFrame
    scale_factors: DataFrame
    settings: Settings = DEFAULTS

    def __post_init__(self) -> None:
        self.generation = self.settings.within_period(self.generation)
        self.weather = self.settings.within_period(self.weather)
        self._stored: set[str] = set()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Fleet":
        """Load a fleet from ``data_dir``. DC power is not corrected if scale factors are absent."""
        generation, weather = (
            read_input(spark, data_dir, t.name) for t in TELEMETRY_TABLES
        )
        if has_input(spark, data_dir, "dc_scale_factors"):
            scale_factors = read_input(spark, data_dir, "dc_scale_factors")
        else:
            log.warning(
                "%s has no dc_scale_factors, so DC power is taken as reported", data_dir
            )
            scale_factors = generation.limit(0).select(
                *PLANT_KEY, F.lit(1.0).alias("scale_factor")
            )
        return cls(generation, weather, scale_factors, settings)

    def reuse(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for a derived table and its intermediates instead of computing them."""
        self._stored.add(name)
        for table_name in (name, *INTERMEDIATE_TABLES.get(name, [])):
            setattr(self, table_name, df)

    def together(self, *names: str) -> list[DataFrame]:
        """Return the named tables, computing the checkpoints they depend on concurrently."""
        return run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in names]
        )

    @property
    def spark(self) -> SparkSession:
        return self.generation.sparkSession

    @locked_cached_property
    def evidence(self) -> Evidence:
        """The input to every audit in ``operators.audits``."""
        return Evidence(
            self.generation, self.weather, self.scale_factors, self.settings
        )

    @locked_cached_property
    def extent(self) -> Extent:
        return Extent.of(self.generation, INVERTER_KEY)

    @property
    def period(self) -> Period:
        """The date range in which readings are expected: as configured, or the full data range."""
        return self.settings.period(self.extent.period)

    @locked_cached_property
    def generation_clean(self) -> DataFrame:
        """All readings with weather data, corrections and quality flags."""
        return cleaning.generation_clean(
            self.generation, self.weather, self.scale_factors, self.settings
        )

    @locked_cached_property
    def data_gaps(self) -> DataFrame:
        """One row per run of consecutive missing slots, with its scope and classification."""
        return gaps.data_gaps(self.generation, self.settings)

    @locked_cached_property
    def gap_events(self) -> DataFrame:
        """``data_gaps`` without the scope, which avoids an extra scan of the readings."""
        return gaps.gap_events(
            self.generation, self.period, self.settings, self.extent.may_flood
        )

    @locked_cached_property
    def sunny_readings(self) -> DataFrame:
        """Readings in sunny intervals, shared by the capacity, availability and loss steps."""
        return self._readings_in(availability.is_sunny(self.settings))

    def _readings_in(self, weather_filter: Column) -> DataFrame:
        """Return the readings whose weather matches ``weather_filter``, for use by several steps.

        If the weather can be broadcast, repeating the join in each step is cheapest. Otherwise
        every join would shuffle all readings, so it runs once and the result is checkpointed.
        """
        columns = [*availability.INTERVAL_COLUMNS, "dc_power", "is_clean"]
        if "generation_clean" in self._stored:
            return self.generation_clean.filter(weather_filter).select(*columns)
        filtered_weather = self.weather.filter(weather_filter)
        readings = (
            cleaning.join_weather_subset(
                self.generation, filtered_weather, self.settings
            )
            .transform(cleaning.flag_quality, self.settings)
            .select(*columns)
        )
        return (
            readings
            if cleaning.can_broadcast_weather(filtered_weather)
            else checkpoint(readings)
        )

    @locked_cached_property
    def sunny_outages(self) -> DataFrame:
        events = self.gap_events
        # A non-broadcast join counts its keys first, so checkpoint to avoid computing gaps twice.
        if self._stored.isdisjoint(["gap_events", "data_gaps"]):
            events = checkpoint(
                events.filter(F.col("classification") == gaps.POSSIBLE_OUTAGE)
            )
        return checkpoint(
            availability.sunny_outages(events, self.weather, self.settings)
        )

    @locked_cached_property
    def sunny_intervals(self) -> DataFrame:
        """Sunny readings, plus zero-filled rows for the sunny slots of possible outages."""
        readings, outages = self.together("sunny_readings", "sunny_outages")
        return availability.sunny_intervals(readings, outages, self.settings)

    @locked_cached_property
    def own_capacity(self) -> DataFrame:
        if self.settings.strong_sun > self.settings.sunny:
            readings = self.sunny_readings
        else:
            readings = self._readings_in(capacity.is_strong_sun(self.settings))
        capacities = capacity.own_capacity(
            readings, self.settings, self.extent.may_flood
        )
        return checkpoint(self._corrected(capacities, "capacity_own_kwp"))

    @locked_cached_property
    def plant_capacity(self) -> DataFrame:
        return capacity.plant_capacity(self.own_capacity)

    @locked_cached_property
    def inverter_capacity(self) -> DataFrame:
        """Each inverter's own capacity joined with the plant-level capacity."""
        return capacity.inverter_capacity(self.own_capacity, self.plant_capacity)

    @locked_cached_property
    def daily_output(self) -> DataFrame:
        readings = (
            self.generation_clean
            if "generation_clean" in self._stored
            else self.generation
        )
        return self._corrected(
            kpis.daily_output(readings, self.settings), "converted_dc"
        )

    @locked_cached_property
    def inverter_days(self) -> DataFrame:
        """Output and insolation per inverter and day."""
        insolation = kpis.compute_daily_insolation(self.weather, self.settings)
        return checkpoint(
            kpis.inverter_days(self.daily_output, insolation, self.settings)
        )

    @locked_cached_property
    def daily_availability(self) -> DataFrame:
        return checkpoint(availability.daily_availability(self.sunny_intervals))

    @locked_cached_property
    def kpi_daily(self) -> DataFrame:
        """KPIs per inverter and day."""
        input_dfs = self.together(
            "inverter_days", "daily_availability", "plant_capacity"
        )
        return kpis.kpi_daily(*input_dfs, self.settings)

    @locked_cached_property
    def inverter_yields(self) -> DataFrame:
        """The ``kpi_inverter`` columns that need no gap detection. The models use only these."""
        inverter_days, capacities = self.together("inverter_days", "inverter_capacity")
        return kpis.inverter_yields(inverter_days, capacities)

    @locked_cached_property
    def inverter_kpis(self) -> DataFrame:
        """``kpi_inverter`` without the ranks."""
        yields, daily_availability = self.together(
            "inverter_yields", "daily_availability"
        )
        return kpis.inverter_kpis(
            yields, self.inverter_days, daily_availability, self.settings
        )

    @locked_cached_property
    def kpi_inverter(self) -> DataFrame:
        """Whole-period KPIs per inverter, ranked within the plant."""
        return kpis.rank_inverters(checkpoint(self.inverter_kpis), self.settings)

    @locked_cached_property
    def kpi_plant(self) -> DataFrame:
        """Whole-period KPIs per plant."""
        return kpis.kpi_plant(self.inverter_kpis)

    @locked_cached_property
    def plant_constants(self) -> DataFrame:
        """The physics model's capacity and efficiency for each plant."""
        return checkpoint(kpis.kpi_plant(self.inverter_yields, losses.MODEL_CONSTANTS))

    @locked_cached_property
    def plant_peaks(self) -> DataFrame:
        return checkpoint(losses.plant_peaks(self.sunny_readings, self.settings))

    @locked_cached_property
    def plant_models(self) -> DataFrame:
        """``plant_constants`` and the peak output at which each plant clips."""
        yields, peaks = self.together("inverter_yields", "plant_peaks")
        constants = kpis.kpi_plant(yields, losses.MODEL_CONSTANTS)
        return checkpoint(losses.plant_models(constants, peaks))

    @locked_cached_property
    def modelled_readings(self) -> DataFrame:
        """``expected_power`` for reported readings only, without the category."""
        constants = self.plant_constants
        return losses.with_expected_kw(self.sunny_readings, constants, self.settings)

    @locked_cached_property
    def modelled_intervals(self) -> DataFrame:
        """``expected_power`` without the category, which avoids the scan for peak output."""
        intervals, constants = self.together("sunny_intervals", "plant_constants")
        return losses.with_expected_kw(intervals, constants, self.settings)

    @locked_cached_property
    def expected_power(self) -> DataFrame:
        """Expected power, shortfall and category of every sunny interval."""
        intervals, plant_models = self.together("sunny_intervals", "plant_models")
        return losses.expected_power(intervals, plant_models, self.settings)

    @locked_cached_property
    def daily_losses(self) -> DataFrame:
        return checkpoint(losses.daily_losses(self.expected_power, self.settings))

    @locked_cached_property
    def expected_daily(self) -> DataFrame:
        """Losses by cause per inverter and day."""
        return losses.expected_daily(self.daily_losses, self.settings)

    @locked_cached_property
    def expected_inverter(self) -> DataFrame:
        """Whole-period losses by cause per inverter."""
        return losses.expected_inverter(self.expected_daily, self.settings)

    @locked_cached_property
    def pr_ranks(self) -> DataFrame:
        """Only the PR and its rank from ``kpi_inverter``, which avoids gap detection."""
        return kpis.with_pr_rank(
            checkpoint(self.inverter_yields.select(*INVERTER_KEY, "pr"))
        )

    @locked_cached_property
    def healthy_readings(self) -> DataFrame:
        """Readings with positive output from the top half of each plant's inverters by PR."""
        return models.healthy_readings(*self.together("modelled_readings", "pr_ranks"))

    @locked_cached_property
    def model_validation(self) -> DataFrame:
        """Evaluation metrics for the physics and regression models on held-out days."""
        return models.model_validation(self.healthy_readings, self.settings)

    def _corrected(self, aggregated_df: DataFrame, column: str) -> DataFrame:
        """Apply the DC correction after aggregation to avoid a join on the raw readings."""
        if "generation_clean" in self._stored:
            return aggregated_df
        return cleaning.rescale_dc(aggregated_df, self.scale_factors, column).select(
            *aggregated_df.columns
        )
