"""Configurable assumptions and thresholds for the analysis."""

from dataclasses import dataclass, field, replace
from datetime import date, time, timedelta

from pyspark.sql import DataFrame

from sunledger.functions.clock import EMPTY_PERIOD, Grid, Period

_PARSERS = {
    int: int,
    float: float,
    date | None: date.fromisoformat,
    time: time.fromisoformat,
    timedelta: lambda hours: timedelta(hours=float(hours)),
}


@dataclass(frozen=True)
class Settings:
    """Configurable analysis thresholds. Irradiation is in kW per square metre."""

    grid: Grid = field(default_factory=Grid)
    # Inclusive date range to analyse. Defaults to the first and last days with readings.
    first_day: date | None = None
    last_day: date | None = None

    # Zero output above this irradiation is flagged as suspicious.
    good_sun: float = 0.2
    # An interval counts towards availability and losses above this irradiation.
    sunny: float = 0.1
    # Capacity is estimated from readings with at least this irradiation.
    strong_sun: float = 0.5

    # Relative change of module power per degree above the standard test temperature.
    gamma: float = -0.004
    standard_temperature: float = 25.0

    # Consecutive readings further apart than these thresholds are reported as a gap or a long gap.
    silence: timedelta = timedelta(hours=1)
    long_silence: timedelta = timedelta(days=1)
    # Streams that emit final results accept readings up to this late and quarantine later ones.
    allowed_lateness: timedelta = timedelta(hours=2)
    # A gap is plant-wide if the plant has no readings in more than this fraction of its slots.
    plant_wide_share: float = 0.999
    # Minimum fraction of expected readings for a day to count as complete.
    day_completeness: float = 0.9
    # Number of lowest-performing inverters per plant to list for maintenance.
    bottom_inverters: int = 5

    # Output within this margin of the plant's maximum is treated as inverter clipping.
    clipping_margin: float = 0.02
    # Underperformance is sustained if the index is below this value for this many consecutive days.
    low_performance_index: float = 0.9
    sustained_days: int = 3
    # Fraction of expected running energy attributed to model error rather than to a fault.
    underperformance_tolerance: float = 0.03

    # Fraction of each plant's days held out for testing, and the random seed for the split.
    holdout_share: float = 0.3
    holdout_seed: int = 42

    # Physically plausible range of AC/DC ratios for a working inverter.
    min_plausible_ratio: float = 0.95
    max_plausible_ratio: float = 0.99

    def __post_init__(self):
        if self.long_silence < self.silence:
            raise ValueError("long_silence must not be shorter than silence")
        if self.allowed_lateness < timedelta(0):
            raise ValueError("allowed_lateness must not be negative")
        if self.sustained_days < 1:
            raise ValueError("sustained_days must be at least 1")
        if self.first_day and self.last_day and self.first_day > self.last_day:
            raise ValueError("first_day must not be after last_day")

    def period(self, data_period: Period) -> Period:
        """Return the period in which readings are expected, using ``data_period`` for unset bounds."""
        if data_period == EMPTY_PERIOD and not (self.first_day and self.last_day):
            return EMPTY_PERIOD
        return Period(
            self.first_day or data_period.first_day,
            self.last_day or data_period.last_day,
        )

    def within_period(self, readings: DataFrame) -> DataFrame:
        if self.first_day is None and self.last_day is None:
            return readings
        unbounded = Period(date.min, date.max - timedelta(days=1))
        return readings.filter(self.period(unbounded).contains("date_time"))

    def with_text(self, name: str, raw_value: str) -> "Settings":
        """Return a copy with one setting parsed from a string, such as a CLI argument.

        Grid fields can be named directly. Dates are YYYY-MM-DD, times are HH:MM and
        durations are in hours.
        """
        target = self.grid if name in vars(self.grid) else self
        parser = _PARSERS.get(type(target).__annotations__.get(name))
        if parser is None:
            raise ValueError(f"There is no setting called {name!r}")
        updated = replace(target, **{name: parser(raw_value)})
        return updated if target is self else replace(self, grid=updated)


DEFAULTS = Settings()
