"""Wall-clock timestamp arithmetic and the fixed-interval grid of device reporting slots.

Several of Spark's time functions convert a ``timestamp_ntz`` using the session time zone, which
shifts readings around daylight-saving transitions. The functions here avoid that conversion.
"""

from dataclasses import dataclass
from datetime import date, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.numeric import as_column

EPOCH = date(1970, 1, 1)
MINUTES_PER_DAY = 24 * 60
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE


def _midnight(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day}'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def _micros_since_midnight(value: time) -> int:
    return duration_to_micros(
        timedelta(hours=value.hour, minutes=value.minute, seconds=value.second)
    )


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch."""
    return F.call_function(
        "div", as_column(timestamp) - _midnight(EPOCH), _microsecond()
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. Inverse of ``to_micros``."""
    return _midnight(EPOCH) + _microsecond() * micros


def day_of(timestamp: Column | str = "date_time") -> Column:
    """Cast a timestamp to a date, aliased as ``day``."""
    return as_column(timestamp).cast("date").alias("day")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    micros = to_micros(timestamp)
    return from_micros(micros - F.pmod(micros, 60 * MICROS_PER_MINUTE))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def gap_exceeds(start: Column | str, end: Column | str, limit: timedelta) -> Column:
    """Check whether ``end - start`` strictly exceeds ``limit``, at microsecond precision."""
    return as_column(end) - as_column(start) > F.lit(limit)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``."""

    first_day: date
    last_day: date

    @property
    def days(self) -> list[date]:
        n_days = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(days=offset) for offset in range(n_days)]

    def contains(self, timestamp: Column | str) -> Column:
        start = _midnight(self.first_day)
        end = _midnight(self.last_day + timedelta(days=1))
        return (as_column(timestamp) >= start) & (as_column(timestamp) < end)

    @classmethod
    def of(cls, readings: DataFrame) -> "Period":
        """Return the date range of ``date_time``, or an empty period if there are no rows."""
        first, last = readings.agg(
            day_of(F.min("date_time")), day_of(F.max("date_time"))
        ).first()
        return cls(first, last) if first else EMPTY_PERIOD


EMPTY_PERIOD = Period(EPOCH, EPOCH - timedelta(days=1))


@dataclass(frozen=True)
class Grid:
    """Fixed-interval reporting slots, indexed from the epoch, with a daily daylight window."""

    slot_minutes: int = 15
    daylight_start: time = time(6, 0)
    daylight_end: time = time(18, 30)

    def __post_init__(self):
        if self.slot_minutes <= 0 or MINUTES_PER_DAY % self.slot_minutes:
            raise ValueError("slot_minutes must divide a day into whole slots")
        if self.daylight_start > self.daylight_end:
            raise ValueError("daylight must start before it ends")

    @property
    def slot_hours(self) -> float:
        return self.slot_minutes / 60

    @property
    def slots_per_day(self) -> int:
        return MINUTES_PER_DAY // self.slot_minutes

    @property
    def slot_micros(self) -> int:
        return self.slot_minutes * MICROS_PER_MINUTE

    def slots_in(self, period: Period) -> range:
        """Return the range of slot indices in a period."""
        first = (period.first_day - EPOCH).days
        last = (period.last_day - EPOCH).days
        return range(first * self.slots_per_day, (last + 1) * self.slots_per_day)

    def slot_at(self, micros: Column) -> Column:
        """Return the latest slot at or before a ``to_micros`` value."""
        return _floor_div(micros, self.slot_micros)

    def slot_before(self, micros: Column) -> Column:
        """Return the latest slot strictly before a ``to_micros`` value."""
        return self.slot_at(micros - 1)

    def slot_after(self, micros: Column) -> Column:
        """Return the earliest slot strictly after a ``to_micros`` value."""
        return self.slot_at(micros) + 1

    def next_due(self, timestamp: str) -> Column:
        """Return the time of the earliest slot strictly after ``timestamp``.

        This is much cheaper per row than ``to_micros``, but Spark allows only one time window per
        ``select`` and drops rows with a null timestamp.
        """
        return F.window(timestamp, f"{self.slot_minutes} minutes")["end"]

    def time_of(self, slot: Column | str) -> Column:
        return from_micros(as_column(slot).cast("long") * self.slot_micros)

    def is_on_grid(self, timestamp: Column | str) -> Column:
        return to_micros(timestamp) % self.slot_micros == 0

    def is_daylight(self, timestamp: Column | str) -> Column:
        """Check whether the time of day is within the daylight window, bounds inclusive."""
        return F.pmod(to_micros(timestamp), MICROS_PER_DAY).between(
            _micros_since_midnight(self.daylight_start),
            _micros_since_midnight(self.daylight_end),
        )

    def daylight_slots(self, first: Column, last: Column) -> Column:
        """Count daylight slots from ``first`` to ``last`` inclusive, without materializing them."""
        daylight_offset = -(
            -_micros_since_midnight(self.daylight_start) // self.slot_micros
        )
        per_day = (
            _micros_since_midnight(self.daylight_end) // self.slot_micros
            - daylight_offset
            + 1
        )

        def count_before(slot: Column) -> Column:
            elapsed = F.greatest(
                F.pmod(slot, self.slots_per_day) - daylight_offset, F.lit(0)
            )
            return _floor_div(slot, self.slots_per_day) * per_day + F.least(
                elapsed, F.lit(per_day)
            )

        return count_before(last + 1) - count_before(first)

    def cut_into_days(self, intervals: DataFrame) -> DataFrame:
        """Split each ``first_slot`` to ``last_slot`` interval by day, adding its ``midnight`` slot."""
        first = F.col("first_slot")
        last = F.col("last_slot")
        per_day = self.slots_per_day
        midnights = F.sequence(
            first - F.pmod(first, per_day), last, F.lit(per_day).cast("long")
        )
        midnight = F.col("midnight")
        bounds = {
            "first_slot": F.greatest(first, midnight),
            "last_slot": F.least(last, midnight + (per_day - 1)),
        }
        return intervals.withColumn("midnight", F.explode(midnights)).withColumns(
            bounds
        )

    def expand(self, intervals: DataFrame) -> DataFrame:
        """Explode to one row per slot from ``first_slot`` to ``last_slot``, with its ``date_time``.

        Intervals are split by day first, so that long ones don't build large arrays.
        """
        return (
            self.cut_into_days(intervals)
            .withColumn("_slot", F.explode(F.sequence("first_slot", "last_slot")))
            .withColumn("date_time", self.time_of("_slot"))
            .drop("first_slot", "last_slot", "midnight", "_slot")
        )
