"""Keys and schemas of the input tables.

Timestamps are timezone-naive local times. Power is in kW, energy in kWh, temperature in degrees
Celsius and irradiation in kW per square metre.
"""

from dataclasses import dataclass

PLANT_KEY = ["plant_id"]
PLANT_DAY_KEY = ["plant_id", "day"]
PLANT_TIME_KEY = ["plant_id", "date_time"]

# source_key is not unique across plants, so inverters need a composite key.
INVERTER_KEY = ["plant_id", "source_key"]
INVERTER_DAY_KEY = ["plant_id", "source_key", "day"]
READING_KEY = ["plant_id", "source_key", "date_time"]

REQUIRED_COLUMNS = ["date_time", "plant_id", "source_key"]
MAX_LABEL_LENGTH = 15


@dataclass(frozen=True)
class TelemetryTable:
    """A raw table of readings: the three required columns followed by nullable measurements."""

    name: str
    key: list[str]
    measurements: list[str]

    @property
    def columns(self) -> list[str]:
        return REQUIRED_COLUMNS + self.measurements

    @property
    def schema(self) -> str:
        measurements_ddl = ", ".join(f"{name} double" for name in self.measurements)
        return f"date_time timestamp_ntz, plant_id bigint, source_key string, {measurements_ddl}"


GENERATION = TelemetryTable(
    "generation", READING_KEY, ["dc_power", "ac_power", "daily_yield", "total_yield"]
)
WEATHER = TelemetryTable(
    "weather",
    PLANT_TIME_KEY,
    ["ambient_temperature", "module_temperature", "irradiation"],
)
TELEMETRY_TABLES = [GENERATION, WEATHER]

INPUT_SCHEMAS = {
    "generation": GENERATION.schema,
    "weather": WEATHER.schema,
    "dc_scale_factors": "plant_id bigint, scale_factor double",
    "generation_feed": f"message_id bigint, received_at timestamp_ntz, {GENERATION.schema}",
    "power_prices": "valid_from timestamp_ntz, eur_per_mwh double",
    "source_files": "file_id bigint, file_name string, target_table string, time_format string",
    "source_lines": "file_id bigint, line_no bigint, line_text string",
}

# Key columns of the tables that jobs upsert into by appending new row versions.
UPSERT_KEYS = {
    "daily_energy": INVERTER_DAY_KEY,
    "live_daily_energy": INVERTER_DAY_KEY,
    "hourly_performance": [*PLANT_KEY, "hour_start"],
    "latest_readings": READING_KEY,
    "quality_alerts_parked": READING_KEY,
    "counter_faults": READING_KEY,
    "silence_alerts": [*INVERTER_KEY, "resumed_at"],
    "underperformance_alerts": [*INVERTER_KEY, "period_start"],
}
