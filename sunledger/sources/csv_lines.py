"""Parse CSV lines into typed readings, with an error reason for each invalid line.

Line 1 of a file is its header. Fields map to columns by name, regardless of order and case. Fields
may be double-quoted and are never trimmed.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.numeric import holds
from sunledger.operators.constraints import label_is_too_long
from sunledger.schemas import (
    GENERATION,
    REQUIRED_COLUMNS,
    TELEMETRY_TABLES,
    TelemetryTable,
)
from sunledger.scratch import checkpoint

# Strings that data loggers use for null values.
NULL_MARKERS = ["", "NA", "N/A", "NaN", "NULL"]

# Possessive quantifiers prevent a regex stack overflow on long fields.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Supported strftime directives, all zero-padded, in ISO 8601 order.
DATE_DIRECTIVES = ["%Y", "%m", "%d"]
CLOCK_DIRECTIVES = ["%H", "%M", "%S"]
DIRECTIVES = DATE_DIRECTIVES + CLOCK_DIRECTIVES

# Lines of both tables are parsed together, so measurement columns are named by position.
VALUE_COLUMNS = [
    f"value_{n}"
    for n in range(max(len(table.measurements) for table in TELEMETRY_TABLES))
]
COLUMNS = REQUIRED_COLUMNS + VALUE_COLUMNS

# Composite key that identifies rows across both tables.
LOAD_KEY = ["target_table", "plant_id", "date_time", "device"]


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)


def unless_null_marker(field: Column) -> Column:
    return F.when(~F.array_contains(F.lit(NULL_MARKERS), field), field)


def time_layout(time_format: Column) -> Column:
    """Return a format's zero-filled template and component start positions for ``parse_time``."""
    fixed_width_format = F.replace(time_format, F.lit("%Y"), F.lit("%Y00"))
    # Components missing from the format, such as seconds, are read from zeros appended to the text.
    starts = [
        F.instr(F.concat(fixed_width_format, F.lit(directive)), directive)
        for directive in DIRECTIVES
    ]
    template = F.regexp_replace(fixed_width_format, "|".join(DIRECTIVES), "00")
    return F.struct(template.alias("shape"), F.array(*starts).alias("starts"))


def parse_time(text: Column, layout: Column) -> Column:
    """Parse ``text`` as timestamp_ntz, or return null unless it is valid and matches ``layout``."""
    padded = F.concat(text, F.lit("00"))

    def extract_part(directive: str) -> Column:
        start = layout["starts"][DIRECTIVES.index(directive)]
        return F.substring(padded, start, 4 if directive == "%Y" else 2)

    date_str = F.concat_ws("-", *map(extract_part, DATE_DIRECTIVES))
    time_str = F.concat_ws(":", *map(extract_part, CLOCK_DIRECTIVES))
    matches_format = F.translate(text, "123456789", "000000000") == layout["shape"]
    parsed = F.concat_ws(" ", date_str, time_str).try_cast("timestamp_ntz")
    return F.when(matches_format & (extract_part("%Y") >= "0001"), parsed)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is not a finite decimal number."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def device_key() -> Column:
    """Return the device part of ``LOAD_KEY``: empty for weather, which is keyed by plant and time."""
    return F.when(
        F.col("target_table") == GENERATION.name, F.col("source_key")
    ).otherwise("")


def table_columns(table: TelemetryTable) -> list[Column]:
    """Alias the ``parse_lines`` output columns to the column names of ``table``."""
    return [
        F.col(parsed_name).alias(name)
        for parsed_name, name in zip(COLUMNS, table.columns)
    ]


def with_file_layouts(manifest: DataFrame) -> DataFrame:
    """Add header validity, column positions and time layout to a manifest with a ``header`` column."""
    header_names = F.transform(
        split_fields(F.col("header")),
        lambda name: F.translate(name, ascii_uppercase, ascii_lowercase),
    )
    expected_names = F.coalesce(
        *[
            F.when(F.col("target_table") == t.name, F.lit(t.columns))
            for t in TELEMETRY_TABLES
        ]
    )
    # The intersection drops both unknown and duplicate column names.
    is_valid = F.size(F.array_intersect(header_names, expected_names)) == F.array_size(
        header_names
    )
    positions = F.transform(
        expected_names,
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    return manifest.select(
        "*",
        holds(is_valid).alias("header_is_usable"),
        F.array_size(header_names).alias("n_names"),
        positions.alias("places"),
        time_layout(F.col("time_format")).alias("time_layout"),
    )


def parse_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Apply ``parse_text`` to (file_id, line_no, line_text) rows, skipping headers and empty lines."""
    headers = lines.filter("line_no = 1").select(
        "file_id", F.col("line_text").alias("header")
    )
    layouts = checkpoint(with_file_layouts(manifest.join(headers, "file_id", "left")))
    data_lines = lines.filter("line_no != 1 AND line_text != ''")
    return parse_text(
        attach(data_lines, layouts, ["file_id"], spread_by="line_no"), "line_no"
    )


def parse_text(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each ``line_text`` into key columns, ``VALUE_COLUMNS`` and ``fault``.

    Requires the columns added by ``with_file_layouts``. Duplicate keys span multiple lines, so the
    caller must check for them. Spark generates a single method for all the per-column expressions,
    which the JVM JIT-compiles only if it is under 8,000 bytes.
    """
    text_cols = {name: F.col(f"{name}_text") for name in COLUMNS}
    fields = [F.get("fields", F.get("places", index)) for index in range(len(COLUMNS))]

    def to_text_columns(values: Iterable[Column]) -> dict[str, Column]:
        return {f"{name}_text": value for name, value in zip(COLUMNS, values)}

    parsed_cols = {
        "date_time": parse_time(text_cols["date_time"], F.col("time_layout")),
        "plant_id": F.when(
            text_cols["plant_id"].rlike(INTEGER_PATTERN),
            text_cols["plant_id"].try_cast("long"),
        ),
        "source_key": text_cols["source_key"],
    } | {name: parse_number(text_cols[name]) for name in VALUE_COLUMNS}
    parse_failures = [
        text_cols[name].isNotNull() & F.col(name).isNull()
        for name in ["plant_id", *VALUE_COLUMNS]
    ]
    fault = (
        F.when(~F.col("header_is_usable"), "bad_header")
        .when(F.size("fields") > F.col("n_names"), "extra_fields")
        .when(
            reduce(or_, [text_cols[name].isNull() for name in REQUIRED_COLUMNS]),
            "null_key",
        )
        .when(F.col("date_time").isNull(), "bad_time")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(label_is_too_long(), "key_too_long")
    )
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(to_text_columns(fields))
        .withColumns(to_text_columns(map(unless_null_marker, text_cols.values())))
        .withColumns(parsed_cols)
        .withColumns({"device": device_key(), "fault": fault})
        .select(
            "file_id",
            *passthrough_cols,
            "target_table",
            "device",
            *parsed_cols,
            "fault",
        )
    )
