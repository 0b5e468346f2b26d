"""Pure-Python reference implementation of the CSV loading rules, used to test the Spark loader."""

import csv
import math
import re
from dataclasses import dataclass, field
from datetime import datetime

from sunledger.schemas import GENERATION, WEATHER

TABLES = {"generation": GENERATION, "weather": WEATHER}


@dataclass
class LoadResult:
    faults: list[tuple] = field(default_factory=list)
    report: list[tuple] = field(default_factory=list)
    rows: dict[str, list[tuple]] = field(
        default_factory=lambda: {name: [] for name in TABLES}
    )


def _parse_timestamp(text: str, time_format: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, time_format)
    except ValueError:
        return None
    return parsed if parsed.strftime(time_format) == text else None


def _is_number(text: str) -> bool:
    try:
        return set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
    except ValueError:
        return False


def _parse_line(
    line: str, header: list[str], target_table: str, time_format: str
) -> str | tuple:
    """Return the parsed row, or a fault code if the line is invalid."""
    table = TABLES[target_table]
    fields = next(csv.reader([line]))
    if (
        not header
        or len(set(header)) < len(header)
        or not set(header) <= set(table.columns)
    ):
        return "bad_header"
    if len(fields) > len(header):
        return "extra_fields"
    non_null_fields = {
        n: f
        for n, f in zip(header, fields)
        if f not in ("", "NA", "N/A", "NaN", "NULL")
    }
    date_time, plant_id, source_key, *numbers = (
        non_null_fields.get(name) for name in table.columns
    )
    if None in (date_time, plant_id, source_key):
        return "null_key"
    if _parse_timestamp(date_time, time_format) is None:
        return "bad_time"
    is_int64 = (
        re.fullmatch(r"[+-]?[0-9]+", plant_id) and -(2**63) <= int(plant_id) < 2**63
    )
    if not is_int64 or not all(text is None or _is_number(text) for text in numbers):
        return "bad_number"
    if len(source_key) > 15:
        return "key_too_long"
    return (
        _parse_timestamp(date_time, time_format),
        int(plant_id),
        source_key,
        *[text and float(text) for text in numbers],
    )


def compute_expected_load(manifest: list[tuple], lines: list[tuple]) -> LoadResult:
    """Return the expected result of loading the ``source_files`` and ``source_lines`` rows."""
    result, seen_keys = LoadResult(), set()
    for file_id, name, target_table, time_format in sorted(manifest):
        file_lines = {
            line_no: text
            for line_file_id, line_no, text in lines
            if line_file_id == file_id
        }
        header = next(csv.reader([file_lines.pop(1, "").lower()]))
        rows, faults = {}, []
        for line_no in sorted(line_no for line_no, text in file_lines.items() if text):
            row = _parse_line(file_lines[line_no], header, target_table, time_format)
            if isinstance(row, str):
                faults.append((file_id, line_no, row))
            elif (key := row[: len(TABLES[target_table].key)]) in rows:
                faults.append((file_id, line_no, "duplicate_key"))
            else:
                rows[key] = (*row, file_id)
        status = (
            "faulty" if faults else "overlap" if seen_keys & rows.keys() else "loaded"
        )
        if not faults:
            seen_keys |= rows.keys()
        loaded_rows = list(rows.values()) if status == "loaded" else []
        result.faults += faults
        result.rows[target_table] += loaded_rows
        n_lines = len(rows) + len(faults)
        result.report.append(
            (
                file_id,
                name,
                target_table,
                n_lines,
                len(faults),
                status,
                len(loaded_rows),
            )
        )
    return result
