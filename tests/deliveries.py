"""Synthetic CSV deliveries for tests. The invalid data is intentional."""

from pathlib import Path

from sunledger.schemas import INPUT_SCHEMAS
from tests.frames import make_df

ISO = "%Y-%m-%d %H:%M:%S"
DAY_FIRST = "%d-%m-%Y %H:%M"
HEADER = "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER,AC_POWER,DAILY_YIELD,TOTAL_YIELD"
KEYS = "plant_id,date_time,source_key"


def make_csv_lines(*hours: int) -> list[str]:
    return [
        HEADER,
        *[f"2025-04-01 {hour:02d}:00:00,7,a,{hour},1.5,2,3" for hour in hours],
    ]


# Each entry is (name, target table, time format, lines). The list index is the file ID.
FILES = [
    ("first.csv", "generation", ISO, make_csv_lines(1, 2)),
    ("overlaps the first.csv", "generation", ISO, make_csv_lines(2, 3)),
    ("overlaps a refused file.csv", "generation", ISO, make_csv_lines(3, 4)),
    ("repeats a key.csv", "generation", ISO, make_csv_lines(6, 7, 6)),
    ("mended 100%+.csv", "generation", ISO, make_csv_lines(6, 7)),
    (
        "same key, other format.csv",
        "generation",
        DAY_FIRST,
        [HEADER, "01-04-2025 07:00,+07,a"],
    ),
    ("empty.csv", "generation", ISO, []),
    ("header only.csv", "weather", ISO, ["NONSENSE"]),
    (
        "Südfeld [2].csv",
        "generation",
        DAY_FIRST,
        [
            '"Source_Key","Ac_Power",plant_id,"Date_Time"',
            '"x,""y"" ","1e3",-9223372036854775808,"30-03-2025 02:15"',
            "",
            "üüüüüüüüüüüüüüü,N/A,7,01-04-2025 01:00",
            "A,.5,7,01-04-2025 01:00",
        ],
    ),
    ("sun.csv", "weather", ISO, [f"{KEYS},irradiation", "7,2025-04-01 01:00:00,a,-1"]),
    ("other sensor.csv", "weather", ISO, [KEYS, "7,2025-04-01 01:00:00,b"]),
    ("wrong table.csv", "weather", ISO, make_csv_lines(9)),
    (
        "repeated column.csv",
        "generation",
        ISO,
        [f"{HEADER},ac_power", *make_csv_lines(9)[1:]],
    ),
    ("blank header.csv", "generation", ISO, ["", *make_csv_lines(9)]),
]


def build_source_rows(files) -> tuple[list[tuple], list[tuple]]:
    """Build the ``source_files`` and ``source_lines`` rows for the given files."""
    manifest = [(file_id, *file[:3]) for file_id, file in enumerate(files)]
    lines = [
        (file_id, line_no, text)
        for file_id, file in enumerate(files)
        for line_no, text in enumerate(file[3], start=1)
    ]
    return manifest, lines


def make_manifest_df(spark, files):
    return make_df(spark, INPUT_SCHEMAS["source_files"], build_source_rows(files)[0])


def write_landing_files(folder: Path, files, line_ending: str = "\n") -> str:
    folder.mkdir(exist_ok=True)
    for name, _, _, lines in files:
        (folder / name).write_bytes(line_ending.join(lines).encode())
    return str(folder)
