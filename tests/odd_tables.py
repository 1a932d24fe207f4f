"""Edge-case test tables. All values, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from civitally.sources.datasets import DATASETS
from tests.helpers import INF, NAN, to_arrow_table, body

TYPES = [
    None,
    "",
    "Noise",
    "NOISE",
    "noise ",
    "Illegal Parking",
    "Шум",
    'a "b"\n',
    "🚧",
    "～",
]
DESCRIPTORS = [None, "", "Music", "Hydrant", "é" * 100]
LONG_LABELS = ["x" * 100 + "  ", "x" * 100 + "\t", "🚧" * 101, " " * 150]
TIMES = [
    None,
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 5),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29),
    datetime(2024, 6, 30),
    datetime(2025, 5, 24),
    datetime(2025, 5, 30, 23, 59, 59, 999_999),
    datetime(2025, 5, 31),
    datetime(2025, 7, 1),
]
COORDINATES = [None, NAN, INF, -INF, 0.0, -0.0, 90.0, -90.0, 180.0, -180.5, 1e300]
BAD_KEYS = [
    None,
    "",
    "12.0",
    "1e3",
    "７",
    "7\n",
    " +0007 ",
    "-3",
    "9223372036854775808",
]
BAD_TIMES = [
    None,
    "2025-02-30",
    "2025-05-05T24:00:00",
    " 2025-05-31 ",
    "2025-05-05T01:00:00Z",
]
BAD_COORDINATES = [None, "NaN", "1e999", "41,5", "1.5d", " .5 ", "5.", "-0", "95"]


def _square(south: float, west: float, side: float) -> list[tuple]:
    return [
        (south, west),
        (south, west + side),
        (south + side, west + side),
        (south + side, west),
    ]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table. A third of the complaints share a location, key or timestamp."""
    rng = random.Random(seed)

    def maybe_replace(edge_cases: list, value):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def make_typed_row(key: int) -> tuple:
        if rng.random() < 1 / 3:
            created = datetime(2025, 5, 29) + timedelta(minutes=30 * rng.randrange(140))
            point = 41.1875, -38.28125
        else:
            created = datetime(2024, 1, 1) + timedelta(
                seconds=rng.randrange(517 * 86_400)
            )
            point = round(rng.uniform(40.98, 41.4), 8), round(
                rng.uniform(-38.52, -37.98), 8
            )
        labels = rng.choice(TYPES), rng.choice(DESCRIPTORS)
        return (
            key,
            maybe_replace(TIMES, created),
            *labels,
            *(maybe_replace(COORDINATES, x) for x in point),
        )

    def to_raw_row(row: tuple) -> tuple:
        key, created, complaint_type, descriptor, *point = row
        return (
            maybe_replace(BAD_KEYS, str(key)),
            maybe_replace(BAD_TIMES, created and created.isoformat()),
            maybe_replace(LONG_LABELS, complaint_type),
            maybe_replace(LONG_LABELS, descriptor),
            *(
                maybe_replace(BAD_COORDINATES, None if x is None else repr(x))
                for x in point
            ),
        )

    def pick_load_date(row: tuple) -> date:
        day = max((row[1] or datetime(2025, 1, 1)).date(), date(2024, 12, 1))
        return day + timedelta(days=rng.choice([-1, 1, 1, 1, 20]))

    existing_rows = [make_typed_row(key) for key in (*range(-3, 400), 2**63 - 1)]
    new_rows = [make_typed_row(key) for key in range(400, 600)]
    hot_key_rows = [make_typed_row(450) for _ in range(300)]
    source_rows = rng.sample(existing_rows + new_rows + hot_key_rows, 900)
    loaded_rows = (
        existing_rows[40:]
        + new_rows[:30]
        + existing_rows[50:70]
        + [make_typed_row(key) for key in (None, None, 80, 81)]
    )
    loaded_rows += [existing_rows[100]] * 200

    def make_page(day: date, status: int = 200, content: str | None = None) -> tuple:
        content = (
            body(*map(to_raw_row, rng.sample(source_rows, 60)))
            if content is None
            else content
        )
        return (
            day,
            datetime(day.year, day.month, day.day) + timedelta(hours=25),
            status,
            content,
        )

    pages = [
        *(make_page(date(2025, 5, day)) for day in (31, 31, 30, 29, 28, 27)),
        make_page(date(2025, 5, 29), 503),
        make_page(date(2025, 5, 28), content='[{"unique_key": "1"'),
        make_page(date(2025, 5, 27), 304, "[]"),
        make_page(date(2025, 5, 26), content=" [ ] "),
        make_page(
            date(2025, 5, 25),
            content='[{"unique_key": 5, "Latitude": 1, "descriptor": null}]',
        ),
        make_page(date(2025, 5, 24), content='{"unique_key": "1"}'),
        make_page(date(2025, 5, 23), content="[{}, null]"),
        make_page(date(2025, 7, 1)),
    ]

    readings = [
        (
            index,
            index & 1,
            datetime(2024, 1, 1) + timedelta(hours=5 * (index // 2)),
            maybe_replace([None, NAN, INF], rng.uniform(-5, 30)),
            maybe_replace([None, -INF], rng.choice([0.0, 0.1, 4.5])),
        )
        for index in rng.sample(range(5000), 2500)
    ]
    log_lines = [
        "a WARN b",
        "FAIL",
        "WARN FAIL",
        "totals WARN=1",
        "warn FAILOVER",
        "",
        "a\tFAIL",
    ]

    return {
        "complaints": existing_rows,
        "partitioned_complaints": [(*row, pick_load_date(row)) for row in loaded_rows],
        "raw_records": [
            (n - 9, pick_load_date(row), *to_raw_row(row))
            for n, row in enumerate(source_rows)
        ],
        "legacy_complaints": [to_raw_row(row) for row in source_rows[:500]]
        + [(None,) * 6] * 2,
        "api_pages": [(10 * number, *row) for number, row in enumerate(pages)],
        "check_logs": [
            (datetime(2025, 3, 9, hour, 30), number, line)
            for hour in range(8)
            for number, line in enumerate(rng.choices(log_lines, k=1 + 2 * hour), 1)
        ],
        "districts": [
            (9, "Whole", 1000, _square(41.0, -38.5, 0.35)),
            (4, "Inner", 0, _square(41.1, -38.3, 0.1)[::-1]),
            (
                5,
                None,
                None,
                [(41.0, -38.5), (41.3, -38.4), (41.05, -38.35), (41.3, -38.1)],
            ),
            (1, "No ring", 5, None),
            (2, "Line", 5, [(41.0, -38.5), (41.4, -38.0)]),
            (3, "Broken", 5, [*_square(41.0, -38.5, 0.4), (NAN, -38.6)]),
            (-1, "Gap", 5, [*_square(41.0, -38.5, 0.4), None]),
            (20, "Beyond", -7, _square(-500.0, -500.0, 520.0)),
        ],
        "weather_readings": readings + readings[:50] + readings[:1] * 1200,
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    """Write one Parquet file per declared table; a table without rows is written empty."""
    for name, schema in DATASETS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir
