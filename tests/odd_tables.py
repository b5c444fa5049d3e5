"""A small export made up almost entirely of edge cases. All data, including the malformed CSV lines, is synthetic."""

import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

from tripstar.functions.messages import STAGES
from tripstar.queries.inputs import EXPORTED_TABLES
from tripstar.runtime import to_parquet_bytes

REGIONS = [
    None,
    "",
    " ",
    "Alder",
    "ALDER",
    "alder",
    " Alder",
    "Évry",
    "Évry",
    "évry",
    "007",
    "7",
    "#1",
]
REGIONS += [
    'Birch, "Old"',
    "back\\slash\\",
    "two\nlines",
    "Жарвен",
    "😀",
    "～",
    "x" * 700,
]
SOURCES = [
    None,
    "cheap_mobile",
    "Cheap_Mobile",
    "cheap_mobile ",
    "kiosk",
    "KIOSK",
    "web",
    "null",
]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 59, 59, 999999),
    datetime(2024, 11, 3, 1, 30, 0, 1),
    datetime(2024, 12, 29, 23, 59, 59),
    *(datetime(2024, 12, 30) + timedelta(days=7 * week) for week in range(6)),
    datetime(2025, 1, 1, 12),
]
POINTS = [
    (None, None),
    (None, 1.0),
    (0.0, 0.0),
    (0.0, 0.001),
    (91.0, 0.5),
    (float("nan"), 1.0),
    (float("inf"), 1.0),
]
POINTS += [
    (90.0, 180.0),
    (-90.0, -180.0),
    (-0.001, -0.001),
    (0.29, 0.57),
    (2.555, 2.555),
    (2.565, 2.565),
    (1e-7, 1.0),
]
BATCHES = [
    "007",
    "2024-03-10 02-30-00",
    "2025-01-01 12-00-00",
    "2025-02-30 00-00-00",
    "a/b=c%20d:[*]",
    "one trip",
]

HEADER = (
    "region,datasource,datetime,origin_lat,origin_lon,destination_lat,destination_lon"
)
RECORDS = [
    "Alder,kiosk,2024-03-10 02:30:00,1.5,2.5,3,4",
    "ALDER,Kiosk,2024-03-10T02:59:59.999999,+1.,.5,-1e2,999",
    '" Birch, ","web",2025-01-01 00:00:00',
    '"Oak \\"Old\\" \\\\ Town","",2025-01-01 00:00:00.1,NaN,1d, 1,0x10',
    "007,7,2025-02-30 00:00:00,1,2,3,4,surplus,more",
    "#1,web,2025-01-01 24:00:00,1,2,3,4",
    "Elm,web,2025-01-01 00:00:00.1234567,1,2,3,4",
    "Elm,web,2025-01-01,1,2,3,4",
    "Elm,web, 2025-01-01 00:00:00,1,2,3,4",
    "Elm,web,2025-01-01 00:00:00Z,1,2,3,4",
    f'"{"long, " * 2000}",web,2025-01-01 00:00:00,1,2,3,4',
    ",web,2025-01-01 00:00:00,1,2,3,4",
    ",,,,,,",
    "Жарвен",
    "",
    "  ",
]
FILES = {
    "001": [HEADER, *RECORDS, HEADER, *RECORDS[:2]],
    "002": [HEADER.upper(), *RECORDS[1:4]],
    "003": [HEADER],
    "004": ["area,datasource"],
    "005": ["area,datasource,datetime", "Fir,van,2025-01-01 00:00:00"],
    "006": ["region,datasource", "FIR,VAN"],
    "007": [
        "datetime,Region,datasource",
        "2025-01-01 00:10:00,fir,Van",
        "2025-01-01 00:20:00,007,7",
    ],
    "008": ["region,datasource,datetime", "007,7,2025-01-01", "08,7,2025-01-02"],
    "009": [
        'region,datasource,datetime,REGION,batch_id,,"a.b, `c`",seats,fare,shared,booked_on,unused',
        "Elm,web,2025-01-01 00:00:00,Oak,x,y,z,1,1,TRUE,2024-02-29,",
        "Elm,web,2025-01-01 00:00:00,,,,,-2,1234567890123456789,false,2024-03-01,",
    ],
}


def key(label: str | None) -> str | None:
    return None if label is None else hashlib.sha256(label.lower().encode()).hexdigest()


def build(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "trips": _trips(rng),
        "landing_lines": [
            (batch_id, line_no, text)
            for batch_id, lines in FILES.items()
            for line_no, text in enumerate(lines, 1)
        ][::-1],
        "dimregions": _build_dimension_rows(REGIONS[:10]),
        "dimdatasources": _build_dimension_rows(SOURCES[:5]),
        "facttrips": _build_fact_rows(rng),
        "uploads": [
            (str(run_id), rng.choice(BATCHES), rng.choice([None, 0, 5, 3 << 30]))
            for run_id in range(-3, 25)
        ],
        "trips_load": _build_log_rows(rng),
        "raw_history": [row[:4] for row in _trips(rng)]
        + [("lost", "Fir", None, None)] * 2,
    }


def export(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every exported table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in EXPORTED_TABLES.items():
        (folder / f"{name}.parquet").write_bytes(
            to_parquet_bytes(tables.get(name, []), schema)
        )
    return str(folder)


def _trips(rng: random.Random) -> list[tuple]:
    def generate_trip() -> tuple:
        return (
            rng.choice(REGIONS),
            rng.choice(SOURCES),
            rng.choice(TIMES),
            *rng.choice(POINTS),
            *rng.choice(POINTS),
        )

    base_batch = [generate_trip() for _ in range(150)] + [(None,) * 7] * 2
    hot_key_trip = ("Alder", "kiosk", TIMES[-2], 0.29, 0.57, 2.555, 2.555)
    batches = [
        base_batch,
        [generate_trip() for _ in range(150)] + [hot_key_trip] * 300,
        base_batch[::-1],
        base_batch[1:] + base_batch[1:2],
        base_batch,
        [hot_key_trip],
    ]
    rows = [
        (batch_id, *row) for batch_id, batch in zip(BATCHES, batches) for row in batch
    ]
    rng.shuffle(rows)
    return rows


def _build_dimension_rows(labels: list[str | None]) -> list[tuple]:
    rows = [(key(label), label) for label in labels]
    return [
        *rows,
        *rows[:4],
        (None, "Web"),
        (key("007"), None),
        (key("unused"), "unused"),
        ("0", "aLDER"),
    ]


def _build_fact_rows(rng: random.Random) -> list[tuple]:
    hours = [
        time and time.replace(minute=0, second=0, microsecond=0)
        for time in (None, *TIMES[2:])
    ]
    hours += [
        datetime(2024, 3, 11, 2),
        datetime(2024, 3, 12, 2, 0, 0, 1),
        datetime(2023, 6, 1, 0, 30),
    ]
    rows = [
        (
            key(rng.choice(REGIONS)),
            key(rng.choice(SOURCES)),
            rng.choice(hours),
            rng.choice([0, 1, 2, 7, 3 << 32]),
        )
        for _ in range(300)
    ]
    return rows + rows[:40]


def _build_log_rows(rng: random.Random) -> list[tuple]:
    messages = [
        text
        for stage in STAGES
        for text in (stage.start, stage.start, stage.success, *stage.former_successes)
    ]
    messages += [
        "Error when trying to read: a\nb: c",
        "Error when trying to\nwrite",
        "error when trying to x",
        "",
    ]
    intervals = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=0.5),
        timedelta(hours=1),
        timedelta(days=2),
    ]
    rows = [
        (
            str(run_id),
            datetime(2024, 3, 8, 1, 30) + sum(rng.choices(intervals, k=4), timedelta()),
            rng.choice(messages),
        )
        for run_id in range(40)
        for _ in range(rng.choice([1, 3, 20, 40]))
    ]
    return rows + rows[::7]
