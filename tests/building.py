"""Helpers for building small test inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.dimensions import with_labels
from tripstar.runtime import create_small_df
from tripstar.schemas import BATCHED_TRIP_SCHEMA, LANDING_LINE_SCHEMA
from tripstar.sources.lake import Lake

at = datetime.fromisoformat

FIRST_UPLOAD = """region,datasource,datetime,extra
Alder,fleet_app,2024-01-01 08:05:00,"1.5,2.5"
Alder,fleet_app,2024-01-01 08:59:59,x
Alder,cheap_mobile,2024-01-01 09:00:00,x
Birch,kiosk,2024-01-07 23:59:59,x
Birch,fleet_app,2024-01-08 00:00:00,x
Cedar,cheap_mobile,2024-01-09 10:10:00,x
Cedar,cheap_mobile,2024-01-09 10:20:00,x
Cedar,cheap_mobile,2024-01-09 10:20:00,x
"""

# A late-arriving trip for an existing fact row, a new fact row, and a new region and data source.
SECOND_UPLOAD = """region,datasource,datetime,extra
Alder,fleet_app,2024-01-01 08:30:00,x
Alder,kiosk,2024-01-02 12:00:00,x
Dogwood,web,2024-01-10 07:00:00,x
"""

EXPECTED_TRIP_COUNTS = {
    ("Alder", "fleet_app", at("2024-01-01 08:00")): 3,
    ("Alder", "cheap_mobile", at("2024-01-01 09:00")): 1,
    ("Alder", "kiosk", at("2024-01-02 12:00")): 1,
    ("Birch", "kiosk", at("2024-01-07 23:00")): 1,
    ("Birch", "fleet_app", at("2024-01-08 00:00")): 1,
    ("Cedar", "cheap_mobile", at("2024-01-09 10:00")): 3,
    ("Dogwood", "web", at("2024-01-10 07:00")): 1,
}


def make_trip(
    batch_id: str = "b1",
    region: str | None = "Alder",
    datasource: str | None = "kiosk",
    time: str | None = "2024-01-01 08:05",
    origin: tuple = (None, None),
    destination: tuple = (None, None),
) -> tuple:
    return batch_id, region, datasource, time and at(time), *origin, *destination


def make_trips_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, BATCHED_TRIP_SCHEMA)


def make_lines_df(spark: SparkSession, **files: str) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    return create_small_df(spark, rows, LANDING_LINE_SCHEMA)


def land(lake: Lake, **files: str) -> list[str]:
    """Simulate an external upload by writing files to the landing zone, and return their batch ids."""
    for batch_id, text in files.items():
        lake.landing.batch_folder(batch_id).write_text("trips.csv", text)
    return list(files)


def cells(lake: Lake) -> dict[tuple, int]:
    """Return stored trip counts keyed by (region, datasource, hour), asserting that each key is unique."""
    rows = with_labels(*lake.star()).collect()
    counts = {
        (row.region, row.datasource, row.datetime): row.count_trips for row in rows
    }
    assert len(counts) == len(rows)
    return counts


def get_log_messages(lake: Lake, run_id: str) -> list[str]:
    return [
        row.comments
        for row in lake.log.read().orderBy("datetime").collect()
        if row.hashid == run_id
    ]
