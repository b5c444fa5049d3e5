"""Warehouse table schemas. All columns are nullable and all timestamps are timezone-naive."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
COUNT = LongType()
NUMBER = DoubleType()


def make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def make_string_schema(column_names: Iterable[str]) -> StructType:
    return make_schema(**dict.fromkeys(column_names, TEXT))


@dataclass(frozen=True)
class Dimension:
    """The names of a dimension's table, key column and label column."""

    table: str
    key: str
    label: str

    @property
    def schema(self) -> StructType:
        return make_schema(**{self.key: TEXT, self.label: TEXT})


REGIONS = Dimension(table="dimregions", key="cdregion", label="region")
SOURCES = Dimension(table="dimdatasources", key="cddatasource", label="datasource")
DIMENSIONS = (REGIONS, SOURCES)

TRIP_SCHEMA = make_schema(
    region=TEXT,
    datasource=TEXT,
    datetime=TIME,
    origin_lat=NUMBER,
    origin_lon=NUMBER,
    destination_lat=NUMBER,
    destination_lon=NUMBER,
)
BATCHED_TRIP_SCHEMA = StructType([StructField("batch_id", TEXT), *TRIP_SCHEMA])
REQUIRED_COLUMNS = ("region", "datasource", "datetime")

# Fact table grain: one row (a "cell") per region, data source and hour.
FACT_GRAIN = ("cdregion", "cddatasource", "datetime")
FACT_TABLE = "facttrips"
FACT_SCHEMA = make_schema(
    cdregion=TEXT, cddatasource=TEXT, datetime=TIME, count_trips=COUNT
)

STATUS_TABLE = "trips_load"
STATUS_SCHEMA = make_schema(hashid=TEXT, datetime=TIME, comments=TEXT)
UPLOAD_SCHEMA = make_schema(hashid=TEXT, batch_id=TEXT, size_bytes=COUNT)
LANDING_LINE_SCHEMA = make_schema(batch_id=TEXT, line_no=COUNT, line_text=TEXT)
CORRECTION_SCHEMA = make_schema(batch_id=TEXT, verdict=TEXT)
REPLACED_KEY_SCHEMA = make_schema(dimension=TEXT, old_key=TEXT, new_key=TEXT)

# Schemas of the tables exposed to SQL users, keyed by qualified name in the catalog or database.
DECLARED_TABLES = {
    "trips.dimregions": REGIONS.schema,
    "trips.dimdatasources": SOURCES.schema,
    "trips.facttrips": FACT_SCHEMA,
    "control.trips_load": STATUS_SCHEMA,
}
