"""Queries that validate uploads and ingest them into the raw layer."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.messages import RAW_STAGE
from tripstar.operators import file_checks
from tripstar.operators.quality import summarize_batches
from tripstar.operators.trips import further_value_count
from tripstar.plans import quarantine
from tripstar.plans.load import load_batches
from tripstar.plans.maintenance import drop_repeated_rows
from tripstar.queries.inputs import create_empty_lake, table
from tripstar.queries.sql_parts import (
    CSV_RECORDS_CTE,
    TRIP_COLUMNS,
    try_cast_double,
    try_cast_timestamp,
)
from tripstar.sources.batches import to_standard_trips
from tripstar.sources.landing import BatchAlreadyLanded


def land_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every batch of trips as CSV, resubmit the first batch (which is rejected), and read the files back."""
    landing = create_empty_lake(spark).landing
    trips = table(spark, data_dir, "trips")
    batch_ids = landing.land(trips)
    with suppress(BatchAlreadyLanded):
        landing.land(trips.filter(F.col("batch_id").isin(batch_ids[:1])))
    return landing.read_back(landing.batch_ids())


LAND_BATCHES_SQL = "SELECT * REPLACE (nullif(region, '') AS region, nullif(datasource, '') AS datasource) FROM trips"


def landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw stage on every uploaded file. Return the stored records, with a count of values in extra columns."""
    lake = create_empty_lake(spark)
    batch_ids = lake.landing.land_lines(table(spark, data_dir, "landing_lines"))
    load_batches(lake, batch_ids, [RAW_STAGE])
    return to_standard_trips(
        spark, lake.raw.read(batch_ids), other_values=further_value_count
    )


LANDING_TO_RAW_SQL = f"""WITH {CSV_RECORDS_CTE}
SELECT batch_id, {TRIP_COLUMNS},
       len(list_filter(fields[:len(names)], lambda f, i: f IS NOT NULL AND NOT coalesce(
           list_contains(string_split('{TRIP_COLUMNS}', ', '), folded_names[i])
           AND list_position(folded_names, folded_names[i]) = i, false)))::INT AS other_values
FROM records"""


def read_landing_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips from the uploaded files that have exactly the standard header. Other files are logged and skipped."""
    landing = create_empty_lake(spark).landing
    trips, _ = landing.read_declared(
        landing.land_lines(table(spark, data_dir, "landing_lines"))
    )
    return trips


READ_LANDING_DECLARED_SCHEMA_SQL = f"""WITH {CSV_RECORDS_CTE}
SELECT batch_id, {TRIP_COLUMNS} FROM records WHERE folded_names = string_split('{TRIP_COLUMNS}', ', ')"""


def infer_landing_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every uploaded file to reveal schema drift between batches."""
    return file_checks.infer_schemas(table(spark, data_dir, "landing_lines"))


INFER_LANDING_SCHEMAS_SQL = rf"""WITH {CSV_RECORDS_CTE},
header_columns AS (
    SELECT batch_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM files),
cells AS (
    SELECT batch_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM records WHERE line_text <> header)
SELECT batch_id, column_no::INT AS column_no, column_name, count(cell) AS filled_values,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?\d{{1,18}}')) THEN 'integer'
           WHEN count({try_cast_double("cell")}) THEN 'number'
           WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
           WHEN count({try_cast_timestamp("cell || ' 00:00:00'")}) THEN 'date'
           WHEN count({try_cast_timestamp("cell")}) THEN 'timestamp'
           ELSE 'string' END AS kind
FROM header_columns LEFT JOIN cells USING (batch_id, column_no) GROUP BY 1, 2, 3"""


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's missing columns, ragged records, null labels and unparseable timestamps."""
    return file_checks.validate_files(table(spark, data_dir, "landing_lines"))


VALIDATE_LANDING_FILES_SQL = f"""WITH {CSV_RECORDS_CTE},
lacking AS (
    SELECT batch_id, coalesce(array_to_string(
        list_filter(['region', 'datasource', 'datetime'], lambda c: NOT list_contains(folded_names, c)), ','
    ), '') AS missing_columns
    FROM files)
SELECT batch_id, missing_columns = '' AS accepted, missing_columns, count(line_no) AS records,
       count(*) FILTER (len(fields) <> len(names)) AS ragged, count(line_no) - count(region) AS null_regions,
       count(line_no) - count(datasource) AS null_datasources, count(line_no) - count(datetime) AS bad_times
FROM lacking LEFT JOIN records USING (batch_id) GROUP BY 1, 2, 3"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid uploaded records into the raw layer and return the quarantined ones."""
    lake = create_empty_lake(spark)
    quarantine.quarantine_bad_records(lake, table(spark, data_dir, "landing_lines"))
    return quarantine.read_quarantined_records(lake)


QUARANTINE_BAD_RECORDS_SQL = f"""WITH {CSV_RECORDS_CTE}
SELECT batch_id, line_no, line_text,
       CASE WHEN NOT complete THEN 'missing_column' WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN region IS NULL THEN 'no_region' WHEN datasource IS NULL THEN 'no_datasource'
            WHEN datetime IS NULL THEN 'bad_time' END AS reason
FROM records WHERE reason IS NOT NULL"""


def replace_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips to the raw layer, deduplicate the latest batch, and return a summary of each batch."""
    lake = create_empty_lake(spark)
    batch_ids = lake.raw.store(table(spark, data_dir, "trips"))
    if batch_ids:
        drop_repeated_rows(lake, batch_ids[-1])
    return summarize_batches(lake.raw.open(batch_ids).trips)


REPLACE_RAW_BATCH_SQL = """
WITH kept AS (
    SELECT * FROM trips WHERE batch_id < (SELECT max(batch_id) FROM trips)
    UNION ALL SELECT DISTINCT * FROM trips WHERE batch_id = (SELECT max(batch_id) FROM trips))
SELECT batch_id, count(*) AS trips,
       count(*) FILTER (list_count([origin_lat, origin_lon, destination_lat, destination_lon]) = 4) AS located_trips,
       min(datetime) AS first_trip, max(datetime) AS last_trip
FROM kept GROUP BY 1"""
