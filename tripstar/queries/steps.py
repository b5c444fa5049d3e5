"""Individual steps of the load pipeline and standard reports, for tracing how a result is derived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions import labels, times
from tripstar.operators import dimensions, facts, reports
from tripstar.plans.maintenance import adopt
from tripstar.queries.inputs import create_empty_lake, table, tables
from tripstar.queries.loading import (
    LOAD_DIM_DATASOURCES_SQL,
    LOAD_DIM_REGIONS_SQL,
    LOAD_FACT_TRIPS_SQL,
)
from tripstar.queries.sql_parts import (
    CSV_RECORDS_CTE,
    KEYED_TRIPS_CTE,
    LABELLED_FACT_CTE,
    TOP_REGIONS_CTE,
    TRIP_COLUMNS,
    members,
)
from tripstar.schemas import FACT_TABLE, REGIONS, REQUIRED_COLUMNS, SOURCES, Dimension
from tripstar.sources.batches import BatchGroup, to_standard_trips
from tripstar.sources.inference import infer_types


def _count_trips_by(
    spark: SparkSession, data_dir: str, **group_cols: Column
) -> DataFrame:
    return (
        table(spark, data_dir, "trips")
        .withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("trips"))
    )


def _members(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    return dimensions.build_dimension(table(spark, data_dir, "trips"), dimension)


def _build_merged_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    existing_dim = table(spark, data_dir, dimension.table)
    return dimensions.merge_dimension(
        existing_dim, _members(spark, data_dir, dimension), dimension
    )


def _land_and_read_records(spark: SparkSession, data_dir: str) -> list[BatchGroup]:
    landing = create_empty_lake(spark).landing
    return landing.read_text(
        landing.layouts(landing.land_lines(table(spark, data_dir, "landing_lines")))
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips from the landing zone CSV files, using each file's header and inferred schema."""
    return to_standard_trips(
        spark, infer_types(_land_and_read_records(spark, data_dir))
    )


CSV_SCAN_SQL = f"WITH {CSV_RECORDS_CTE} SELECT batch_id, {TRIP_COLUMNS} FROM records"


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns required by the star schema from each uploaded record."""
    return to_standard_trips(spark, _land_and_read_records(spark, data_dir)).select(
        *REQUIRED_COLUMNS
    )


PROJECT_TRIPS_SQL = (
    f"WITH {CSV_RECORDS_CTE} SELECT region, datasource, datetime FROM records"
)


def raw_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips to the raw layer, one Parquet directory per batch, and read them back."""
    raw_layer = create_empty_lake(spark).raw
    return raw_layer.open(raw_layer.store(table(spark, data_dir, "trips"))).trips


RAW_ROUND_TRIP_SQL = "SELECT * FROM trips"


def adopt_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the fact table from the export and return it. The second ``adopt`` is a no-op as the table exists."""
    lake = create_empty_lake(spark)
    for seed_fact in (table(spark, data_dir, FACT_TABLE), fact_hourly(spark, data_dir)):
        adopt(lake, {FACT_TABLE: seed_fact})
    return lake.fact.read()


ADOPT_FACT_SQL = """
SELECT cdregion, cddatasource, datetime, sum(count_trips)::BIGINT AS count_trips FROM facttrips GROUP BY ALL"""


def fold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw region label with its normalized form and trip count."""
    return _count_trips_by(
        spark, data_dir, region=F.col("region"), folded=labels.normalize_label("region")
    )


FOLD_LABEL_SQL = (
    "SELECT region, lower(region) AS folded, count(*) AS trips FROM trips GROUP BY ALL"
)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw region label with its trip count and surrogate key."""
    return _count_trips_by(spark, data_dir, region=F.col("region")).withColumn(
        "cdregion", labels.surrogate_key("region")
    )


SURROGATE_KEY_SQL = "SELECT region, count(*) AS trips, sha256(lower(region)) AS cdregion FROM trips GROUP BY ALL"


def label_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of a data source, its trips and whether it counts as cheap_mobile."""
    label_counts = _count_trips_by(spark, data_dir, datasource=F.col("datasource"))
    return label_counts.withColumn(
        "is_cheap_mobile", labels.label_equals("datasource", reports.CHEAP_MOBILE)
    )


LABEL_EQUALS_SQL = """
SELECT datasource, count(*) AS trips, lower(datasource) = 'cheap_mobile' AS is_cheap_mobile FROM trips GROUP BY ALL"""


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per hour."""
    return _count_trips_by(spark, data_dir, hour_start=times.hour_bucket("datetime"))


HOUR_BUCKET_SQL = "SELECT date_trunc('hour', datetime) AS hour_start, count(*) AS trips FROM trips GROUP BY 1"


def week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per week, with the week start as both a timestamp and a date."""
    return _count_trips_by(
        spark,
        data_dir,
        week_start=times.week_bucket("datetime"),
        week_start_date=times.week_start("datetime"),
    )


WEEK_BUCKET_SQL = """
SELECT date_trunc('week', datetime)::TIMESTAMP AS week_start, date_trunc('week', datetime)::DATE AS week_start_date,
       count(*) AS trips
FROM trips GROUP BY 1, 2"""


def dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from the raw batches only."""
    return _members(spark, data_dir, REGIONS)


DIM_REGIONS_SQL = (
    f"WITH {members('region')} SELECT cdregion, region FROM region_members"
)


def dim_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data source dimension from the raw batches only."""
    return _members(spark, data_dir, SOURCES)


DIM_DATASOURCES_SQL = f"WITH {members('datasource')} SELECT cddatasource, datasource FROM datasource_members"


def merge_dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new members into the region dimension and return the result without writing it."""
    return _build_merged_dimension(spark, data_dir, REGIONS)


MERGE_DIM_REGIONS_SQL = LOAD_DIM_REGIONS_SQL


def merge_dim_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new members into the data source dimension and return the result without writing it."""
    return _build_merged_dimension(spark, data_dir, SOURCES)


MERGE_DIM_DATASOURCES_SQL = LOAD_DIM_DATASOURCES_SQL


def fact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips at the fact grain: region, data source and hour."""
    return facts.aggregate_hourly_counts(table(spark, data_dir, "trips"))


FACT_HOURLY_SQL = f"WITH {KEYED_TRIPS_CTE} SELECT * FROM trip_cells"


def merge_fact_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw batches' hourly counts to the fact table and return the result without writing it."""
    return facts.add_counts(
        table(spark, data_dir, "facttrips"), fact_hourly(spark, data_dir)
    )


MERGE_FACT_ADDITIVE_SQL = LOAD_FACT_TRIPS_SQL


def tag_cheap_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row, labelled with its data source only if that is cheap_mobile."""
    return reports.tag_source(*tables(spark, data_dir, "facttrips", "dimdatasources"))


TAG_CHEAP_MOBILE_SQL = """
SELECT cddatasource, cdregion, datetime, count_trips,
       (SELECT min(datasource) FROM dimdatasources d
        WHERE d.cddatasource = f.cddatasource AND lower(datasource) = 'cheap_mobile') AS datasource
FROM facttrips f"""


def region_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows and trips per region, as input for selecting the top regions."""
    return reports.region_activity(*tables(spark, data_dir, "facttrips", "dimregions"))


REGION_CELL_COUNTS_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT known_region AS cdregion, region, count(*) AS row_count, sum(count_trips)::BIGINT AS trips
FROM labelled GROUP BY 1, 2"""


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two regions with the most fact rows."""
    return reports.top_regions(*tables(spark, data_dir, "facttrips", "dimregions"))


TOP_REGIONS_SQL = (
    f"WITH {LABELLED_FACT_CTE}, {TOP_REGIONS_CTE} SELECT * FROM top_regions"
)


def top_region_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fact table to the two regions with the most rows."""
    return reports.filter_by_regions(
        table(spark, data_dir, "facttrips"), top_regions(spark, data_dir)
    )


TOP_REGION_CELLS_SQL = f"""WITH {LABELLED_FACT_CTE}, {TOP_REGIONS_CTE}
SELECT * FROM facttrips SEMI JOIN top_regions USING (cdregion)"""


def most_recent_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent data source across all regions."""
    return reports.most_recent_source(
        *tables(spark, data_dir, "facttrips", "dimdatasources")
    )


MOST_RECENT_SOURCE_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT datasource, datetime FROM labelled ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1"""


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels of the regions in the fact table."""
    return reports.get_distinct_regions(
        *tables(spark, data_dir, "facttrips", "dimregions")
    )


DISTINCT_REGIONS_SQL = f"WITH {LABELLED_FACT_CTE} SELECT DISTINCT region FROM labelled"
