"""Geospatial queries on the exported raw trips."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import flow_rank, hotspots, locations
from tripstar.queries.inputs import table
from tripstar.queries.sql_parts import ROUTED_TRIPS_CTE, square, has_valid_coordinates


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destination grid cells per region by trip count."""
    return locations.top_locations(table(spark, data_dir, "trips"))


TOP_LOCATIONS_SQL = f"""
WITH visits AS (
    SELECT lower(region) AS region, {square("destination", "square")}, count(*) AS trips
    FROM trips WHERE {has_valid_coordinates("destination")} GROUP BY 1, 2, 3)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY trips DESC, square_y, square_x)::INT AS place,
       square_y, square_x, trips
FROM visits QUALIFY place <= 10"""


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips into routes by origin and destination grid cell, with trip count, mean distance and peak hour."""
    return locations.route_flows(table(spark, data_dir, "trips"))


ROUTE_FLOWS_SQL = f"""WITH {ROUTED_TRIPS_CTE},
measured AS (
    SELECT region, origin_y, origin_x, destination_y, destination_x, hour(datetime)::INT AS trip_hour,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(destination_lat - origin_lat) / 2), 2)
               + cos(radians(origin_lat)) * cos(radians(destination_lat))
                 * pow(sin(radians(destination_lon - origin_lon) / 2), 2)))) AS km,
           count(datetime) OVER (
               PARTITION BY region, origin_y, origin_x, destination_y, destination_x, hour(datetime)) AS in_hour
    FROM routed)
SELECT region, origin_y, origin_x, destination_y, destination_x, count(*) AS trips, avg(km) AS mean_km,
       first(trip_hour ORDER BY in_hour DESC, trip_hour) AS peak_hour
FROM measured GROUP BY ALL"""


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-traffic destination grid cells into areas so grid boundaries don't split hotspots."""
    return hotspots.hotspot_areas(table(spark, data_dir, "trips"))


def location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by centrality in the trip flow graph rather than by arrival count alone."""
    return flow_rank.location_rank(table(spark, data_dir, "trips"))
