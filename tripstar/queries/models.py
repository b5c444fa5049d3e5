"""Approximate aggregations, sampling and ML models. These have no single correct result, so no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import estimates, forecast, region_model, sampling, zones
from tripstar.queries.inputs import table


def approx_lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay percentiles per data source, to determine when a weekly report is stable."""
    return estimates.lateness_percentiles(table(spark, data_dir, "trips"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per region and week."""
    return estimates.distinct_routes(table(spark, data_dir, "trips"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for at least one in 5,000 trips."""
    return estimates.busiest_routes(table(spark, data_dir, "trips"))


def sample_trips_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% stratified sample of the raw trips that includes every region."""
    return sampling.sample_by_region(table(spark, data_dir, "trips"))


def origin_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trip origins into at most four pickup zones per region."""
    return zones.origin_zones(table(spark, data_dir, "trips"))


def forecast_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the fact table's last week and return its forecast and actual daily trips per region."""
    return forecast.forecast_daily_trips(table(spark, data_dir, "facttrips"))


def infer_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the region for trips missing one, and for the latest batch as validation."""
    return region_model.infer_missing_region(table(spark, data_dir, "trips"))
