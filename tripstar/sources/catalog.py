"""Expose the warehouse to SQL users through the session catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.dimensions import with_labels
from tripstar.operators.relational import union_all
from tripstar.runtime import run_in_parallel
from tripstar.schemas import DECLARED_TABLES, FACT_TABLE, REGIONS, SOURCES

LABELLED_VIEW = "facttrips_labelled"
BUCKETS = 16


def register_views(
    fact_df: DataFrame, regions_df: DataFrame, sources_df: DataFrame
) -> None:
    """Register temporary views for the fact table, both dimensions and the fact table joined with its labels."""
    fact_df.createOrReplaceTempView(FACT_TABLE)
    regions_df.createOrReplaceTempView(REGIONS.table)
    sources_df.createOrReplaceTempView(SOURCES.table)
    with_labels(fact_df, regions_df, sources_df).createOrReplaceTempView(LABELLED_VIEW)


def declare_tables(spark: SparkSession, location: str) -> None:
    """Create any missing namespaces and tables, storing new namespaces under ``location``."""
    for table_name, schema in DECLARED_TABLES.items():
        namespace = table_name.partition(".")[0]
        escaped_path = f"{location}/{namespace}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{escaped_path}'"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
        )


def overwrite_tables(
    spark: SparkSession, dfs_by_table: Mapping[str, DataFrame]
) -> None:
    """Overwrite all declared tables from ``dfs_by_table``, which is keyed by unqualified table name."""

    def overwrite_table(table_name: str) -> None:
        df = dfs_by_table[table_name.partition(".")[2]]
        df.select(*DECLARED_TABLES[table_name].names).write.insertInto(
            table_name, overwrite=True
        )

    run_in_parallel(spark, overwrite_table, DECLARED_TABLES)


def describe_tables(spark: SparkSession) -> DataFrame:
    """Return the catalog data type, row count and null count for each column of the declared tables."""

    def describe_table(table_name: str) -> DataFrame:
        df = spark.table(table_name)
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(field.name).isNull()).alias("null_count"),
            )
            for position, field in enumerate(df.schema, 1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(describe_table(table_name) for table_name in DECLARED_TABLES)


def write_bucketed_fact(
    fact_df: DataFrame, table_name: str, path: str, buckets: int = BUCKETS
) -> None:
    """Overwrite ``table_name`` with the fact rows, bucketed by region key and sorted by both dimension keys.

    Range partitioning by bucket and keys keeps the file count low while spreading a large region across tasks.
    The source partition ID is the last range column, so even rows with the same pair of keys can be split.
    """
    (
        fact_df.withColumns(
            {
                "bucket": F.pmod(F.hash("cdregion"), F.lit(buckets)),
                "came_from": F.spark_partition_id(),
            }
        )
        .repartitionByRange("bucket", "cdregion", "cddatasource", "came_from")
        .drop("bucket", "came_from")
        .write.bucketBy(buckets, "cdregion")
        .sortBy("cdregion", "cddatasource")
        .saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
    )
