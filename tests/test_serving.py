"""Tests for publishing to a database embedded in the test JVM and to the session catalog."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import at, land
from tests.comparing import count_rows
from tests.plans import get_initial_plan
from tripstar.queries.inputs import STAR_TABLES, table, tables
from tripstar.runtime import create_small_df
from tripstar.schemas import FACT_SCHEMA, REGIONS, STATUS_SCHEMA
from tripstar.sources import catalog
from tripstar.sources.database import Database
from tripstar.sources.lake import Lake


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def regions(spark, *rows):
    return create_small_df(spark, rows, REGIONS.schema)


def list_user_tables(database):
    tables_df = database.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    return [row.tablename for row in tables_df.collect()]


def test_database_replace_preserves_column_types_and_keeps_old_rows_on_failure(
    spark, database
):
    database = Database(spark, database.url, table_names={"dimregions": "dimregions"})
    database.execute(
        "CREATE TABLE dimregions (region VARCHAR(5), cdregion VARCHAR(64))"
    )
    database.replace("dimregions", regions(spark, ("k0", "Ash")))
    database.replace("dimregions", regions(spark, ("k1", "Alder"), (None, None)))
    with pytest.raises(Exception, match="truncation"):
        database.replace("dimregions", regions(spark, ("k2", "Dogwood")))
    assert count_rows(database.read("dimregions")) == count_rows(
        [("Alder", "k1"), (None, None)]
    )
    assert list_user_tables(database) == ["DIMREGIONS"]


def test_parquet_replace_keeps_old_rows_on_failure_and_clears_on_empty_input(
    spark, lake
):
    lake.serving.replace("dimregions", regions(spark, ("k1", "Alder")))
    failing_df = spark.range(1).select(
        F.raise_error("lost an executor").cast("string").alias("region")
    )
    with pytest.raises(Exception, match="lost an executor"):
        lake.serving.replace("dimregions", failing_df)
    assert count_rows(lake.serving.read("dimregions")) == count_rows([("k1", "Alder")])
    lake.serving.replace("dimregions", regions(spark))
    assert lake.serving.read("dimregions").count() == 0


def test_duplicate_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = Database._write
    duplicate_flags = iter([True])

    def write_with_one_duplicate(self, df, name, mode):
        original_write(self, df, name, mode)
        if mode == "overwrite" and next(duplicate_flags, False):
            original_write(self, df.limit(1), name, "append")

    monkeypatch.setattr(Database, "_write", write_with_one_duplicate)
    rows = [("k", "Alder"), ("k", "Alder"), ("j", "Birch")]
    database.append("dimregions", regions(spark, *rows))
    assert count_rows(database.read("dimregions")) == count_rows(rows)


def test_replace_with_more_partitions_than_connections_writes_all_rows_and_drops_staging(
    spark, database
):
    rows = [(f"k{i}", "Alder") for i in range(50)]
    Database(spark, database.url, connections=3).replace(
        "dimregions", regions(spark, *rows).repartition(7)
    )
    assert count_rows(database.read("dimregions")) == count_rows(rows)
    assert list_user_tables(database) == ["DIMREGIONS"]


@pytest.mark.parametrize(
    "times",
    [
        [None],
        ["2024-03-10 02:30:00.000001"] * 2,
        [None, "1969-01-01", "2024-11-03 01:30"],
    ],
)
def test_reading_by_time_ranges_returns_each_row_once(spark, database, times):
    rows = [("run", time and at(time), "long\n" * 20_000) for time in times]
    database.append("trips_load", create_small_df(spark, rows, STATUS_SCHEMA))
    assert count_rows(
        database.read("trips_load").filter(F.col("hashid") == "run")
    ) == count_rows(rows)


@pytest.fixture
def transactions(monkeypatch):
    """Record the SQL statements of each subsequent transaction."""
    recorded, original_execute = [], Database.execute

    def spy_execute(database, *statements):
        recorded.append(statements)
        original_execute(database, *statements)

    monkeypatch.setattr(Database, "execute", spy_execute)
    return recorded


def test_fact_with_outlier_timestamp_is_written_and_read_in_balanced_ranges(
    spark, database, transactions
):
    times = [
        None,
        at("1970-01-01"),
        *(at("2024-03-09") + timedelta(hours=hour) for hour in range(158)),
    ]
    database.replace(
        "facttrips",
        create_small_df(
            spark,
            [("old", "s", at("2030-01-01"), 1), ("old", "s", None, 1)],
            FACT_SCHEMA,
        ),
    )
    transactions.clear()
    rows = [("r", "s", time, 1) for time in times]
    database.replace("facttrips", create_small_df(spark, rows, FACT_SCHEMA))
    assert sum(statements[-1].startswith("INSERT") for statements in transactions) == 8
    stored_df = database.read("facttrips")
    assert count_rows(stored_df) == count_rows(rows)
    assert set(count_rows(stored_df.select(F.spark_partition_id())).values()) == {20}


def test_logging_status_does_not_create_a_table(
    spark, database, tmp_path, transactions
):
    database.declare()
    transactions.clear()
    lake = Lake(spark, str(tmp_path), database)
    lake.log_status([("run", "It's\na message")])
    assert transactions == [] and count_rows(
        database.read("control.trips_load")
    ) == count_rows(lake.log.read())


def test_star_schema_is_queryable_through_registered_views(spark, data_dirs):
    fact_df, *dimension_dfs = tables(spark, data_dirs["odd"], *STAR_TABLES)
    catalog.register_views(fact_df, *dimension_dfs)
    row_counts = [
        spark.sql(f"SELECT count(*) FROM {name}").first()[0]
        for name in (*STAR_TABLES, "facttrips_labelled")
    ]
    assert row_counts == [df.count() for df in (fact_df, *dimension_dfs, fact_df)]


def test_bucketed_fact_is_overwritten_sorted_and_grouped_without_a_shuffle(
    spark, data_dirs, tmp_path
):
    fact_df = table(spark, data_dirs["odd"], "facttrips")
    for _ in range(2):
        catalog.write_bucketed_fact(
            fact_df, "clustered", str(tmp_path / "copy"), buckets=4
        )
    assert count_rows(spark.table("clustered")) == count_rows(fact_df)
    grouped_df = spark.table("clustered").groupBy("cdregion", "cddatasource").count()
    assert "Exchange" not in get_initial_plan(grouped_df)
    for file in Path(tmp_path, "copy").glob("*.parquet"):
        keys = [
            (row["cdregion"] or "", row["cddatasource"] or "")
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)
