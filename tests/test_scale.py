"""Query plan tests for scan, shuffle and broadcast problems that checking small results would miss."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import make_trip, make_trips_df
from tests.comparing import assert_matches_sql, count_rows
from tests.plans import (
    get_scanned_columns,
    get_executed_plan,
    get_initial_plan,
    get_shuffle_partition_sizes,
)
from tripstar.operators import dimensions, file_checks
from tripstar.queries import discover_queries, get_reference_sql
from tripstar.queries.inputs import EXPORTED_TABLES, table, tables
from tripstar.runtime import computed_once, materialized
from tripstar.schemas import FACT_GRAIN, FACT_SCHEMA, FACT_TABLE, REGIONS
from tripstar.sources.batches import partition_by_batch
from tripstar.sources.tables import Table

QUERIES = discover_queries()
ANALYSIS_MODULES = (
    "reports",
    "trends",
    "legacy",
    "quality",
    "monitoring",
    "locations",
    "models",
)
READ_ONLY = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(ANALYSIS_MODULES)
]
READ_ONLY += ["validate_landing_files", "infer_landing_schemas", "merge_fact_additive"]

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NEGLIGIBLE_BYTES = 20_000

# Per table, the columns set to a hot value in one third of the rows, and those also set to it in a second third.
SKEWED_COLUMNS = {
    "trips": (EXPORTED_TABLES["trips"].names, ["region", "datasource"]),
    "facttrips": (["cdregion", "cddatasource", "datetime"], ["cdregion"]),
    "trips_load": (["hashid"], []),
    "uploads": (["batch_id"], []),
}


def is_even(partition_sizes):
    return (
        max(partition_sizes)
        <= 2 * sum(partition_sizes) / len(partition_sizes) + NEGLIGIBLE_BYTES
    )


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    """Return the path to a copy of the largest export, skewed with duplicate rows and hot keys."""
    output_dir = tmp_path_factory.mktemp("skewed")
    for name in EXPORTED_TABLES:
        df = table(spark, str(data_root / "sf0.1"), name)
        hot_row = df.dropna().first()
        df = df.withColumn("third", F.monotonically_increasing_id() % 3)
        for bucket, columns in enumerate(SKEWED_COLUMNS.get(name, [])):
            hot_values = {
                column: F.lit(str(hot_row[column])).cast(df.schema[column].dataType)
                for column in columns
            }
            in_bucket = F.col("third") == bucket
            df = df.withColumns(
                {
                    name: F.when(in_bucket, hot_values[name]).otherwise(F.col(name))
                    for name in hot_values
                }
            )
        df.drop("third").repartition(4).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that runs a query and collects the executed plans of its intermediate writes and result."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args):
        write_plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    def collect_plans(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return [*write_plans, get_executed_plan(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return collect_plans


@pytest.mark.parametrize("name", READ_ONLY)
def test_plans_avoid_skewed_shuffles_cross_joins_and_row_at_a_time_udfs(
    skewed, plans_of, name
):
    for plan in plans_of(name, skewed):
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan.toString()
        assert all(map(is_even, get_shuffle_partition_sizes(plan))), plan.toString()


@pytest.mark.parametrize("name", ["trips", "facttrips", "trips_load"])
def test_repartitioning_by_hot_key_produces_skew(spark, skewed, name):
    key = next(column for column in SKEWED_COLUMNS[name][0] if column != "batch_id")
    (sizes,) = get_shuffle_partition_sizes(
        get_executed_plan(table(spark, skewed, name).repartition(key))
    )
    assert not is_even(sizes)


@pytest.mark.parametrize("name", ["lookup_trip_keys", "approx_lateness_percentiles"])
def test_lookup_uses_skew_join_when_too_large_to_broadcast(
    spark, skewed, set_conf, name
):
    set_conf(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    plan = get_executed_plan(QUERIES[name](spark, skewed)).toString()
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_datasource",
        "validate_landing_files",
        "resubmitted_batches",
        "load_fact_trips",
    ],
)
def test_results_are_the_same_without_broadcasts(spark, data_dirs, set_conf, name):
    set_conf(NO_BROADCASTS)
    assert_matches_sql(
        QUERIES[name](spark, data_dirs["odd"]),
        get_reference_sql(QUERIES[name]),
        data_dirs["odd"],
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dim_regions", {"batch_id", "region"}),
        ("fact_hourly", {"region", "datasource", "datetime"}),
        ("top_locations", {"region", "destination_lat", "destination_lon"}),
        ("weekly_avg_trips", {"cdregion", "region", "datetime", "count_trips"}),
        ("cheap_mobile_as_written", {"cdregion", "region"}),
    ],
)
def test_scans_prune_unused_columns(spark, data_dirs, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, data_dirs["small"])) == columns


def test_latest_datasource_avoids_global_sort(spark, data_dirs):
    plan = get_initial_plan(QUERIES["latest_datasource"](spark, data_dirs["small"]))
    assert plan.count("TakeOrderedAndProject") == 2 and "rangepartitioning" not in plan


def test_labels_are_deduplicated_before_hashing(spark, data_dirs):
    plan = get_initial_plan(
        dimensions.build_dimension(table(spark, data_dirs["small"], "trips"), REGIONS)
    )
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "sha2" not in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_incremental_load_shuffles_full_keys_only_for_fact_file_layout(
    spark, data_dirs, monkeypatch
):
    merge_shuffle_sizes = []
    original_write = Table._write

    def spy_write(target_table, df, *args):
        if target_table.name == FACT_TABLE:
            merge_shuffle_sizes.append(
                sorted(map(sum, get_shuffle_partition_sizes(get_executed_plan(df))))
            )
        original_write(target_table, df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    result_df = QUERIES["load_next_batch"](spark, data_dirs["large"])
    assert len(merge_shuffle_sizes) == 2 and all(
        next_largest < layout_bytes / 2
        for *_, next_largest, layout_bytes in merge_shuffle_sizes
    )

    (full_key_bytes,) = map(
        sum,
        get_shuffle_partition_sizes(
            get_executed_plan(
                materialized(result_df.select(*FACT_SCHEMA.names)).repartition(
                    *FACT_GRAIN
                )
            )
        ),
    )
    assert (
        sum(map(sum, get_shuffle_partition_sizes(get_executed_plan(result_df))))
        < full_key_bytes
    )


def test_record_validation_does_not_shuffle(spark, data_dirs):
    (lines_df,) = tables(spark, data_dirs["medium"], "landing_lines")
    assert (
        get_shuffle_partition_sizes(
            get_executed_plan(
                file_checks.validate_records(
                    lines_df, file_checks.parse_headers(lines_df)
                )
            )
        )
        == []
    )


def test_partition_by_batch_rebalances_only_when_batches_span_partitions(spark):
    trips_df = make_trips_df(
        spark, [make_trip(f"b{batch:02d}") for batch in range(20) for _ in range(50)]
    )
    assert "REBALANCE" not in get_initial_plan(partition_by_batch(trips_df).rows)
    assert "REBALANCE" in get_initial_plan(
        partition_by_batch(trips_df.repartition(8)).rows
    )


def test_intermediate_tables_use_shared_checkpoint_dir(spark):
    trips_df = make_trips_df(spark, [make_trip()])
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with computed_once(trips_df) as temp_df:
        assert all(
            checkpoint_dir in path
            for path in (*temp_df.inputFiles(), *materialized(trips_df).inputFiles())
        )
        assert count_rows(temp_df) == count_rows(trips_df)
    with pytest.raises(Exception, match="not exist"):
        temp_df.count()


@pytest.mark.parametrize("name", ["location_rank", "origin_zones"])
def test_iterative_job_cleans_up_intermediate_checkpoints(spark, data_dirs, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    result_df = QUERIES[name](spark, data_dirs["odd"])
    (remaining_path,) = set(checkpoint_dir.glob("*/*")) - paths_before
    assert (
        all(remaining_path.name in path for path in result_df.inputFiles())
        and result_df.count() > 0
    )
