"""Data quality checks for raw batches and the stored star schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label, spelling_family
from tripstar.functions.times import upload_time
from tripstar.operators.duplicates import count_copies
from tripstar.operators.relational import union_all
from tripstar.runtime import materialized
from tripstar.schemas import FACT_GRAIN, DIMENSIONS, REGIONS, SOURCES, Dimension


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))


def batch_profile(trips: DataFrame) -> DataFrame:
    """Profile each batch: row count, duplicates, distinct labels, null counts, time range and late-arriving trips.

    A trip is late if its timestamp precedes the previous upload, which should have included it.
    """
    prev_batch_id = F.lag("batch_id").over(
        Window.orderBy("batch_id")
    )  # Unpartitioned, but only one row per batch.
    deadlines = (
        trips.select("batch_id").distinct().withColumn("previous", prev_batch_id)
    )
    deadlines = materialized(
        deadlines.select("batch_id", upload_time("previous").alias("deadline"))
    )
    event_time = F.col("datetime")
    label_pair_stats = (
        count_copies(trips)
        .join(deadlines, "batch_id")
        .groupBy(
            "batch_id",
            normalize_label("region").alias("region"),
            normalize_label("datasource").alias("datasource"),
        )
        .agg(
            F.sum("copies").alias("trips"),
            F.sum(F.col("copies") - 1).alias("repeated_trips"),
            _sum_if(event_time.isNull(), "copies").alias("null_times"),
            F.min(event_time).alias("first_trip"),
            F.max(event_time).alias("last_trip"),
            _sum_if(event_time < F.col("deadline"), "copies").alias("late_trips"),
        )
    )
    return label_pair_stats.groupBy("batch_id").agg(
        F.sum("trips").alias("trips"),
        F.sum("repeated_trips").alias("repeated_trips"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("datasource").alias("datasources"),
        _sum_if(F.col("region").isNull(), "trips").alias("null_regions"),
        _sum_if(F.col("datasource").isNull(), "trips").alias("null_datasources"),
        F.sum("null_times").alias("null_times"),
        F.min("first_trip").alias("first_trip"),
        F.max("last_trip").alias("last_trip"),
        F.sum("late_trips").alias("late_trips"),
    )


def summarize_batches(trips: DataFrame) -> DataFrame:
    """Return each batch's trip count, count of trips with all four coordinates, and time range."""
    coordinate_sum = (
        F.col("origin_lat")
        + F.col("origin_lon")
        + F.col("destination_lat")
        + F.col("destination_lon")
    )
    return trips.groupBy("batch_id").agg(
        F.count("*").alias("trips"),
        F.count(coordinate_sum).alias("located_trips"),
        F.min("datetime").alias("first_trip"),
        F.max("datetime").alias("last_trip"),
    )


def label_spellings(trips: DataFrame) -> DataFrame:
    """Count trips per spelling for labels with multiple spellings, flagging the most frequent as ``preferred``.

    ``family_keys`` above 1 means that the spellings don't share a key, so the dimension member's counts are split.
    """
    spellings = materialized(
        trips.unpivot(
            [], [dimension.label for dimension in DIMENSIONS], "dimension", "spelling"
        )
        .filter(F.col("spelling").isNotNull())
        .groupBy("dimension", "spelling")
        .agg(F.count("*").alias("trips"))
        .withColumn("family", spelling_family("spelling"))
    )
    families = spellings.groupBy("dimension", "family").agg(
        F.count("*").alias("spellings"),
        F.count_distinct(normalize_label("spelling")).alias("family_keys"),
        F.min_by("spelling", F.struct(-F.col("trips"), "spelling")).alias("commonest"),
    )
    is_preferred = (F.col("spelling") == F.col("commonest")).alias("preferred")
    return spellings.join(
        families.filter(F.col("spellings") > 1), ["dimension", "family"]
    ).select("dimension", "spelling", "family", "trips", "family_keys", is_preferred)


def star_integrity_audit(
    fact: DataFrame, regions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Count violations per table and check: null, duplicate, unused and orphaned keys, and fact grain duplicates."""
    grain_checks = (
        fact.groupBy(*FACT_GRAIN)
        .count()
        .agg(
            _sum_if(F.col("datetime").isNull(), "count").alias("null_hour"),
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_cell"),
        )
    )
    return union_all(
        [
            _check_key_integrity(fact, regions, REGIONS),
            _check_key_integrity(fact, sources, SOURCES),
            _unpivot_checks(grain_checks, {"facttrips": grain_checks.columns}),
        ]
    )


def _check_key_integrity(
    fact: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Run all integrity checks for one dimension key, using the dimension and fact row counts per key value."""
    key = F.col(dimension.key)
    key_counts = (
        union_all(
            [
                dim_df.select(key, F.lit(1).alias("members")),
                fact.select(key, F.lit(1).alias("facts")),
            ]
        )
        .groupBy(key)
        .agg(F.count("members").alias("members"), F.count("facts").alias("facts"))
    )
    null_check = f"null_{dimension.label}"
    orphan_check = f"orphan_{dimension.label}"
    violation_counts = key_counts.agg(
        _sum_if(key.isNull(), "members").alias("null_key"),
        F.count_if(key.isNotNull() & (F.col("members") > 1)).alias("repeated_key"),
        F.count_if(key.isNotNull() & (F.col("facts") == 0)).alias("unused_key"),
        _sum_if(key.isNull(), "facts").alias(null_check),
        _sum_if(key.isNotNull() & (F.col("members") == 0), "facts").alias(orphan_check),
    )
    checks = {
        dimension.table: ["null_key", "repeated_key", "unused_key"],
        "facttrips": [null_check, orphan_check],
    }
    return _unpivot_checks(violation_counts, checks)


def _unpivot_checks(
    violation_counts: DataFrame, checks_by_table: dict[str, list[str]]
) -> DataFrame:
    """Unpivot a single row with one column per check into one row per check."""
    check_results = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.col(check).alias("violations"),
        )
        for table, checks in checks_by_table.items()
        for check in checks
    ]
    return violation_counts.select(F.inline(F.array(*check_results)))
