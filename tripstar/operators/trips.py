"""Conforms raw batches, whose columns and types vary between uploads, to the standard trip schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripstar.functions.columns import quoted_col
from tripstar.functions.parsing import parse_number, parse_time
from tripstar.functions.times import upload_time
from tripstar.runtime import materialized
from tripstar.schemas import BATCHED_TRIP_SCHEMA, NUMBER, TIME


def conform_to_schema(
    raw: DataFrame, *extra_cols: Column, schema: StructType = BATCHED_TRIP_SCHEMA
) -> DataFrame:
    """Select and cast the columns of ``schema``, then append ``extra_cols``.

    Column names are matched case-insensitively. Missing columns and unparseable values become null.
    """
    raw_fields = {field.name.lower(): field for field in raw.schema}
    return raw.select(
        *(
            _cast_column(raw_fields.get(field.name.lower()), field).alias(field.name)
            for field in schema
        ),
        *extra_cols
    )


def further_value_count(raw: DataFrame) -> Column:
    """Count each row's non-null values in columns outside the standard schema."""
    extra_cols = [
        quoted_col(name)
        for name in raw.columns
        if name.lower() not in BATCHED_TRIP_SCHEMA.names
    ]
    return sum((column.isNotNull().cast("int") for column in extra_cols), F.lit(0))


def with_upload_time(trips: DataFrame) -> DataFrame:
    """Add an ``uploaded`` timestamp parsed from the batch id, dropping trips whose id can't be parsed.

    Parsing an id is far more expensive than a lookup, so it is done once per batch.
    """
    batches = (
        trips.select("batch_id")
        .distinct()
        .withColumn("uploaded", upload_time("batch_id"))
    )
    return trips.join(
        materialized(batches).filter(F.col("uploaded").isNotNull()), "batch_id"
    )


def _cast_column(source_field: StructField | None, target_field: StructField) -> Column:
    if source_field is None:
        return F.lit(None).cast(target_field.dataType)
    value = quoted_col(source_field.name)
    if target_field.dataType == TIME and not isinstance(
        source_field.dataType, TimestampNTZType | TimestampType
    ):
        return parse_time(value.cast("string"))
    if target_field.dataType == NUMBER and not isinstance(
        source_field.dataType, NumericType
    ):
        return parse_number(value.cast("string"))
    return value.try_cast(target_field.dataType)
