"""Validate uploaded CSV files line by line before loading.

``lines`` has one row per line: ``batch_id``, ``line_no`` and ``line_text``. A file's first line is its header, and the
remaining non-blank lines are records. All files are validated in a single query plan, even if their headers differ,
and large files stay distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripstar.functions.csv_lines import (
    BYTE_ORDER_MARK,
    is_blank,
    parse_line,
    split_header,
)
from tripstar.functions.parsing import infer_common_type, value_type_name, parse_time
from tripstar.runtime import materialized, create_small_df
from tripstar.schemas import REQUIRED_COLUMNS, TEXT, make_schema


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first line and ``last_line_no``. The aggregation reads only line numbers, not text."""
    bounds = lines.groupBy("batch_id").agg(
        F.min("line_no").alias("line_no"), F.max("line_no").alias("last_line_no")
    )
    candidate_lines = lines.filter(
        F.col("line_no") <= bounds.agg(F.max("line_no")).scalar()
    )
    return candidate_lines.join(bounds, ["batch_id", "line_no"])


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, its column ``names`` and the 1-based required column positions (0 if missing)."""
    spark = lines.sparkSession
    header = F.regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "").alias("header")
    headers = materialized(
        get_first_lines(lines).select(
            "batch_id", F.col("line_no").alias("header_no"), header
        )
    )
    layouts = [
        (line, split_header(spark, line))
        for (line,) in headers.select("header").distinct().collect()
    ]
    lowercase_names = F.transform("names", F.lower)
    positions = {
        f"{name}_at": F.array_position(lowercase_names, name).cast("int")
        for name in REQUIRED_COLUMNS
    }
    parsed = headers.join(
        create_small_df(
            spark, layouts, make_schema(header=TEXT, names=ArrayType(TEXT))
        ),
        "header",
    )
    return materialized(parsed.withColumns({"width": F.size("names"), **positions}))


def _with_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's header metadata and parse records into ``fields`` and a ``ragged`` flag."""
    is_record = (F.col("line_no") > F.col("header_no")) & ~is_blank("line_text")
    parsed = F.when(
        ~is_record, F.lit(None).cast("struct<fields: array<string>, ragged: boolean>")
    )
    for (num_columns,) in headers.select("width").distinct().collect():
        parsed = parsed.when(
            F.col("width") == num_columns, parse_line("line_text", num_columns)
        )
    return lines.join(headers, "batch_id").select(
        "*", is_record.alias("is_record"), F.inline_outer(F.array(parsed))
    )


def _field_value(name: str) -> Column:
    """Return a required column's raw value, or an empty string if it is missing from the record or header."""
    return F.coalesce(F.get("fields", F.col(f"{name}_at") - 1), F.lit(""))


def _missing_columns() -> Column:
    return F.concat_ws(
        ",", *(F.when(F.col(f"{name}_at") == 0, name) for name in REQUIRED_COLUMNS)
    )


def _error_conditions() -> dict[str, Column]:
    """Map each record validation error to its condition, most severe first."""
    return {
        "missing_column": F.least(*(f"{name}_at" for name in REQUIRED_COLUMNS)) == 0,
        "field_count": F.col("ragged"),
        "no_region": _field_value("region") == "",
        "no_datasource": _field_value("datasource") == "",
        "bad_time": parse_time(_field_value("datetime")).isNull(),
    }


def validate_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each record with its ``fields`` and first validation error as ``reason`` (null if valid).

    ``headers`` is the output of ``parse_headers`` for the same lines.
    """
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in _error_conditions().items())
    ).alias("reason")
    return (
        _with_fields(lines, headers)
        .filter("is_record")
        .select("batch_id", "line_no", "line_text", "fields", reason)
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Check each file for the required columns and count its invalid records by error type."""
    conditions = _error_conditions()
    error_metrics = {
        "ragged": "field_count",
        "null_regions": "no_region",
        "null_datasources": "no_datasource",
        "bad_times": "bad_time",
    }
    return (
        _with_fields(lines, parse_headers(lines))
        .groupBy("batch_id", *(f"{name}_at" for name in REQUIRED_COLUMNS))
        .agg(
            F.count_if("is_record").alias("records"),
            *(
                F.count_if(F.col("is_record") & conditions[error]).alias(name)
                for name, error in error_metrics.items()
            ),
        )
        .select(
            "batch_id",
            (~conditions["missing_column"]).alias("accepted"),
            _missing_columns().alias("missing_columns"),
            "records",
            *error_metrics,
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Count the non-empty values and infer the narrowest common type for each column of each file.

    Repeated header lines left by file concatenation are ignored.
    """
    headers = parse_headers(lines)
    columns = headers.select(
        "batch_id", F.posexplode("names").alias("position", "column_name")
    )
    column_stats = (
        _with_fields(lines, headers)
        .filter(
            ~F.col("line_text").isin(
                F.col("header"), F.concat(F.lit(BYTE_ORDER_MARK), "header")
            )
        )
        # With an inner explode, Spark would parse each line two more times to check that it has fields.
        .select("batch_id", F.posexplode_outer("fields").alias("position", "value"))
        .filter(F.col("value") != "")
        .groupBy("batch_id", "position")
        .agg(
            F.count("*").alias("filled_values"),
            infer_common_type(F.col("value")).alias("kind"),
        )
    )
    return columns.join(column_stats, ["batch_id", "position"], "left").select(
        "batch_id",
        (F.col("position") + 1).alias("column_no"),
        F.nullif("column_name", F.lit("")).alias("column_name"),
        F.coalesce("filled_values", F.lit(0)).alias("filled_values"),
        F.coalesce(value_type_name(F.col("kind")), F.lit("string")).alias("kind"),
    )
