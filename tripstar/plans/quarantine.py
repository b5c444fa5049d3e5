"""Strict ingestion into the raw layer, which quarantines records that can't be assigned to a fact table cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.columns import quoted_name
from tripstar.operators.file_checks import parse_headers, validate_records
from tripstar.operators.relational import union_all
from tripstar.plans.counts import require_uncounted
from tripstar.runtime import materialized, create_small_df
from tripstar.schemas import COUNT, TEXT, make_schema
from tripstar.sources.batches import (
    BatchGroup,
    partition_by_batch,
    group_batches_by_layout,
)
from tripstar.sources.inference import infer_types
from tripstar.sources.lake import Lake
from tripstar.sources.landing import sanitize_column_names

QUARANTINE_SCHEMA = make_schema(
    batch_id=TEXT, line_no=COUNT, line_text=TEXT, reason=TEXT
)


def quarantine_bad_records(lake: Lake, lines: DataFrame) -> None:
    """Write each file's invalid records to quarantine and its valid ones to the raw layer, replacing earlier results.

    The files must not be counted yet. Lines are validated once and materialized in a scratch table for all the writes.
    """
    files = parse_headers(lines)
    is_invalid = F.col("reason").isNotNull()
    headers = {
        file.batch_id: tuple(file.names)
        for file in files.select("batch_id", "names").collect()
    }
    require_uncounted(lake, list(headers))
    payload_cols = {
        "line_text": F.when(is_invalid, F.col("line_text")),
        "fields": F.when(~is_invalid, F.col("fields")),
    }
    validated = materialized(
        validate_records(partition_by_batch(lines).rows, files).withColumns(
            payload_cols
        )
    )
    valid = BatchGroup(sorted(headers), validated.filter(~is_invalid))

    def extract_columns(header: tuple[str, ...], batch_ids: list[str]) -> BatchGroup:
        columns = map(quoted_name, sanitize_column_names(header))
        exprs = (
            f"nullif(get(fields, {index}), '') AS {column}"
            for index, column in enumerate(columns)
        )
        return BatchGroup(
            batch_ids, valid.only(batch_ids).rows.selectExpr("batch_id", *exprs)
        )

    lake.quarantine.write(
        BatchGroup(
            valid.batch_ids,
            validated.filter(is_invalid).select(*QUARANTINE_SCHEMA.names),
        )
    )
    lake.raw.write(
        *infer_types(
            [
                extract_columns(header, batch_ids)
                for header, batch_ids in group_batches_by_layout(headers).items()
            ]
        )
    )


def read_quarantined_records(lake: Lake) -> DataFrame:
    """Return all quarantined records, each with its source line and rejection reason."""
    groups = lake.quarantine.read(lake.quarantine.batch_ids())
    return union_all(
        [
            create_small_df(lake.spark, [], QUARANTINE_SCHEMA),
            *(group.rows for group in groups),
        ]
    )
