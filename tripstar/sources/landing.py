"""The landing zone: unmodified uploads, stored as one folder of CSV files per batch."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from fnmatch import fnmatch
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.files import Folder
from tripstar.functions.csv_lines import READ_OPTIONS, split_header
from tripstar.operators.file_checks import get_first_lines
from tripstar.operators.relational import union_all, with_running_total
from tripstar.runtime import materialized, shuffle_partitions
from tripstar.schemas import TEXT, TRIP_SCHEMA, make_schema, make_string_schema
from tripstar.sources.batches import (
    BatchFolders,
    BatchGroup,
    partition_by_batch,
    to_standard_trips,
    group_batches_by_layout,
)
from tripstar.sources.lock import exclusive

logger = logging.getLogger(__name__)

LINES_PER_STRIPE = 25_000

# By default, Spark's CSV writer trims whitespace and truncates timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "maxRecordsPerFile": 1_000_000,
}
_MULTILINE_CSV_OPTIONS = {"multiLine": True, "lineSep": "\n"}


class BatchAlreadyLanded(FileExistsError):
    """Raised when a batch id already exists. None of the batches in that write are landed."""


class CsvLayout(NamedTuple):
    """The CSV layout of a batch: its header names and whether records may span multiple lines."""

    header: tuple[str, ...]
    multiline: bool

    @classmethod
    def of(cls, folder: Folder, file_name: str) -> "CsvLayout":
        """Detect a file's layout. Only files written by ``LandingZone.land`` have multiline records.

        Multiline files are not splittable, which is why their size is capped. Other files are split at line breaks,
        which also prevents an unmatched quote from consuming subsequent records.
        """
        header = split_header(folder.spark, folder.first_line(file_name))
        return cls(tuple(header), multiline=fnmatch(file_name, "part-*.csv"))


def sanitize_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, appending the position to any name that is empty, duplicated or ``batch_id``."""
    names = []
    used_names = {"", "batch_id"}
    original_names = {name.lower() for name in header}
    for position, name in enumerate(header, 1):
        if name.lower() in used_names:
            while name.lower() in used_names | original_names:
                name = f"{name}_{position}"
        names.append(name)
        used_names.add(name.lower())
    return names


class LandingZone(BatchFolders):
    """Write-once storage for incoming batches. All files in a batch start with the same header."""

    def upload(self, local_file: str, batch_id: str) -> None:
        """Copy a local CSV file to the landing zone, byte for byte. Multiline records are not supported."""
        source = Path(local_file).resolve(strict=True)
        with self._delivery([batch_id]) as staging:
            staging.batch_folder(batch_id).copy_in(str(source), "upload.csv")

    def land(self, trips: DataFrame) -> list[str]:
        """Write trips as CSV, partitioned by ``batch_id``, and return the batch ids."""
        batch_ids, df = partition_by_batch(trips)
        with self._delivery(batch_ids) as staging:
            df.write.partitionBy("batch_id").options(**_LOSSLESS_CSV_OPTIONS).csv(
                staging.folder.path
            )
        return batch_ids

    def read_back(
        self, batch_ids: Sequence[str], schema: StructType = TRIP_SCHEMA
    ) -> DataFrame:
        """Read rows written by ``land``. The round trip is lossless, except that empty strings become null."""
        reader = self.spark.read.format("csv").options(
            header=True, enforceSchema=False, mode="FAILFAST", **_MULTILINE_CSV_OPTIONS
        )
        return self._load(reader, schema.fields, batch_ids).rows

    def land_lines(
        self, lines_df: DataFrame, lines_per_stripe: int = LINES_PER_STRIPE
    ) -> list[str]:
        """Write files given as numbered lines to the landing zone and return their batch ids.

        Large files are striped across partitions, and each part file gets a copy of the header.
        """
        num_partitions = shuffle_partitions(self.spark)
        headers_df = materialized(get_first_lines(lines_df))
        stripe, last_stripe = (
            F.floor(F.col(name) / lines_per_stripe)
            for name in ("line_no", "last_line_no")
        )
        header_stripes = F.sequence(
            stripe, F.least(last_stripe, stripe + (num_partitions - 1))
        )
        header_copies_df = headers_df.withColumn(
            "stripe", F.explode(header_stripes)
        ).filter(F.col("stripe") > stripe)
        partition_id = F.pmod(
            F.hash("batch_id") + F.col("stripe"), F.lit(num_partitions)
        ).cast("int")
        partitioned_df = (
            union_all([lines_df.withColumn("stripe", stripe), header_copies_df])
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("batch_id", "line_no")
            .select("batch_id", "line_text")
        )
        batch_ids = sorted(
            row.batch_id for row in headers_df.select("batch_id").collect()
        )
        with self._delivery(batch_ids) as staging:
            partitioned_df.write.partitionBy("batch_id").text(staging.folder.path)
        return batch_ids

    def layouts(self, batch_ids: Sequence[str]) -> dict[str, CsvLayout]:
        """Return the layout of each requested batch that exists. Reads one line per batch."""
        return self._peek(batch_ids, CsvLayout.of)

    def read_text(self, layouts: Mapping[str, CsvLayout]) -> list[BatchGroup]:
        """Read all records with every header column as a string. Missing fields are null; extra fields are ignored."""
        return [
            self._read(layout, batch_ids)
            for layout, batch_ids in group_batches_by_layout(layouts).items()
        ]

    def read_lines(self, batch_ids: Sequence[str]) -> DataFrame:
        """Read batches as numbered lines for line-level validation. Multi-file batches keep only one header."""
        block = F.struct("_metadata.file_name", "_metadata.file_block_start")
        lines_df = self._load(
            self.spark.read.format("text"),
            make_schema(line_text=TEXT).fields,
            batch_ids,
        ).rows
        lines_df = lines_df.withColumns(
            {
                "block": block,
                "place": F.monotonically_increasing_id(),
                "lines": F.lit(1),
            }
        )
        is_first_in_block = (
            F.row_number().over(
                Window.partitionBy("batch_id", "block").orderBy("place")
            )
            == 1
        )
        return (
            with_running_total(lines_df, "lines", ["batch_id"], "block", ["place"])
            .withColumn(
                "is_header", is_first_in_block & (F.col("block.file_block_start") == 0)
            )
            .filter(~F.col("is_header") | (F.col("running_total") == 1))
            .select("batch_id", F.col("running_total").alias("line_no"), "line_text")
        )

    def read_declared(
        self,
        batch_ids: Sequence[str],
        columns: Sequence[str] = tuple(TRIP_SCHEMA.names),
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return trips from batches whose header is ``columns``, ignoring case, and rejection reasons for the rest."""
        expected_header = [name.lower() for name in columns]
        layouts = self.layouts(batch_ids)
        rejected = {
            batch_id: "no file has landed"
            for batch_id in batch_ids
            if batch_id not in layouts
        }
        for batch_id, layout in layouts.items():
            if [name.lower() for name in layout.header] != expected_header:
                rejected[batch_id] = (
                    f"the header is {','.join(layout.header)}, not {','.join(columns)}"
                )
        for batch_id, reason in rejected.items():
            logger.warning("Rejected batch %s: %s", batch_id, reason)
        groups = self.read_text(
            {
                batch_id: layout
                for batch_id, layout in layouts.items()
                if batch_id not in rejected
            }
        )
        return to_standard_trips(self.spark, groups), rejected

    @contextmanager
    def _delivery(self, batch_ids: Sequence[str]) -> Iterator[BatchFolders]:
        """Yield a hidden staging area for new batches, and move them into place if the block succeeds."""
        self._refuse_landed(batch_ids)
        staging_name = f"_delivery-{uuid.uuid4().hex}"
        staging = BatchFolders(self.folder / staging_name)
        try:
            yield staging
            with exclusive(self.folder / "_lock"):
                self._refuse_landed(batch_ids)
                for batch_id in batch_ids:
                    staging.batch_folder(batch_id).move_to(self.batch_folder(batch_id))
        finally:
            self.folder.remove(staging_name)

    def _refuse_landed(self, batch_ids: Sequence[str]) -> None:
        if existing_ids := sorted(set(batch_ids) & set(self.batch_ids())):
            raise BatchAlreadyLanded(f"already landed: {', '.join(existing_ids)}")

    def _read(self, layout: CsvLayout, batch_ids: Sequence[str]) -> BatchGroup:
        names = sanitize_column_names(layout.header)
        reader = self.spark.read.format("csv").options(
            header=bool(",".join(layout.header).strip()),
            enforceSchema=names != list(layout.header),
            **READ_OPTIONS,
        )
        if layout.multiline:
            reader = reader.options(**_MULTILINE_CSV_OPTIONS)
        return self._load(reader, make_string_schema(names).fields, batch_ids)
