"""Read and write WARC records in WACZ (ZIP) packages.

A package stores its WARC files under ``archive/`` without ZIP compression, with each record gzipped individually, and
its CDXJ indexes under ``indexes/``. This lets a single range read fetch any record, so many tasks can read one large
package in parallel.
"""

import gzip
import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripstar.files import Folder
from tripstar.llm import task_files
from tripstar.llm.arrays import SLICE_BYTES, bounded_ranges, text_ranges
from tripstar.llm.jobs import Steps, ship_package, stored, text_or_empty
from tripstar.llm.warc_records import (
    RESPONSE,
    REVISIT,
    format_record,
    parse_record,
    scan_records,
    target_uri,
)
from tripstar.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    get_data_offset,
    list_members,
    read_range,
    stream_member,
)
from tripstar.runtime import shuffle_partitions

MIN_REVISIT_BYTES = 100
RECORDS_PER_PACKAGE = 100_000
# Split size: records that start in the same split of a package are read by the same task.
READ_RANGE_BYTES = 1 << 20

_WARC_NAME = "data.warc.gz"
_INDEX_NAME_PATTERN = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
_INDEX_BATCH_SIZE = 8192
_GZIP_LEVEL = 3

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "mime": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def _surt_key(url: str) -> str:
    """Return a URL's SURT index sort key, e.g. ``org,example)/path`` for ``https://example.org/path``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _write_package(uri: str, pages: Iterable[dict], captured_at: datetime) -> int:
    """Stream pages into a new package and return the number of records written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]
    size, digest = 0, hashlib.sha256()
    with task_files.create(uri) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                record = gzip.compress(format_record(page, date), _GZIP_LEVEL, mtime=0)
                url, mime = target_uri(page["url"]), (
                    "warc/revisit" if page["refers_to"] else "text/html"
                )
                entry = {
                    "url": url,
                    "mime": mime,
                    "offset": size,
                    "length": len(record),
                    "filename": _WARC_NAME,
                }
                index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
                page_lines.append(json.dumps({"url": url, "ts": date}))
                size += warc.write(record)
                digest.update(record)
        members = [(f"archive/{_WARC_NAME}", size, digest)]
        for name, lines in (
            ("indexes/index.cdxj", sorted(index_lines)),
            ("pages/pages.jsonl", page_lines),
        ):
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED)
            members.append((name, len(content), hashlib.sha256(content)))
        resources = [
            {
                "name": name.rpartition("/")[2],
                "path": name,
                "bytes": size,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for name, size, digest in members
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _write_packages(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured_at: datetime,
    per_package: int,
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in text_ranges(batch["payload"])
    )
    pages = (page for batch_slice in slices for page in batch_slice.to_pylist())
    for first_page in pages:
        name = f"{task_files.attempt_file_name()}.wacz"
        count = _write_package(
            f"{folder}/{name}",
            chain([first_page], islice(pages, per_package - 1)),
            captured_at,
        )
        yield pa.record_batch({"name": [name], "n_records": [count]})


def write_packages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to WACZ packages in a new directory.

    The payload is the full HTML encoded as UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a response, and the others as
    revisits that refer to it. Null IDs sort last. Rows tied for the smallest ID are all written as responses with the
    same record ID.

    Other columns are ignored, and empty input produces no packages. The output is complete once the manifest exists.
    """
    spark = pages.sparkSession
    folder = task_files.require_empty_output(spark, path)
    ship_package(spark)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(
        _write_packages,
        folder=folder.uri,
        captured_at=captured_at,
        per_package=records_per_package,
    )
    record_id, first_record_id = (
        F.concat_ws(":", F.lit("urn:x-page"), "digest", c)
        for c in ("page_id", "first_id")
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    with Steps(spark) as steps:
        canonical_ids = steps.store(
            hashed_pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        records = hashed_pages.join(canonical_ids, "digest", "left").select(
            *hashed_pages.columns,
            record_id.alias("record_id"),
            F.when(is_revisit, first_record_id).alias("refers_to"),
        )
        stored(
            records.mapInArrow(write, "name string, n_records long"),
            (folder / task_files.MANIFEST).path,
        )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, re-raising parse errors as ``ArchiveError`` with the package URI."""
    try:
        with task_files.open_random_access(package) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ArchiveError(f"{package}: {error}") from error


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated gzip streams."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _scan_warc_entries(
    file: pa.NativeFile, members: Iterable[ZipMember]
) -> Iterator[dict]:
    """Generate index entries by scanning a package's WARC files without extracting them."""
    warc_files = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if not warc_files:
        raise ArchiveError("it has neither a CDXJ index nor a WARC file")
    for member in warc_files:
        if member.method != STORED:
            raise ArchiveError(
                f"{member.name} is compressed as a whole, so no record can be read alone"
            )
        start = get_data_offset(file, member)
        yield from scan_records(file, start, start + member.size)


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = list_members(file)
        indexes = [
            member
            for name, member in members.items()
            if _INDEX_NAME_PATTERN.fullmatch(name)
        ]
        if not indexes:
            yield from (
                entry | {"package": package}
                for entry in _scan_warc_entries(file, members.values())
            )
            return
        data_offsets = {
            name.removeprefix("archive/"): get_data_offset(file, member)
            for name, member in members.items()
            if name.startswith("archive/") and member.method == STORED
        }
        for index in indexes:
            chunks = stream_member(file, index)
            for line in _iter_lines(
                _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
            ):
                if not line.strip() or line.startswith(b"!meta "):
                    continue
                entry = json.loads(line.split(b" ", 2)[-1])
                name, offset, length = (
                    entry["filename"],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if (
                    name not in data_offsets
                    or offset + length > members[f"archive/{name}"].size
                ):
                    raise ArchiveError(
                        f"the index points at bytes of {name} that no stored member holds"
                    )
                yield entry | {
                    "package": package,
                    "offset": data_offsets[name] + offset,
                    "length": length,
                }


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packages = chain.from_iterable(batch["package"].to_pylist() for batch in batches)
    entries = chain.from_iterable(map(_read_index_entries, packages))
    while entry_batch := list(islice(entries, _INDEX_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the indexes of the packages in a directory into a DataFrame with one row per record.

    The columns are ``package``, ``url``, ``mime``, and the record's ``offset`` and ``length`` within the package.
    Packages are listed from the manifest if there is one; otherwise all ``.wacz`` and ``.zip`` files are used.

    Only ZIP directories and indexes are read, unless a package has no index, in which case a single task scans its WARC
    files and lists records of every type. A package that is corrupt or doesn't support random access to its records
    raises an error that includes its URI.
    """
    ship_package(spark)
    folder = Folder(spark, path)
    if folder.exists(task_files.MANIFEST):
        manifest = spark.read.parquet((folder / task_files.MANIFEST).path)
        packages = manifest.select(
            F.concat(F.lit(f"{folder.uri}/"), "name").alias("package")
        )
    else:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{wacz,zip}")
            .load(path)
        )
        packages = files.select(F.col("_metadata.file_path").alias("package"))
    return packages.repartition(shuffle_partitions(spark)).mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the records for sorted index rows, coalescing contiguous records into a single range read."""
    for batch in batches:
        for package, entries in groupby(batch.to_pylist(), itemgetter("package")):
            starts, lengths = np.array(
                [(entry["offset"], entry["length"]) for entry in entries]
            ).T
            ends = starts + lengths
            gaps = np.flatnonzero(starts[1:] != ends[:-1]) + 1
            with _open_package(package) as file:
                for slice_start, slice_end in bounded_ranges(lengths, SLICE_BYTES):
                    records = []
                    for lo, hi in pairwise(
                        [
                            slice_start,
                            *gaps[(gaps > slice_start) & (gaps < slice_end)],
                            slice_end,
                        ]
                    ):
                        data = read_range(
                            file, int(starts[lo]), int(ends[hi - 1] - starts[lo])
                        )
                        record_ranges = pairwise(
                            [0, *(ends[lo:hi] - starts[lo]).tolist()]
                        )
                        records += (
                            parse_record(data[start:end])
                            for start, end in record_ranges
                        )
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC records referenced by rows from ``read_index``. Filter the index first to read only a subset.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to_record`` and
    ``payload``, which is empty for revisits. Whitespace and control characters in URLs are returned percent-encoded.
    """
    split_id = F.floor(F.col("offset") / READ_RANGE_BYTES)
    # Index rows are small but expensive to process, so set the partition count to stop AQE from coalescing by size.
    ranges = index.select("package", "offset", "length").repartition(
        shuffle_partitions(index.sparkSession), "package", split_id
    )
    return ranges.sortWithinPartitions("package", "offset").mapInArrow(
        _read_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, and add that response's ``page_id`` as ``refers_to``.

    These values are null if the response is not in ``records``. The input is scanned more than once, so materialize it
    first.
    """
    referenced_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = records.where(F.col("record_type") == RESPONSE).join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = stored(
        responses.select("record_id", "page_id", *columns).dropDuplicates(["record_id"])
    )
    joined = records.join(
        originals, records["refers_to_record"] == originals["record_id"], "left"
    )
    is_revisit = records["record_type"] == REVISIT
    resolved = {
        name: F.when(is_revisit, originals[name]).otherwise(records[name])
        for name in columns
    }
    output_cols = [
        resolved.get(name, records[name]).alias(name)
        for name in records.columns
        if name != "refers_to"
    ]
    return joined.select(
        *output_cols, F.when(is_revisit, originals["page_id"]).alias("refers_to")
    )
