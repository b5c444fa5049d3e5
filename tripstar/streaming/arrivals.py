"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripstar.functions.csv_lines import READ_OPTIONS
from tripstar.operators.trips import conform_to_schema
from tripstar.runtime import settings
from tripstar.schemas import make_string_schema

# State never expires, so use RocksDB to keep it on disk rather than on the heap. Session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Stream files recursively from ``path``, limiting each micro-batch to ``bytes_per_batch``.

    Each CSV file must have a header listing the ``schema`` columns in order, or the query fails. CSV values are parsed
    as strictly as in a batch load.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
    )
    if file_format != "csv":
        return reader.load(path, file_format, schema)
    raw_df = reader.csv(
        path,
        make_string_schema(schema.names),
        header=True,
        enforceSchema=False,
        **READ_OPTIONS
    )
    return conform_to_schema(raw_df, schema=schema)


def start(
    stream_df: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``on_batch``. Failed batches are replayed.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all available input and
    stops. Restarting with the same ``checkpoint`` resumes where it left off.
    """
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with settings(
        spark,
        {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_CONF.items()
        },
    ):
        return writer.foreachBatch(on_batch).start()
