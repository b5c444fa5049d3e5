"""Read and write warehouse tables in a SQL database over JDBC."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from datetime import datetime, time
from itertools import pairwise
from threading import RLock
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tripstar.files import Folder
from tripstar.functions.times import hour_bucket, month_bounds, month_key
from tripstar.operators.relational import union_all
from tripstar.runtime import run_in_parallel, new_scratch_folder
from tripstar.schemas import COUNT, DECLARED_TABLES, TEXT, TIME

JDBC_CONF_PREFIX = "spark.tripstar.jdbc."
MAX_ATTEMPTS = 3
ROWS_PER_TRANSACTION = 2_000_000
# Derby's maximum VARCHAR length; most other databases allow more.
VARCHAR_LENGTH = 32_672

_QUALIFIED_TABLE_NAMES = {name.partition(".")[2]: name for name in DECLARED_TABLES}
# SQLSTATE class for retryable transaction rollbacks, such as deadlocks.
_ROLLBACK_SQLSTATE_CLASS = "40"


class _TransactionChunk(NamedTuple):
    """A filter for the rows one transaction writes, and a SQL predicate for the target rows they replace."""

    rows: Column
    replaces: str | None = None


@dataclass(frozen=True)
class Database:
    """A SQL database accessed over JDBC by at most ``connections`` concurrent tasks.

    ``properties`` are Spark JDBC options, such as the user and password. Methods take a table's warehouse name, which
    resolves to its declared name, such as ``trips.facttrips``, or to an override in ``table_names``. Tables are created
    if missing but never dropped, which preserves their types, keys and grants.

    Rows are written in chunks (time ranges by default), each with its own connection and transaction. A retried Spark
    task would insert duplicates, so each chunk is first loaded into a staging table and reloaded if the row count is
    wrong. After a failure, each range contains either its old rows or its new ones; publish again to recover.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    _turn: RLock = field(default_factory=RLock, init=False, repr=False, compare=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database that ``spark.tripstar.jdbc.url`` names, if it is set.

        ``spark.tripstar.jdbc.table.<name>`` fills ``table_names``, and other settings with that prefix ``properties``.
        """
        settings = _extract_prefixed_settings(spark.conf.getAll, JDBC_CONF_PREFIX)
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        properties = {
            name: value
            for name, value in settings.items()
            if not name.startswith("table.")
        }
        return cls(
            spark,
            url,
            properties,
            _extract_prefixed_settings(settings, "table."),
            connections,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database for trying out publishing. Remote executors can't connect to it."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
            )
        derby_folder = Folder(spark, new_scratch_folder(spark, "derby"))
        derby_folder.touch("derby.log")
        path = urlparse(derby_folder.path).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        return cls(spark, f"jdbc:derby:{path}/warehouse;create=true")

    def declare(self, varchar_length: int = VARCHAR_LENGTH) -> None:
        """Create any missing schemas and tables, using ``VARCHAR`` for string columns.

        Tables created implicitly on first write use the database's unbounded text type instead.
        """
        for table in _QUALIFIED_TABLE_NAMES:
            self._create_if_absent(table, f"VARCHAR({varchar_length})")

    def describe(self) -> DataFrame:
        """Profile each column of the declared tables: SQL type, row count, null count and total characters."""

        def profile_table(table: str) -> DataFrame:
            column_stats = [
                F.struct(
                    F.lit(self._name(table).lower()).alias("table_name"),
                    F.lit(name.lower()).alias("column_name"),
                    F.lit(position).alias("column_no"),
                    F.lit(sql_type.lower()).alias("sql_type"),
                    F.count("*").alias("row_count"),
                    F.count_if(F.col(name).isNull()).alias("null_count"),
                    F.when(
                        F.lit("CHAR" in sql_type.upper()),
                        F.zeroifnull(F.sum(F.length(name))),
                    ).alias("total_chars"),
                )
                for position, (name, sql_type) in enumerate(
                    self._column_types(table).items(), 1
                )
            ]
            return (
                self.read(table)
                .agg(F.array(*column_stats).alias("columns"))
                .select(F.inline("columns"))
            )

        return union_all(map(profile_table, _QUALIFIED_TABLE_NAMES))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table in one transaction, or one per time range if it has a ``datetime`` column."""
        if "datetime" in df.columns:
            self._deliver(
                table,
                df,
                self._time_shares(table, df.groupBy(hour_bucket("datetime")).count()),
            )
        else:
            self._deliver(table, df, [_TransactionChunk(F.lit(True), "1 = 1")])

    def replace_months(self, table: str, df: DataFrame, months: Sequence[int]) -> None:
        """Overwrite only the given months, identified by ``month_key``, with the matching rows of ``df``."""
        column = self._columns(table)["datetime"]

        def build_month_predicate(month: int) -> str:
            if not month:
                return f"{column} IS NULL"
            start, end = map(
                datetime.combine, month_bounds(month), (time.min, time.max)
            )
            return f"{column} BETWEEN {self._literal(start)} AND {self._literal(end)}"

        self._deliver(
            table,
            df,
            [
                _TransactionChunk(
                    month_key("datetime") == month, build_month_predicate(month)
                )
                for month in months
            ],
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table. Each chunk is committed atomically and at most once."""
        num_chunks = self._n_shares(df.count())
        chunk_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))
        self._deliver(
            table,
            df,
            [_TransactionChunk(chunk_id == index) for index in range(num_chunks)],
        )

    def insert(self, table: str, rows: Sequence[tuple]) -> None:
        """Insert a few metadata rows in one transaction, without a Spark job or a staging table."""
        columns = self._columns(table)
        names = DECLARED_TABLES[_QUALIFIED_TABLE_NAMES[table]].names
        target_columns = ", ".join(map(columns.get, names))
        placeholders = ", ".join("?" * len(names))
        with self._transaction() as connection:
            statement = connection.prepareStatement(
                f"INSERT INTO {self._name(table)} ({target_columns}) VALUES ({placeholders})"
            )
            for row in rows:
                for position, value in enumerate(row, 1):
                    statement.setObject(
                        position,
                        (
                            self._timestamp(value)
                            if isinstance(value, datetime)
                            else value
                        ),
                    )
                statement.addBatch()
            statement.executeBatch()

    def read(self, table: str) -> DataFrame:
        """Read a table. If it has a ``datetime`` column, read it in parallel partitions of roughly equal size."""
        name = self._name(table)
        df = self._reader().jdbc(self.url, name)
        if "datetime" in map(str.lower, df.columns):
            column = self._columns(table)["datetime"]
            hourly_counts_df = self._ask(
                f"SELECT MIN(t) AS earliest, COUNT(*) AS n FROM (SELECT {column} AS t, CAST({column} AS DATE) AS d, "
                f"{{fn HOUR({column})}} AS h FROM {name}) hours GROUP BY d, h"
            )
            chunks = self._time_shares(
                table,
                hourly_counts_df.select(
                    hour_bucket("earliest"), F.col("n").cast(COUNT)
                ),
            )
            df = self._reader().jdbc(
                self.url, name, predicates=[chunk.replaces for chunk in chunks]
            )
        return df.toDF(*map(str.lower, df.columns)).coalesce(self.connections)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction, retrying if the database rolls it back due to a conflict."""
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                with self._transaction() as connection:
                    for statement in statements:
                        connection.createStatement().execute(statement)
                return
            except Py4JJavaError as error:
                if attempt == MAX_ATTEMPTS or not (
                    error.java_exception.getSQLState() or ""
                ).startswith(_ROLLBACK_SQLSTATE_CLASS):
                    raise

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        # Serialize transactions on Derby: large writes lock the whole table, and lock waits time out after a minute.
        with self._turn if self._is_derby else nullcontext(), closing(
            self._connect()
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _deliver(
        self, table: str, df: DataFrame, chunks: Sequence[_TransactionChunk]
    ) -> None:
        name = self._name(table)
        columns = self._columns(table)
        target_columns = ", ".join(map(columns.get, df.columns))
        source_columns = ", ".join(self._quoted(df.columns))
        scratch_folder = Folder(self.spark, new_scratch_folder(self.spark, "delivery"))

        def write_chunk(index: int) -> None:
            chunk_folder = scratch_folder / f"share={index}"
            staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
            statements = (
                [f"DELETE FROM {name} WHERE {chunks[index].replaces}"]
                if chunks[index].replaces
                else []
            )
            try:
                if chunk_folder.exists():
                    self._stage(
                        self.spark.read.schema(df.schema).parquet(chunk_folder.path),
                        staging_table,
                    )
                    statements.append(
                        f"INSERT INTO {name} ({target_columns}) SELECT {source_columns} FROM {staging_table}"
                    )
                self.execute(*statements)
            finally:
                with suppress(Py4JJavaError):
                    self.execute(f"DROP TABLE {staging_table}")

        chunk_id = F.coalesce(
            *(F.when(chunk.rows, index) for index, chunk in enumerate(chunks)),
            F.lit(None).cast("int"),
        )
        try:
            df.withColumn("share", chunk_id).dropna(subset="share").write.parquet(
                scratch_folder.path, partitionBy="share"
            )
            run_in_parallel(
                self.spark, write_chunk, range(len(chunks)), self.connections
            )
        finally:
            scratch_folder.remove()

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        expected_count = df.count()
        for _ in range(MAX_ATTEMPTS):
            self._write(df, staging_table, "overwrite")
            actual_count = self._ask(
                f"SELECT COUNT(*) AS staged FROM {staging_table}"
            ).first()[0]
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{staging_table} holds {actual_count} rows instead of {expected_count}"
        )

    def _n_shares(self, num_rows: int) -> int:
        return max(self.connections, math.ceil(num_rows / ROWS_PER_TRANSACTION))

    def _time_shares(
        self, table: str, hourly_counts_df: DataFrame
    ) -> list[_TransactionChunk]:
        """Return disjoint ranges with similar row counts that cover all timestamps. Nulls go in the first range."""
        counts = sorted(
            (hour or datetime.min, count) for hour, count in hourly_counts_df.collect()
        )
        total = sum(count for _, count in counts)
        boundaries, chunk_size = [], 0
        for hour, count in counts:
            if chunk_size * self._n_shares(total) >= total:
                boundaries.append(hour)
                chunk_size = 0
            chunk_size += count
        if not boundaries:
            return [_TransactionChunk(F.lit(True), "1 = 1")]

        column = self._columns(table)["datetime"]
        literals = list(map(self._literal, boundaries))
        inner_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(literals)
        ]
        predicates = [
            f"{column} < {literals[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {literals[-1]}",
        ]
        # Each row is assigned to the first matching chunk, so upper bounds are sufficient.
        upper_bound_filters = [
            F.coalesce(
                F.col("datetime") < F.lit(boundary.isoformat()).cast(TIME), F.lit(True)
            )
            for boundary in boundaries
        ]
        return list(
            map(_TransactionChunk, [*upper_bound_filters, F.lit(True)], predicates)
        )

    def _columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted identifiers, creating the table if it is missing."""
        names = list(
            self._create_if_absent(table, "CLOB" if self._is_derby else "TEXT")
        )
        return dict(zip(map(str.lower, names), self._quoted(names)))

    def _create_if_absent(self, table: str, text_type: str) -> dict[str, str]:
        with suppress(Py4JJavaError):
            return self._column_types(table)
        name = self._name(table)
        sql_types = {TEXT: text_type, TIME: "TIMESTAMP", COUNT: "BIGINT"}
        columns_ddl = ", ".join(
            f"{column.name} {sql_types[column.dataType]}"
            for column in DECLARED_TABLES[_QUALIFIED_TABLE_NAMES[table]]
        )
        with self._turn:
            with suppress(Py4JJavaError):
                return self._column_types(table)
            # Not every database supports IF NOT EXISTS. If the schema is still missing, CREATE TABLE will fail.
            if "." in name:
                with suppress(Py4JJavaError):
                    self.execute(f"CREATE SCHEMA {name.rpartition('.')[0]}")
            self.execute(f"CREATE TABLE {name} ({columns_ddl})")
        return self._column_types(table)

    def _column_types(self, table: str) -> dict[str, str]:
        with closing(self._connect()) as connection:
            query = f"SELECT * FROM {self._name(table)} WHERE 1 = 0"
            metadata = connection.createStatement().executeQuery(query).getMetaData()
            positions = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(position): metadata.getColumnTypeName(position)
                for position in positions
            }

    def _timestamp(self, value: datetime) -> JavaObject:
        """Convert a naive datetime to a JDBC timestamp the same way Spark's writer does for this dialect."""
        jvm = self.spark._jvm
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        return dialect.convertTimestampNTZToJavaTimestamp(
            jvm.java.time.LocalDateTime.parse(value.isoformat())
        )

    def _literal(self, value: datetime) -> str:
        return f"{{ts '{self._timestamp(value)}'}}"

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _name(self, table: str) -> str:
        return self.table_names.get(table) or _QUALIFIED_TABLE_NAMES.get(table, table)

    def _reader(self) -> DataFrameReader:
        # Disable predicate pushdown on Derby: Spark stores strings as CLOB, which Derby can't compare.
        defaults = {
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
            "pushDownPredicate": not self._is_derby,
        }
        return self.spark.read.options(**{**defaults, **self.properties})

    def _ask(self, query: str) -> DataFrame:
        return self._reader().format("jdbc").load(url=self.url, query=query)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        """Write a DataFrame over a single JDBC connection."""
        defaults = {"numPartitions": 1, "batchsize": 10_000}
        df.write.options(**{**defaults, **self.properties}).jdbc(self.url, table, mode)

    def _quoted(self, names: Sequence[str]) -> list[str]:
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{name}{quote}" for name in names]

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def _extract_prefixed_settings(
    settings: Mapping[str, str], prefix: str
) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }
