"""Spark utilities for the operators: shipping code to workers and materialising intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.files import Folder
from tripstar.runtime import new_scratch_folder, settings

_STEP_SETTINGS = {
    # Enable AQE skew join handling regardless of the session's configuration.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to Python workers once per application, so it need not be installed on executors."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_folder(spark, "code"))
    name = f"{package.name}-{uuid.uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    sc.addPyFile((folder / name).uri)
    _shipped_app_ids.add(sc.applicationId)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly materialise ``df`` as Parquet on shared storage, so it survives the loss of executors or its inputs."""
    spark = df.sparkSession
    path = path or new_scratch_folder(spark, "table")
    with settings(spark, _STEP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """Context manager that stores an operator's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_folder(spark, "steps"))

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        return stored(df, f"{self._folder.path}/{uuid.uuid4().hex}")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that filter pushdown and projection collapsing cannot re-evaluate it."""
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute or copy it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def sanitize_utf8(col_name: str) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD. Spark strings can hold it; Python's cannot."""
    return F.make_valid_utf8(text_or_empty(col_name))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Struct fields compare null-safely.

    Both fields are nullable to match stored tables. Otherwise, joining with one would cast the key and add a shuffle.
    """
    text = F.col(text_col).cast("string")
    return F.struct(
        F.col(id_col).alias("id"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("text_hash"),
    )
