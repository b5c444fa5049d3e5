"""Helpers for accepting either a Column or a column name, as Spark's built-in functions do."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted_name(name: str) -> str:
    """Quote ``name`` as an SQL identifier. Handles dots and backticks, which can appear in CSV headers."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return F.col(quoted_name(name))
