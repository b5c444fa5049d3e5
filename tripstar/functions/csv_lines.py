"""Parse individual CSV lines with the same parser that loads the files, so validation matches load behaviour."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"
# The parser preallocates this many fields, including any beyond the schema. A longer record causes a read error.
READ_OPTIONS = {"maxColumns": str(1 << 20)}


def is_blank(line: ColumnOrName) -> Column:
    """Return whether the CSV reader would skip the line as blank."""
    return (F.ascii(line) <= ord(" ")) & ~as_column(line).rlike(r"[^\x00-\x20]")


def parse_line(line: ColumnOrName, n_fields: int) -> Column:
    """Parse a CSV line into a struct of ``fields`` and ``ragged``.

    ``fields`` holds the first ``n_fields`` values, null where empty or missing. ``ragged`` flags a malformed record.
    """
    field_names = [f"field_{position}" for position in range(n_fields)]
    schema = ", ".join(f"{name} string" for name in (*field_names, "misfit"))
    parsed = F.from_csv(
        line, schema, READ_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    )

    def unpack_record(record: Column) -> Column:
        fields = F.array(*(record[name] for name in field_names))
        return F.struct(
            fields.alias("fields"), record["misfit"].isNotNull().alias("ragged")
        )

    # Bind the record to a lambda variable so the line is parsed once rather than once per field.
    return F.transform(F.array(parsed), unpack_record)[0]


def split_header(spark: SparkSession, line: str) -> list[str]:
    """Split a header line into column names, using Spark's CSV parser only if it contains quotes."""
    line = line.removeprefix(BYTE_ORDER_MARK)
    if '"' not in line:
        return line.split(",")
    single_row_df = spark.range(1, numPartitions=1)
    n_fields = (
        single_row_df.select(F.schema_of_csv(F.lit(line), READ_OPTIONS))
        .first()[0]
        .count(":")
    )
    return [
        name or ""
        for name in single_row_df.select(
            parse_line(F.lit(line), n_fields)["fields"]
        ).first()[0]
    ]
