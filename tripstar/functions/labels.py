"""Normalisation, comparison and surrogate keys for region and data source labels."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.functions.columns import ColumnOrName


def normalize_label(label: ColumnOrName) -> Column:
    """Lowercase a label for comparison, preserving spaces and accents."""
    return F.lower(label)


def surrogate_key(label: ColumnOrName) -> Column:
    """Return the hex SHA-256 of the normalised label, or null for a null label.

    The key is deterministic, so loads can derive it without coordination.
    """
    return F.sha2(normalize_label(label), 256)


def label_equals(label: ColumnOrName, value: str) -> Column:
    """Return whether a label equals ``value`` case-insensitively, or null for a null label."""
    return normalize_label(label) == normalize_label(F.lit(value))


def spelling_family(label: ColumnOrName) -> Column:
    """Lowercase, trim and NFC-normalise a label to group spelling variants of the same name.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct labels, not to every trip.
    """

    @F.pandas_udf("string")
    def normalize_nfc(text: pd.Series) -> pd.Series:
        return text.astype("string").str.normalize("NFC")

    return normalize_nfc(F.trim(normalize_label(label)))
