"""Strict parsing and type inference for uploaded text.

Spark's casts alone are too permissive: they accept ``2025`` as a timestamp and ``1d`` or ``NaN`` as a number.
"""

from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_DAY_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_DAY_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Matches numbers with more than 17 significant digits, the most needed to represent any double.
_EXCEEDS_DOUBLE_PRECISION_PATTERN = r"\A[-+0.]*+(?:\d\.?){18}"


class ValueType(IntFlag):
    """The inferred type of a value. Types are bit flags, so ``bit_or`` aggregates the types found in a column."""

    INTEGER = 1
    NUMBER = 3  # Includes the INTEGER bit, so a mix of both widens to NUMBER.
    BOOLEAN = 4
    DATE = 8
    TIMESTAMP = 16
    STRING = 32


SQL_TYPES = {
    ValueType.INTEGER: "bigint",
    ValueType.NUMBER: "double",
    ValueType.BOOLEAN: "boolean",
    ValueType.DATE: "date",
    ValueType.TIMESTAMP: "timestamp_ntz",
    ValueType.STRING: "string",
}


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid.

    A ``T`` separator and up to six fractional digits are also accepted.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, returning null if invalid."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def infer_value_type(text: Column) -> Column:
    """Return the narrowest ``ValueType`` for a single value, or 0 for null.

    Cheap checks run first, so most values are matched against at most one regex.
    """
    is_non_numeric = F.ascii(text) > ord("9")
    is_boolean = F.octet_length(text).isin(4, 5) & text.rlike(_BOOLEAN_PATTERN)
    return (
        F.when(text.isNull(), 0)
        .when(is_non_numeric, _type_or_string(is_boolean, ValueType.BOOLEAN))
        .when(
            text.contains(":"),
            _type_or_string(parse_time(text).isNotNull(), ValueType.TIMESTAMP),
        )
        .when(
            text.contains("."),
            _type_or_string(text.rlike(_NUMBER_PATTERN), ValueType.NUMBER),
        )
        .when(text.rlike(_INTEGER_PATTERN), ValueType.INTEGER.value)
        .when(
            text.rlike(_DATE_PATTERN),
            _type_or_string(text.try_cast("date").isNotNull(), ValueType.DATE),
        )
        .otherwise(_type_or_string(text.rlike(_NUMBER_PATTERN), ValueType.NUMBER))
    )


def _type_or_string(condition: Column, value_type: ValueType) -> Column:
    return F.when(condition, value_type.value).otherwise(ValueType.STRING.value)


def infer_common_type(text: Column) -> Column:
    """Aggregate function: return the narrowest ``ValueType`` for all values in a group, falling back to ``STRING``."""
    type_mask = F.bit_or(infer_value_type(text))
    return F.when(
        type_mask.isin([member.value for member in SQL_TYPES]), type_mask
    ).otherwise(ValueType.STRING.value)


def infer_storage_type(text: Column) -> Column:
    """Aggregate function: return the ``ValueType`` in which to store a group's values.

    Like ``infer_common_type``, but uses ``STRING`` for numbers that would lose precision as doubles, such as long ids.
    """
    size = F.octet_length(text)
    is_lossy = F.when(
        text.contains("."), (size > 18) & text.rlike(_EXCEEDS_DOUBLE_PRECISION_PATTERN)
    ).otherwise(size > 15)
    common_type = infer_common_type(text)
    return F.when(
        (common_type == ValueType.NUMBER.value) & F.bool_or(is_lossy),
        ValueType.STRING.value,
    ).otherwise(common_type)


def value_type_name(value_type: Column) -> Column:
    return F.coalesce(
        *(
            F.when(value_type == member.value, member.name.lower())
            for member in SQL_TYPES
        )
    )
