"""Date and time arithmetic on timestamps without a time zone.

``date_trunc`` and ``timestampdiff`` convert their arguments using the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These functions avoid that by using only dates and intervals.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.functions.columns import ColumnOrName, as_column
from tripstar.functions.parsing import parse_time

MINUTE, HOUR, DAY = 60, 3600, 86400

# A batch id is the batch's upload timestamp in this format.
BATCH_ID_FORMAT = "%Y-%m-%d %H-%M-%S"


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def hour_bucket(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.make_timestamp_ntz(
        F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0)
    )


def week_start(time: ColumnOrName) -> Column:
    """Return the date of the Monday on or before ``time``."""
    return F.trunc(day_of(time), "week")


def week_bucket(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the week (Monday 00:00)."""
    return week_start(time).cast("timestamp_ntz")


def month_start(time: ColumnOrName) -> Column:
    return F.trunc(day_of(time), "month")


def month_key(time: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer, or 0 for null so that every row has a partition value."""
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))


def month_bounds(year_month: int) -> tuple[date, date]:
    """Return the first and last day of a month given as yyyyMM."""
    year, month = divmod(year_month, 100)
    return date(year, month, 1), date(year, month, monthrange(year, month)[1])


def day_key(time: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer, or 0 for null."""
    return F.coalesce(month_key(time) * 100 + F.day(time), F.lit(0))


def week_keys(first_day: date, last_day: date) -> list[int]:
    """Return the ``day_key`` of the Monday of each week that overlaps the inclusive date range."""
    mondays = map(
        date.fromordinal,
        range(first_day.toordinal() - first_day.weekday(), last_day.toordinal() + 1, 7),
    )
    return [
        monday.year * 10_000 + monday.month * 100 + monday.day for monday in mondays
    ]


def second_of_day(time: ColumnOrName) -> Column:
    return F.hour(time) * HOUR + F.minute(time) * MINUTE + F.second(time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit_seconds: int
) -> Column:
    """Return the number of whole units, such as ``HOUR``, between two timestamps."""
    return F.call_function(
        "div", (as_column(end) - as_column(start)).cast("long"), F.lit(unit_seconds)
    )


def upload_time(batch_id: ColumnOrName) -> Column:
    """Parse the upload timestamp from a batch id, returning null if it isn't a valid timestamp."""
    batch_id = as_column(batch_id)
    timestamp_str = F.concat_ws(
        ":", batch_id.substr(1, 13), batch_id.substr(15, 2), batch_id.substr(18, 2)
    )
    return F.when(batch_id.like("____-__-__ __-__-__"), parse_time(timestamp_str))
