"""Column expressions for dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import MAXYEAR, date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    day,
    expr,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_extract,
    timestamp_seconds,
    trunc,
    when,
)

from tallyhouse.functions import as_column


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a date in strict dd/MM/yyyy format; null if invalid."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(r"^\d\d/\d\d/(?!0000)\d{4}\z"), iso_date.try_cast("date"))


def parse_utc_time(text: Column | str) -> Column:
    """Parse a timestamp in strict yyyy-MM-ddTHH:mm:ss.SSSSSSZ format; null if invalid."""
    ntz_text = regexp_extract(
        text, r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6})Z\z", 1
    )
    return ntz_text.try_cast("timestamp_ntz")


def ntz_to_utc_timestamp(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ value to a TIMESTAMP, interpreting it as UTC."""
    since_epoch = as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def in_years(timestamp: Column | str, years: Iterable[int]) -> Column:
    """Check whether a date falls in any of `years`, using ranges to allow predicate pushdown."""
    timestamp = as_column(timestamp)

    def in_year(year: int) -> Column:
        on_or_after_start = timestamp >= date(year, 1, 1)
        return (
            on_or_after_start
            if year == MAXYEAR
            else on_or_after_start & (timestamp < date(year + 1, 1, 1))
        )

    return reduce(operator.or_, map(in_year, years), lit(False))


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the bucket containing `timestamp`. `width` must be in whole seconds."""
    seconds = (as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )
    return floor(seconds / width.total_seconds())


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        F.year(timestamp), month(timestamp), day(timestamp), hour(timestamp), zero, zero
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday of the week containing `timestamp`."""
    return trunc(as_column(timestamp).cast("date"), "week")
