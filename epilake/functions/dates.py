"""Strict date parsing, and UTC calendar fields that ignore the session's time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc, try_to_date, when

from epilake.functions.literals import quoted

# Report date format in the source data: two-digit month, one- or two-digit day.
REPORT_DATE_FORMAT = "yyyy/MM/d"

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(col_name: str, date_format: str = REPORT_DATE_FORMAT) -> Column:
    """Parse valid dates that exactly match the numeric ``date_format``; return null otherwise."""
    unsupported = (
        set(re.findall("[A-Za-z]+", date_format)) - _DATE_FIELD_PATTERNS.keys()
    )
    if unsupported:
        raise ValueError(
            f"Unsupported fields in date format {date_format!r}: {sorted(unsupported)}"
        )
    pattern = re.sub(
        "[A-Za-z]+",
        lambda match: _DATE_FIELD_PATTERNS[match[0]],
        re.escape(date_format),
    )
    column = col(quoted(col_name))
    return when(column.rlike(rf"\A{pattern}\z"), try_to_date(column, date_format))


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int({_periods_since_epoch_sql(col_name, seconds=86_400)}))"
    )


def utc_month(col_name: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(col_name), "month")


def utc_hour(col_name: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return expr(
        f"timestamp_seconds({_periods_since_epoch_sql(col_name, seconds=3_600)} * 3600)"
    )


def _periods_since_epoch_sql(col_name: str, seconds: int) -> str:
    """Build SQL for the number of periods since the Unix epoch, floored even before 1970."""
    epoch_micros = f"unix_micros({quoted(col_name)})"
    period_micros = seconds * 1_000_000
    return f"(({epoch_micros} - pmod({epoch_micros}, {period_micros})) div {period_micros})"
