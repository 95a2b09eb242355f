"""Date and time functions. Malformed strings yield null, and results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400
TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _is_valid_time_sql(text: str) -> str:
    return f"({text} RLIKE r'{TIME_PATTERN}')"


def is_valid_time(text: str) -> Column:
    """Check whether the string is exactly `HH:MM:SS`, from 00:00:00 to 23:59:59."""
    return expr(_is_valid_time_sql(text))


def hour_of(text: str) -> Column:
    """Extract the hour from a valid time string."""
    return expr(
        f"IF({_is_valid_time_sql(text)}, try_cast(left({text}, 2) AS INT), NULL)"
    )


def second_of_day(text: str) -> Column:
    """Convert a valid time string to seconds since midnight."""
    hours, minutes, seconds = (
        f"try_cast(substr({text}, {start}, 2) AS INT)" for start in (1, 4, 7)
    )
    return expr(
        f"IF({_is_valid_time_sql(text)}, {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"
    )


def circular_hour_diff(first: str, second: str, period: int = 24) -> Column:
    """Return the circular distance between two hours: 23:00 and 01:00 are two hours apart."""
    abs_diff = f"abs(({first}) - ({second}))"
    return expr(f"least({abs_diff}, {period} - {abs_diff})")


def strict_date(text: str) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format."""
    return expr(f"IF({text} RLIKE r'{DATE_PATTERN}', try_cast({text} AS DATE), NULL)")


def is_weekend(date: str) -> Column:
    """Return 1 for Saturday or Sunday, otherwise 0."""
    return expr(f"int(weekday({date}) >= 5)")


def week_start(date: str) -> Column:
    """Return the Monday on or before the date."""
    return expr(f"date_sub({date}, weekday({date}))")


def make_utc_timestamp(date: str, seconds: str = "0") -> Column:
    """Build a timestamp from a date and an offset in seconds from midnight UTC."""
    return expr(
        f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L + ({seconds}))"
    )


def utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({instant}) / {SECONDS_PER_DAY})))"
    )
