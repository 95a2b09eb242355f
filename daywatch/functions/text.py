"""String functions for file names and display text. Lengths are in Unicode code points; null text stays null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from daywatch.functions.sql import to_sql_literals

# Sentinel values that, like null, mean the session opened no file.
NO_FILE_VALUES = ("", "None")


def has_file(file_name: str) -> Column:
    """Check whether the value is a file name rather than null or a sentinel. Never returns null."""
    return expr(
        f"({file_name} IS NOT NULL AND {file_name} NOT IN ({to_sql_literals(NO_FILE_VALUES)}))"
    )


def file_extension(file_name: str) -> Column:
    """Return the text after the last dot, or the whole name if it has no dot."""
    return expr(f"substring_index({file_name}, '.', -1)")


def initials(name: str) -> Column:
    """Concatenate the first character of each word."""
    return expr(f"array_join(transform(split({name}, ' '), word -> left(word, 1)), '')")


def shorten(text: str, limit: int = 23) -> Column:
    """Truncate text longer than `limit` to that length, including a trailing `..`."""
    return expr(
        f"IF(length({text}) > {limit}, left({text}, {limit - 2}) || '..', {text})"
    )


def title_of(identifier: str) -> Column:
    """Convert snake_case to title case, e.g. `odd_hour_usb` to `Odd Hour Usb`."""
    return expr(f"initcap(replace({identifier}, '_', ' '))")


def contains_any_case(text: str, term: str) -> Column:
    """Check whether the text contains the term, ignoring case. Returns false for null text."""
    return expr(f"contains(lower({text}), lower({term})) IS TRUE")
