"""Parsers that convert raw string cells to typed values.

An unparseable cell becomes null and never fails a job. Spark's casts are too permissive (they
accept `1d` as a number and `12:30` as a timestamp today), so every parser validates the format
first. None of them depends on the session time zone or ANSI mode.
"""

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by spreadsheets, databases and dataframe libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LAB_TIME_PATTERN = (
    rf"{_YEAR_PATTERN}-\d\d-\d\d"
    rf"(?:[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"
)
_STOCK_TIME_PATTERN = rf"[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d\z"

# Date formats sent by pharmacy stores, each mapped to the regex that validates it.
STOCK_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
    "yyyyMMdd": rf"{_YEAR_PATTERN}\d{{4}}",
    "dd-MMM-yyyy": rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN}",
}


def _matches_pattern(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A *+(?:{pattern}) *+\z")


@functools.lru_cache(maxsize=1)
def _missing_literals(context: SparkContext) -> list[Column]:
    """Return `MISSING_TOKENS` as literals.

    Cached per `context`: the literals are slow to create and only valid for its lifetime.
    """
    return [F.lit(token) for token in MISSING_TOKENS]


def text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is one of `MISSING_TOKENS`."""
    return F.when(~cell.isin(*_missing_literals(SparkContext.getOrCreate())), cell)


def number(cell: Column) -> Column:
    """Parse a finite number in ASCII digits, with optional sign, decimal point and exponent."""
    value = F.when(_matches_pattern(cell, _NUMBER_PATTERN), cell).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent."""
    return F.when(_matches_pattern(cell, r"[+-]?+\d++"), cell).try_cast("bigint")


def boolean(cell: Column) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return F.when(_matches_pattern(cell, "(?i)true|false"), cell).try_cast("boolean")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it does not propagate into avg and max aggregates."""
    return F.when(~F.isnan(value), value)


def lab_time(cell: Column) -> Column:
    """Parse an ISO-like date or timestamp to UTC. Values with no offset are assumed to be UTC."""
    trimmed = F.trim(cell)
    sign = F.substring(trimmed, -6, 1)
    has_offset = (F.length(trimmed) > len("yyyy-MM-dd")) & sign.isin("+", "-")
    offset = F.make_dt_interval(
        hours=F.substring(trimmed, -6, 3).try_cast("int"),
        mins=F.concat(sign, F.substring(trimmed, -2, 2)).try_cast("int"),
    )
    local_time = F.substring(trimmed, 1, F.length(trimmed) - len("+HH:mm"))
    utc_time = F.when(
        has_offset, local_time.try_cast("timestamp_ntz") - offset
    ).otherwise(F.rtrim(trimmed, F.lit("Z")).try_cast("timestamp_ntz"))
    return F.when(_matches_pattern(cell, _LAB_TIME_PATTERN), utc_time)


def lab_date(cell: Column) -> Column:
    """Parse the site's local date from a lab timestamp. It can differ from the UTC date."""
    date_part = F.substring(F.trim(cell), 1, len("yyyy-MM-dd"))
    return F.when(_matches_pattern(cell, _LAB_TIME_PATTERN), date_part.try_cast("date"))


def _parse_date_any_format(date_str: Column, followed_by: str) -> Column:
    return F.coalesce(
        *(
            F.when(
                date_str.rlike(rf"\A{pattern}(?:{followed_by})"),
                F.try_to_date(F.substring(date_str, 1, len(date_format)), date_format),
            )
            for date_format, pattern in STOCK_DATE_FORMATS.items()
        )
    )


def stock_date(cell: Column) -> Column:
    """Parse a date in any of `STOCK_DATE_FORMATS`."""
    return _parse_date_any_format(F.trim(cell), followed_by=r"\z")


def stock_time(cell: Column) -> Column:
    """Parse a stock date with an optional `HH:mm:ss` as a timestamp, defaulting to midnight."""
    trimmed = F.trim(cell)
    date_part = _parse_date_any_format(
        trimmed, followed_by=rf"\z|{_STOCK_TIME_PATTERN}"
    )
    time_part = F.when(trimmed.contains(":"), F.substring(trimmed, -8, 8)).otherwise("")
    return F.concat(date_part.cast("string"), F.lit(" "), time_part).try_cast(
        "timestamp_ntz"
    )
