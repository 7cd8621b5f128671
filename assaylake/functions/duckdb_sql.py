"""DuckDB equivalents of the cell parsers, used to build the reference SQL for tests."""

from collections.abc import Iterable

from assaylake.functions.cells import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_LAB_TIME_PATTERN = rf" *\d{{4}}-\d\d-\d\d([ T]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d{{1,6}})?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)? *"
_STOCK_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    r"\d\d\.\d\d\.\d{4}": "%d.%m.%Y",
    r"\d{8}": "%Y%m%d",
    r"\d\d-[A-Za-z]{3}-\d{4}": "%d-%b-%Y",
}

MICROS = "date_diff('microsecond', collected_time, completed_time)"
MINUTES = f"({MICROS} / 6e7)"


def text(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ({_MISSING_TOKENS_SQL}) THEN {cell} END"


def texts(columns: Iterable[str]) -> str:
    return ", ".join(f"{text(name)} AS {name}" for name in columns)


def number(cell: str) -> str:
    value = f"TRY_CAST(trim({cell}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') AND isfinite({value}) THEN {value} END"


def lab_date(cell: str) -> str:
    date_part = f"TRY_CAST(trim({cell}, ' ')[:10] AS DATE)"
    return f"CASE WHEN regexp_full_match({cell}, '{_LAB_TIME_PATTERN}') AND year({date_part}) > 0 THEN {date_part} END"


def lab_time(cell: str) -> str:
    time_part = rf"nullif(regexp_extract({cell}, '\d[ T]([\d:.]+)', 1), '')"
    offset = rf"nullif(regexp_extract({cell}, '([+-]\d\d:\d\d) *$', 1), '') || ':00'"
    return (
        f"({lab_date(cell)} + TRY_CAST(coalesce({time_part}, '00:00') AS TIME)"
        f" - TRY_CAST(coalesce({offset}, '00:00:00').replace('+', '') AS INTERVAL))"
    )


def _parse_stock_date_part(date_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN regexp_full_match({date_expr}, '{pattern}')"
        f" AND year(try_strptime({date_expr}, '{date_format}')) > 0"
        f" THEN try_strptime({date_expr}, '{date_format}')"
        for pattern, date_format in _STOCK_DATE_FORMATS.items()
    )
    return f"CAST(CASE {when_clauses} END AS DATE)"


def stock_date(cell: str) -> str:
    return _parse_stock_date_part(f"trim({cell}, ' ')")


def stock_time(cell: str) -> str:
    trimmed = f"trim({cell}, ' ')"
    time_pattern = rf"[ T]({_HOUR_MINUTE_PATTERN}:[0-5]\d)$"
    date_part = _parse_stock_date_part(
        f"regexp_replace({trimmed}, '{time_pattern}', '')"
    )
    return f"({date_part} + coalesce(nullif(regexp_extract({trimmed}, '{time_pattern}', 1), ''), '00:00')::TIME)"
