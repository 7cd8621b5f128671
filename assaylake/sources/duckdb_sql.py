"""DuckDB reference queries that the tests compare against the file readers and the export."""

from collections.abc import Iterable

from assaylake.functions.duckdb_sql import text
from assaylake.schemas import LAB_RAW_COLUMNS

_LINES = r"""
list_filter(
    list_transform(
        regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*\n?'),
        lambda line: regexp_replace(line, '\r?\n$', '')),
    lambda line: line <> '')
"""
_CELLS_OF_LINE = """
list_transform(
    regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
    lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell))
"""

CSV_FILES = rf"""
SELECT *, len(list_distinct(header)) < len(header) AS collide
FROM (
    SELECT * EXCLUDE (body), lines[2:] AS records, list_transform(
        coalesce(lines[1], []),
        lambda name: replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
    ) AS header
    FROM (
        SELECT *, list_transform({_LINES}, lambda line: {_CELLS_OF_LINE}) AS lines
        FROM file_drops WHERE ends_with(file_name, '.csv')))
"""

ACCEPTED_RECORDS = f"""
SELECT * FROM (
    SELECT drop_id, feed, file_name, dropped_at, header, unnest(records) AS cells,
           generate_subscripts(records, 1) AS record_no
    FROM ({CSV_FILES}) WHERE NOT collide)
WHERE len(cells) <= len(header)
"""


def named_cells(names: Iterable[str]) -> str:
    return ", ".join(
        f"{text(f'cells[list_position(header, {name!r})]')} AS {name}" for name in names
    )


LAB_RECORDS = f"""
SELECT drop_id, record_no, file_name, {named_cells(LAB_RAW_COLUMNS)}
FROM ({ACCEPTED_RECORDS}) WHERE feed = 'lab_results'
"""

EXPORTED_ARCHIVE = """
SELECT nullif(COLUMNS('_id$|test_type|unit|lab_site|priority|remark|src_file'), ''),
       CASE WHEN NOT isnan(result_value) THEN result_value END AS result_value,
       collected_time, completed_time, result_date, src_row
FROM lab_archive
"""
