"""DuckDB reference queries that produce the expected results for the Silver job tests."""

from assaylake.bronze.duckdb_sql import REPLACED_BRONZE
from assaylake.functions.duckdb_sql import (
    lab_date,
    lab_time,
    number,
    stock_date,
    stock_time,
    text,
    texts,
)
from assaylake.schemas import (
    LAB_RAW_COLUMNS,
    LAB_KEYS,
    LAB_OPTIONAL,
    LAB_REQUIRED,
    STOCK_RAW_COLUMNS,
)
from assaylake.silver.changes import COMPARED_COLUMNS
from assaylake.sources.duckdb_sql import ACCEPTED_RECORDS, named_cells

HAS_KEYS = "(" + " AND ".join(f"{name} IS NOT NULL" for name in LAB_KEYS) + ")"
SILVER_COLUMNS_SQL = ", ".join((*LAB_REQUIRED, "result_date"))
NEWEST_FIRST = "completed_time DESC NULLS LAST, src_file DESC, src_row DESC"


def typed_lab(relation: str) -> str:
    return f"""
    SELECT * REPLACE ({texts((*LAB_KEYS, "admission_id", "unit", *LAB_OPTIONAL))},
                      {number("result_value")} AS result_value,
                      {lab_time("collected_time")} AS collected_time,
                      {lab_time("completed_time")} AS completed_time),
           {lab_date("collected_time")} AS result_date
    FROM {relation}
    """


def deduplicate_results_sql(query: str, order_by: str) -> str:
    return f"""
    SELECT * FROM ({query})
    QUALIFY row_number() OVER (PARTITION BY lab_result_id ORDER BY {order_by}) = 1
    """


TYPED_FEED = typed_lab("lab_feed")
VALID_FEED = f"SELECT * FROM ({TYPED_FEED}) WHERE {HAS_KEYS}"
SILVER = deduplicate_results_sql(VALID_FEED, "src_file, src_row")

TYPED_CELLS = f"SELECT * EXCLUDE (landed_at) FROM ({TYPED_FEED})"
FIRST_DELIVERIES = f"SELECT * EXCLUDE (landed_at) FROM ({SILVER})"

LATEST_VERSIONS = deduplicate_results_sql(
    f"""SELECT {SILVER_COLUMNS_SQL}, src_file, src_row,
               count(*) OVER (PARTITION BY lab_result_id) AS deliveries
        FROM ({VALID_FEED})""",
    NEWEST_FIRST,
)

_FILE_RECORDS = f"""(
SELECT file_name, drop_id, record_no, {named_cells(LAB_RAW_COLUMNS)},
       len(list_filter(cells, lambda cell, place:
           {text("cell")} IS NOT NULL AND header[place] NOT IN {LAB_REQUIRED}))::INT AS extra_cells
FROM ({ACCEPTED_RECORDS}) WHERE feed = 'lab_results')
"""

SILVER_FROM_FILES = deduplicate_results_sql(
    f"""SELECT {SILVER_COLUMNS_SQL}, extra_cells, file_name, drop_id, record_no
        FROM ({typed_lab(_FILE_RECORDS)}) WHERE {HAS_KEYS}""",
    "file_name, drop_id, record_no",
)

STRICT_RECORDS = f"""
SELECT drop_id, record_no, file_name, {named_cells(LAB_REQUIRED)}
FROM ({ACCEPTED_RECORDS})
WHERE feed = 'lab_results'
  AND len(list_filter(cells, lambda cell: {text("cell")} IS NOT NULL)) = len(header)
QUALIFY row_number() OVER (PARTITION BY drop_id, cells ORDER BY record_no) = 1
"""

ANY_SCHEMA_CELLS = f"""
WITH filled AS (
    SELECT *, {number("cell")} AS value FROM (
        SELECT file_name, drop_id, record_no, unnest(header) AS column_name, unnest(cells) AS cell
        FROM ({ACCEPTED_RECORDS}) WHERE feed = 'api')
    WHERE {text("cell")} IS NOT NULL),
comparable AS (
    SELECT *, if(bool_and(value IS NOT NULL) OVER (PARTITION BY column_name),
                 if(value = 0, '0', value::VARCHAR), cell) AS content
    FROM filled),
kept AS (
    SELECT drop_id, record_no FROM (
        SELECT file_name, drop_id, record_no,
               list([column_name, content] ORDER BY column_name) AS record
        FROM comparable GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY record ORDER BY file_name, drop_id, record_no) = 1)
SELECT drop_id, record_no, column_name, cell FROM filled JOIN kept USING (drop_id, record_no)
"""

_STOCK_COLUMNS_SQL = ", ".join(STOCK_RAW_COLUMNS)
_STOCK_TEXT = f"SELECT {texts(STOCK_RAW_COLUMNS)}, src_file, src_row FROM drug_feed"


def _all_numeric_sql(name: str) -> str:
    return f"count({name}) = count({number(name)})"


_STOCK_CONTENT = ", ".join(
    f"""if((SELECT {_all_numeric_sql(name)} FROM cells), NULL, {name}), {number(name)}"""
    for name in STOCK_RAW_COLUMNS
)

CLEAN_API_FEED = f"""
WITH cells AS ({_STOCK_TEXT})
SELECT * FROM cells WHERE coalesce({_STOCK_COLUMNS_SQL}) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_STOCK_CONTENT} ORDER BY src_file, src_row) = 1
"""

API_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY src_file, src_row))::INT AS "position", *
FROM ({CLEAN_API_FEED}) QUALIFY "position" <= 5
"""

API_COLUMN_TYPES = f"WITH clean AS ({CLEAN_API_FEED})" + " UNION ALL ".join(rf"""
    SELECT '{name}' AS column_name, {position} AS "position",
           CASE WHEN count(*) = count(TRY_CAST({name} AS BIGINT))
                     FILTER (regexp_full_match({name}, ' *[+-]?\d+ *')) THEN 'bigint'
                WHEN {_all_numeric_sql(name)} THEN 'double'
                WHEN bool_and(lower({name}) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS data_type,
           count(*) AS row_count, count({name}) AS filled_count,
           CASE WHEN data_type = 'boolean' THEN sum((lower({name}) = 'true')::INT)::DOUBLE
                WHEN data_type <> 'string' THEN sum({number(name)}) END AS total
    FROM clean
    """ for position, name in enumerate(STOCK_RAW_COLUMNS, start=1))

_STOCK_PARSERS = {
    "quantity": number("quantity"),
    "reorder_level": number("reorder_level"),
    "unit_cost": number("unit_cost"),
    "refrigerated": (
        "CASE lower(trim(refrigerated, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END"
    ),
    "expiry_date": stock_date("expiry_date"),
    "updated_at": stock_time("updated_at"),
}
_TYPED_STOCK_CELLS = ", ".join(
    f"{parse_sql} AS {name}" for name, parse_sql in _STOCK_PARSERS.items()
)
_PARSE_ERROR_CASES = " ".join(
    f"WHEN {name} IS NOT NULL AND {parse_sql} IS NULL THEN '{name}'"
    for name, parse_sql in _STOCK_PARSERS.items()
)

TYPED_STOCK = f"""
SELECT * REPLACE ({_TYPED_STOCK_CELLS}), CASE {_PARSE_ERROR_CASES} END AS bad_column FROM ({_STOCK_TEXT})
"""

STOCK_REPORTS = f"""
SELECT *, coalesce(quantity <= reorder_level, false) AS needs_reorder FROM ({TYPED_STOCK})
WHERE COLUMNS('^(store_id|drug_code|quantity|updated_at)$') IS NOT NULL
"""

UPSERTED_SILVER = f"""
WITH stored AS ({deduplicate_results_sql(f"SELECT * FROM lab_archive WHERE {HAS_KEYS}", NEWEST_FIRST)}),
changes AS ({LATEST_VERSIONS}),
actions AS (
    SELECT lab_result_id,
           CASE WHEN stored.lab_result_id IS NULL THEN 'inserted'
                WHEN changes.lab_result_id IS NULL THEN 'untouched'
                WHEN stored.completed_time IS NULL
                  OR changes.completed_time >= stored.completed_time THEN 'updated'
                ELSE 'stale' END AS action
    FROM stored FULL JOIN changes USING (lab_result_id))
SELECT {SILVER_COLUMNS_SQL}, action FROM changes JOIN actions USING (lab_result_id)
WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT {SILVER_COLUMNS_SQL}, action FROM stored JOIN actions USING (lab_result_id)
WHERE action IN ('untouched', 'stale')
"""

COMPACTED_SILVER = f"""
SELECT * FROM (
    SELECT * REPLACE (CASE WHEN NOT isnan(result_value) THEN result_value END AS result_value)
    FROM lab_archive)
QUALIFY row_number() OVER (
    PARTITION BY {", ".join(LAB_RAW_COLUMNS)}, result_date ORDER BY src_file DESC, src_row DESC) = 1
"""

_VALID_BRONZE = f"SELECT * FROM ({typed_lab(f'({REPLACED_BRONZE})')}) WHERE {HAS_KEYS}"
_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in COMPARED_COLUMNS
)
_OUTPUT_COLUMNS_SQL = ", ".join(
    f"if(later.lab_result_id IS NULL, earlier.{name}, later.{name}) AS {name}"
    for name in COMPARED_COLUMNS
)

SILVER_CHANGES = f"""
SELECT lab_result_id,
       CASE WHEN earlier.lab_result_id IS NULL THEN 'insert'
            WHEN later.lab_result_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END AS changed_columns,
       {_OUTPUT_COLUMNS_SQL}
FROM ({SILVER}) earlier
FULL JOIN ({deduplicate_results_sql(_VALID_BRONZE, "src_file, src_row")}) later USING (lab_result_id)
WHERE changed_columns IS DISTINCT FROM ''
"""
