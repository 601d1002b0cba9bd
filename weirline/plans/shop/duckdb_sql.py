"""DuckDB SQL implementations of the shop reports."""

from weirline.functions.duckdb_sql import sql_integer, sql_number, sql_utc_timestamp
from weirline.plans.shop.validation import REQUIRED_COLUMNS

_RULES = ", ".join(
    f"('{dataset}', {position}, '{name}', '{column_format}')"
    for dataset, column_formats in REQUIRED_COLUMNS.items()
    for position, (name, column_format) in enumerate(column_formats.items())
)


def sql_field(name: str) -> str:
    """Build a SQL expression that extracts a field from ``records`` by header name. Empty strings become null."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


RECORDS = """
split AS (
    SELECT file_path, line_no, split_part(file_path, '/', 1) AS dataset,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM shop_file_lines WHERE file_path LIKE '%.csv'
),
files AS (SELECT file_path, dataset, coalesce(first(fields) FILTER (line_no = 1), []) AS header FROM split
    GROUP BY ALL),
records AS (
    SELECT *, len(fields) != len(header) AS is_ragged FROM split JOIN files USING (file_path, dataset)
    WHERE line_no != 1
)"""

VALIDATION_CTES = f"""{RECORDS},
rules(dataset, place, column_name, form) AS (VALUES {_RULES}),
cells AS (
    SELECT file_path, line_no, place, column_name, form, fields[list_position(header, column_name)] AS cell
    FROM records JOIN rules USING (dataset) WHERE NOT is_ragged AND list_contains(header, column_name)
),
bad_cells AS (
    FROM cells WHERE CASE form WHEN 'integer' THEN {sql_integer("cell")} IS NULL
                               WHEN 'number' THEN cell != '' AND {sql_number("cell")} IS NULL
                               WHEN 'time' THEN cell != '' AND {sql_utc_timestamp("cell")} IS NULL END
),
tallies AS (
    SELECT file_path, dataset,
           (SELECT count(*) FROM records r WHERE r.file_path = f.file_path) AS data_lines,
           (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM rules r
            WHERE r.dataset = f.dataset AND NOT list_contains(f.header, column_name)) AS missing_columns,
           (SELECT count(*) FROM records r WHERE r.file_path = f.file_path AND is_ragged) AS ragged_lines,
           (SELECT count(DISTINCT line_no) FROM bad_cells b WHERE b.file_path = f.file_path) AS bad_lines
    FROM files f WHERE dataset IN (SELECT dataset FROM rules)
),
verdicts AS (
    SELECT *, data_lines > 0 AND missing_columns = '' AND ragged_lines = 0 AND bad_lines = 0 AS is_valid FROM tallies
)"""

FILE_VALIDATION_RESULTS = f"WITH {VALIDATION_CTES} SELECT * FROM verdicts"

COLUMN_CHECKS = f"""
WITH {VALIDATION_CTES}
SELECT file_path, column_name, form AS expected_form, list_contains(header, column_name) AS is_present,
       CASE WHEN list_contains(header, column_name) THEN
           (SELECT count(*) FROM bad_cells b WHERE b.file_path = f.file_path AND b.column_name = r.column_name)
       END AS bad_values
FROM files f JOIN rules r USING (dataset)
"""

READINESS = f"""
WITH {VALIDATION_CTES},
tallied AS (
    SELECT split_part(file_path, '/', 2) AS landing_day, expected.dataset,
           count(*) FILTER (v.dataset = expected.dataset) AS file_count,
           count(*) FILTER (v.dataset = expected.dataset AND is_valid) AS valid_files
    FROM verdicts v, (SELECT DISTINCT dataset FROM rules) expected GROUP BY 1, 2
)
SELECT *, min(valid_files) OVER (PARTITION BY landing_day) > 0 AS is_ready FROM tallied
"""

ORDER_FILES_BY_NAME = f"""
WITH {RECORDS}
SELECT file_path, line_no, {", ".join(f"{sql_field(name)} AS {name}" for name in [*REQUIRED_COLUMNS["orders"], "channel"])}
FROM records WHERE dataset = 'orders' AND NOT is_ragged
"""

LATEST_FILE_LINES = """
SELECT * FROM (
    SELECT split_part(file_path, '/', 1) AS dataset, file_path, line_no, line
    FROM shop_file_lines WHERE file_path LIKE '%.csv'
    QUALIFY file_path = max(file_path) OVER (PARTITION BY dataset)
) WHERE line_no != 1
"""

INVALID_LINES = f"""
WITH {VALIDATION_CTES},
problems AS (
    SELECT file_path, line_no, (1, 0) AS urgency, 'ragged line' AS problem FROM records WHERE is_ragged
    UNION ALL SELECT file_path, line_no, (2, place), 'no column ' || column_name
              FROM records JOIN rules USING (dataset) WHERE NOT list_contains(header, column_name)
    UNION ALL SELECT file_path, line_no, (3, place), column_name || ' is no ' || form FROM bad_cells
)
SELECT dataset, file_path, line_no, line, arg_min(problem, urgency) AS problem
FROM problems JOIN verdicts USING (file_path) JOIN shop_file_lines USING (file_path, line_no) GROUP BY ALL
"""
