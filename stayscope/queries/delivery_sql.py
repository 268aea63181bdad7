"""DuckDB SQL equivalents of the queries that load, audit and clean snapshot files."""

from stayscope.queries.inputs_sql import clean_records_sql, union
from stayscope.queries.quality_sql import VALIDATION_RULES
from stayscope.schema import HEADER_NAMES, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
_COLUMNS = ", ".join(SNAPSHOT_COLUMNS)

_LINES = f"""(
    SELECT *, regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') AS well_quoted,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] AS fields
    FROM snapshot_lines)"""

_FILE_CHECKS = f"""(
    SELECT file_name,
        coalesce(array_to_string(list_sort(
            [n FOR n IN {list(HEADER_NAMES)} IF NOT list_contains(header, n)]), ','), '')
            AS missing_names,
        coalesce(array_to_string(list_sort(list_distinct(
            [n FOR n IN header IF NOT list_contains({list(HEADER_NAMES)}, n)])), ','), '')
            AS unexpected_names,
        data_lines,
        CASE WHEN list_sort(header) <> {sorted(HEADER_NAMES)} THEN 'schema_mismatch'
             WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
        header
    FROM (
        SELECT file_name, coalesce(first(fields) FILTER (line_no = 1), []) AS header,
            count(*) FILTER (line_no > 1 AND line <> '') AS data_lines
        FROM {_LINES} GROUP BY file_name))"""

_TEXT_COLUMNS = ", ".join(
    f"nullif(fields[list_position(header, '{header}')], '') AS {column}"
    for header, column, _ in SNAPSHOT_FIELDS
)
_BAD_NUMBER = " OR ".join(
    f"NOT regexp_full_match({column}, '{_NUMBER_PATTERNS[data_type]}')"
    f" OR ({column} NOT NULL AND NOT coalesce(isfinite(TRY_CAST({column} AS {data_type})), false))"
    for _, column, data_type in SNAPSHOT_FIELDS
    if data_type in _NUMBER_PATTERNS
)
_PARSED_LINES = f"""(
    SELECT *, CASE WHEN NOT well_quoted THEN 'bad_quoting'
                   WHEN len(fields) <> 50 THEN 'wrong_field_count'
                   WHEN {_BAD_NUMBER} THEN 'bad_number' END AS reason
    FROM (
        SELECT file_name, line_no, well_quoted, fields, {_TEXT_COLUMNS}
        FROM {_LINES} JOIN {_FILE_CHECKS} USING (file_name)
        WHERE status = 'ok' AND line_no > 1 AND line <> ''))"""
_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST({column} AS {data_type}) AS {column}"
    for _, column, data_type in SNAPSHOT_FIELDS
)

FILE_SCHEMA_CHECK = f"SELECT * EXCLUDE (header) FROM {_FILE_CHECKS}"

LOAD_SNAPSHOT_FILES = f"SELECT file_name, line_no, {_TYPED_COLUMNS} FROM {_PARSED_LINES} WHERE reason IS NULL"

DELIVERY_REJECTIONS = f"""
SELECT file_name, line_no, reason FROM {_PARSED_LINES} WHERE reason NOT NULL
UNION ALL SELECT file_name, 1, status FROM {_FILE_CHECKS} WHERE status = 'schema_mismatch'
"""

SNAPSHOT_AUDIT = f"""
SELECT count(*) AS total_rows,
    count(*) - count(DISTINCT ({_COLUMNS})) AS duplicate_rows,
    count(*) - count(DISTINCT [customer_id]) AS duplicate_ids,
    count(*) - count(customer_id) AS missing_ids,
    {" + ".join(f"(count({c}) < count(*))::BIGINT" for c in SNAPSHOT_COLUMNS)}
        AS columns_with_nulls,
    {" + ".join(f"(count(DISTINCT [{c}]) = 1)::BIGINT" for c in SNAPSHOT_COLUMNS)}
        AS constant_columns
FROM ({LOAD_SNAPSHOT_FILES})
"""

DUPLICATE_CUSTOMER_IDS = f"""
SELECT customer_id, count(*) AS records, count(DISTINCT ({_COLUMNS})) AS versions,
    count(DISTINCT file_name) AS files, versions > 1 AS conflicting
FROM ({LOAD_SNAPSHOT_FILES}) WHERE customer_id NOT NULL GROUP BY customer_id HAVING records > 1
"""

_VERSIONED_RECORDS = f"""
    SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS versions
    FROM (SELECT DISTINCT {_COLUMNS} FROM ({LOAD_SNAPSHOT_FILES}))"""
_QUARANTINE_RULES = {"conflicting_versions": "versions > 1"} | {
    f"{category}:{rule}": violation
    for category, rules in VALIDATION_RULES.items()
    for rule, violation in rules.items()
}
_REASON_COUNTS = union(
    f"SELECT '{reason}' AS reason, count(*) AS records FROM candidates WHERE {violation}"
    for reason, violation in _QUARANTINE_RULES.items()
)
_IS_VALID = " AND ".join(
    f"({violation}) IS NOT TRUE" for violation in _QUARANTINE_RULES.values()
)

QUARANTINE_REASON_COUNTS = f"""
WITH candidates AS MATERIALIZED ({_VERSIONED_RECORDS}) SELECT * FROM ({_REASON_COUNTS}) WHERE records > 0
"""

PREPARE_CLEAN_TABLE = f"""
WITH valid AS (SELECT {_COLUMNS} FROM ({_VERSIONED_RECORDS}) WHERE {_IS_VALID})
SELECT * FROM {clean_records_sql("valid")}
"""

SOURCE_RECONCILIATION = f"""
WITH clean AS MATERIALIZED ({PREPARE_CLEAN_TABLE})
SELECT file_name, fate, count(*) AS records,
    count(*) FILTER (churn_label = 'Yes') AS churned_records,
    count(*) FILTER (churn_label = 'No') AS active_records,
    coalesce(sum(monthly_charge), 0) AS monthly_charge_sum,
    coalesce(sum(total_revenue), 0) AS total_revenue_sum
FROM (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY {_COLUMNS} ORDER BY file_name, line_no) > 1 THEN 'copy'
        WHEN customer_id IN (SELECT customer_id FROM clean) THEN 'clean'
        ELSE 'quarantined' END AS fate
    FROM ({LOAD_SNAPSHOT_FILES}))
GROUP BY ALL
UNION ALL BY NAME
SELECT file_name, 'unreadable' AS fate, count(*) AS records
FROM {_PARSED_LINES} WHERE reason NOT NULL GROUP BY file_name
UNION ALL BY NAME
SELECT file_name, 'file_rejected' AS fate, data_lines AS records
FROM {_FILE_CHECKS} WHERE status = 'schema_mismatch' AND data_lines > 0
"""
