"""Read delivered CSV snapshot files and track every rejected file and line.

Spark's CSV reader maps columns by position, tolerates malformed quoting and does not report line
numbers. A delivery is therefore read as numbered text lines, ``(file_name, line_no, line)``, and
validated with SQL expressions. A table of lines ingested by another system works the same way.
"""

import sys
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayscope.functions.sql import (
    any_true,
    case_when,
    literal,
    sql_literals,
    named_columns,
)
from stayscope.operators.joins import join_lookup
from stayscope.operators.reshape import create_constant_table
from stayscope.schema import HEADER_NAMES, SNAPSHOT_COLUMNS, SNAPSHOT_TYPES
from stayscope.session import tune_session
from stayscope.storage import Location, materialize

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_MARKER_FILE_PATTERN = r"/(_SUCCESS|\.[^/]*\.crc)$"
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}
# Fast path for numbers too short to overflow: a single regex match validates nearly every line.
_SHORT_NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+\.?[0-9]*+",
}
_TYPED_COLUMNS = [
    f"try_cast(nullif(get(fields, {index}), '') AS {data_type}) AS {column}"
    for index, (column, data_type) in enumerate(SNAPSHOT_TYPES.items())
]


def _file_name_sql(folder_depth: int) -> str:
    """Build SQL that converts the URI in ``path`` to a file name relative to the delivery folder."""
    segments = "split(regexp_replace(path, '^[^/]*(//[^/]*)?/', ''), '/')"
    relative_segments = f"slice({segments}, least({folder_depth + 1}, size({segments})), size({segments}))"
    encoded_name = (
        f"regexp_replace(array_join({relative_segments}, '/'), '[.]csv/.*', '.csv')"
    )
    return f"url_decode(replace({encoded_name}, '+', '%2B'))"


def _scan_in_fixed_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` with its ``path``, ``split`` and a ``serial`` that is stable across reads.

    Spark sizes splits by the number of available cores, which changes as executors are added or
    removed. The scan therefore uses a copy of the session with that number and all settings pinned.
    """
    scan_session = spark.newSession()
    settings = {
        _MIN_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for name, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    text_df = scan_session.read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    ).select(
        *named_columns(
            path="_metadata.file_path",
            split="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            line=r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
        )
    )
    # The union with an empty DataFrame binds the result to the caller's session.
    return spark.createDataFrame([], text_df.schema).limit(0).union(text_df)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder``, or a single file, as lines numbered from 1.

    A subfolder named ``*.csv`` is treated as one multipart file, with parts read in name order.
    Large files are read in parallel splits; a line's number is its position in its split plus the
    line count of the preceding splits. Only those counts are materialized, and the lines are
    neither copied nor sorted, so the files must not change while the result is in use.

    Lines end at LF or CRLF. A lone CR is data, and a byte-order mark is part of the encoding.
    """
    text_df = _scan_in_fixed_splits(tune_session(spark), folder)
    file_window = Window.partitionBy("file_name").orderBy("path", "split")
    splits = (
        text_df.groupBy("path", "split")
        .agg(*named_columns(lines="count(*)", last_serial="max(serial)"))
        .withColumn(
            "file_name", F.expr(_file_name_sql(Location(spark, folder).depth()))
        )
        .withColumn("shift", F.sum("lines").over(file_window) - col("last_serial"))
    )
    in_split_range = "last_serial - serial BETWEEN 0 AND lines - 1"
    file_changed_error = "raise_error(concat(path, ' changed while it was being read'))"
    return join_lookup(
        text_df, materialize(splits), ["path", "split"], weight="lines"
    ).selectExpr(
        "file_name",
        f"if({in_split_range}, serial + shift, {file_changed_error}) AS line_no",
        "line",
    )


def _reject_skipped_files(
    spark: SparkSession, folder: str, scanned_files: DataFrame
) -> DataFrame:
    """Return rejections for the files in ``folder`` that produced no lines.

    ``scanned_files`` lists the files that did produce lines. Spark silently skips empty and hidden
    files, so they are reported here. Only upload marker files are exempt.
    """
    input_uris = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    visible_paths = {urlsplit(uri).path for uri in input_uris}
    location = Location(spark, folder)
    all_files = [(uri, urlsplit(uri).path in visible_paths) for uri in location.files()]
    return (
        create_constant_table(spark, all_files, "path string, visible boolean")
        .filter(~col("path").rlike(_MARKER_FILE_PATTERN))
        .withColumn("file_name", F.expr(_file_name_sql(location.depth())))
        .join(
            scanned_files.selectExpr("file_name", "true AS has_lines"),
            "file_name",
            "left",
        )
        .filter("NOT visible OR has_lines IS NULL")
        .select(
            "file_name",
            *named_columns(
                line_no="1L",
                reason="if(visible, 'empty_file', 'hidden_name')",
                detail="path",
            ),
        )
    )


def _matches(expr: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"rlike({expr}, {anchored_pattern})"


def _split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, or returns null on malformed quoting."""
    terminated_line = f"concat({line}, ',')"
    has_valid_quoting = _matches(terminated_line, f"(?:(?:{_FIELD_PATTERN}),)*+")
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {has_valid_quoting}
        THEN transform(regexp_extract_all({terminated_line}, {literal(f"({_FIELD_PATTERN}),")}), f -> {unquoted})
    END"""


def _inspect_files(lines: DataFrame) -> DataFrame:
    """Return each file's validation status, with ``positions`` if its columns are out of order."""
    header_names = f"coalesce({_split_fields_sql('line')}, split(line, ','), array())"
    # Use the header line as a grouping key; aggregating it directly would sort all lines.
    files = (
        lines.groupBy(
            "file_name", *named_columns(first_line="if(line_no = 1, line, NULL)")
        )
        .agg(*named_columns(n="count_if(line_no > 1 AND line <> '')"))
        .groupBy("file_name")
        .agg(*named_columns(data_lines="sum(n)", line="max(first_line)"))
        .withColumn("names", F.expr(header_names))
    )
    expected = f"array({sql_literals(HEADER_NAMES)})"
    mismatch = f"missing_names <> '' OR size(names) <> {len(HEADER_NAMES)}"
    positions = f"transform({expected}, name -> int(array_position(names, name)) - 1)"
    return files.select(
        "file_name",
        "data_lines",
        *named_columns(
            missing_names=f"array_join(sort_array(array_except({expected}, names)), ',')",
            unexpected_names=f"array_join(sort_array(array_except(names, {expected})), ',')",
            status=case_when(
                [(mismatch, "schema_mismatch"), ("data_lines = 0", "empty")], "ok"
            ),
            positions=f"if(names = {expected}, array(), {positions})",
        ),
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Check each file's header for missing and unexpected columns, ignoring column order."""
    return _inspect_files(lines).select(
        "file_name", "missing_names", "unexpected_names", "data_lines", "status"
    )


def _has_bad_number_sql() -> str:
    """Build a SQL predicate for any non-empty numeric field that is malformed or out of range.

    Expects ``fields`` in schema order.
    """
    max_double = literal(sys.float_info.max)
    numeric_fields = []
    short_patterns = []
    checks = []
    for data_type, pattern in _NUMBER_PATTERNS.items():
        indices = (
            i
            for i, column_type in enumerate(SNAPSHOT_TYPES.values())
            if column_type == data_type
        )
        type_fields = [f"get(fields, {index})" for index in indices]
        numeric_fields += type_fields
        short_patterns += [f"(?:{_SHORT_NUMBER_PATTERNS[data_type]})?"] * len(
            type_fields
        )
        in_range = (
            f"try_cast(text AS {data_type}) BETWEEN -{max_double} AND {max_double}"
        )
        is_invalid = (
            f"text <> '' AND ({_matches('text', pattern)} AND {in_range}) IS NOT TRUE"
        )
        checks.append(f"exists(array({', '.join(type_fields)}), text -> {is_invalid})")
    all_short = _matches(
        f"concat_ws(',', {', '.join(numeric_fields)})", ",".join(short_patterns)
    )
    return f"NOT {all_short} AND {any_true(checks)}"


class Delivery:
    """Parses the lines of a delivery into typed records and rejections."""

    @classmethod
    def of(cls, spark: SparkSession, source: str | DataFrame) -> "Delivery":
        """Create a delivery from a folder of files or a DataFrame of lines."""
        return (
            cls(read_lines(spark, source), source)
            if isinstance(source, str)
            else cls(source)
        )

    def __init__(self, lines: DataFrame, folder: str | None = None) -> None:
        self._folder = folder
        self._files = materialize(_inspect_files(lines))
        layouts = self._files.filter("status = 'ok'").select(
            "file_name", "data_lines", "positions"
        )
        data_lines = lines.filter("line_no > 1 AND line <> ''")
        ordered_fields = "if(size(positions) = size(given), transform(positions, i -> given[i]), given)"
        rejection_rules = [
            ("fields IS NULL", "bad_quoting"),
            (f"size(fields) <> {len(SNAPSHOT_COLUMNS)}", "wrong_field_count"),
            (_has_bad_number_sql(), "bad_number"),
        ]
        # The one-element explode stops Catalyst from re-evaluating the split in downstream filters.
        self._lines = (
            join_lookup(data_lines, layouts, ["file_name"], weight="data_lines")
            .filter("positions IS NOT NULL")
            .withColumn("given", F.expr(_split_fields_sql("line")))
            .selectExpr(
                "file_name",
                "line_no",
                "line",
                f"explode(array({ordered_fields})) AS fields",
            )
            .withColumn("reason", F.expr(case_when(rejection_rules)))
        )

    def parsed(self) -> DataFrame:
        """Return each data line of the accepted files with either typed columns or a ``rejection``."""
        rejection = "if(reason IS NULL, NULL, struct(file_name, line_no, reason, line AS detail))"
        lines = self._lines.withColumn(
            "fields", F.expr("if(reason IS NULL, fields, NULL)")
        )
        return lines.selectExpr(
            "file_name", *_TYPED_COLUMNS, f"{rejection} AS rejection"
        )

    def records(self) -> DataFrame:
        """Return one typed row per parsable line, keeping duplicates and implausible values for audit."""
        return self._lines.filter("reason IS NULL").selectExpr(
            "file_name", "line_no", *_TYPED_COLUMNS
        )

    def mismatched_files(self) -> DataFrame:
        """Return the files whose header does not match the schema, with their ``data_lines``."""
        return self._files.filter("status = 'schema_mismatch'")

    def rejected_files(self) -> DataFrame:
        """Return the file-level ``rejections``."""
        schema_diff = (
            "printf('missing: [%s] unexpected: [%s]', missing_names, unexpected_names)"
        )
        files = self.mismatched_files().select(
            "file_name",
            *named_columns(line_no="1L", reason="status", detail=schema_diff),
        )
        if self._folder is None:
            return files
        return files.unionByName(
            _reject_skipped_files(files.sparkSession, self._folder, self._files)
        )

    def rejections(self) -> DataFrame:
        """Return every rejected file and line as ``file_name, line_no, reason, detail``."""
        rejected_lines = self._lines.filter("reason IS NOT NULL").selectExpr(
            "file_name", "line_no", "reason", "line AS detail"
        )
        return self.rejected_files().unionByName(rejected_lines)
