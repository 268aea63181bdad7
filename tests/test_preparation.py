"""Test loading and cleaning of delivered files. The malformed files are synthetic test data."""

import gzip
from itertools import groupby

import pytest
from pyspark.errors import SparkRuntimeException

from stayscope.checks import DataCheckError
from stayscope.plans.full_run import run_all
from stayscope.schema import SNAPSHOT_COLUMNS
from stayscope.sources.delivery import Delivery, check_headers, read_lines
from tests import made_up
from tests.compare import assert_rows, index_by, read
from tests.made_up import to_csv_lines, customer, write_files

HEADER, LINE = to_csv_lines([customer()])


def _lines(spark, files):
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return made_up.table(spark, "snapshot_lines", rows)


def test_lines_are_numbered_across_splits_part_files_and_compressed_files(
    spark, tmp_path
):
    source_lines = [f"line {n}" if n % 50 else "" for n in range(1, 1501)]
    input_dir = tmp_path / "in box"
    write_files(
        input_dir,
        {
            "split.csv": source_lines,
            "north/100% a+b é.csv": source_lines[:3],
            "parts.csv/part-0": source_lines[:700],
            "parts.csv/part-1": source_lines[700:],
        },
    )
    (input_dir / "windows.csv").write_bytes(b"\xef\xbb\xbfline 1\r\nline 2")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"line 1\nline 2\n"))
    line_counts = {"split.csv": 1500, "parts.csv": 1500, "north/100% a+b é.csv": 3}
    line_counts |= {"windows.csv": 2, "packed.csv.gz": 2}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = read_lines(spark, str(input_dir))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        lines_df,
        [
            (name, n + 1, source_lines[n])
            for name, count in line_counts.items()
            for n in range(count)
        ],
    )
    single_file_df = read_lines(spark, f"{input_dir}/windows.csv")
    assert_rows(
        single_file_df, [("windows.csv", 1, "line 1"), ("windows.csv", 2, "line 2")]
    )


def test_read_lines_scans_source_directly_and_fails_if_line_count_grows(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("one\ntwo three\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.sparkSession is spark and len(lines_df.inputFiles()) == 1
    assert_rows(lines_df, [("a.csv", 1, "one"), ("a.csv", 2, "two three")])
    (tmp_path / "a.csv").write_text("one\ntwo\nthree\n")
    with pytest.raises(SparkRuntimeException, match="changed while it was being read"):
        lines_df.select("line_no").collect()


def test_header_check_reports_missing_and_unexpected_columns(spark):
    files = {
        "good": [HEADER, LINE, ""],
        "quoted": [HEADER.replace("Age", '"Age"'), LINE],
        "empty": [HEADER],
        "renamed": [HEADER.replace("Age", "age ").replace("City", "Town"), LINE],
        "repeated": [f"{HEADER},Age", LINE],
    }
    assert_rows(
        check_headers(_lines(spark, files)),
        [
            ("good", "", "", 1, "ok"),
            ("quoted", "", "", 1, "ok"),
            ("empty", "", "", 0, "empty"),
            ("renamed", "Age,City", "Town,age ", 1, "schema_mismatch"),
            ("repeated", "", "", 1, "schema_mismatch"),
        ],
    )


def test_fields_are_parsed_strictly(spark):
    original_values = {"cltv": "4000", "latitude": "26.5", "city": "Aston"}
    accepted = [
        ("cltv", "+007", 7),
        ("cltv", '"12"', 12),
        ("cltv", '""', None),
        ("cltv", "-9223372036854775808", -(2**63)),
        ("latitude", "-1.5E2", -150.0),
        ("latitude", "3", 3.0),
        ("city", " two  words ", " two  words "),
        ("city", '"a,""b"",c"', 'a,"b",c'),
        ("city", '""""', '"'),
        ("city", '"' + 'long "", ' * 20_000 + '"', 'long ", ' * 20_000),
    ]
    bad_numbers = [
        ("cltv", text) for text in ("1.0", "1e3", " 1", "-", '"1,2"', "9" * 19, "٣")
    ]
    bad_numbers += [
        ("latitude", text) for text in ("NaN", "Infinity", "1e999", "1d", "0x1p3", ".")
    ]
    rejected = [(*case, "bad_number") for case in bad_numbers]
    rejected += [
        ("city", text, "bad_quoting") for text in ('a"b', '"open', '"a"b', ' "a"')
    ]
    rejected += [("city", "a,b", "wrong_field_count")]

    def build_csv_lines(cases):
        return [
            HEADER,
            *(LINE.replace(original_values[column], text) for column, text, _ in cases),
        ]

    delivery = Delivery(
        _lines(
            spark, {"good": build_csv_lines(accepted), "bad": build_csv_lines(rejected)}
        )
    )
    records = index_by(delivery.records(), "line_no")
    assert [records[n][case[0]] for n, case in enumerate(accepted, 2)] == [
        c[2] for c in accepted
    ]
    assert_rows(
        delivery.rejections().drop("detail"),
        [("bad", n, reason) for n, (_, _, reason) in enumerate(rejected, start=2)],
    )


def test_strict_mode_raises_on_failed_feature_checks(spark, tmp_path):
    lines_df = _lines(spark, {"a.csv": to_csv_lines([customer(tenure_in_months=0)])})
    with pytest.raises(DataCheckError, match="complete"):
        run_all(spark, lines_df, str(tmp_path), strict=True)
