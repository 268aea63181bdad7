"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections.abc import Iterable, Sequence
from math import isclose
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, Row


def _sorted(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_rows = _sorted(actual.collect())
    expected_rows = _sorted(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with _connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_published(output_dir: Path | str, table_name: str) -> pd.DataFrame:
    """Read a published table without Spark, as a downstream consumer would."""
    readers = {
        ".parquet": pd.read_parquet,
        ".csv": lambda path: pd.read_csv(path, float_precision="round_trip"),
        ".json": lambda path: pd.read_json(path, lines=True, precise_float=True),
    }
    parts = [
        readers[path.suffix](path)
        for path in sorted(Path(output_dir, table_name).glob("part-*"))
    ]
    return pd.concat(
        [part for part in parts if len(part)] or parts[:1], ignore_index=True
    )


def index_by(df: DataFrame, *key_cols: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by ``key_cols``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
