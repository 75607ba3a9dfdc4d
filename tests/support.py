"""Test helpers for comparing results and reading job output."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tonemill import crosscheck
from tonemill.sources.tables import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_statement(
    data_dir: str | Path, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement on the input tables and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def run_analysis_query(data_dir: str | Path, query: str) -> list[tuple]:
    """Query the stems, terms, features and predictions computed in DuckDB and return the rows."""
    return run_statement(data_dir, crosscheck.with_analysis_tables(query))[1]


def expected_rows(data_dir: str | Path, job_name: str) -> list[tuple]:
    """Return the rows produced by the job's reference SQL statement."""
    return run_statement(data_dir, crosscheck.load_statements()[job_name])[1]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-10,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    sorted_actual, sorted_expected = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    assert len(sorted_actual) == len(sorted_expected)
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        adjusted = tuple(
            a if _are_close(a, b, tolerance) else b
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == adjusted


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )
    return text.split("\n")[:-1]


def read_report(report_dir: Path) -> list[dict]:
    """Read the rows of a JSON Lines report."""
    return [json.loads(line) for line in read_output_lines(report_dir)]


def _are_close(a: object, b: object, tolerance: float) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return both_floats and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]
