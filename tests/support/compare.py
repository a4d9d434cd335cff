"""Compare results as multisets of rows."""

from __future__ import annotations

import inspect
import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from chartloom.jobs import JOBS

Result = DataFrame | pa.Table


def collect_rows(result: Result) -> list[tuple]:
    """Collect a small result as tuples. Converting via Arrow keeps timestamps timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def read_parquet_records(folder: str | Path, table: str) -> list[dict]:
    """Read the rows of ``<table>.parquet`` in ``folder``, sorted by ``line_no`` if that column exists."""
    return sorted(
        pq.read_table(f"{folder}/{table}.parquet").to_pylist(),
        key=lambda row: row.get("line_no", 0),
    )


def read_report(folder: str | Path) -> dict:
    """Read the metrics from ``report.json`` in a job's output folder."""
    return json.loads(Path(folder, "report.json").read_text())


def assert_same_rows(
    actual: Result | Iterable[tuple], expected: Result | Iterable[tuple]
) -> None:
    """Assert that both results are equal as multisets of rows, comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, Result) else rows, key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def sql_path(job: str) -> Path:
    """Return the path to a job's DuckDB reference query. The file may not exist."""
    return Path(inspect.getfile(JOBS[job])).with_name(f"{job}.sql")


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the ``ehr_*`` tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("ehr_*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: Result, job: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same columns and rows as the job's reference query."""
    expected = run_duckdb(sql_path(job).read_text(), data_dir)
    assert result.schema.names == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def assert_nearest_neighbours(actual: list[tuple], item_sets: dict[str, set]) -> None:
    """Validate approximate nearest neighbours against a brute-force search.

    Each key may have up to five neighbours, excluding itself, with exact overlap counts and Jaccard similarities.
    Each similarity must be at least 0.4, and their overall sum must reach 97% of the optimum.
    """
    assert len({row[:2] for row in actual}) == len(actual) and {
        row[0] for row in actual
    } <= set(item_sets)
    optimal_total = 0.0
    for query_key, query in item_sets.items():
        exact = {
            key: (len(query & items), len(query & items) / len(query | items))
            for key, items in item_sets.items()
        }
        candidates = {
            key: overlap
            for key, overlap in exact.items()
            if key != query_key and overlap[1] >= 0.4
        }
        neighbours = {
            other: (shared, similarity)
            for key, other, shared, similarity in actual
            if key == query_key
        }
        assert neighbours.items() <= candidates.items() and len(neighbours) <= 5
        optimal_total += sum(
            sorted(similarity for _, similarity in candidates.values())[-5:]
        )
    assert sum(row[3] for row in actual) >= 0.97 * optimal_total


def get_scanned_folders(df: DataFrame) -> set[str]:
    """Return the parent folders of the input files in the query plan of ``df``."""
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def _row_sort_key(row: tuple) -> tuple:
    return [repr(v) for v in row if not isinstance(v, float)], [
        f"{v + 0.0:.6g}" for v in row if isinstance(v, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
