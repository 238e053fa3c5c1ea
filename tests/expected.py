"""Helpers for computing the expected output of each named job and comparing results."""

import inspect
import math
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from casewright.queries.sql import get_equivalent_sql
from tests.brute_force import deliveries, drafts

BRUTE_FORCE_JOBS = {
    name: function
    for module in (deliveries, drafts)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def compute_expected_with_sql(job: str, data_dir: str) -> pa.Table:
    return run_sql(data_dir, get_equivalent_sql(job))


def compute_expected_with_brute_force(job: str, data_dir: str) -> list[tuple]:
    return list(BRUTE_FORCE_JOBS[job](partial(table_rows, data_dir)))


def as_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps converted to timezone-naive UTC."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error in doubles."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: object, right: object) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-12) if both_doubles else left == right
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
