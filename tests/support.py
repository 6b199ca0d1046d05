"""Helpers for building small test tables and comparing Spark results with expected rows or DuckDB results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from threatlens.schemas import TABLE_SCHEMAS


def get_supplied_data_dir(scale: str) -> str:
    """Return the directory of the supplied tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing fields are null; a missing leading ID is the 1-based row number."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    first_field = schema.field(0)
    has_id = first_field.type == pa.int64()
    return pa.Table.from_pylist(
        [
            ({first_field.name: n} if has_id else {}) | dict(r)
            for n, r in enumerate(records, 1)
        ],
        schema,
    )


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet and return the directory. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def records(rows: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in rows.toArrow().to_pylist()
    ]


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(rows)), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual = rows.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(
        *[
            [tuple(row.values()) for row in result.to_pylist()]
            for result in (actual, expected)
        ]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    def sort_rows(rows):
        return (
            collect_sorted_tuples(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(_normalize_value, rows), key=_sort_key)
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(data_dir: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under a directory to its modification time in nanoseconds."""
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns
        for path in Path(data_dir).rglob("part-*")
    }


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(map(_normalize_value, value)) if isinstance(value, tuple) else value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0, 0) if value is None else (2, value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
