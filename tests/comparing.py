"""Helpers for comparing results against reference SQL in DuckDB and previously written files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalgrid.plans.definitions import with_shared_ctes
from vitalgrid.sources.schemas import SCHEMAS


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def query_rows(data_dir, statement: str) -> list[dict]:
    """Run a SQL statement that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_shared_ctes(statement)).to_pylist()


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def read_data_files(output_dir: Path) -> dict[Path, bytes]:
    """Snapshot an output's part files, so tests can detect which ones a later run rewrites."""
    return {path: path.read_bytes() for path in output_dir.rglob("part-*")}


def read_csv_parts(output_dir: Path) -> bytes:
    """Concatenate CSV part files in filename order, like `cat *.csv`."""
    return b"".join(part.read_bytes() for part in sorted(output_dir.glob("*.csv")))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_columns = [
        f.name for f in table.schema if not pa.types.is_floating(f.type)
    ]
    sort_keys = [
        name
        for name in non_float_columns
        if not pa.types.is_list(table.schema.field(name).type)
    ]
    sort_keys += [name for name in table.column_names if name not in non_float_columns]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
