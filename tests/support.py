"""Shared test helpers."""

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorwatch.schemas import TABLE_SCHEMAS
from rotorwatch.sources.frames import create_small_df

NOON = datetime(2025, 3, 10, 12)
CORPUS_TABLES = ("documents", "labels", "benchmark", "conversations")


def at(
    seconds: float = 0, minutes: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        corpus_tables = [
            name for name in CORPUS_TABLES if Path(data_dir, f"{name}.parquet").exists()
        ]
        for name in (*TABLE_SCHEMAS, *corpus_tables):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                n
                for n, (a, b) in enumerate(zip(actual_col, expected_col))
                if a.as_py() != b.as_py()
            )
            raise AssertionError(
                [side.slice(mismatch_idx, 1).to_pylist() for side in (actual, expected)]
            )
