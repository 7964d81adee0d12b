"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genoloom.datasets import SCHEMAS


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples; `schema` is a table name in `SCHEMAS` or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows to `<name>.parquet` in `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def get_latest_model_path(folder: Path) -> Path:
    """Return the path of the latest model published in `folder`."""
    return max(folder.glob("model-*"))


def link_missing_tables(folder: Path, *sources: Path | str) -> str:
    """Symlink each table missing from `folder` to the first source that contains it."""
    for source in sources:
        for name in SCHEMAS:
            source_path = Path(source, f"{name}.parquet")
            link_path = folder / f"{name}.parquet"
            if source_path.exists() and not link_path.exists():
                link_path.symlink_to(source_path)
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field in actual.type.names:
            _assert_same_values(
                pc.struct_field(actual, field), pc.struct_field(expected, field), field
            )
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} is not {expected.type}"
        values = [
            array.drop_null().to_numpy(zero_copy_only=False)
            for array in (actual, expected)
        ]
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=0 if name == "p_value" else 1e-10, err_msg=name
            )
        else:
            np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order; floats use a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
