"""Helpers for running DuckDB SQL on a dataset directory and comparing results regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blocktime.plans.dataset import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    """Strip time zones and sort the rows. Float columns come last in the sort key because of rounding errors."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates. Floats are compared with a tolerance."""
    actual_table = _normalize_for_comparison(actual)
    expected_table = _normalize_for_comparison(expected)
    assert actual_table.schema.equals(
        expected_table.schema
    ), f"{actual_table.schema}\ninstead of\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        if actual_table[name].equals(expected_table[name]):
            continue
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            row_pairs = zip(actual_table.to_pylist(), expected_table.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n{actual_row}\ninstead of\n{expected_row}"
            )
