"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from datetime import date, datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendlens.schema import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({c: _ARROW_TYPES[dtype] for c, dtype in columns})
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_ledger_line(paid_on: str | None, amount: float | None, **fields) -> dict:
    """Build a ledger line with a one-day chunk window; ``fields`` overrides the defaults."""
    paid_date = paid_on and date.fromisoformat(paid_on)
    chunk_date = paid_date or date(2020, 1, 1)
    defaults = {
        "buyer": "Harbour",
        "vendor": "Ropes",
        "category": "Gear",
        "invoice_no": "007",
    }
    window = {"chunk_from": chunk_date, "chunk_to": chunk_date}
    return {"paid_on": paid_date, "amount": amount} | window | defaults | fields


def make_yearly_lines(
    totals_in_millions: list[float | None], first_year: int = 2018, **fields
) -> list[dict]:
    """Build one ledger line per consecutive year, starting at ``first_year``."""
    return [
        make_ledger_line(
            f"{year}-06-15", None if total is None else round(total * 1e6), **fields
        )
        for year, total in enumerate(totals_in_millions, first_year)
    ]


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS FROM '{pattern}'")
        return pa.table(conn.sql(sql))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual, expected = (
        Counter(rows if isinstance(rows, list) else collect_tuples(rows))
        for rows in (actual, expected)
    )
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    for got, wanted in zip_longest(unexpected, missing, fillvalue=()):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(folder, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    def format_value(value) -> str:
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    numbers = [float(f"{value:.9g}") for value in row if isinstance(value, int | float)]
    return [
        "" if isinstance(value, int | float) else format_value(value) for value in row
    ], numbers


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
