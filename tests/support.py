"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandlab.sources.schemas import SCHEMAS, to_ddl


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read an input table into pandas without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read an input table as dictionaries, with exact integers and None for null."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas via Arrow."""
    return df.toArrow().to_pandas()


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the whitespace-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2025."""
    return datetime(2025, 1, day_of_month)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema; missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table])))
    return pa.Table.from_pylist(list(rows), schema)


def make_table(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build an input table as an in-memory DataFrame."""
    return spark.createDataFrame(make_arrow_table(table, rows), to_ddl(SCHEMAS[table]))


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write input tables as Parquet and return a path to pass to jobs as ``data_dir``."""
    directory.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), directory / f"{table}.parquet")
    return str(directory)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM '{source}'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def as_tuples(data: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    if isinstance(data, pa.Table):
        return list(zip(*(column.to_pylist() for column in data.columns)))
    return [tuple(row) for row in data]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: pa.Table, query: str, data_dir: str) -> None:
    """Assert that a result's column names and rows match those of a SQL query."""
    columns, rows = run_sql(query, data_dir)
    assert result.column_names == columns
    assert_same_rows(result, rows)


def get_final_plan(df: DataFrame) -> str:
    """Return an executed query's final physical plan after adaptive query execution (AQE)."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def count_spark_jobs(spark: SparkSession) -> int:
    """Count the Spark jobs submitted in this session so far."""
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=-1) + 1


def assert_mean(values, mean: float, variance: float) -> None:
    """Assert that the sample mean is within five standard errors of the expected mean."""
    assert abs(np.mean(values) - mean) <= 5 * math.sqrt(variance / len(values))


def assert_quantile(values, quantile: float, estimate: float) -> None:
    """Assert that ``estimate`` is in ``values``, with a rank error of at most 0.5% plus one row."""
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def rmse(errors) -> float:
    """Return the root mean squared error."""
    return math.sqrt(np.mean(np.square(errors)))


def _sort_key(row: tuple) -> tuple[str, str]:
    exact = [value for value in row if not isinstance(value, float | list)]
    return repr(exact), repr(
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
