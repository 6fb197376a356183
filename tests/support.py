"""Test helpers for locating sample data, building small tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from basketline.sources.inputs import SCHEMAS

FIRST_DAY = date(2025, 5, 17)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is :data:`FIRST_DAY`."""
    return FIRST_DAY + timedelta(days=number - 1)


def _to_arrow_table(ddl: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, ddl.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts (missing keys become null). ``schema`` is DDL or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_quote(
    quote_day: int | date,
    product_id: int | None,
    price: float | None,
    **overrides: object,
) -> dict:
    """Build an on-time quote with a sales volume of 1, for use with :func:`assign_quote_ids`."""
    dt = day(quote_day) if isinstance(quote_day, int) else quote_day
    defaults = {
        "sales_volume": 1,
        "shop_id": "s",
        "platform": "p",
        "received_at": datetime.combine(dt, time(12)),
    }
    return {"dt": dt, "product_id": product_id, "price": price, **defaults, **overrides}


def assign_quote_ids(quotes: Iterable[dict]) -> list[dict]:
    """Fill in each missing ``quote_id`` with the quote's 1-based position."""
    return [{"quote_id": position, **row} for position, row in enumerate(quotes, 1)]


def make_quotes_df(spark: SparkSession, quotes: Iterable[dict]) -> DataFrame:
    return make_df(spark, "price_quotes", assign_quote_ids(quotes))


def make_prices_df(
    spark: SparkSession,
    price_histories: dict[int, Sequence[float | None]],
    start_date: date = FIRST_DAY,
) -> DataFrame:
    """Build a daily price DataFrame from each product's prices on consecutive days; ``None`` skips a day."""
    rows = [
        (start_date + timedelta(days=offset), product_id, price)
        for product_id, history in price_histories.items()
        for offset, price in enumerate(history)
        if price is not None
    ]
    return make_df(spark, "dt DATE, product_id BIGINT, price DOUBLE", rows)


def write_tables(directory: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all input tables to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    """Write files under ``directory``, encoding text as GBK."""
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(
            content if isinstance(content, bytes) else content.encode("gbk")
        )
    return str(directory)


def count_exported_rows_by_day(report_dir: Path) -> dict[date, int]:
    """Count the index rows per day in a daily report, omitting days with no rows."""
    row_counts = Counter()
    for file in report_dir.glob("index/dt=*/*.csv"):
        row_counts[date.fromisoformat(file.parent.name.removeprefix("dt="))] += len(
            file.read_text().splitlines()[1:]
        )
    return dict(+row_counts)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as sorted tuples, comparing float columns last so rounding errors do not drive the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)

    def get_sort_key(value: object) -> tuple:
        return (0,) if value is None else (1,) if value != value else (2, value)

    return sorted(
        rows, key=lambda row: [get_sort_key(row[index]) for index in column_order]
    )


def assert_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[Sequence],
    within: float = 2e-8,
) -> None:
    """Assert that rows match in any order. Floats use absolute tolerance ``within`` or relative tolerance 1e-9."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            both_nan = math.isnan(actual_value) and math.isnan(expected_value)
            return both_nan or math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=within
            )
        return actual_value == expected_value

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
