"""Test helpers for building small input tables and comparing results."""

import datetime
import math
import re
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from storecast.operators.skew import HOT_KEY_SETTING
from storecast.sources.tables import SCHEMAS

MONDAY = datetime.date(2021, 1, 4)

# Disable broadcast joins and lower the hot-key threshold so small tables use large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_SETTING: "150",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array": pa.list_(
        pa.struct(
            {
                "weights": pa.list_(pa.list_(pa.float64())),
                "biases": pa.list_(pa.float64()),
            }
        )
    ),
}


def day(offset: int) -> datetime.date:
    return MONDAY + datetime.timedelta(days=offset)


def report(store: int, date: datetime.date, sales: int | None, **values) -> dict:
    """Build an on-time sales record for a regular open day; `values` overrides the defaults."""
    return {
        "store": store,
        "day_of_week": date.isoweekday(),
        "sale_date": date,
        "sales": sales,
        "customers": 10,
        "is_open": 1,
        "promo": 0,
        "state_holiday": "0",
        "school_holiday": 0,
        "received_at": datetime.datetime.combine(date, datetime.time(23)),
        **values,
    }


def make_store(store: int, **values) -> dict:
    """Build a store record; `values` overrides the defaults."""
    defaults = {
        "store_type": "a",
        "assortment": "a",
        "competition_distance": 500.0,
        "promo2": 0,
    }
    return {"store": store, **defaults, **values}


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    The leading ID column defaults to the 1-based row number when a record omits it.
    """
    columns = re.findall(r"(?:^|,)\s*(\w+) (\w+)", SCHEMAS[name])
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    rows = [{schema.names[0]: i, **record} for i, record in enumerate(records, start=1)]
    return pa.Table.from_pylist(rows, schema)


def frame(spark, name: str, records: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_table(data_dir, name: str, records: list[dict]) -> None:
    pq.write_table(
        make_arrow_table(name, records),
        f"{data_dir}/{name}.parquet",
        row_group_size=200,
    )


def values(df, *columns) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def reference_rmspe(prediction, sales) -> float:
    return math.sqrt(np.mean((np.asarray(prediction) / np.asarray(sales) - 1) ** 2))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name in reversed(settings):
            spark.conf.unset(name)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats approximately."""
    assert actual.column_names == expected.column_names
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if _is_exact(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _is_exact(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))
