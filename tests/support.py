"""Helpers for building small test tables and comparing results with their SQL definitions."""

import io
import json
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from orderloom.queries.sql import load_definition, expand_references
from orderloom.schema import EVENT_FIELDS
from orderloom.sources.dataset import with_utc_times

NOON = datetime(2024, 3, 25, 12)

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_MONEY = pa.decimal128(10, 2)
_EVENT = dict.fromkeys(EVENT_FIELDS, _TEXT) | {
    "quantity": pa.int32(),
    "event_ts": _TIME,
}
TABLES = {
    "raw_orders": _EVENT
    | {
        "unit_price": _MONEY,
        "amount": _MONEY,
        "is_high_value": pa.bool_(),
        "ingested_at": _TIME,
    },
    "order_outbox": _EVENT | {"unit_price": pa.float64(), "amount": pa.float64()},
    "order_messages": {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int64(),
        "broker_ts": _TIME,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "user_profiles": {
        "user_id": _TEXT,
        "signed_up_at": _TIME,
        "home_city": _TEXT,
        "membership": _TEXT,
    },
    "product_catalog": {
        "product_id": _TEXT,
        "product_name": _TEXT,
        "category": _TEXT,
        "list_price": _MONEY,
    },
    "city_lookup": {"city": _TEXT, "sales_region": _TEXT, "city_tier": pa.int32()},
}


def at(minutes: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def make_event(**overrides: Any) -> dict[str, Any]:
    """Build an order event from valid defaults and the given field overrides."""
    return {
        "order_id": "o1",
        "user_id": "u1",
        "product_id": "P1",
        "product_name": "Lamp",
        "category": "Home",
        "quantity": 1,
        "unit_price": 100,
        "amount": 100,
        "status": "placed",
        "city": "Pune",
        "payment_method": "UPI",
        "event_ts": NOON,
    } | overrides


def make_raw_row(**overrides: Any) -> dict[str, Any]:
    """Build a ``raw_orders`` row from valid defaults and the given field overrides."""
    row = make_event(**overrides)
    row |= {
        name: Decimal(str(row[name]))
        for name in ("unit_price", "amount")
        if row[name] is not None
    }
    is_high_value = None if row["amount"] is None else row["amount"] > 5000
    return {"is_high_value": is_high_value, "ingested_at": NOON} | row


def make_message(
    sent_at: datetime | None = None, partition: int = 0, **overrides: Any
) -> dict[str, Any]:
    """Build a message with a JSON event payload. The broker timestamp defaults to the event time."""
    event = make_event(**overrides)
    value = json.dumps(event, default=datetime.isoformat).encode()
    return {
        "msg_partition": partition,
        "broker_ts": sent_at or event["event_ts"],
        "msg_value": value,
    }


def with_offsets(
    messages: Iterable[dict[str, Any]], start: int = 0
) -> list[dict[str, Any]]:
    """Return the messages with consecutive offsets, beginning at ``start``."""
    return [
        {"msg_offset": offset} | message
        for offset, message in enumerate(messages, start)
    ]


def make_arrow_table(name: str, rows: Sequence[dict[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLES[name]))


def make_df(
    spark: SparkSession, name: str, rows: Sequence[dict[str, Any]]
) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of the named source table."""
    return with_utc_times(spark.createDataFrame(make_arrow_table(name, rows)))


def write_tables(folder: Path, **tables: Sequence[dict[str, Any]]) -> str:
    """Write every source table as Parquet and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite the files with invalid Parquet so that any scan that opens one fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table.column(name).to_pylist() for name in columns or table.column_names)
    return [tuple(map(_normalize_value, row)) for row in zip(*values, strict=True)]


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def collect_sql_rows(data_dir: str | Path, statement: str) -> list[tuple]:
    """Collect the rows of a statement that may reference the SQL definitions. Column aliases are optional."""
    table = run_sql(data_dir, expand_references(statement))
    return collect_rows(
        table.rename_columns([str(index) for index in range(table.num_columns)])
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], Any]
) -> dict[str, Future]:
    """Call ``run_case`` concurrently for the ``name`` of each selected test that uses the requesting fixture.

    A single query on small tables leaves most cores idle. Each test gets its own result or exception from its future.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_case, name) for name in dict.fromkeys(names)}


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(df: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named SQL definition."""
    actual = df.toArrow()
    expected = run_sql(data_dir, load_definition(name))
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def _normalize_value(value: Any) -> Any:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value)
        for value in row
        if value is None or not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _same_value(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
