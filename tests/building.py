"""Helpers for writing small source tables. Rows set only the columns a test needs; dates and amounts are strings."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revloom.sources.schemas import TABLES

# Default values for columns that a row omits. All other columns default to null.
COLUMN_DEFAULTS = {
    "created_at": "2024-01-01",
    "lead_created_at": "2024-01-01",
    "updated_at": "2024-01-01",
    "landed_on": "2024-01-01",
    "fetched_at": "2024-12-18T02:00:00",
    "is_deleted": False,
    "contract_status": "Activated",
    "page_no": 1,
    "http_status": 200,
}


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table].schema))
    assert all(set(row) <= set(schema.names) for row in rows)
    records = [
        {
            f.name: _cast_value(row.get(f.name, COLUMN_DEFAULTS.get(f.name)), f.type)
            for f in schema
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    assert set(rows) <= set(TABLES)
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def _cast_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value
