"""Builders for small test tables. All companies, filings and amounts in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quarterbook.sources.schemas import SCHEMAS


def filing(adsh: str, period: int | None = 20190331, **overrides: object) -> dict:
    defaults = {
        "cik": 1,
        "name": "ALDER CO",
        "form": "10-Q",
        "fp": "FY",
        "filed": 20191231,
        "accepted": datetime(2019, 12, 31),
        "release": "2019q4",
    }
    return {"adsh": adsh, "period": period, **defaults, **overrides}


def fact(
    adsh: str, ddate: int | None, value: int | str | None, **overrides: object
) -> dict:
    defaults = {
        "tag": "Revenues",
        "version": "us-gaap/2018",
        "qtrs": 1,
        "uom": "USD",
        "release": "2019q4",
    }
    amount = None if value is None else Decimal(value)
    return {"adsh": adsh, "ddate": ddate, "value": amount, **defaults, **overrides}


def make_statement_line(adsh: str, line: int, **overrides: object) -> dict:
    defaults = {
        "report": 1,
        "stmt": "IS",
        "inpth": 0,
        "tag": "Revenues",
        "version": "us-gaap/2018",
        "plabel": "Total revenues",
        "release": "2019q4",
    }
    return {"adsh": adsh, "line": line, **defaults, **overrides}


def member(
    cik: int | None, start: str | None = "1/1/2010", end: str | None = "12/31/2019"
) -> dict:
    return {"member_name": "Alder Co", "cik": cik, "start_date": start, "end_date": end}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table directory, simulating an incremental feed."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
