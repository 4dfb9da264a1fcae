"""Readers for the manually maintained CSV files of index members and membership overrides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    raise_error,
    when,
)
from pyspark.sql.types import LongType

from quarterbook.functions.dates import parse_month_day_year
from quarterbook.functions.fields import parse_field

# Maps CSV headers to ``index_members`` column names.
MEMBER_COLUMN_MAPPING = {
    "Name": "member_name",
    "CIK": "cik",
    "Start Date": "start_date",
    "End Date": "end_date",
}


def _read_columns(spark: SparkSession, path: str, headers: Sequence[str]) -> DataFrame:
    raw = spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    renamed = raw.select(
        *(col(header).alias(MEMBER_COLUMN_MAPPING[header]) for header in headers)
    )
    return renamed.withColumn("cik", parse_field(col("cik"), LongType()))


def read_member_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, as the ``index_members`` table.

    Columns are matched by header, and quoting follows spreadsheet conventions. CIKs may be
    zero-padded; non-numeric CIKs become null. Dates remain strings.
    """
    return _read_columns(spark, path, list(MEMBER_COLUMN_MAPPING))


def read_override_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with ``CIK`` and ``End Date`` columns as the ``member_overrides`` table.

    Overrides are deliberate corrections, so a malformed or conflicting one raises an error.
    """
    overrides = _read_columns(spark, path, ["CIK", "End Date"])
    end_date = parse_month_day_year(col("end_date"))
    is_valid = (
        isnotnull("cik")
        & (count(end_date) == count("*"))
        & (F.min(end_date) == F.max(end_date))
    )
    error = raise_error(
        format_string("company %s has no single readable correction", "cik")
    )
    return overrides.groupBy("cik").agg(
        when(is_valid, F.min(end_date)).otherwise(error).alias("end_date")
    )
