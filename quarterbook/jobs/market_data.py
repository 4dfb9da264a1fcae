"""Load index membership and share price CSV files into the tables used by the queries."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.membership import get_corrected_spells
from quarterbook.sources.members import read_member_csv, read_override_csv
from quarterbook.sources.prices import read_price_csv, read_ticker_csv
from quarterbook.sources.schemas import SCHEMAS
from quarterbook.sources.storage import materialize
from quarterbook.sources.tables import (
    empty_table,
    raise_if_exists,
    store_table,
    table_path,
)


def _write_tables(
    spark: SparkSession, data_dir: str, overwrite: bool, **tables: DataFrame
) -> list[DataFrame]:
    """Materialize all tables before writing any, so a malformed file cannot overwrite data."""
    paths = [table_path(data_dir, name) for name in tables]
    if not overwrite:
        raise_if_exists(spark, *paths)
    materialized = [materialize(df, name) for name, df in tables.items()]
    return [
        store_table(df, path, overwrite=overwrite)
        for df, path in zip(materialized, paths)
    ]


def store_member_list(
    spark: SparkSession,
    member_file: str,
    data_dir: str,
    *,
    override_file: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the member and override tables, and return the corrected membership intervals."""
    overrides = empty_table(spark, SCHEMAS["member_overrides"])
    if override_file:
        overrides = read_override_csv(spark, override_file)
    members = read_member_csv(spark, member_file)
    return get_corrected_spells(
        *_write_tables(
            spark,
            data_dir,
            overwrite,
            index_members=members,
            member_overrides=overrides,
        )
    )


def store_prices(
    spark: SparkSession,
    price_dir: str,
    ticker_file: str,
    data_dir: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the daily price and ticker tables, and return the prices."""
    prices = read_price_csv(spark, price_dir)
    tickers = read_ticker_csv(spark, ticker_file)
    return _write_tables(
        spark, data_dir, overwrite, daily_prices=prices, tickers=tickers
    )[0]
