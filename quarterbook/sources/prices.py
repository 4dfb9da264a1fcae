"""Readers for the daily price and ticker CSV files exported by market data providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from quarterbook.functions.dates import parse_iso_date
from quarterbook.functions.fields import parse_company_id

# Maps price CSV headers to ``daily_prices`` column names.
PRICE_COLUMN_MAPPING = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
}


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory (Date, Open, High, Low, Close, Volume) as ``daily_prices``.

    The symbol comes from the Symbol column if present, otherwise from the file name (``ALD.csv``).
    Non-numeric prices become null. A row without a symbol or trade date raises an error.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    has_symbol = "Symbol" in raw_df.columns
    symbol = (
        col("Symbol")
        if has_symbol
        else regexp_replace(file_name, r"\.csv(\.\w+)?\z", "")
    )
    missing_key_error = raise_error(
        format_string("a row of %s lacks its symbol or day", file_name)
    )
    return raw_df.select(
        coalesce(symbol, missing_key_error).alias("symbol"),
        coalesce(parse_iso_date(col("Date")), missing_key_error).alias("trade_date"),
        *(
            col(source).try_cast("double").alias(target)
            for source, target in PRICE_COLUMN_MAPPING.items()
        ),
        col("Volume").try_cast("bigint").alias("volume"),
    )


def read_ticker_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file (Symbol, CIK) as the ``tickers`` table. Index symbols have a null CIK."""
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    cik = parse_company_id(col("CIK"))
    conflict_error = raise_error(
        format_string("%s stands for several companies", "symbol")
    )
    return (
        raw_df.dropna(subset="Symbol")
        .groupBy(col("Symbol").alias("symbol"))
        .agg(
            when(F.min(cik) < F.max(cik), conflict_error)
            .otherwise(F.min(cik))
            .alias("cik")
        )
    )
