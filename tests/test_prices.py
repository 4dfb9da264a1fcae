"""Tests for price file ingestion and price reactions to filings."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from quarterbook.jobs.market_data import store_prices
from quarterbook.operators import prices
from quarterbook.sources.tables import read_table
from tests.building import filing, make_df, write_files
from tests.comparing import assert_rows

HEADER = b"Date,Open,High,Low,Close,Adj Close,Volume\n"
FILES = {
    "prices/ALD.B+.csv": HEADER
    + b"2019-01-02,1,2,0.5,1.5,1.4,100\n2019-01-03,null,,,n/a,,null\n",
    "prices/^IDX 1.csv": HEADER + b"2019-01-02,7,7,7,7,7,0",
    "tickers.csv": b"Symbol,CIK\nALD.B+,0007\nALD.B+,7\n^IDX 1,\n",
}
EXPECTED_PRICES = [
    ("ALD.B+", date(2019, 1, 2), 1.0, 2.0, 0.5, 1.5, 100),
    ("ALD.B+", date(2019, 1, 3), None, None, None, None, None),
    ("^IDX 1", date(2019, 1, 2), 7.0, 7.0, 7.0, 7.0, 0),
]


def store_price_files(spark, folder, files, **options):
    write_files(folder, files)
    return store_prices(
        spark, f"{folder}/prices", f"{folder}/tickers.csv", str(folder), **options
    )


def test_store_prices_derives_symbol_from_file_name(spark, tmp_path):
    assert_rows(store_price_files(spark, tmp_path, FILES), EXPECTED_PRICES)
    assert_rows(
        read_table(spark, str(tmp_path), "tickers"), [("ALD.B+", 7), ("^IDX 1", None)]
    )
    with pytest.raises(FileExistsError):
        store_price_files(spark, tmp_path, FILES)


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        (
            {"prices/BAD.csv": HEADER + b"2019-02-30,1,1,1,1,1,1"},
            "BAD.csv lacks its symbol or day",
        ),
        (
            {"tickers.csv": b"Symbol,CIK\nALD,7\nALD,8\n"},
            "ALD stands for several companies",
        ),
    ],
)
def test_invalid_file_does_not_overwrite_existing_prices(
    spark, tmp_path, faulty, message
):
    store_price_files(spark, tmp_path, FILES)
    with pytest.raises(SparkRuntimeException, match=message):
        store_price_files(spark, tmp_path, faulty, overwrite=True)
    assert_rows(read_table(spark, str(tmp_path), "daily_prices"), EXPECTED_PRICES)


def test_filing_reaction_uses_nearest_valid_closes_within_a_week(spark):
    closes = {
        "ALD": {2: 1.0, 3: 10.0, 9: 0.0, 10: 99.0, 17: 15.0},
        "BROADX": {3: 2.0, 17: 1.0},
    }
    price_rows = [
        {"symbol": symbol, "trade_date": date(2019, 5, day), "close_price": close}
        for symbol, closes_by_day in closes.items()
        for day, close in closes_by_day.items()
    ]
    reactions_df = prices.compute_filing_reactions(
        make_df(
            spark,
            "filings",
            [filing(f"{n}", accepted=datetime(2019, 5, n)) for n in (10, 25)],
        ),
        make_df(spark, "tickers", [{"symbol": "ALD", "cik": 1}]),
        make_df(spark, "daily_prices", price_rows * 2),
    )
    assert_rows(
        reactions_df.drop("symbol"),
        [
            ("10", date(2019, 5, 3), date(2019, 5, 17), 1.5, 0.5),
            ("25", None, None, None, None),
        ],
    )
