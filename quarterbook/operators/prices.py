"""Aggregate daily share prices and join them to reported financial data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    covar_pop,
    date_add,
    element_at,
    explode,
    first,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from quarterbook.conventions import INDEX_SYMBOL, DateRange
from quarterbook.functions.arrays import array_sum
from quarterbook.functions.dates import quarter_end, quarter_number
from quarterbook.functions.numbers import is_finite, safe_divide
from quarterbook.operators.calendar import filter_date_range, with_quarter_end, within
from quarterbook.operators.facts import filter_by_forms
from quarterbook.operators.skew import join_aggregate


def deduplicate_daily_closes(
    prices: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate prices by symbol and trade date, keeping the highest close."""
    if symbols is not None:
        prices = prices.filter(col("symbol").isin(*symbols))
    return prices.groupBy("symbol", "trade_date").agg(
        F.max("close_price").alias("close_price")
    )


def closing_prices(
    prices: DataFrame, date_range: DateRange, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return the daily closes within ``date_range``, optionally filtered to ``symbols``."""
    return deduplicate_daily_closes(
        filter_date_range(prices, "trade_date", date_range.start, date_range.end),
        symbols,
    )


def _filter_valid_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(is_finite(col("close_price")) & (col("close_price") > 0))


def get_quarter_closes(prices: DataFrame) -> DataFrame:
    """Return the last finite, positive close per symbol and calendar ``quarter``."""
    return (
        _filter_valid_prices(prices)
        .groupBy("symbol", quarter_number(col("trade_date")).alias("quarter"))
        .agg(
            F.max("trade_date").alias("trade_date"),
            max_by("close_price", "trade_date").alias("close_price"),
        )
    )


def compare_revenue_to_price(
    totals: DataFrame, prices: DataFrame, symbol: str
) -> DataFrame:
    """Join revenue totals to a symbol's quarter closes, rebasing both to 100 at the first total."""
    closes = with_quarter_end(
        get_quarter_closes(prices.filter(col("symbol") == symbol))
    )
    # Both sides have one row per quarter, which bounds the size of the broadcast and the window.
    quarter_window = Window.orderBy("quarter_end")

    def rebase(col_name: str) -> Column:
        return safe_divide(col(col_name), first(col_name).over(quarter_window)) * 100

    return totals.join(broadcast(closes), "quarter_end", "left").select(
        "quarter_end",
        "revenue",
        "trade_date",
        "close_price",
        rebase("revenue").alias("revenue_rebased"),
        rebase("close_price").alias("price_rebased"),
    )


def compute_price_correlation(
    quarterly_values: DataFrame,
    tickers: DataFrame,
    prices: DataFrame,
    date_range: DateRange,
    min_quarters: int = 8,
) -> DataFrame:
    """Correlate each symbol's quarter closes with its company's quarterly ``value``."""
    tickers_with_cik = tickers.filter(col("cik").isNotNull())
    value = col("value")
    price = col("close_price")
    has_variance = (F.min(value) < F.max(value)) & (F.min(price) < F.max(price))
    # Avoid ``corr``, which fails on a constant series in ANSI mode.
    correlation = safe_divide(
        covar_pop(value, price), stddev_pop(value) * stddev_pop(price)
    )
    symbol_stats = (
        tickers_with_cik.join(within(get_quarter_closes(prices), date_range), "symbol")
        .join(quarterly_values, ["cik", "quarter"])
        .groupBy("symbol")
        .agg(
            count("*").alias("quarter_count"),
            when(has_variance & (count("*") >= min_quarters), correlation).alias(
                "correlation"
            ),
        )
    )
    return tickers_with_cik.join(symbol_stats, "symbol", "left").fillna(
        {"quarter_count": 0}
    )


def compute_filing_reactions(
    filings: DataFrame,
    tickers: DataFrame,
    prices: DataFrame,
    index_symbol: str = INDEX_SYMBOL,
    max_offset_days: int = 7,
) -> DataFrame:
    """Compute the ratio of the next close to the previous close for each report and symbol.

    The nearest closes are found by an equi-join on the dates around each distinct filing date,
    so multiple reports filed by a company on the same day need only one lookup.
    """
    reports = filter_by_forms(filings).select(
        "adsh", "cik", col("accepted").cast("date").alias("day")
    )
    offsets = lit(
        [offset for offset in range(-max_offset_days, max_offset_days + 1) if offset]
    )
    close_date = when(col("close_price").isNotNull(), col("trade_date"))
    before_date = when(close_date < col("day"), close_date)
    after_date = when(close_date > col("day"), close_date)
    price_changes = (
        reports.select("cik", "day")
        .distinct()
        .join(tickers, "cik")
        .withColumn("offset", explode(offsets))
        .withColumn("trade_date", date_add("day", "offset"))
        .join(
            deduplicate_daily_closes(_filter_valid_prices(prices)),
            ["symbol", "trade_date"],
            "left",
        )
        .groupBy("cik", "day", "symbol")
        .agg(
            F.max(before_date).alias("before_date"),
            F.min(after_date).alias("after_date"),
            (
                min_by("close_price", after_date) / max_by("close_price", before_date)
            ).alias("price_ratio"),
        )
    )
    # A single symbol has one row per day, which bounds the broadcast size.
    index_closes = deduplicate_daily_closes(
        _filter_valid_prices(prices), [index_symbol]
    ).select("trade_date", "close_price")
    for side in ("before", "after"):
        closes = broadcast(index_closes.toDF(f"{side}_date", f"index_{side}"))
        price_changes = price_changes.join(closes, f"{side}_date", "left")
    index_ratio = (col("index_after") / col("index_before")).alias("index_ratio")
    return join_aggregate(reports, price_changes, ["cik", "day"]).select(
        "adsh", "symbol", "before_date", "after_date", "price_ratio", index_ratio
    )


def aggregate_quarterly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate batch or streaming daily prices into one bar per symbol and calendar quarter.

    The aggregation state is the set of the quarter's days (at most 92), so duplicates count once.
    """
    daily_record = struct(
        "trade_date", "close_price", coalesce("volume", lit(0)).alias("volume")
    )
    closes = col("days.close_price")
    return (
        prices.filter(is_finite(col("close_price")))
        .groupBy("symbol", quarter_end(col("trade_date")).alias("quarter_end"))
        .agg(sort_array(collect_set(daily_record)).alias("days"))
        .select(
            "symbol",
            "quarter_end",
            element_at(closes, 1).alias("first_close"),
            element_at(closes, -1).alias("last_close"),
            array_min(closes).alias("min_close"),
            array_max(closes).alias("max_close"),
            size("days").cast("bigint").alias("trading_days"),
            array_sum(col("days.volume"), "bigint").alias("total_volume"),
        )
    )
