"""Streaming aggregations over the filing and price feeds, written after every micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, year
from pyspark.sql.streaming import StreamingQuery

from quarterbook.functions.dates import parse_yyyymmdd, week_start
from quarterbook.operators.prices import aggregate_quarterly_bars
from quarterbook.sources.snapshots import Snapshot, get_partition_values
from quarterbook.streaming.runner import start_snapshot_stream

FILING_COUNTS = "filing_counts"
PRICE_BARS = "price_bars"


def _start_upsert_stream(
    agg_df: DataFrame,
    root: str,
    table: str,
    keys: Sequence[str],
    date_col: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert each batch's updated rows into ``table``, partitioned by the year of ``date_col``."""

    def upsert(snapshot: Snapshot, updates_df: DataFrame) -> Snapshot:
        merged_df = updates_df
        if snapshot.has(table):
            existing_df = snapshot.read(
                table, get_partition_values(updates_df, year(date_col))
            )
            merged_df = updates_df.unionByName(
                existing_df.join(updates_df, list(keys), "left_anti")
            )
        return snapshot.with_parts(table, merged_df, year(date_col))

    return start_snapshot_stream(agg_df, root, upsert, trigger_interval, stateful=True)


def weekly_filing_counts(filings: DataFrame) -> DataFrame:
    """Compute the filing count and maximum lag since period end, per acceptance week and form."""
    accepted_date = col("accepted").cast("date")
    return filings.groupBy(week_start(accepted_date).alias("week_start"), "form").agg(
        count("*").alias("filing_count"),
        F.max(datediff(accepted_date, parse_yyyymmdd(col("period")))).alias(
            "max_lag_days"
        ),
    )


def start_filing_counts(
    filings: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start updating the ``filing_counts`` table under ``root`` from a stream of filings."""
    counts_df = weekly_filing_counts(filings)
    return _start_upsert_stream(
        counts_df,
        root,
        FILING_COUNTS,
        ["week_start", "form"],
        "week_start",
        trigger_interval,
    )


def start_price_bars(
    prices: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start updating the ``price_bars`` table under ``root`` from a stream of daily prices."""
    bars_df = aggregate_quarterly_bars(prices)
    return _start_upsert_stream(
        bars_df,
        root,
        PRICE_BARS,
        ["symbol", "quarter_end"],
        "quarter_end",
        trigger_interval,
    )
