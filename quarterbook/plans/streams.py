"""Streaming jobs that run until all available input files have been processed.

Rerunning a job with the same ``out_dir`` processes only files added since the last run. Each job
needs its own ``out_dir``. ``files_per_batch`` splits a large backlog into multiple micro-batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import fact_tables, index_refresh
from quarterbook.plans.members import member_spells
from quarterbook.sources.sizing import sized_tasks
from quarterbook.sources.snapshots import Snapshot
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_table
from quarterbook.streaming import alerts, facts, monitors, statements
from quarterbook.streaming.runner import stream_facts, stream_table


def stream_latest_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the quarterly and annual fact tables, replacing restated values.

    The result equals the ``quarterly_facts`` and ``annual_facts`` plans over all facts received,
    regardless of the order in which facts and filings arrive.
    """
    root = out_dir or new_scratch_path(spark, "streamed-facts")
    stream = stream_facts(spark, data_dir, files_per_batch)
    read_filings = partial(read_table, spark, data_dir, "filings")
    with sized_tasks(read_table(spark, data_dir, "facts")):
        facts.start_latest_facts(stream, read_filings, root).awaitTermination()
    return fact_tables.read_merged(Snapshot.load(spark, root))


def stream_index_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update index revenue, revising past quarters when they are restated.

    The result equals ``index_revenue`` over all facts received. Each micro-batch recomputes the
    series only for companies with revenue facts in that batch.
    """
    root = out_dir or new_scratch_path(spark, "streamed-index")
    stream = stream_facts(spark, data_dir, files_per_batch)
    read_filings = partial(read_table, spark, data_dir, "filings")
    read_memberships = partial(member_spells, spark, data_dir)
    facts.start_index_revenue(
        stream, read_filings, read_memberships, root
    ).awaitTermination()
    snapshot = index_refresh.sync_membership(
        Snapshot.load(spark, root), read_memberships()
    )
    return snapshot.read(index_refresh.TOTALS)


def stream_restatement_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert as soon as two of a company's filings report different values for a fact.

    Covers quarterly and annual facts, including those in amendments. Alerts are never retracted or
    duplicated.
    """
    root = out_dir or new_scratch_path(spark, "alerts")
    stream = stream_facts(spark, data_dir, files_per_batch)
    read_filings = partial(read_table, spark, data_dir, "filings")
    alerts.start_restatement_alerts(stream, read_filings, root).awaitTermination()
    return alerts.read_alerts(spark, root)


def stream_filing_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count incoming filings by week and form.

    Weeks start on Monday and are based on the acceptance timestamp. ``max_lag_days`` is the
    maximum lag between a filing's period end and its acceptance.
    """
    root = out_dir or new_scratch_path(spark, "filing-counts")
    filings = stream_table(spark, data_dir, "filings", files_per_batch)
    monitors.start_filing_counts(filings, root).awaitTermination()
    return Snapshot.load(spark, root).read(monitors.FILING_COUNTS)


def stream_quarterly_price_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate the daily price feed into quarterly bars aligned with the quarterly facts.

    Each day counts once, even with duplicate or late records. Days without a finite closing price
    are skipped.
    """
    root = out_dir or new_scratch_path(spark, "price-bars")
    prices = stream_table(spark, data_dir, "daily_prices", files_per_batch)
    monitors.start_price_bars(prices, root).awaitTermination()
    return Snapshot.load(spark, root).read(monitors.PRICE_BARS)


def stream_income_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build income statements by joining the filing, statement line and fact streams.

    A row is emitted once its periodic report, its line and its fact for the reporting quarter have
    all arrived, in any order.
    """
    root = out_dir or new_scratch_path(spark, "statements")
    table_names = "filings", "statement_lines", "facts"
    streams = (
        stream_table(spark, data_dir, name, files_per_batch) for name in table_names
    )
    statements.start_income_statements(*streams, root).awaitTermination()
    return statements.read_income_statements(spark, root)
