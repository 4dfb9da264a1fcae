"""Emit one alert per figure that a company reports with conflicting values across filings.

Two facts differ in both filing and value if and only if the figure has at least two distinct
filings and two distinct values. The only state needed from a batch is therefore each figure's
*spread*: the min and max of its accession numbers (``adsh``) and of its values.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quarterbook.conventions import AMENDABLE_FORMS
from quarterbook.functions.dates import year_partition
from quarterbook.operators.facts import (
    filter_consolidated_facts,
    filter_by_forms,
    join_filings,
    find_orphan_rows,
)
from quarterbook.sources.snapshots import get_partition_values
from quarterbook.sources.tables import read_table_or_empty, table_path
from quarterbook.streaming.runner import append_batch, batch_path, remember_batch, start

SPREADS = "figure_spreads"
ALERTS = "restatement_alerts"
WAITING = "waiting_facts"

_FIGURE = ["cik", "tag", "ddate", "qtrs", "uom"]
_ALERT_SCHEMA = "cik bigint, tag string, ddate int, qtrs int, uom string"


def figure_spreads(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute the min and max accession number and value per company and figure."""
    return (
        join_filings(facts, filter_by_forms(filings, AMENDABLE_FORMS), "cik")
        .groupBy(*_FIGURE)
        .agg(
            F.min("adsh").alias("min_adsh"),
            F.max("adsh").alias("max_adsh"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def find_new_disputes(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return figures that first have conflicting values once the incoming spreads are included."""
    previous_df = (
        history_df.join(incoming_df, _FIGURE, "left_semi")
        .groupBy(*_FIGURE)
        .agg(
            F.min("min_adsh").alias("old_min_adsh"),
            F.max("max_adsh").alias("old_max_adsh"),
            F.min("min_value").alias("old_min_value"),
            F.max("max_value").alias("old_max_value"),
        )
    )
    return (
        incoming_df.join(previous_df, _FIGURE, "left")
        .filter("least(min_adsh, old_min_adsh) < greatest(max_adsh, old_max_adsh)")
        .filter("least(min_value, old_min_value) < greatest(max_value, old_max_value)")
        .filter(
            "(old_min_adsh < old_max_adsh AND old_min_value < old_max_value) IS NOT TRUE"
        )
        .select(*_FIGURE)
    )


def start_restatement_alerts(
    facts: DataFrame,
    read_filings: Callable[[], DataFrame],
    out_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends one alert when a quarterly or annual figure first conflicts.

    Each batch reads historical spreads only for the year partitions that its facts cover. Facts
    without a matching filing are carried forward until the filing arrives.
    """
    spread_path = table_path(out_dir, SPREADS)
    alert_path = table_path(out_dir, ALERTS)
    pending_path = table_path(out_dir, WAITING)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_pending_path = batch_path(pending_path, batch_id - 1)
        candidates_df = batch_df.union(
            read_table_or_empty(
                batch_df.sparkSession, prev_pending_path, batch_df.schema
            )
        )
        filings = read_filings()
        append_batch(find_orphan_rows(candidates_df, filings), pending_path, batch_id)
        # For idempotency, a retry reuses its stored pending facts even if more filings have arrived.
        pending_df = batch_df.sparkSession.read.parquet(
            batch_path(pending_path, batch_id)
        )
        spreads_df = figure_spreads(
            candidates_df, filings.join(pending_df, "adsh", "left_anti")
        )
        with_year_df = spreads_df.withColumn("year", year_partition(col("ddate")))
        incoming_df, history_df = remember_batch(
            with_year_df, spread_path, batch_id, "year"
        )
        year = col("year")
        alerts_df = find_new_disputes(
            incoming_df,
            history_df.filter(year.isin(get_partition_values(incoming_df, year))),
        )
        append_batch(alerts_df, alert_path, batch_id)

    consolidated_df = filter_consolidated_facts(facts).filter("qtrs IN (1, 4)")
    stream_df = consolidated_df.select("adsh", "tag", "ddate", "qtrs", "uom", "value")
    return start(
        stream_df,
        process_batch,
        out_dir,
        [spread_path, alert_path, pending_path],
        trigger_interval,
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all alerts emitted so far."""
    return read_table_or_empty(spark, table_path(out_dir, ALERTS), _ALERT_SCHEMA)
