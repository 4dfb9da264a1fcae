"""Build income statements by joining three streams that may lag each other arbitrarily.

Any row may match one that arrives later, so all rows are persisted. A much smaller index table
records which filings appear in each batch. Each micro-batch checks this index first and reads only
the previous batches that share a filing with it.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quarterbook.operators.facts import filter_by_date_and_duration, filter_by_forms
from quarterbook.operators.statements import filter_by_statement
from quarterbook.sources.snapshots import get_partition_values
from quarterbook.sources.tables import read_table_or_empty, table_path
from quarterbook.streaming.runner import append_batch, remember_batch, start

STATEMENTS = "income_statements"
PIECES = "statement_pieces"
DIRECTORY = "filings_by_batch"

_SCHEMA = (
    "adsh string, cik bigint, period int, line int, plabel string, value decimal(28,4)"
)

# Columns that each of the three sources contributes to a statement row.
_COLUMNS = {
    "filing": ("adsh", "cik", "period"),
    "line": ("adsh", "tag", "line", "plabel"),
    "fact": ("adsh", "tag", "period", "value"),
}


def statement_pieces(
    filings: DataFrame, lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Union the input rows relevant to income statements, tagging each with its ``source``."""
    filtered_dfs = {
        "filing": filter_by_forms(filings),
        "line": filter_by_statement(lines),
        "fact": filter_by_date_and_duration(facts, qtrs=1).withColumnRenamed(
            "ddate", "period"
        ),
    }
    tagged_dfs = (
        df.select(*_COLUMNS[source], lit(source).alias("source"))
        for source, df in filtered_dfs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def get_newly_completed_rows(
    current_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Join lines, filings and facts, keeping rows with at least one input from ``current_df``."""
    new_df = current_df.withColumn("is_new", lit(True))
    old_df = previous_df.withColumn("is_new", lit(False))

    def select_source(source: str) -> DataFrame:
        source_df = new_df.union(old_df).filter(col("source") == source)
        return source_df.select(*_COLUMNS[source], col("is_new").alias(f"new_{source}"))

    return (
        select_source("line")
        .join(select_source("filing"), "adsh")
        .join(select_source("fact"), ["period", "adsh", "tag"])
        .filter("new_filing OR new_line OR new_fact")
        .select("adsh", "cik", "period", "line", "plabel", "value")
    )


def start_income_statements(
    filings: DataFrame,
    lines: DataFrame,
    facts: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each statement row once its filing, line and fact have arrived."""
    paths = {
        table: table_path(out_dir, table) for table in (PIECES, DIRECTORY, STATEMENTS)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df, previous_df = remember_batch(
            batch_df, paths[PIECES], batch_id, "source"
        )
        current_keys, previous_keys = remember_batch(
            current_df.select("adsh").distinct(), paths[DIRECTORY], batch_id
        )
        matched_keys = previous_keys.join(current_keys, "adsh", "left_semi")
        batch_ids = get_partition_values(matched_keys, col("batch"))
        matched_df = previous_df.filter(col("batch").isin(batch_ids)).join(
            matched_keys, "adsh", "left_semi"
        )
        append_batch(
            get_newly_completed_rows(current_df, matched_df),
            paths[STATEMENTS],
            batch_id,
        )

    return start(
        statement_pieces(filings, lines, facts),
        process_batch,
        out_dir,
        paths.values(),
        interval,
    )


def read_income_statements(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the income statement rows written so far."""
    return read_table_or_empty(spark, table_path(out_dir, STATEMENTS), _SCHEMA)
