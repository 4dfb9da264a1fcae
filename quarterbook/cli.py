"""Load company filings and query them on Spark."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import (
    STUDY_PERIOD,
    STUDY_RELEASES,
    DateRange,
    ReleaseRange,
)
from quarterbook.jobs import bucketing, end_to_end, fact_tables, ingest, market_data
from quarterbook.plans import streams
from quarterbook.plans.catalog import get_all_queries
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.session import build_session
from quarterbook.sources.members import read_override_csv
from quarterbook.sources.tables import write_table
from quarterbook.streaming.releases import ingest_report, start_release_ingest


def run(
    spark: SparkSession,
    archive_dir: str,
    member_file: str,
    out_dir: str,
    *,
    override_file: str | None = None,
    releases: ReleaseRange = STUDY_RELEASES,
    span: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Run the pipeline from raw archives to index revenue, or resume an interrupted run."""
    overrides = read_override_csv(spark, override_file) if override_file else None
    totals = end_to_end.run_index_revenue_pipeline(
        spark,
        archive_dir,
        member_file,
        out_dir,
        overrides,
        releases=releases,
        span=span,
    )
    return totals.orderBy("quarter_end")


def watch(
    spark: SparkSession,
    archive_dir: str,
    data_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest archives added since the last run, or ingest them continuously as they arrive."""
    start_release_ingest(
        spark, archive_dir, data_dir, every, files_per_batch
    ).awaitTermination()
    return ingest_report(spark, data_dir)


def resolve(
    spark: SparkSession, data_dir: str, facts_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the latest quarterly and annual facts for queries that take --facts-dir."""
    facts, filings = read_facts_and_filings(spark, data_dir)
    fact_tables.build_fact_tables(facts, filings, facts_dir, overwrite=overwrite)
    return fact_tables.read_fact_tables(spark, facts_dir).groupBy("basis").count()


def update(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge facts loaded since the last run into the stored fact tables and index totals.

    Progress is tracked per file rather than per release, so late-arriving archives are included.
    """
    streams.stream_latest_facts(spark, data_dir, out_dir=f"{out_dir}/facts")
    totals = streams.stream_index_revenue(spark, data_dir, out_dir=f"{out_dir}/index")
    return totals.orderBy("quarter_end")


def _date_range(text: str) -> DateRange:
    return DateRange(*map(date.fromisoformat, text.split(":")))


def _release_range(text: str) -> ReleaseRange:
    return ReleaseRange(*text.split(":"))


# argparse options for each parameter type.
_OPTIONS = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    DateRange: {"type": _date_range, "metavar": "YYYY-MM-DD:YYYY-MM-DD"},
    ReleaseRange: {"type": _release_range, "metavar": "YYYYqN:YYYYqN"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}

_COMMANDS = {
    "run": run,
    "unpack": ingest.unpack_releases,
    "convert": ingest.convert_text_tables,
    "members": market_data.store_member_list,
    "prices": market_data.store_prices,
    "bucket": bucketing.bucket_by_filing,
    "resolve": resolve,
    "watch": watch,
    "update": update,
}


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each function parameter except the leading Spark session."""
    parser.description = inspect.getdoc(function)
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        hint = parameter.annotation
        options = _OPTIONS[
            typing.get_args(hint)[0] if isinstance(hint, UnionType) else hint
        ]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(flag, default=parameter.default, **options)
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a Parquet table"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and, under ``query``, one per query."""
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    job_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in _COMMANDS.items():
        _add_arguments(job_parsers.add_parser(name, help=_get_help_summary(job)), job)
    query_parser = job_parsers.add_parser(
        "query", help="Run one of the ready-made queries."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        _add_arguments(
            query_subparsers.add_parser(name, help=_get_help_summary(query)), query
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query, and print or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    function, save_path, num_rows = (
        arguments.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = function(build_session(), **arguments)
    if save_path:
        write_table(result, save_path)
    else:
        result.show(num_rows, truncate=False)
