"""Derive company attributes from filings: names, sectors, fiscal calendars and co-filers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    floor,
    split,
    struct,
)

from quarterbook.conventions import quarter_of
from quarterbook.functions.dates import (
    month_number,
    yyyymmdd_to_quarter,
    quarterly_date_sequence,
    parse_yyyymmdd,
)
from quarterbook.functions.fields import parse_company_id
from quarterbook.operators.calendar import with_quarter_end
from quarterbook.operators.facts import filter_by_forms
from quarterbook.operators.graph import label_components
from quarterbook.operators.membership import count_listings
from quarterbook.operators.ordering import (
    ROWS_PER_SLICE,
    find_value_runs,
    with_row_offset,
    with_time_slices,
)
from quarterbook.operators.skew import join_aggregate, repeat_rows
from quarterbook.sources.storage import materialize


def filter_by_company_name(filings: DataFrame, text: str) -> DataFrame:
    """Keep filings whose company name contains ``text`` as a literal, case-sensitive substring."""
    return filings.filter(col("name").contains(text))


def of_company(rows: DataFrame, filings: DataFrame, text: str) -> DataFrame:
    """Return all rows, under any name, for the lowest CIK whose name ever contained ``text``.

    The result is materialized so that Spark knows it is small and can join it to facts without
    shuffling them.
    """
    company = filter_by_company_name(filings, text).agg(F.min("cik").alias("cik"))
    return materialize(
        rows.join(broadcast(company), "cik", "left_semi"), "company-rows"
    )


def name_history(filings: DataFrame, slice_rows: int = ROWS_PER_SLICE) -> DataFrame:
    """Return one row per run of a company's consecutive filings under the same name."""
    sliced = with_time_slices(
        filings.select("adsh", "cik", "accepted", "name"), slice_rows
    )
    return find_value_runs(sliced, ["cik"], ["accepted", "adsh"], "name").select(
        "cik",
        col("run").alias("seq"),
        col("value").alias("name"),
        col("start.accepted").alias("valid_from"),
        col("next_start.accepted").alias("valid_to"),
        col("rows").alias("filing_count"),
    )


def get_company_sectors(filings: DataFrame) -> DataFrame:
    """Return each company's ``sector``: the major group (``sic // 100``) of its latest SIC code."""
    latest_sic = F.max(struct("accepted", "adsh", "sic"))["sic"]
    filings_with_sic = filings.filter(col("sic").isNotNull())
    return filings_with_sic.groupBy("cik").agg(
        floor(latest_sic / 100).cast("int").alias("sector")
    )


def _get_dated_reports(filings: DataFrame) -> DataFrame:
    return (
        filter_by_forms(filings)
        .withColumn("day", parse_yyyymmdd(col("period")))
        .dropna(subset="day")
    )


def generate_fiscal_quarter_ends(filings: DataFrame) -> DataFrame:
    """Generate each company's first reported period, then every third month end up to its last."""
    return (
        _get_dated_reports(filings)
        .groupBy("cik")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .select(
            "cik",
            explode(quarterly_date_sequence(col("first"), col("last"))).alias(
                "due_period"
            ),
        )
    )


def build_filing_calendar(filings: DataFrame) -> DataFrame:
    """Return each company's fiscal quarter ends with periodic report count and first filing date."""
    due_periods = generate_fiscal_quarter_ends(filings).withColumn(
        "month", month_number(col("due_period"))
    )
    filing_stats = (
        _get_dated_reports(filings)
        .groupBy("cik", month_number(col("day")).alias("month"))
        .agg(count("*").alias("filing_count"), F.min("filed").alias("first_filed"))
    )
    return (
        due_periods.join(filing_stats, ["cik", "month"], "left")
        .drop("month")
        .fillna({"filing_count": 0})
    )


def build_time_series(
    quarterly_facts: DataFrame,
    start: date,
    members: DataFrame | None = None,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return each company's quarter-end facts from ``start`` onward, numbered by date, then value.

    If ``members`` is given, each fact is repeated once per row that its company has in that list.
    Duplicate rows are collapsed into one row with a count, then expanded once offsets are assigned.
    """
    copies = col("copies")
    fact_counts = (
        quarterly_facts.groupBy(
            "cik", yyyymmdd_to_quarter(col("ddate")).alias("quarter"), "value"
        )
        .agg(count("*").alias("copies"))
        .filter(col("quarter") >= quarter_of(start))
    )
    if members is not None:
        member_facts = join_aggregate(fact_counts, count_listings(members), ["cik"])
        fact_counts = member_facts.withColumn("copies", copies * col("list_rows")).drop(
            "list_rows"
        )
    sort_cols = ["quarter", asc_nulls_last("value")]
    with_offsets = with_row_offset(fact_counts, "cik", sort_cols, copies, slice_rows)
    seq = (col("rows_before") + col("copy")).alias("seq")
    return with_quarter_end(
        repeat_rows(with_offsets, "copies").select("cik", seq, "quarter", "value")
    )


def extract_co_filers(filings: DataFrame) -> DataFrame:
    """Explode ``aciks`` into one row per filing and valid ``co_filer`` company id."""
    tokens = filings.select("adsh", "cik", explode(split("aciks", " ")).alias("piece"))
    co_filers = tokens.select(
        "adsh", "cik", parse_company_id(col("piece")).alias("co_filer")
    )
    return co_filers.dropna(subset="co_filer")


def build_filer_groups(filings: DataFrame, members: DataFrame) -> DataFrame:
    """Group co-filers into connected components and count the listed companies in each."""
    edges = extract_co_filers(filings).select("cik", "co_filer")
    companies = filings.select("cik").union(edges.select("co_filer")).distinct()
    components = label_components(companies, "cik", edges, "group_id")
    group_sizes = (
        components.join(count_listings(members), "cik", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), count("list_rows").alias("listed_count"))
    )
    return join_aggregate(components, group_sizes, ["group_id"])
