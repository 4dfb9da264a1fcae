"""Index membership over time. A *spell* is one row of the member list, with parsed dates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from quarterbook.conventions import DateRange
from quarterbook.functions.arrays import int_range
from quarterbook.functions.dates import parse_month_day_year, quarter_number
from quarterbook.functions.numbers import TOTAL_TYPE
from quarterbook.operators.skew import join_aggregate


def parse_spells(members: DataFrame) -> DataFrame:
    """Parse the member list's month/day/year strings into dates; invalid dates become null."""
    return members.select(
        nullif("member_name", lit("")).alias("member_name"),
        "cik",
        parse_month_day_year(col("start_date")).alias("start_date"),
        parse_month_day_year(col("end_date")).alias("end_date"),
    )


def apply_overrides(
    spells: DataFrame, overrides: DataFrame, column: str = "end_date"
) -> DataFrame:
    """Replace ``column`` on all spells of each company in ``overrides``, and flag those spells."""
    corrections = overrides.select("cik", col(column).alias("correction"))
    return (
        spells.join(corrections, "cik", "left")
        .withColumn(column, coalesce("correction", column))
        .select(*spells.columns, col("correction").isNotNull().alias("overridden"))
    )


def get_corrected_spells(members: DataFrame, overrides: DataFrame) -> DataFrame:
    """Parse the member list into spells and apply overrides. Invalid rows are not dropped."""
    return apply_overrides(parse_spells(members), overrides)


def filter_to_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Filter rows to companies on the member list without introducing duplicates."""
    member_ciks = members.filter("cik IS NOT NULL").select("cik").distinct()
    return join_aggregate(rows, member_ciks, ["cik"], "left_semi")


def join_member_listings(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Join rows to every listing of their company, regardless of membership dates.

    Rows are duplicated for a company that is listed twice; ``filter_to_members`` avoids that.
    """
    return rows.join(members.select("cik", "member_name"), "cik")


def count_listings(members: DataFrame) -> DataFrame:
    """Count each company's rows in the member list as ``list_rows``."""
    return members.groupBy("cik").agg(count("*").alias("list_rows"))


def compute_spells_checksum(spells: DataFrame) -> str:
    """Return an order-independent checksum that detects added, removed or redated spells."""
    row_hash = xxhash64(to_json(struct("cik", "start_date", "end_date")))
    return str(spells.agg(F.sum(row_hash.cast(TOTAL_TYPE))).first()[0])


def filter_spells_as_of(
    spells: DataFrame, as_of: date, *, open_ended: bool = False
) -> DataFrame:
    """Return the spells active on ``as_of``, using the rules of ``explode_spells_to_quarters``."""
    end = coalesce("end_date", lit(as_of)) if open_ended else col("end_date")
    return spells.filter(lit(as_of).between(col("start_date"), end))


def explode_spells_to_quarters(
    spells: DataFrame, span: DateRange, *, open_ended: bool = False
) -> DataFrame:
    """Explode each spell into one row per ``quarter`` of ``span`` whose last day it covers.

    Bounds are inclusive. Spells with a null start are dropped, as are those with a null end unless
    ``open_ended`` is set.
    """
    dated_spells = spells.dropna(
        subset=["start_date"] if open_ended else ["start_date", "end_date"]
    )
    first_quarter = greatest(quarter_number(col("start_date")), lit(span.first_quarter))
    last_quarter = least(
        quarter_number(date_add("end_date", 1)) - 1, lit(span.last_quarter)
    )
    return dated_spells.withColumn(
        "quarter", explode(int_range(first_quarter, last_quarter))
    )


def get_member_quarters(
    spells: DataFrame, span: DateRange, *, open_ended: bool = False
) -> DataFrame:
    """Return one row per company and quarter in the index, with a count of covering ``spells``."""
    spell_quarters = explode_spells_to_quarters(
        spells.dropna(subset="cik"), span, open_ended=open_ended
    )
    return spell_quarters.groupBy("cik", "quarter").agg(count("*").alias("spells"))


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each company's duplicate, overlapping and adjacent spells. A null end is open-ended.

    Spells are pre-aggregated by start date, so a window partition has at most one row per day.
    """
    open_end_sentinel = 2**31 - 1
    spells_by_start = (
        spells.dropna(subset=["cik", "start_date"])
        .filter("end_date IS NULL OR end_date >= start_date")
        .groupBy("cik", "start_date")
        .agg(
            F.max(coalesce(unix_date("end_date"), lit(open_end_sentinel))).alias(
                "last_day"
            ),
            count("*").alias("spell_count"),
        )
    )
    window = Window.partitionBy("cik").orderBy("start_date")
    max_prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells_by_start.withColumn(
            "after_break", unix_date("start_date") - 1 > max_prior_end
        )
        .withColumn("run", count_if("after_break").over(window))
        .groupBy("cik", "run")
        .agg(
            F.min("start_date").alias("start_date"),
            date_from_unix_date(
                nullif(F.max("last_day"), lit(open_end_sentinel))
            ).alias("end_date"),
            F.sum("spell_count").alias("spell_count"),
        )
        .drop("run")
    )


def audit_spells(spells: DataFrame, filings: DataFrame) -> DataFrame:
    """Return a row per spell and ``fault`` that makes the plain total omit or overcount it."""
    cik = col("cik")
    start = col("start_date")
    end = col("end_date")
    filers = filings.select("cik").distinct().withColumn("files", lit(True))
    companies = count_listings(spells.filter(cik.isNotNull())).join(
        filers, "cik", "left"
    )
    fault_conditions = {
        "no_company": cik.isNull(),
        "no_start": start.isNull(),
        "no_end": end.isNull(),
        "reversed": end < start,
        "listed_again": col("list_rows") > 1,
        "never_files": cik.isNotNull() & isnull("files"),
    }
    faults = array_compact(
        array(*(when(condition, name) for name, condition in fault_conditions.items()))
    )
    enriched_spells = join_aggregate(spells, companies, ["cik"], "left")
    return enriched_spells.select(*spells.columns, explode(faults).alias("fault"))
