"""Join facts to their filings and resolve restatements of the same fact.

A fact has two dates: ``ddate``, the date its value refers to, and the ``period`` of the filing that
reports it. Later filings repeat earlier dates as comparatives, sometimes with a different value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, struct, when

from quarterbook.conventions import (
    AMENDABLE_FORMS,
    BASES,
    PERIODIC_FORMS,
    QUARTER,
    YEAR,
)
from quarterbook.functions.numbers import TOTAL_TYPE, safe_divide
from quarterbook.operators.skew import join_aggregate, hash_sort_prefix
from quarterbook.sources.schemas import LATEST_FACTS_SCHEMA

# Key for resolving restatements in the quarterly and annual tables. It excludes units and
# co-registrants, so it is not unique.
FACT_KEY = ("cik", "tag", "ddate")

# Key that identifies a figure within a company or a filing.
FIGURE_KEY = ("tag", "ddate", "qtrs", "uom", "coreg")


def filter_by_forms(
    filings: DataFrame, forms: Sequence[str] = PERIODIC_FORMS
) -> DataFrame:
    """Return filings whose form exactly matches one of ``forms``."""
    return filings.filter(col("form").isin(*forms))


def filter_by_tags(rows: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return rows whose tag exactly matches one of ``tags``."""
    return rows.filter(col("tag").isin(*tags))


def of_companies(rows: DataFrame, ciks: Sequence[int] | None) -> DataFrame:
    """Filter rows to the given companies, or return all rows if ``ciks`` is ``None``."""
    return rows if ciks is None else rows.filter(col("cik").isin(*ciks))


def filter_by_date_and_duration(
    facts: DataFrame, ddate: int | None = None, qtrs: int | None = None
) -> DataFrame:
    """Filter facts by YYYYMMDD date and duration in quarters; ``None`` skips that filter."""
    if ddate is not None:
        facts = facts.filter(col("ddate") == ddate)
    return facts if qtrs is None else facts.filter(col("qtrs") == qtrs)


def filter_consolidated_facts(facts: DataFrame) -> DataFrame:
    """Return consolidated facts (no co-registrant) with a non-null date and value."""
    return facts.filter("coreg IS NULL AND ddate IS NOT NULL AND value IS NOT NULL")


def join_filings(rows: DataFrame, filings: DataFrame, *columns: str) -> DataFrame:
    """Add filing ``columns`` by joining on ``adsh``. Rows without a matching filing are dropped."""
    return rows.join(filings.select("adsh", *columns), "adsh")


def find_orphan_rows(rows: DataFrame, filings: DataFrame) -> DataFrame:
    """Return rows without a matching filing, which ``join_filings`` drops."""
    return rows.join(filings, "adsh", "left_anti")


def join_filings_skew_safe(
    rows: DataFrame, filings: DataFrame, *columns: str | Column, how: str = "inner"
) -> DataFrame:
    """Skew-safe variant of ``join_filings`` for rows that will next be grouped by filing.

    After a regular join, Spark would keep a very large filing in one task to avoid the next
    shuffle. With ``forceOptimizeSkewedJoin`` enabled, the extra shuffle happens only on skew.
    """
    headers = filings.filter("adsh IS NOT NULL").select("adsh", *columns)
    if (
        rows.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    ):
        return rows.join(headers, "adsh", how)
    return join_aggregate(rows, headers, ["adsh"], how)


def get_current_period_facts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return facts dated at their filing's period, with its ``cik``, ``form`` and ``period``."""
    return join_filings(facts, filings, "cik", "form", "period").filter(
        "ddate = period"
    )


def get_periodic_facts(
    facts: DataFrame,
    filings: DataFrame,
    bases: Sequence[str] = BASES,
    forms: Sequence[str] = PERIODIC_FORMS,
) -> DataFrame:
    """Return single-quarter and full-year facts from periodic reports, labelled by ``basis``.

    Restatements are not resolved. Four-quarter facts are kept only from fiscal-year reports.
    """
    qtrs_by_basis = {QUARTER: 1, YEAR: 4}
    reports = filter_by_forms(filings, forms)
    if QUARTER not in bases:
        reports = reports.filter("fp = 'FY'")
    matching_facts = facts.filter(
        col("qtrs").isin(*(qtrs_by_basis[basis] for basis in bases))
    )
    return (
        join_filings(matching_facts, reports, "cik", "name", "period", "fp")
        .filter("qtrs = 1 OR fp = 'FY'")
        .withColumn("basis", when(col("qtrs") == 1, QUARTER).otherwise(YEAR))
    )


def get_max_per_key(
    rows: DataFrame, keys: Sequence[str] = FACT_KEY, order_col: str = "period"
) -> DataFrame:
    """Return the maximum ``order_col`` value for each key."""
    return rows.groupBy(*keys).agg(F.max(order_col).alias(order_col))


def keep_latest(
    rows: DataFrame, keys: Sequence[str] = FACT_KEY, order_col: str = "period"
) -> DataFrame:
    """Keep rows with the maximum ``order_col`` per key. Rows with a null in either are dropped.

    All ties are kept, so a key can have any number of rows. A ranking window would sort them in one
    task; the maximum is partially aggregated before the shuffle, and the join splits a hot key.
    """
    max_per_key = get_max_per_key(rows, keys, order_col)
    return rows.join(max_per_key, [*keys, order_col], "left_semi").select(*rows.columns)


def latest_facts(
    facts: DataFrame,
    filings: DataFrame,
    bases: Sequence[str] = BASES,
    *,
    forms: Sequence[str] = PERIODIC_FORMS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the rows from the latest filing period for each basis, company, tag and date.

    Ties, such as one figure in two units or in two reports for the same period, are all kept and
    would be summed downstream. Pass ``extra_keys`` such as ``uom`` and ``coreg`` to resolve those
    groups separately, or use ``get_current_values`` for exactly one row per figure.
    """
    rows = get_periodic_facts(facts, filings, bases, forms)
    keys = [*FACT_KEY, "qtrs"]
    if extra_keys:
        rows = rows.withColumn("_apart", struct(*extra_keys))
        keys = [*keys, "_apart"]
    return keep_latest(rows, keys).select(
        "basis", *LATEST_FACTS_SCHEMA.names, *extra_keys
    )


def quarterly_facts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the latest restatement of each single-quarter fact; see ``latest_facts``."""
    return latest_facts(facts, filings, [QUARTER]).drop("basis")


def get_annual_facts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the latest restatement of each full-year fact; see ``latest_facts``."""
    return latest_facts(facts, filings, [YEAR]).drop("basis")


def get_filing_values(facts: DataFrame, filings: DataFrame, *columns: str) -> DataFrame:
    """Return the maximum value per filing and dated figure, with the filing's ``columns``."""
    joined = join_filings_skew_safe(
        facts.filter("ddate IS NOT NULL"), filings, *columns
    )
    return joined.groupBy("adsh", *columns, *FIGURE_KEY).agg(
        F.max("value").alias("value")
    )


def _aggregate_latest_accepted(
    filing_values: DataFrame, **aggregations: Column
) -> DataFrame:
    keys = ["cik", *FIGURE_KEY]
    latest = F.max(struct("accepted", "adsh", "value")).alias("last")
    return (
        filing_values.groupBy(hash_sort_prefix("cik", "tag"), *keys)
        .agg(latest, *(expr.alias(name) for name, expr in aggregations.items()))
        .select(*keys, "last.value", "last.adsh", "last.accepted", *aggregations)
    )


def get_current_values(
    facts: DataFrame, filings: DataFrame, forms: Sequence[str] = AMENDABLE_FORMS
) -> DataFrame:
    """Return one row per company and figure from the latest accepted filing, including amendments.

    If that filing has several values, the maximum is used. A later null overwrites a number.
    """
    dated_facts = facts.filter("ddate IS NOT NULL")
    return _aggregate_latest_accepted(
        join_filings(dated_facts, filter_by_forms(filings, forms), "cik", "accepted")
    )


def counted_current_values(
    facts: DataFrame, filings: DataFrame, forms: Sequence[str] = AMENDABLE_FORMS
) -> DataFrame:
    """Like ``get_current_values``, plus ``filing_count`` at the cost of an extra aggregation."""
    filing_values = get_filing_values(
        facts, filter_by_forms(filings, forms), "cik", "accepted"
    )
    return _aggregate_latest_accepted(filing_values, filing_count=count("*"))


def find_restated_facts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Find quarterly figures whose value differs between their first and last filing periods."""
    rows = get_periodic_facts(
        filter_consolidated_facts(facts), filings, [QUARTER]
    ).filter("period IS NOT NULL")

    def get_value_at_max(order_col: Column) -> Column:
        return F.max(struct(order_col, "value"))["value"]

    difference = (col("last_value") - col("first_value")).cast(TOTAL_TYPE)
    return (
        rows.groupBy(*FACT_KEY, "uom")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            get_value_at_max(-col("period").cast("bigint")).alias("first_value"),
            get_value_at_max(col("period")).alias("last_value"),
        )
        .filter("first_value <> last_value")
        .withColumn("difference", difference)
        .withColumn("relative_change", safe_divide(difference, F.abs("first_value")))
    )


def find_conflicting_facts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Find quarterly facts with multiple rows in their latest period, with counts that show why.

    Duplicate keys are found from row counts first, so the distinct counts run only on their rows.
    """
    rows = get_periodic_facts(facts, filings, [QUARTER])
    group_cols = [*FACT_KEY, "period"]
    duplicate_keys = (
        rows.groupBy(*group_cols)
        .count()
        .groupBy(*FACT_KEY)
        .agg(F.max("period").alias("period"), max_by("count", "period").alias("count"))
        .filter(col("count") > 1)
    )
    return (
        rows.join(duplicate_keys, group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct("adsh").alias("filing_count"),
            count_distinct("uom").alias("unit_count"),
            count_distinct(struct("coreg")).alias("entity_count"),
            count_distinct("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
