"""Version history, amendment diffs and point-in-time views of facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    datediff,
    explode,
    greatest,
    lead,
    left,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from quarterbook.conventions import (
    AMENDABLE_FORMS,
    NET_INCOME_TAG,
    REPORTING_CURRENCY,
    STUDY_PERIOD,
    DateRange,
)
from quarterbook.functions.dates import (
    last_day_of_quarter,
    yyyymmdd_to_quarter,
    quarter_number,
    parse_yyyymmdd,
)
from quarterbook.operators.facts import (
    FIGURE_KEY,
    filter_consolidated_facts,
    get_filing_values,
    filter_by_forms,
    join_filings,
)
from quarterbook.operators.ordering import (
    ROWS_PER_SLICE,
    find_value_runs,
    with_time_slices,
)
from quarterbook.operators.skew import join_aggregate
from quarterbook.sources.storage import materialize

_AMENDED = "/A"

# Co-locate each company's figures in shuffle buckets of roughly this many facts.
_FACTS_PER_BUNDLE = 20_000


def _with_bucket_counts(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each company's bucket count as ``bundles``, dropping companies that have no facts."""
    fact_counts = join_filings(facts.groupBy("adsh").count(), reports, "cik")
    bucket_counts = fact_counts.groupBy("cik").agg(
        ceil(F.sum("count") / _FACTS_PER_BUNDLE).alias("bundles")
    )
    return materialize(join_aggregate(reports, bucket_counts, ["cik"]), "bundles")


def build_version_history(
    facts: DataFrame, filings: DataFrame, slice_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Build an SCD Type 2 history: one row per revision of a figure, with its validity interval."""
    keys = ["cik", *FIGURE_KEY]
    reports = filter_by_forms(filings, AMENDABLE_FORMS).select(
        "adsh", "cik", "accepted"
    )
    reports = _with_bucket_counts(with_time_slices(reports, slice_rows), facts)
    filing_values = get_filing_values(
        facts, reports, "cik", "accepted", "slice", "bundles"
    )
    bucket = F.hash("cik", pmod(F.hash(*FIGURE_KEY), col("bundles")))
    return find_value_runs(
        filing_values, keys, ["accepted", "adsh"], "value", bucket
    ).select(
        *keys,
        col("run").alias("revision"),
        "value",
        "start.adsh",
        col("start.accepted").alias("valid_from"),
        col("next_start.accepted").alias("valid_to"),
    )


def match_amendments_to_previous(
    filings: DataFrame, slice_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Match each ``amendment`` to ``previous_adsh``, the prior filing for its form and period."""
    form = col("form")
    base_form = when(form.endswith(_AMENDED), left(form, length(form) - len(_AMENDED)))
    dated_filings = filings.filter("period IS NOT NULL").select(
        "adsh", "cik", "accepted", "period", form
    )
    filings_by_family = (
        with_time_slices(dated_filings, slice_rows)
        .withColumn("family", explode(array(form, base_form)))
        .filter(col("family").isNotNull())
        .withColumn("amends", col("family") != form)
    )
    # Each filing forms its own run, so next_start identifies the next filing.
    order_cols = ["accepted", "adsh", "amends"]
    runs = find_value_runs(
        filings_by_family, ["cik", "period", "family"], order_cols, "adsh"
    )
    return runs.filter("next_start.amends").select(
        col("next_start.adsh").alias("amendment"),
        col("start.adsh").alias("previous_adsh"),
    )


def diff_amendments(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the figures each amendment added, removed or changed, scanning the facts once."""
    exploded_adsh = explode(array("amendment", "previous_adsh"))
    # Materialize the pairs so that Spark knows their size and shuffles the facts only if needed.
    pairs = materialize(
        match_amendments_to_previous(filings).withColumn("adsh", exploded_adsh),
        "amendments",
    )
    is_new = col("adsh") == col("amendment")
    change_type = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~col("old_value").eqNullSafe(col("new_value")), "changed")
    )
    return (
        facts.join(pairs, "adsh")
        .groupBy("amendment", *FIGURE_KEY, "previous_adsh")
        .agg(
            bool_or(~is_new).alias("in_old"),
            bool_or(is_new).alias("in_new"),
            F.max(when(~is_new, col("value"))).alias("old_value"),
            F.max(when(is_new, col("value"))).alias("new_value"),
        )
        .select(
            col("amendment").alias("adsh"),
            *FIGURE_KEY,
            "previous_adsh",
            change_type.alias("change"),
            "old_value",
            "new_value",
        )
        .filter(col("change").isNotNull())
    )


def filter_quarterly_earnings(facts: DataFrame) -> DataFrame:
    """Return consolidated single-quarter net income facts in the reporting currency."""
    return filter_consolidated_facts(facts).filter(
        (col("tag") == NET_INCOME_TAG)
        & (col("qtrs") == 1)
        & (col("uom") == REPORTING_CURRENCY)
    )


def get_point_in_time_figures(
    figures: DataFrame, filings: DataFrame, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return each company's latest known figure as of every quarter end in ``span``.

    Figures are reduced to the latest per quarter in which they became known, then forward-filled
    with a running maximum. This avoids joining each figure to every later date.
    """
    fact_quarter = yyyymmdd_to_quarter(col("ddate"))
    accepted_quarter = quarter_number(col("accepted").cast("date"))
    window = Window.partitionBy("cik").orderBy("known_from")
    as_of = last_day_of_quarter(col("quarter"))
    return (
        join_filings(
            figures.filter(fact_quarter.isNotNull()),
            filter_by_forms(filings),
            "cik",
            "accepted",
        )
        .withColumn(
            "known_from",
            greatest(fact_quarter, accepted_quarter, lit(span.first_quarter)),
        )
        .filter(col("known_from") <= span.last_quarter)
        .groupBy("cik", "known_from")
        .agg(F.max(struct("ddate", "accepted", "adsh", "value")).alias("best"))
        .withColumns(
            {
                "best": F.max("best").over(window),
                "known_to": lead("known_from", 1, span.last_quarter + 1).over(window)
                - 1,
            }
        )
        .withColumn("quarter", explode(sequence("known_from", "known_to")))
        .select(
            "cik",
            as_of.alias("as_of"),
            "best.ddate",
            "best.adsh",
            "best.value",
            datediff(as_of, parse_yyyymmdd(col("best.ddate"))).alias("age_days"),
        )
    )
