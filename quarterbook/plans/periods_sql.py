"""SQL equivalents of the ``periods`` queries."""

from quarterbook.plans.common_sql import PERIODIC, as_date, month_end, quarter_end

_PERIOD = as_date("period")
_FILED = as_date("filed")

DATED_FILINGS = (
    f"SELECT * REPLACE ({_PERIOD} AS period, {_FILED} AS filed) FROM filings"
)

FACT_DATES = f"""
SELECT ddate, count(*) AS fact_count, {as_date("ddate")} AS fact_date FROM facts GROUP BY ddate
"""

FACT_QUARTER_ENDS = f"""
SELECT *, {quarter_end("fact_date")} AS quarter_end,
       CAST(quarter_end - fact_date AS INTEGER) AS days_moved
FROM ({FACT_DATES})
"""

FISCAL_YEAR_ENDS = f"""
SELECT CAST(month({_PERIOD}) AS INTEGER) AS month, CAST(day({_PERIOD}) AS INTEGER) AS day,
       count(*) AS filing_count
FROM filings WHERE form = '10-K' GROUP BY ALL
"""

FILING_DEADLINES = f"""
SELECT adsh, CAST({_PERIOD} + 1 - to_months(if(form = '10-K', 12, 3)) AS DATE) AS period_start,
       {_PERIOD} + if(form = '10-K', 90, 45) AS deadline,
       CAST({_FILED} - deadline AS INTEGER) AS days_late
FROM filings WHERE {PERIODIC}
"""

COMPARATIVE_DATES = f"""
SELECT adsh, last_day({_PERIOD}) AS month_end, {month_end(_PERIOD, -3)} AS prior_quarter,
       {month_end(_PERIOD, -12)} AS prior_year
FROM filings
"""

COMPARATIVE_COVERAGE = f"""
SELECT adsh, CAST(count(DISTINCT back) AS INTEGER) AS month_count,
       count(*) FILTER (back = 0) > 0 AS has_period,
       count(*) FILTER (back = 12) > 0 AS has_prior_year,
       count(*) FILTER (back % 3 <> 0) = 0 AS whole_quarters
FROM (
    SELECT adsh, date_diff('month', {as_date("ddate")}, {_PERIOD}) AS back
    FROM facts JOIN filings USING (adsh)
)
GROUP BY adsh
"""

CALENDAR_OFFSETS = f"""
SELECT adsh, [0, 2, 1][month({_PERIOD}) % 3 + 1] AS months_to_next,
       [0, -1, 1][month({_PERIOD}) % 3 + 1] AS months_to_nearest
FROM filings
"""

FISCAL_QUARTERS = f"""
WITH RECURSIVE due AS (
    SELECT cik, min({_PERIOD}) AS due_period, max({_PERIOD}) AS last_period
    FROM filings WHERE {PERIODIC} AND {_PERIOD} IS NOT NULL GROUP BY cik
    UNION ALL
    SELECT cik, {month_end("due_period", 3)}, last_period FROM due WHERE due_period < last_period
)
SELECT cik, due_period FROM due
"""

EXPECTED_RELEASES = f"""
SELECT adsh, release, year({_FILED}) || 'q' || quarter({_FILED}) AS expected_release FROM filings
"""
