"""Reference SQL for the ``history`` queries."""

from quarterbook.plans.common_sql import AMENDABLE, CALENDAR, PERIODIC, as_date

FACT_VERSION_HISTORY = f"""
WITH stated AS (
    SELECT cik, tag, ddate, qtrs, uom, coreg, adsh, accepted, max(value) AS value
    FROM facts JOIN filings USING (adsh) WHERE {AMENDABLE} AND ddate IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM stated
    WINDOW figure AS (PARTITION BY cik, tag, ddate, qtrs, uom, coreg ORDER BY accepted, adsh)
    QUALIFY row_number() OVER figure = 1 OR value IS DISTINCT FROM lag(value) OVER figure
)
SELECT cik, tag, ddate, qtrs, uom, coreg, CAST(row_number() OVER figure AS INTEGER) AS revision,
       value, adsh, accepted AS valid_from, lead(accepted) OVER figure AS valid_to
FROM changes
WINDOW figure AS (PARTITION BY cik, tag, ddate, qtrs, uom, coreg ORDER BY accepted, adsh)
"""

AMENDMENT_CHANGES = """
WITH pairs AS (
    SELECT a.adsh, first(p.adsh ORDER BY p.accepted DESC, p.adsh DESC) AS previous_adsh
    FROM filings a JOIN filings p USING (cik, period)
    WHERE ends_with(a.form, '/A') AND a.form IN (p.form, p.form || '/A')
      AND (p.accepted < a.accepted OR p.accepted = a.accepted AND p.adsh < a.adsh)
    GROUP BY a.adsh
), stated AS (
    SELECT adsh, tag, ddate, qtrs, uom, coreg, max(value) AS value FROM facts GROUP BY ALL
), sides AS (
    SELECT p.adsh, s.* EXCLUDE (adsh), previous_adsh, 'added' AS side
    FROM pairs p JOIN stated s ON s.adsh = p.adsh
    UNION ALL
    SELECT p.adsh, s.* EXCLUDE (adsh), previous_adsh, 'removed'
    FROM pairs p JOIN stated s ON s.adsh = p.previous_adsh
)
SELECT adsh, tag, ddate, qtrs, uom, coreg, previous_adsh,
       CASE WHEN count(*) = 1 THEN max(side) ELSE 'changed' END AS change,
       max(value) FILTER (side = 'removed') AS old_value,
       max(value) FILTER (side = 'added') AS new_value
FROM sides GROUP BY adsh, tag, ddate, qtrs, uom, coreg, previous_adsh
HAVING count(*) = 1 OR old_value IS DISTINCT FROM new_value
"""

POINT_IN_TIME_EARNINGS = f"""
WITH candidates AS (
    SELECT cik, ddate, adsh, value, accepted, {as_date("ddate")} AS day
    FROM facts JOIN filings USING (adsh)
    WHERE tag = 'NetIncomeLoss' AND qtrs = 1 AND uom = 'USD' AND coreg IS NULL
      AND value IS NOT NULL AND {PERIODIC}
)
SELECT cik, quarter_end AS as_of, ddate, adsh, value, CAST(quarter_end - day AS INTEGER) AS age_days
FROM candidates JOIN ({CALENDAR}) ON day <= quarter_end AND CAST(accepted AS DATE) <= quarter_end
QUALIFY row_number() OVER (
    PARTITION BY cik, quarter_end ORDER BY ddate DESC, accepted DESC, adsh DESC, value DESC
) = 1
"""
