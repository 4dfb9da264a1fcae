"""SQL equivalents of the ``quality`` queries."""

from quarterbook.plans.common_sql import as_date

VALIDATE_FACTS = f"""
SELECT release, verdict, count(*) AS row_count, count(DISTINCT adsh) AS filing_count
FROM (
    SELECT f.release, adsh, CASE
        WHEN cik IS NULL THEN 'no_filing'
        WHEN {as_date("ddate")} IS NULL THEN 'bad_date'
        WHEN ddate > filed THEN 'future_date'
        WHEN NOT EXISTS (FROM tag_defs d WHERE d.tag = f.tag AND d.version = f.version)
            THEN 'undefined_tag'
        WHEN value IS NULL THEN 'no_value'
        WHEN row_number() OVER (
            PARTITION BY adsh, tag, version, coreg, ddate, qtrs, uom, value, footnote, f.release
        ) = 1 THEN 'ok'
        ELSE 'repeat' END AS verdict
    FROM facts f LEFT JOIN filings USING (adsh)
)
GROUP BY ALL
"""

ORPHAN_AUDIT = """
WITH marks AS (
    SELECT adsh, 'header' AS mark FROM filings
    UNION ALL SELECT adsh, 'fact' FROM facts
    UNION ALL SELECT adsh, 'line' FROM statement_lines
    UNION ALL SELECT adsh, 'unprinted'
        FROM facts ANTI JOIN statement_lines USING (adsh, tag, version)
    UNION ALL SELECT adsh, 'empty'
        FROM statement_lines ANTI JOIN facts USING (adsh, tag, version)
)
SELECT adsh, bool_or(mark = 'header') AS has_header, count(*) FILTER (mark = 'fact') AS fact_rows,
       count(*) FILTER (mark = 'line') AS line_rows,
       count(*) FILTER (mark = 'unprinted') AS unprinted_facts,
       count(*) FILTER (mark = 'empty') AS empty_lines
FROM marks GROUP BY adsh
HAVING NOT has_header OR fact_rows = 0 OR line_rows = 0 OR unprinted_facts > 0 OR empty_lines > 0
"""

BALANCE_SHEET_CHECK = """
SELECT *, assets - claims AS difference
FROM (
    SELECT adsh, ddate, uom, max(value) FILTER (tag = 'Assets') AS assets, CAST(coalesce(
        max(value) FILTER (tag = 'LiabilitiesAndStockholdersEquity'),
        max(value) FILTER (tag = 'Liabilities') + max(value) FILTER (tag = 'StockholdersEquity')
    ) AS DECIMAL(38, 4)) AS claims
    FROM facts WHERE qtrs = 0 AND coreg IS NULL AND ddate IS NOT NULL GROUP BY ALL
)
WHERE assets <> claims
"""
