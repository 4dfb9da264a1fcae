"""SQL equivalents of the ``statements`` plans."""

GET_INCOME_STATEMENT = """
SELECT line, plabel, value FROM statement_lines JOIN facts USING (adsh, tag)
WHERE adsh = '0090000000-19-999990' AND stmt = 'IS' AND ddate = 20190331 AND qtrs = 1
ORDER BY line
"""

STATEMENT_BY_COMPANY_PERIOD = """
SELECT cik, period, adsh, line, plabel, tag, ddate, value
FROM (
    SELECT cik, period, adsh FROM filings WHERE period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, period ORDER BY adsh) = 1
) JOIN statement_lines USING (adsh) JOIN facts USING (adsh, tag)
WHERE stmt = 'IS' AND qtrs = 1
"""

ALL_STATEMENTS = """
WITH printed AS (
    SELECT DISTINCT adsh, report, line, stmt, tag, version, plabel, period
    FROM statement_lines JOIN filings USING (adsh)
), valued AS (
    SELECT p.*, qtrs, uom, max(value) AS value
    FROM printed p LEFT JOIN facts f ON f.adsh = p.adsh AND f.tag = p.tag
        AND f.version = p.version AND f.ddate = p.period AND f.coreg IS NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (period), (
    SELECT max(f.value) FROM facts f
    WHERE f.adsh = v.adsh AND f.tag = v.tag AND f.version = v.version AND f.qtrs = v.qtrs
      AND f.uom = v.uom AND f.coreg IS NULL AND f.ddate // 100 + 100 = v.period // 100
) AS prior_value
FROM valued v
"""

GET_MEMBER_REVENUE_LINES = """
SELECT member_name, cik, period, line, plabel
FROM index_members JOIN filings USING (cik) JOIN statement_lines USING (adsh)
WHERE tag ILIKE '%revenue%'
"""

GET_STATEMENT_LINES = "SELECT * FROM statement_lines WHERE stmt = 'IS'"

GET_LINE_VALUES = """
SELECT adsh, stmt, line, plabel, tag, ddate, qtrs, value
FROM statement_lines JOIN facts USING (adsh, tag)
"""
