"""SQL equivalents of the ``taxonomy`` plans."""

from quarterbook.plans.common_sql import PERIODIC, REVENUE

TAXONOMY_TAGS = "SELECT * FROM tag_defs WHERE version LIKE '%gaap%'"

SEARCH_TAXONOMY = f"""
{TAXONOMY_TAGS} AND version LIKE '%2018%' AND tag LIKE '%Revenue%' AND abstract = 0
"""

TAXONOMY_CHANGES = """
WITH pairs AS (
    SELECT DISTINCT tag, version FROM tag_defs
    WHERE custom = 0 AND regexp_matches(version, '/[0-9]{4}$')
), versions AS (SELECT DISTINCT version FROM pairs), steps AS (
    SELECT a.version, max(b.version) AS previous_version
    FROM versions a JOIN versions b ON a.version[:-5] = b.version[:-5] AND b.version < a.version
    GROUP BY a.version
), later AS (
    SELECT version, tag, previous_version FROM steps JOIN pairs USING (version)
), earlier AS (
    SELECT s.version, tag, previous_version
    FROM steps s JOIN pairs p ON p.version = previous_version
)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

REVENUE_TAG_CANDIDATES = f"""
SELECT tag, count(*) AS filing_count, count(DISTINCT cik) AS company_count
FROM (
    SELECT cik, tag FROM filings JOIN statement_lines l USING (adsh)
    WHERE {PERIODIC} AND stmt = 'IS' AND inpth = 0
      AND NOT EXISTS (FROM facts f WHERE f.adsh = l.adsh AND f.tag IN {REVENUE})
      AND EXISTS (
          FROM facts f WHERE f.adsh = l.adsh AND f.tag = l.tag AND qtrs > 0 AND value IS NOT NULL
      )
    QUALIFY row_number() OVER (PARTITION BY adsh ORDER BY report, line, tag) = 1
)
GROUP BY tag
"""

FREQUENT_STATEMENT_TAGS = """
SELECT stmt, tag, CAST(sum(count(*)) OVER (PARTITION BY stmt) AS BIGINT) AS stmt_rows,
       count(*) AS line_count
FROM statement_lines WHERE stmt IS NOT NULL GROUP BY stmt, tag
QUALIFY line_count * 100 >= stmt_rows
"""

TAG_SYNONYM_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT cik, tag, ddate, qtrs, uom, value,
           min(accepted) OVER usage AS first_use, max(accepted) OVER usage AS last_use
    FROM facts JOIN filings USING (adsh) WHERE coreg IS NULL AND ddate IS NOT NULL AND value <> 0
    WINDOW usage AS (PARTITION BY cik, tag)
), replaced AS (
    SELECT a.tag, b.tag AS other FROM uses a JOIN uses b USING (cik, ddate, qtrs, uom, value)
    WHERE a.last_use < b.first_use GROUP BY cik, a.tag, b.tag HAVING count(*) >= 2
), links AS MATERIALIZED (
    SELECT tag, other FROM replaced UNION SELECT other, tag FROM replaced
), reached AS (
    SELECT tag, tag AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (tag)
)
SELECT tag, min(origin) AS group_tag, count(*) AS group_size FROM reached GROUP BY tag
"""
