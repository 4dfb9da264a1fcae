"""SQL equivalents of the ``profiling`` queries that return exact results."""

COUNT_DISTINCT_TAG_ROWS = """
SELECT count(*) AS distinct_tag_rows FROM (SELECT DISTINCT * FROM tag_defs)
"""

COUNT_GAAP_TAGS = (
    "SELECT count(*) AS gaap_tag_rows FROM tag_defs WHERE version LIKE '%gaap%'"
)

COUNT_ROWS = """
SELECT (SELECT count(*) FROM facts) AS fact_rows, (SELECT count(*) FROM filings) AS filing_rows,
       (SELECT count(*) FROM statement_lines) AS line_rows
"""

DATASET_COUNTS = f"""
SELECT fact_rows, filing_rows, ({COUNT_DISTINCT_TAG_ROWS}) AS distinct_tag_rows,
       ({COUNT_GAAP_TAGS}) AS gaap_tag_rows
FROM ({COUNT_ROWS})
"""

FILINGS_PER_PERIOD = (
    "SELECT period, count(*) AS filing_count FROM filings GROUP BY period"
)

FACTS_PER_PERIOD = """
SELECT period, count(*) AS fact_count FROM facts JOIN filings USING (adsh) GROUP BY period
"""
