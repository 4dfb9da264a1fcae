"""Reference SQL for the ``companies`` queries."""

from quarterbook.plans.common_sql import FACT_QUARTER, NET_INCOME, PERIODIC, as_date
from quarterbook.plans.facts_sql import QUARTERLY_FACTS
from quarterbook.plans.periods_sql import FISCAL_QUARTERS

SEARCH_COMPANIES = "SELECT * FROM filings WHERE contains(name, 'QUILLMERE')"
COMPANY_IDS = "SELECT DISTINCT cik FROM filings"

COMPANY_FACTS = f"""
SELECT * FROM ({QUARTERLY_FACTS}) WHERE cik = (SELECT min(cik) FROM ({SEARCH_COMPANIES}))
"""

COMPANY_NET_INCOME = (
    f"SELECT ddate, period, value FROM ({COMPANY_FACTS}) WHERE tag IN {NET_INCOME}"
)

TAGGED_FACTS = f"SELECT * FROM ({QUARTERLY_FACTS}) WHERE tag IN {NET_INCOME}"


def _build_series_sql(rows: str, start: str) -> str:
    return f"""
    SELECT cik, row_number() OVER (PARTITION BY cik ORDER BY quarter_end, value NULLS LAST) AS seq,
           quarter_end, value
    FROM (SELECT *, {FACT_QUARTER} AS quarter_end FROM {rows} WHERE tag = 'NetIncomeLoss')
    WHERE quarter_end >= DATE '{start}'
    """


NET_INCOME_SERIES = _build_series_sql(
    f"({QUARTERLY_FACTS}) JOIN index_members USING (cik)", "2011-09-30"
)
FACT_SERIES = _build_series_sql(f"({QUARTERLY_FACTS})", "0001-01-01")

COMPANY_NAME_HISTORY = """
WITH marked AS (
    SELECT *, lag(name) OVER (PARTITION BY cik ORDER BY accepted, adsh) AS previous FROM filings
), numbered AS (
    SELECT *, CAST(count_if(name IS DISTINCT FROM previous) OVER in_order AS INTEGER) AS seq
    FROM marked WINDOW in_order AS (PARTITION BY cik ORDER BY accepted, adsh)
)
SELECT cik, seq, name, min(accepted) AS valid_from,
       lead(min(accepted)) OVER (PARTITION BY cik ORDER BY seq) AS valid_to,
       count(*) AS filing_count
FROM numbered GROUP BY cik, seq, name
"""

FILING_CALENDAR = f"""
SELECT d.cik, due_period, count(adsh) AS filing_count, min(filed) AS first_filed
FROM ({FISCAL_QUARTERS}) d LEFT JOIN (SELECT * FROM filings WHERE {PERIODIC}) f
    ON f.cik = d.cik AND last_day({as_date("period")}) = last_day(due_period)
GROUP BY ALL
"""

CO_FILERS = """
SELECT adsh, cik, CAST(piece AS BIGINT) AS co_filer
FROM (SELECT adsh, cik, unnest(string_split(aciks, ' ')) AS piece FROM filings)
WHERE regexp_full_match(piece, '[0-9]{1,18}')
"""

FILER_GROUPS = f"""
WITH RECURSIVE named AS ({CO_FILERS}), links AS MATERIALIZED (
    SELECT cik, co_filer AS other FROM named UNION SELECT co_filer, cik FROM named
), reached AS (
    SELECT cik, cik AS origin FROM (SELECT cik FROM filings UNION SELECT cik FROM links)
    UNION
    SELECT other, origin FROM reached JOIN links USING (cik) WHERE origin < other
), grouped AS (SELECT cik, min(origin) AS group_id FROM reached GROUP BY cik)
SELECT cik, group_id, count(*) OVER whole AS group_size, count(listed) OVER whole AS listed_count
FROM grouped LEFT JOIN (SELECT DISTINCT cik, true AS listed FROM index_members) USING (cik)
WINDOW whole AS (PARTITION BY group_id)
"""
