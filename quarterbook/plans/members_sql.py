"""SQL equivalents of the ``members`` queries."""

from quarterbook.plans.common_sql import CALENDAR
from quarterbook.plans.facts_sql import QUARTERLY_FACTS


def _date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND NOT ends_with({text}, '0000') THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END"""


LISTED_SPELLS = f"""
SELECT nullif(member_name, '') AS member_name, cik, {_date("start_date")} AS start_date,
       {_date("end_date")} AS end_date
FROM index_members
"""

MEMBER_SPELLS = f"""
SELECT member_name, cik, start_date, coalesce(o.end_date, m.end_date) AS end_date,
       o.end_date IS NOT NULL AS overridden
FROM ({LISTED_SPELLS}) m LEFT JOIN member_overrides o USING (cik)
"""

MEMBERS_AS_OF = f"""
SELECT quarter_end, cik, member_name, start_date, end_date
FROM ({CALENDAR}) JOIN ({MEMBER_SPELLS}) ON quarter_end BETWEEN start_date AND end_date
"""

MEMBERS_ON = f"""
SELECT * FROM ({MEMBER_SPELLS}) WHERE DATE '2019-06-30' BETWEEN start_date AND end_date
"""

MEMBER_LIST_AUDIT = f"""
WITH spells AS ({MEMBER_SPELLS})
SELECT *, 'no_company' AS fault FROM spells WHERE cik IS NULL
UNION ALL SELECT *, 'no_start' FROM spells WHERE start_date IS NULL
UNION ALL SELECT *, 'no_end' FROM spells WHERE end_date IS NULL
UNION ALL SELECT *, 'reversed' FROM spells WHERE end_date < start_date
UNION ALL SELECT *, 'listed_again' FROM spells
    WHERE cik IN (SELECT cik FROM spells GROUP BY cik HAVING count(*) > 1)
UNION ALL SELECT *, 'never_files' FROM spells ANTI JOIN filings USING (cik) WHERE cik IS NOT NULL
"""

MERGE_MEMBERSHIP_SPELLS = f"""
WITH spells AS (
    SELECT * FROM ({MEMBER_SPELLS})
    WHERE cik IS NOT NULL AND start_date IS NOT NULL AND coalesce(end_date >= start_date, true)
), openings AS (
    SELECT DISTINCT cik, start_date FROM spells s WHERE NOT EXISTS (
        FROM spells e WHERE e.cik = s.cik AND e.start_date < s.start_date
            AND coalesce(e.end_date + 1 >= s.start_date, true)
    )
)
SELECT s.cik, o.start_date, CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS end_date,
       count(*) AS spell_count
FROM spells s ASOF JOIN openings o ON s.cik = o.cik AND s.start_date >= o.start_date
GROUP BY s.cik, o.start_date
"""

MEMBER_QUARTERLY_FACTS = f"""
SELECT q.*, member_name FROM ({QUARTERLY_FACTS}) q JOIN index_members USING (cik)
"""
