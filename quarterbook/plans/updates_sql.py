"""SQL equivalents of the ``updates`` plans, with each snapshot fully recomputed."""

from quarterbook.plans.facts_sql import QUARTERLY_FACTS, latest_facts
from quarterbook.plans.index_sql import (
    INDEX_REVENUE,
    build_plain_pairs_sql,
    build_plain_totals_sql,
)

_EARLIER = "facts.release < '2019q1'"

UPSERT_QUARTERLY_FACTS = f"""
SELECT n.*, CASE WHEN o.period IS NULL THEN 'inserted' WHEN n.period > o.period THEN 'replaced'
                 WHEN count(*) OVER (PARTITION BY cik, tag, ddate) > old_rows THEN 'extended'
                 ELSE 'kept' END AS outcome
FROM ({QUARTERLY_FACTS}) n LEFT JOIN (
    SELECT cik, tag, ddate, period, count(*) AS old_rows
    FROM ({latest_facts(_EARLIER)}) WHERE basis = 'quarter' GROUP BY ALL
) o USING (cik, tag, ddate)
"""

REFRESH_INDEX_REVENUE = f"""
SELECT quarter_end, o.known_revenue AS old_revenue, o.revenue_rows AS old_rows,
       n.known_revenue AS new_revenue, n.revenue_rows AS new_rows,
       old_revenue <> new_revenue OR old_rows <> new_rows AS revised
FROM ({build_plain_totals_sql(build_plain_pairs_sql(_EARLIER))}) o JOIN ({INDEX_REVENUE}) n USING (quarter_end)
"""
