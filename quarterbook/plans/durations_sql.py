"""Reference SQL for the ``durations`` queries."""

from quarterbook.plans.common_sql import (
    FACT_QUARTER,
    NET_INCOME,
    REVENUE,
    as_date,
    month_end,
)
from quarterbook.plans.facts_sql import LATEST_FACTS_AMENDED

PLACED_FIGURES = f"""
SELECT cik, tag, uom, qtrs, {FACT_QUARTER} AS quarter_end, arg_max(value, ddate) AS value
FROM ({LATEST_FACTS_AMENDED})
WHERE coreg IS NULL AND value IS NOT NULL AND qtrs BETWEEN 1 AND 4
  AND {as_date("ddate")} IS NOT NULL
GROUP BY ALL
"""

ANNUAL_RECONCILIATION = f"""
WITH placed AS ({PLACED_FIGURES})
SELECT cik, tag, uom, y.quarter_end, y.value AS annual_value, sum(q.value) AS quarters_total,
       y.value - sum(q.value) AS difference
FROM placed y JOIN placed q USING (cik, tag, uom)
WHERE y.qtrs = 4 AND q.qtrs = 1
  AND q.quarter_end BETWEEN {month_end("y.quarter_end", -9)} AND y.quarter_end
GROUP BY cik, tag, uom, y.quarter_end, y.value HAVING count(*) = 4
"""

QUARTERS_FROM_YTD = f"""
WITH placed AS ({PLACED_FIGURES}), offers AS (
    SELECT cik, tag, uom, quarter_end, value, qtrs FROM placed WHERE qtrs = 1
    UNION ALL
    SELECT cik, tag, uom, a.quarter_end, a.value - b.value, a.qtrs
    FROM placed a JOIN placed b USING (cik, tag, uom)
    WHERE b.qtrs = a.qtrs - 1 AND b.quarter_end = {month_end("a.quarter_end", -3)}
)
SELECT cik, tag, uom, quarter_end, CAST(arg_min(value, qtrs) AS DECIMAL(38, 4)) AS value,
       min(qtrs) AS source_qtrs
FROM offers GROUP BY cik, tag, uom, quarter_end
"""

FUNDAMENTALS_PANEL = f"""
SELECT *, CASE WHEN revenue > 0 THEN net_income / revenue END AS net_margin
FROM (
    SELECT cik, {as_date("ddate")} AS year_end,
           arg_min(value, list_position({REVENUE}, tag)) FILTER (qtrs = 4) AS revenue,
           arg_min(value, list_position({NET_INCOME}, tag)) FILTER (qtrs = 4) AS net_income,
           max(value) FILTER (qtrs = 0 AND tag = 'Assets') AS assets,
           max(value) FILTER (qtrs = 0 AND tag = 'Liabilities') AS liabilities,
           max(value) FILTER (qtrs = 0 AND tag = 'StockholdersEquity') AS equity
    FROM ({LATEST_FACTS_AMENDED}) WHERE coreg IS NULL AND uom = 'USD' AND value IS NOT NULL
    GROUP BY ALL
)
WHERE year_end IS NOT NULL AND coalesce(revenue, net_income) IS NOT NULL
"""
