"""SQL for the deterministic parts of the ``models`` results: the rows without model estimates."""

from quarterbook.plans.common_sql import PERIODIC, month_end
from quarterbook.plans.durations_sql import FUNDAMENTALS_PANEL
from quarterbook.plans.revenue_sql import COMPANY_REVENUE_STRICT

COMPANY_TAGS = (
    "SELECT cik, list(DISTINCT tag) FROM facts JOIN filings USING (adsh) GROUP BY cik"
)

FORECAST_TARGETS = f"""
WITH revenue AS ({COMPANY_REVENUE_STRICT})
SELECT cik, quarter_end, baseline, value AS actual
FROM (
    SELECT cik, {month_end("r.quarter_end", 12)} AS quarter_end, value AS baseline FROM revenue r
    WHERE value > 0 AND r.quarter_end BETWEEN DATE '2017-09-30' AND DATE '2018-06-30'
    QUALIFY count(*) OVER (PARTITION BY cik) = 4
) LEFT JOIN revenue USING (cik, quarter_end)
"""

NEW_LABELS = """
SELECT stmt, plabel, tag, count(*) AS line_count, count(standard) > 0 AS is_standard
FROM statement_lines LEFT JOIN (
    SELECT DISTINCT tag, version, true AS standard FROM tag_defs WHERE custom = 0
) USING (tag, version)
WHERE stmt IS NOT NULL AND plabel IS NOT NULL AND release >= '2019q1' GROUP BY ALL
"""

COMPANY_FEATURES = f"""
SELECT cik, ln(revenue) AS log_revenue, ln(assets / revenue) AS log_assets_ratio,
       least(greatest(net_margin, -1), 1) AS margin,
       least(greatest(liabilities / assets, 0), 2) AS leverage
FROM ({FUNDAMENTALS_PANEL})
WHERE revenue > 0 AND assets > 0 AND net_income IS NOT NULL AND liabilities IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY year_end DESC) = 1
"""

RESTATEMENT_OUTCOMES = f"""
WITH figures AS (
    SELECT adsh, cik, form, period, accepted, ddate, max(value) AS value
    FROM facts JOIN filings USING (adsh)
    WHERE tag = 'NetIncomeLoss' AND qtrs = 1 AND uom = 'USD' AND coreg IS NULL
      AND value IS NOT NULL AND {PERIODIC}
    GROUP BY ALL
)
SELECT adsh, cik, EXISTS (
    FROM figures later WHERE later.cik = f.cik AND later.ddate = f.ddate
        AND later.period > f.period AND later.value <> f.value
) AS restated
FROM figures f WHERE form = '10-Q' AND year(accepted) >= 2017 AND ddate = period
"""
