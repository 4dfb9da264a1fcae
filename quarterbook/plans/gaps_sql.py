"""Reference SQL for the ``gaps`` queries."""

from quarterbook.plans.revenue_sql import PLAIN_SERIES_CTES, PRIOR_ROWS

REPORTED_REVENUE = f"{PLAIN_SERIES_CTES} SELECT * FROM reported"
SERIES_BOUNDS = f"{PLAIN_SERIES_CTES} SELECT * FROM bounds"
ANNUAL_CANDIDATES = f"{PLAIN_SERIES_CTES} SELECT * FROM annual"
REVENUE_ROWS = f"{PLAIN_SERIES_CTES} SELECT * EXCLUDE (is_derived) FROM series"
DERIVED_REVENUE = f"{REVENUE_ROWS} WHERE is_derived"

FALLBACK_REVENUE = f"""
{PLAIN_SERIES_CTES}
SELECT cik, quarter_end, tag, value, period FROM placed p
WHERE basis = 'quarter' AND priority > 1 AND NOT EXISTS (
    FROM placed better
    WHERE better.basis = p.basis AND better.cik = p.cik AND better.quarter_end = p.quarter_end
      AND better.priority < p.priority
)
"""

REVENUE_BEFORE_GAPS = f"""
{PLAIN_SERIES_CTES}
SELECT * FROM reported r WHERE EXISTS (
    FROM walk g WHERE is_gap AND g.cik = r.cik
        AND date_diff('quarter', r.quarter_end, g.quarter_end) BETWEEN 1 AND 3
)
"""

TRAILING_THREE_QUARTERS = f"""
{PLAIN_SERIES_CTES} SELECT cik, quarter_end, prior_rows, prior_total FROM ({PRIOR_ROWS})
"""

ANNUAL_REVENUE_IN_GAPS = f"""
{PLAIN_SERIES_CTES}
SELECT cik, quarter_end, tag, ddate, value, period
FROM placed JOIN walk USING (cik, quarter_end) WHERE is_gap AND basis = 'year'
"""
