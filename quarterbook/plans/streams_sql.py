"""SQL equivalents of the final results of the ``streams`` plans."""

from quarterbook.plans.common_sql import AMENDABLE, PERIODIC, as_date, quarter_end
from quarterbook.plans.facts_sql import latest_facts
from quarterbook.plans.index_sql import INDEX_REVENUE

STREAM_LATEST_FACTS = latest_facts()
STREAM_INDEX_REVENUE = INDEX_REVENUE

STREAM_RESTATEMENT_ALERTS = f"""
WITH stated AS (
    SELECT cik, tag, ddate, qtrs, uom, adsh, value FROM facts JOIN filings USING (adsh)
    WHERE qtrs IN (1, 4) AND coreg IS NULL AND {AMENDABLE}
)
SELECT DISTINCT cik, tag, ddate, qtrs, uom
FROM stated a JOIN stated b USING (cik, tag, ddate, qtrs, uom)
WHERE a.adsh <> b.adsh AND a.value <> b.value
"""

STREAM_FILING_COUNTS = f"""
SELECT CAST(date_trunc('week', accepted) AS DATE) AS week_start, form, count(*) AS filing_count,
       CAST(max(CAST(accepted AS DATE) - {as_date("period")}) AS INTEGER) AS max_lag_days
FROM filings GROUP BY ALL
"""

STREAM_QUARTERLY_PRICE_BARS = f"""
SELECT symbol, {quarter_end("trade_date")} AS quarter_end,
       arg_min(close_price, trade_date) AS first_close,
       arg_max(close_price, trade_date) AS last_close,
       min(close_price) AS min_close, max(close_price) AS max_close, count(*) AS trading_days,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
FROM (SELECT DISTINCT * FROM daily_prices WHERE isfinite(close_price)) GROUP BY ALL
"""

STREAM_INCOME_STATEMENTS = f"""
SELECT adsh, cik, period, line, plabel, value
FROM filings JOIN statement_lines USING (adsh) JOIN facts USING (adsh, tag)
WHERE {PERIODIC} AND stmt = 'IS' AND qtrs = 1 AND ddate = period
"""
