"""SQL equivalents of the ``prices`` queries."""

from quarterbook.plans.common_sql import FACT_QUARTER, IN_STUDY, PERIODIC, quarter_end
from quarterbook.plans.facts_sql import QUARTERLY_FACTS
from quarterbook.plans.index_sql import INDEX_REVENUE_STRICT

CLOSING_HISTORY = "SELECT DISTINCT symbol, trade_date, close_price FROM daily_prices"
CLOSING_PRICES = f"{CLOSING_HISTORY} WHERE trade_date {IN_STUDY}"
PRICES_BETWEEN = f"SELECT * FROM daily_prices WHERE trade_date {IN_STUDY}"
PRICES_SINCE = "SELECT * FROM daily_prices WHERE trade_date >= DATE '2011-09-30'"

_CLOSES = f"{CLOSING_HISTORY} WHERE isfinite(close_price) AND close_price > 0"

_QUARTER_CLOSES = f"""
SELECT * FROM (SELECT *, {quarter_end("trade_date")} AS quarter_end FROM ({_CLOSES}))
QUALIFY row_number() OVER (PARTITION BY symbol, quarter_end ORDER BY trade_date DESC) = 1
"""

INDEX_REVENUE_VS_PRICE = f"""
WITH paired AS (
    SELECT quarter_end, revenue, trade_date, close_price
    FROM ({INDEX_REVENUE_STRICT})
    LEFT JOIN (SELECT * FROM ({_QUARTER_CLOSES}) WHERE symbol = 'BROADX') USING (quarter_end)
), base AS (SELECT * FROM paired WHERE quarter_end = DATE '2011-09-30')
SELECT *, revenue / (SELECT nullif(revenue, 0) FROM base) * 100 AS revenue_rebased,
       close_price / (SELECT close_price FROM base) * 100 AS price_rebased
FROM paired
"""

NET_INCOME_VS_PRICE = f"""
WITH income AS (
    SELECT cik, {FACT_QUARTER} AS quarter_end,
           first(value ORDER BY period DESC, ddate DESC, value DESC) AS value
    FROM ({QUARTERLY_FACTS}) WHERE tag = 'NetIncomeLoss' AND value IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT symbol, value, close_price
    FROM tickers JOIN income USING (cik) JOIN ({_QUARTER_CLOSES}) USING (symbol, quarter_end)
    WHERE quarter_end {IN_STUDY}
)
SELECT symbol, cik, count(value) AS quarter_count,
       CASE WHEN count(value) >= 8 AND count(DISTINCT value) > 1 AND count(DISTINCT close_price) > 1
            THEN corr(value, close_price) END AS correlation
FROM tickers LEFT JOIN paired USING (symbol) WHERE cik IS NOT NULL GROUP BY ALL
"""

FILING_PRICE_REACTION = f"""
WITH closes AS ({_CLOSES}), dated AS (
    SELECT adsh, symbol,
           (SELECT max(trade_date) FROM closes c
            WHERE c.symbol = r.symbol AND day - trade_date BETWEEN 1 AND 7) AS before_date,
           (SELECT min(trade_date) FROM closes c
            WHERE c.symbol = r.symbol AND trade_date - day BETWEEN 1 AND 7) AS after_date
    FROM (
        SELECT adsh, symbol, CAST(accepted AS DATE) AS day
        FROM filings JOIN tickers USING (cik) WHERE {PERIODIC}
    ) r
)
SELECT d.*, a.close_price / b.close_price AS price_ratio,
       ia.close_price / ib.close_price AS index_ratio
FROM dated d
LEFT JOIN closes b ON b.symbol = d.symbol AND b.trade_date = before_date
LEFT JOIN closes a ON a.symbol = d.symbol AND a.trade_date = after_date
LEFT JOIN closes ib ON ib.symbol = 'BROADX' AND ib.trade_date = before_date
LEFT JOIN closes ia ON ia.symbol = 'BROADX' AND ia.trade_date = after_date
"""
