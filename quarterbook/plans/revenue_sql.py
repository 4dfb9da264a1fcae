"""SQL equivalents of the ``revenue`` plans. A recursive CTE fills gaps in each company's series."""

from quarterbook.plans.common_sql import FACT_QUARTER, IN_STUDY, REVENUE, month_end
from quarterbook.plans.facts_sql import latest_facts

_DEDUP_ORDER = "priority, period DESC, ddate DESC, value DESC NULLS LAST"


def build_series_ctes(source: str, tags: str = REVENUE, *, strict: bool = False) -> str:
    """Build a WITH clause defining ``reported``, ``annual``, ``walk`` and the final ``series``."""
    rank_function = "row_number()" if strict else "rank()"
    return f"""
    WITH RECURSIVE placed AS (
        SELECT basis, cik, tag, ddate, value, period, {FACT_QUARTER} AS quarter_end,
               list_position({tags}, tag) AS priority
        FROM ({source}) WHERE tag IN {tags} AND {FACT_QUARTER} IS NOT NULL
    ), reported AS (
        SELECT cik, quarter_end, tag, value, period FROM placed WHERE basis = 'quarter'
        QUALIFY {rank_function} OVER (
            PARTITION BY cik, quarter_end ORDER BY {_DEDUP_ORDER if strict else "priority"}
        ) = 1
    ), annual AS (
        SELECT cik, quarter_end, tag, value, period FROM placed WHERE basis = 'year'
        QUALIFY row_number() OVER (
            PARTITION BY cik, quarter_end{"" if strict else ", tag"} ORDER BY {_DEDUP_ORDER}
        ) = 1
    ), bounds AS (
        SELECT cik, min(quarter_end) AS first_quarter, max(quarter_end) AS last_quarter
        FROM reported GROUP BY cik
    ), calendar AS (
        SELECT *, {month_end("first_quarter", "3 * step")} AS quarter_end
        FROM (
            SELECT *, unnest(range(date_diff('quarter', first_quarter, last_quarter) + 1)) AS step
            FROM bounds
        )
    ), offered AS MATERIALIZED (
        SELECT cik, step, quarter_end, quarters, coalesce(years, []) AS years
        FROM calendar
        LEFT JOIN (SELECT cik, quarter_end, list(value) AS quarters FROM reported GROUP BY ALL)
            USING (cik, quarter_end)
        LEFT JOIN (SELECT cik, quarter_end, list(value) AS years FROM annual GROUP BY ALL)
            USING (cik, quarter_end)
    ), walk AS (
        SELECT cik, step, quarter_end, quarters AS held, quarters[1:0] AS back1,
               quarters[1:0] AS back2, quarters[1:0] AS preceding_values, false AS is_gap
        FROM offered WHERE step = 0
        UNION ALL
        SELECT cik, step, quarter_end,
               coalesce(quarters, CASE WHEN len(three) = 3 THEN list_transform(
                   years, lambda y: CAST(y - three[1] - three[2] - three[3] AS DECIMAL(28, 4))
               ) END, []),
               held, back1, three, quarters IS NULL
        FROM (
            SELECT o.*, held, back1, held || back1 || back2 AS three
            FROM walk w JOIN offered o ON o.cik = w.cik AND o.step = w.step + 1
        )
    ), series AS (
        SELECT *, false AS is_derived FROM reported
        UNION ALL
        SELECT cik, quarter_end, tag, CAST(
                   value - preceding_values[1] - preceding_values[2] - preceding_values[3]
                   AS DECIMAL(28, 4)
               ), period, true
        FROM walk JOIN annual USING (cik, quarter_end) WHERE is_gap AND len(preceding_values) = 3
    )
    """


def build_strict_series_sql(tags: str) -> str:
    """Build the strict series query for a list of tags."""
    ctes = build_series_ctes(latest_facts(), tags, strict=True)
    return f"{ctes} SELECT cik, quarter_end, tag, value, is_derived FROM series"


PLAIN_SERIES_CTES = build_series_ctes(latest_facts())
COMPANY_REVENUE = f"{PLAIN_SERIES_CTES} SELECT * FROM series"
COMPANY_REVENUE_STRICT = build_strict_series_sql(REVENUE)

# Requires PLAIN_SERIES_CTES. For each quarter, aggregates the reported rows of the previous three.
PRIOR_ROWS = f"""
SELECT c.cik, c.quarter_end, first_quarter, last_quarter, count(r.cik) AS prior_rows,
       CASE WHEN count(r.cik) = count(r.value) THEN coalesce(sum(r.value), 0) END AS prior_total
FROM calendar c LEFT JOIN reported r ON r.cik = c.cik AND r.quarter_end < c.quarter_end
    AND r.quarter_end >= {month_end("c.quarter_end", -9)}
GROUP BY ALL
"""

MISSING_QUARTERS = f"""
{PLAIN_SERIES_CTES}
SELECT g.*,
       (SELECT CAST(count(*) AS INTEGER) FROM annual a
        WHERE a.cik = g.cik AND a.quarter_end = g.quarter_end) AS annual_tags,
       EXISTS (FROM series s WHERE s.cik = g.cik AND s.quarter_end = g.quarter_end) AS filled
FROM ({PRIOR_ROWS}) g ANTI JOIN reported USING (cik, quarter_end)
"""

REVENUE_TAG_SWITCHES = f"""
{PLAIN_SERIES_CTES}
SELECT CAST(year(quarter_end) AS INTEGER) AS calendar_year, from_tag, tag AS to_tag,
       count(*) AS switch_count, count(DISTINCT cik) AS company_count
FROM (
    SELECT *, lag(tag) OVER (PARTITION BY cik ORDER BY quarter_end) AS from_tag
    FROM (SELECT DISTINCT cik, quarter_end, tag FROM reported)
)
WHERE from_tag <> tag GROUP BY ALL
"""

REVENUE_GROWTH = f"""
WITH revenue AS ({COMPANY_REVENUE_STRICT}), pairs AS (
    SELECT cik, a.quarter_end, a.value AS revenue, b.value AS earlier,
           date_diff('quarter', b.quarter_end, a.quarter_end) AS back
    FROM revenue a JOIN revenue b USING (cik) WHERE back BETWEEN 0 AND 4
)
SELECT cik, quarter_end, revenue,
       CASE WHEN count(earlier) FILTER (back < 4) = 4 THEN sum(earlier) FILTER (back < 4) END
           AS trailing_year,
       max((revenue - earlier) / earlier) FILTER (back = 1 AND earlier > 0) AS quarter_growth,
       max((revenue - earlier) / earlier) FILTER (back = 4 AND earlier > 0) AS year_growth
FROM pairs GROUP BY ALL
"""

REVENUE_OUTLIERS = f"""
WITH revenue AS ({COMPANY_REVENUE_STRICT}), compared AS (
    SELECT cik, a.quarter_end, a.value, a.is_derived,
           median(CAST(b.value AS DECIMAL(33, 5))) AS middle
    FROM revenue a JOIN revenue b USING (cik)
    WHERE abs(date_diff('quarter', b.quarter_end, a.quarter_end)) BETWEEN 1 AND 4 AND b.value > 0
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT cik, quarter_end, value, is_derived, CAST(middle AS DOUBLE) AS typical,
       CASE WHEN value < 0 THEN 'negative' WHEN value >= 100 * middle THEN 'high'
            WHEN 100 * value <= middle THEN 'low' END AS reason
FROM compared WHERE reason IS NOT NULL
"""

REVENUE_TREND = f"""
SELECT cik, count(*) AS quarter_count, exp(4 * regr_slope(y, x)) AS yearly_factor,
       exp(regr_intercept(y, x)) AS base_revenue
FROM (
    SELECT cik, ln(value) AS y, date_diff('quarter', DATE '2011-09-30', quarter_end) AS x
    FROM ({COMPANY_REVENUE_STRICT}) WHERE value > 0 AND quarter_end {IN_STUDY}
)
GROUP BY cik HAVING count(*) >= 8
"""

SECTOR_REVENUE_ROLLUP = f"""
WITH sectors AS (
    SELECT cik, CAST(floor(first(sic ORDER BY accepted DESC, adsh DESC) / 100) AS INTEGER) AS sector
    FROM filings WHERE sic IS NOT NULL GROUP BY cik
), revenue AS (
    SELECT cik, CAST(year(quarter_end) AS INTEGER) AS calendar_year, value
    FROM ({COMPANY_REVENUE_STRICT}) WHERE value IS NOT NULL AND quarter_end {IN_STUDY}
)
SELECT ['sector_year', 'sector', 'year', 'total'][grouping(sector, calendar_year) + 1] AS level,
       sector, calendar_year, sum(value) AS revenue, count(*) AS quarter_rows,
       count(DISTINCT cik) AS company_count
FROM revenue LEFT JOIN sectors USING (cik)
GROUP BY CUBE (sector, calendar_year) HAVING count(*) > 0
"""
