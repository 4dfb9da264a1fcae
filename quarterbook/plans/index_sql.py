"""SQL equivalents of the ``index`` queries. Duplicate rows are materialized rather than counted."""

from quarterbook.plans.common_sql import (
    CALENDAR,
    FACT_QUARTER,
    NET_INCOME,
    REVENUE,
    month_end,
)
from quarterbook.plans.facts_sql import latest_facts
from quarterbook.plans.members_sql import MEMBERS_AS_OF, MEMBER_SPELLS
from quarterbook.plans.revenue_sql import (
    COMPANY_REVENUE,
    build_series_ctes,
    build_strict_series_sql,
)


def build_plain_pairs_sql(condition: str = "true") -> str:
    """Build SQL joining revenue from facts matching ``condition`` to active membership spells."""
    member_facts_sql = (
        f"SELECT f.* FROM ({latest_facts(condition)}) f JOIN index_members USING (cik)"
    )
    return f"""
    {build_series_ctes(member_facts_sql)}
    SELECT cik, quarter_end, value FROM series JOIN ({MEMBERS_AS_OF}) USING (cik, quarter_end)
    """


def build_plain_totals_sql(rows: str) -> str:
    """Build SQL that aggregates revenue rows for every quarter in the calendar."""
    return f"""
    SELECT quarter_end,
           CASE WHEN count(cik) = count(value) THEN coalesce(sum(value), 0) END AS revenue,
           coalesce(sum(value), 0) AS known_revenue, count(cik) AS revenue_rows,
           count(cik) - count(value) AS null_rows
    FROM ({CALENDAR}) LEFT JOIN ({rows}) USING (quarter_end) GROUP BY quarter_end
    """


def _build_member_values_sql(tags: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT DISTINCT cik, quarter_end FROM ({CALENDAR}) JOIN ({MEMBER_SPELLS})
            ON quarter_end BETWEEN start_date AND coalesce(end_date, quarter_end)
        WHERE cik IS NOT NULL
    ) LEFT JOIN ({build_strict_series_sql(tags)}) USING (cik, quarter_end)
    """


INDEX_REVENUE = build_plain_totals_sql(build_plain_pairs_sql())
MARKET_REVENUE = build_plain_totals_sql(COMPANY_REVENUE)
MEMBER_REVENUES = _build_member_values_sql(REVENUE)

INDEX_REVENUE_STRICT = f"""
SELECT quarter_end, coalesce(sum(value), 0) AS revenue, count(cik) AS member_count,
       count(value) AS reporting_count, count(value) FILTER (is_derived) AS derived_count
FROM ({CALENDAR}) LEFT JOIN ({MEMBER_REVENUES}) USING (quarter_end) GROUP BY quarter_end
"""

INDEX_REVENUE_BY_CURRENCY = f"""
WITH sources AS (
    SELECT cik, {FACT_QUARTER} AS quarter_end, tag, basis = 'year' AS is_derived, uom
    FROM ({latest_facts(extra_keys=", uom")})
    QUALIFY row_number() OVER (
        PARTITION BY cik, quarter_end, tag, basis
        ORDER BY period DESC, ddate DESC, value DESC NULLS LAST, uom DESC NULLS LAST
    ) = 1
)
SELECT quarter_end, uom, count(*) AS reporting_count, sum(value) AS revenue
FROM ({MEMBER_REVENUES}) JOIN sources USING (cik, quarter_end, tag, is_derived)
WHERE value IS NOT NULL GROUP BY ALL
"""

INDEX_NET_INCOME = f"""
SELECT quarter_end, coalesce(sum(value), 0) AS net_income, count(value) AS reporting_count,
       count(*) FILTER (value < 0) AS loss_count,
       coalesce(sum(value) FILTER (value < 0), 0) AS losses
FROM ({CALENDAR}) LEFT JOIN ({_build_member_values_sql(NET_INCOME)}) USING (quarter_end) GROUP BY quarter_end
"""

INDEX_REVENUE_OVERCOUNT = f"""
WITH plain AS (
    SELECT cik, quarter_end, count(*) AS pairs, sum(value) AS total
    FROM ({build_plain_pairs_sql()}) GROUP BY ALL
), listed AS (SELECT cik, count(*) AS list_rows FROM index_members GROUP BY cik)
SELECT cik, quarter_end, coalesce(pairs, 0) AS plain_rows, coalesce(total, 0) AS plain_revenue,
       CAST(coalesce(value, 0) AS DECIMAL(38, 4)) AS strict_revenue,
       plain_revenue - strict_revenue AS excess, list_rows
FROM plain FULL JOIN ({MEMBER_REVENUES}) USING (cik, quarter_end) JOIN listed USING (cik)
WHERE excess <> 0
"""

INDEX_TOP_CONTRIBUTORS = f"""
SELECT quarter_end, CAST(row_number() OVER ranked AS INTEGER) AS place, cik, value AS revenue,
       value / nullif(sum(value) OVER everyone, 0) AS share,
       sum(value) OVER ranked / nullif(sum(value) OVER everyone, 0) AS running_share
FROM ({MEMBER_REVENUES}) WHERE value IS NOT NULL
WINDOW everyone AS (PARTITION BY quarter_end),
       ranked AS (PARTITION BY quarter_end ORDER BY value DESC, cik)
QUALIFY place <= 10
"""

INDEX_REVENUE_BRIDGE = f"""
WITH members AS ({MEMBER_REVENUES}), pairs AS (
    SELECT quarter_end, n.value AS now, b.value AS earlier,
           CASE WHEN b.cik IS NULL THEN 'joined' WHEN n.cik IS NULL THEN 'departed'
                WHEN n.value + b.value IS NULL THEN 'coverage' ELSE 'growth' END AS cause
    FROM members n FULL JOIN (
        SELECT cik, {month_end("quarter_end", 3)} AS quarter_end, value FROM members
    ) b USING (cik, quarter_end)
)
SELECT quarter_end, coalesce(sum(earlier), 0) AS opening,
       coalesce(sum(now) FILTER (cause = 'joined'), 0) AS joined,
       coalesce(sum(earlier) FILTER (cause = 'departed'), 0) AS departed,
       coalesce(sum(now - earlier) FILTER (cause = 'growth'), 0) AS growth,
       coalesce(sum(coalesce(now, -earlier)) FILTER (cause = 'coverage'), 0) AS coverage,
       coalesce(sum(now), 0) AS closing
FROM ({CALENDAR}) LEFT JOIN pairs USING (quarter_end)
WHERE quarter_end > DATE '2011-09-30' GROUP BY quarter_end
"""
