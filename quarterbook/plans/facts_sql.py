"""Reference SQL for the ``facts`` queries."""

from quarterbook.plans.common_sql import AMENDABLE, FACT_QUARTER, PERIODIC

_STORED_COLUMNS = "cik, name, tag, ddate, value, period, footnote"
_QUARTERLY_FILTER = f"qtrs = 1 AND {PERIODIC}"
_ANNUAL_FILTER = f"qtrs = 4 AND fp = 'FY' AND {PERIODIC}"


def _build_latest_facts_sql(columns: str, condition: str, extra_keys: str = "") -> str:
    return f"""
    SELECT {columns} FROM facts JOIN filings USING (adsh)
    WHERE {condition} AND ddate IS NOT NULL AND period IS NOT NULL
      AND cik IS NOT NULL AND tag IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY cik, tag, ddate{extra_keys} ORDER BY period DESC) = 1
    """


def latest_facts(condition: str = "true", extra_keys: str = "") -> str:
    """Build SQL that unions the latest quarterly and annual facts, labelled by ``basis``.

    ``condition`` filters the facts before restatements are resolved.
    """
    return " UNION ALL ".join(
        _build_latest_facts_sql(
            f"'{basis}' AS basis, {_STORED_COLUMNS}{extra_keys}",
            f"{basis_filter} AND {condition}",
            extra_keys,
        )
        for basis, basis_filter in (
            ("quarter", _QUARTERLY_FILTER),
            ("year", _ANNUAL_FILTER),
        )
    )


QUARTERLY_FACTS = _build_latest_facts_sql(_STORED_COLUMNS, _QUARTERLY_FILTER)
ANNUAL_FACTS = _build_latest_facts_sql(_STORED_COLUMNS, _ANNUAL_FILTER)
QUARTERLY_FACT_SOURCES = _build_latest_facts_sql(
    f"adsh, {_STORED_COLUMNS}", _QUARTERLY_FILTER
)
LATEST_FACTS_BY_UNIT = latest_facts(extra_keys=", uom, coreg")

MEMBER_FACTS = f"""
SELECT basis, cik, member_name, tag, {FACT_QUARTER} AS quarter_end, value, period
FROM ({latest_facts()}) JOIN index_members USING (cik)
"""

CURRENT_PERIOD_FACTS = """
SELECT adsh, cik, form, period, tag, qtrs, uom, coreg, value
FROM facts JOIN filings USING (adsh) WHERE ddate = period
"""

LATEST_FACTS_AMENDED = f"""
SELECT cik, tag, ddate, qtrs, uom, coreg, value, adsh, accepted,
       count(DISTINCT adsh) OVER figure AS filing_count
FROM facts JOIN filings USING (adsh)
WHERE {AMENDABLE} AND ddate IS NOT NULL
WINDOW figure AS (PARTITION BY cik, tag, ddate, qtrs, uom, coreg)
QUALIFY row_number() OVER (figure ORDER BY accepted DESC, adsh DESC, value DESC NULLS LAST) = 1
"""

RESTATED_FACTS = f"""
SELECT *, CAST(last_value - first_value AS DECIMAL(38, 4)) AS difference,
       (last_value - first_value) / nullif(abs(first_value), 0) AS relative_change
FROM (
    SELECT cik, tag, ddate, uom, min(period) AS first_period, max(period) AS last_period,
           first(value ORDER BY period, value DESC) AS first_value,
           first(value ORDER BY period DESC, value DESC) AS last_value
    FROM facts JOIN filings USING (adsh)
    WHERE {_QUARTERLY_FILTER} AND coreg IS NULL
      AND ddate IS NOT NULL AND value IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
)
WHERE first_value <> last_value
"""

CONFLICTING_FACTS = f"""
SELECT cik, tag, ddate, period, count(*) AS row_count, count(DISTINCT adsh) AS filing_count,
       count(DISTINCT uom) AS unit_count, count(DISTINCT [coreg]) AS entity_count,
       count(DISTINCT value) AS value_count, min(value) AS min_value, max(value) AS max_value
FROM ({_build_latest_facts_sql(f"{_STORED_COLUMNS}, adsh, uom, coreg", _QUARTERLY_FILTER)})
GROUP BY ALL HAVING count(*) > 1
"""

FACTS_WITH_FILINGS = (
    "SELECT facts.*, cik, form, period, fp FROM facts JOIN filings USING (adsh)"
)
FILED_FACTS = f"SELECT {_STORED_COLUMNS} FROM facts JOIN filings USING (adsh)"
_STATED_FACTS = f"SELECT adsh, {_STORED_COLUMNS} FROM facts JOIN filings USING (adsh)"
STATED_QUARTERLY_FACTS = f"{_STATED_FACTS} WHERE {_QUARTERLY_FILTER}"
STATED_ANNUAL_FACTS = f"{_STATED_FACTS} WHERE {_ANNUAL_FILTER}"
FACTS_AT_DATE = "SELECT * FROM facts WHERE ddate = 20190331 AND qtrs = 1"

LATEST_PERIODS = f"""
SELECT cik, tag, ddate, max(period) AS period FROM ({STATED_QUARTERLY_FACTS}) GROUP BY ALL
"""
