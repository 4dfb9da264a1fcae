"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

from quarterbook.conventions import NET_INCOME_TAGS, REVENUE_TAGS


def to_list_literal(values: Sequence[str]) -> str:
    """Format strings as a SQL list literal. Values are not escaped."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def as_date(yyyymmdd: str) -> str:
    """Build SQL that parses a YYYYMMDD integer as a date, returning NULL if it is invalid."""
    parts = f"{yyyymmdd} // 10000, {yyyymmdd} // 100 % 100, {yyyymmdd} % 100"
    parsed = f"TRY_CAST(printf('%d-%02d-%02d', {parts}) AS DATE)"
    return f"(CASE WHEN {yyyymmdd} BETWEEN 10000000 AND 99999999 THEN {parsed} END)"


def month_end(date_expr: str, months: int | str) -> str:
    """Build SQL that adds ``months`` to a date and returns the last day of that month."""
    return f"last_day(CAST({date_expr} + to_months(CAST({months} AS INTEGER)) AS DATE))"


def quarter_end(date_expr: str) -> str:
    """Build SQL that returns the last day of a date's calendar quarter."""
    return month_end(f"date_trunc('quarter', {date_expr})", 2)


REVENUE = to_list_literal(REVENUE_TAGS)
NET_INCOME = to_list_literal(NET_INCOME_TAGS)
PERIODIC = "form IN ('10-K', '10-Q')"
AMENDABLE = "form IN ('10-K', '10-Q', '10-K/A', '10-Q/A')"
IN_STUDY = "BETWEEN DATE '2011-09-30' AND DATE '2019-06-30'"
FACT_QUARTER = quarter_end(as_date("ddate"))

CALENDAR = f"""
SELECT {month_end("DATE '2011-09-30'", "3 * step")} AS quarter_end FROM range(32) AS steps(step)
"""
