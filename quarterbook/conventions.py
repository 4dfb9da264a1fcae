"""Default form types, tags and date ranges used by the jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

# Annual and quarterly report forms, without and with amendments.
PERIODIC_FORMS = ("10-K", "10-Q")
AMENDABLE_FORMS = ("10-K", "10-Q", "10-K/A", "10-Q/A")

# Accounting tags for revenue, highest priority first.
REVENUE_TAGS = (
    "Revenues",
    "SalesRevenueNet",
    "SalesRevenueServicesNet",
    "SalesRevenueGoodsNet",
    "RevenuesNetOfInterestExpense",
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "TotalRevenuesNetOfInterestExpense",
    "TotalRevenuesAndOtherIncome",
)

# Accounting tags for net income, highest priority first.
NET_INCOME_TAGS = ("NetIncomeLoss", "ProfitLoss")
NET_INCOME_TAG = NET_INCOME_TAGS[0]

# Values of the ``basis`` column: the duration a fact covers.
QUARTER = "quarter"
YEAR = "year"
BASES = (QUARTER, YEAR)

INCOME_STATEMENT = "IS"
REPORTING_CURRENCY = "USD"
INDEX_SYMBOL = "BROADX"


def quarter_of(day: date) -> int:
    """Return the calendar quarter number of ``day``; consecutive quarters differ by one."""
    return day.year * 4 + (day.month - 1) // 3


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before its start {self.start}"
            )

    @property
    def first_quarter(self) -> int:
        """Number of the first quarter that ends within the range."""
        return quarter_of(self.start)

    @property
    def last_quarter(self) -> int:
        """Number of the last quarter that ends within the range."""
        return quarter_of(self.end + timedelta(days=1)) - 1


@dataclass(frozen=True)
class ReleaseRange:
    """An inclusive range of quarterly releases, identified by labels such as ``2015q2``."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if self._number(self.last) < self._number(self.first):
            raise ValueError(f"release {self.last} comes before {self.first}")

    @property
    def labels(self) -> list[str]:
        """All release labels in the range, oldest first."""
        quarter_numbers = range(self._number(self.first), self._number(self.last) + 1)
        return [f"{number // 4:04d}q{number % 4 + 1}" for number in quarter_numbers]

    @staticmethod
    def _number(label: str) -> int:
        year, _, quarter = label.partition("q")
        if len(year) != 4 or not year.isdigit() or quarter not in ("1", "2", "3", "4"):
            raise ValueError(f"{label!r} is not a release label such as '2015q2'")
        return int(year) * 4 + int(quarter) - 1


STUDY_PERIOD = DateRange(date(2011, 9, 30), date(2019, 6, 30))
STUDY_RELEASES = ReleaseRange("2011q3", "2019q3")
ALL_RELEASES = ReleaseRange("0000q1", "9999q4")
