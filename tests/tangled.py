"""Generate a small synthetic dataset full of ties, duplicates, nulls and invalid values.

Values are drawn from low-cardinality pools to force collisions that are rare in clean data.
"""

import random
from datetime import date, datetime, timedelta

from quarterbook.conventions import REVENUE_TAGS
from tests.building import fact, filing, member, make_statement_line
from tests.deliveries import make_edge_case_archives

_COMPANIES = range(1, 13)
_QUARTER_ENDS = [
    year * 10000 + month_day
    for year in (2017, 2018, 2019)
    for month_day in (331, 630, 930, 1231)
]
_EDGE_CASE_DATES = [
    None,
    0,
    201803,
    20180231,
    20181301,
    20180131,
    20180815,
    20110930,
    21041231,
]
_FLOW_TAGS = [
    *REVENUE_TAGS[:3],
    "Revenues",
    "NetIncomeLoss",
    "NetIncomeLoss",
    "ProfitLoss",
]
_BALANCE_TAGS = [
    "Assets",
    "Liabilities",
    "StockholdersEquity",
    "LiabilitiesAndStockholdersEquity",
]
_RARE_TAGS = ["revenues", "Überschuss", "DeferredRevenue", REVENUE_TAGS[-1]]
_ALL_TAGS = _FLOW_TAGS + _BALANCE_TAGS + _RARE_TAGS
_VERSIONS = ["us-gaap/2018"] * 6 + [
    "us-gaap/2015",
    "us-gaap/2019",
    "ifrs/2018",
    "a/b/2017",
    "own",
]
_FORMS = (
    ["10-K"] * 4
    + ["10-Q"] * 6
    + ["10-K/A", "10-Q/A", "10-Q/A", "10-Q/A/A", "8-K", "10-k"]
)
_RELEASES = ["2018q3", "2018q4", "2019q1", "2019q2"]
_VALUES = [
    None,
    0,
    -10,
    10,
    10,
    20,
    20,
    30,
    40,
    "0.0001",
    "0.2",
    2000,
    "123456789012345678.9012",
]
_NAMES = ["ALDER CO", "ALDER CO", "Alder Co ", 'BIRCH, "NEW"', "QUILLMERE LTD"]
_START_DATES = [
    "1/1/2010",
    "03/31/2018",
    "4/1/2018",
    "7/1/2017",
    "2/30/2018",
    " 1/1/2010",
    None,
]
_END_DATES = [
    "12/31/2019",
    "12/31/2019",
    "3/31/2018",
    "3/30/2018",
    "6/30/2017",
    "1/1/19",
    "",
    None,
]


def _random_filings(rng: random.Random) -> list[dict]:
    base_timestamp = datetime(2016, 12, 31, 23)
    return [
        filing(
            f"A{i:04d}" if i else "0090000000-19-999990",
            rng.choice(_QUARTER_ENDS[4:] * 6 + _EDGE_CASE_DATES),
            cik=rng.choice([*_COMPANIES, 1, 1, 1]),
            name=rng.choice(_NAMES),
            sic=rng.choice([None, None, 100, 199, 2834]),
            form=rng.choice(_FORMS),
            fp=rng.choice(["FY", "FY", "FY", "Q1", None]),
            filed=rng.choice([20190101, 20200101, 20200101, 20190231]),
            accepted=base_timestamp
            + timedelta(days=91 * rng.randrange(12), hours=rng.randrange(2)),
            aciks=rng.choice(
                [None] * 40 + ["0002 x", " 90  91", "-3 4\t5", "1" * 19, ""]
            ),
            release=rng.choice(_RELEASES),
        )
        for i in range(150)
    ]


def _random_fact(
    rng: random.Random, adsh: str, period: int | None, tags: list[str]
) -> dict:
    tag = rng.choice(tags)
    is_balance_tag = tag in _BALANCE_TAGS
    return fact(
        adsh,
        rng.choice(
            [period] * (150 if is_balance_tag else 12)
            + _QUARTER_ENDS * 5
            + _EDGE_CASE_DATES
        ),
        rng.choice(_VALUES),
        tag=tag,
        version=rng.choice(_VERSIONS),
        coreg=rng.choice([None] * 12 + ["Sub", ""]),
        qtrs=0 if is_balance_tag else rng.choice([1, 1, 1, 1, 4, 4, 4, 2, 3, 5]),
        uom=rng.choice(["USD"] * 12 + ["EUR"]),
        footnote=rng.choice([None] * 9 + ["see note"]),
        release=rng.choice(_RELEASES),
    )


def _random_statement_line(rng: random.Random, adsh: str) -> dict:
    return make_statement_line(
        adsh,
        rng.randrange(3),
        report=rng.randrange(2),
        stmt=rng.choice(["IS", "IS", "IS", "BS", "is", None]),
        inpth=rng.choice([0, 0, 0, 1]),
        tag=rng.choice(_ALL_TAGS),
        version=rng.choice(_VERSIONS),
        plabel=rng.choice(["Sales", " SALES (Note 4)", '"Net income', "123", None]),
        release=rng.choice(_RELEASES),
    )


def _random_tag_definition(rng: random.Random) -> dict:
    return {
        "tag": rng.choice(_ALL_TAGS),
        "version": rng.choice(_VERSIONS),
        "custom": rng.choice([0, 0, 0, 1]),
        "abstract": rng.choice([0, 0, 0, 1]),
        "doc": rng.choice([None, "", "Text."]),
    }


def _random_prices(rng: random.Random) -> list[dict]:
    days = [
        date(2011, 9, 29),
        *(date(2016, 12, 1) + timedelta(offset) for offset in range(1000)),
    ]
    close_prices = [
        None,
        0.0,
        -1.0,
        float("nan"),
        float("inf"),
        *(10.0 + step for step in range(12)),
    ]
    return [
        {
            "symbol": symbol,
            "trade_date": day,
            "close_price": 0.1 if symbol == "FLAT" else rng.choice(close_prices),
            "volume": rng.choice([None, 100, 250]),
        }
        for symbol, sample_rate in (
            ("BROADX", 0.8),
            ("ALD", 0.3),
            ("ald", 0.02),
            ("FLAT", 0.2),
        )
        for day in days
        if rng.random() < sample_rate
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, guaranteeing only key and required-column constraints."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 15), len(rows) + len(rows) // 15
        )

    filings = _random_filings(rng)
    filing_periods = [(row["adsh"], row["period"]) for row in filings] + [
        ("unknown", 20190331)
    ]
    facts = [fact(filing_periods[0][0], 20190331, 7)]
    lines = [make_statement_line(filing_periods[0][0], 1)]
    for adsh, period in filing_periods:
        tags = rng.choice([_ALL_TAGS, _ALL_TAGS, _FLOW_TAGS, _RARE_TAGS[:3]])
        facts += [
            _random_fact(rng, adsh, period, tags) for _ in range(rng.randrange(30))
        ]
        lines += [_random_statement_line(rng, adsh) for _ in range(rng.randrange(10))]
    members = [
        member(
            rng.choice([*_COMPANIES, 90, None]),
            rng.choice(_START_DATES),
            rng.choice(_END_DATES),
        )
        for _ in range(12)
    ]
    cik_by_symbol = {
        "BROADX": None,
        "ALD": 1,
        "FLAT": 1,
        "ald": 2,
        "NONE": 3,
        "GONE": 99,
    }
    return {
        "filings": filings,
        "facts": add_duplicates(facts),
        "statement_lines": add_duplicates(lines),
        "tag_defs": add_duplicates([_random_tag_definition(rng) for _ in range(70)]),
        "release_zips": [
            {"path": path, "arrived_at": datetime(2012, 4, 2, 23), "content": content}
            for path, content in make_edge_case_archives().items()
        ],
        "index_members": add_duplicates(
            members + [member(cik) for cik in _COMPANIES[::2]]
        ),
        "member_overrides": [
            {"cik": cik, "end_date": date(2018, 9, 30)} for cik in (3, 4, 77)
        ],
        "tickers": [
            {"symbol": symbol, "cik": cik} for symbol, cik in cik_by_symbol.items()
        ],
        "daily_prices": add_duplicates(_random_prices(rng)),
    }
