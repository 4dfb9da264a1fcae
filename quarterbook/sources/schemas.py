"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quarterbook.functions.numbers import AMOUNT_TYPE

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "filings": _build_schema(
        adsh=_TEXT,
        cik=_LONG,
        name=_TEXT,
        sic=_INT,
        countryba=_TEXT,
        form=_TEXT,
        period=_INT,
        fy=_INT,
        fp=_TEXT,
        filed=_INT,
        accepted=TimestampNTZType(),
        aciks=_TEXT,
        release=_TEXT,
    ),
    "facts": _build_schema(
        adsh=_TEXT,
        tag=_TEXT,
        version=_TEXT,
        coreg=_TEXT,
        ddate=_INT,
        qtrs=_INT,
        uom=_TEXT,
        value=AMOUNT_TYPE,
        footnote=_TEXT,
        release=_TEXT,
    ),
    "statement_lines": _build_schema(
        adsh=_TEXT,
        report=_INT,
        line=_INT,
        stmt=_TEXT,
        inpth=_INT,
        tag=_TEXT,
        version=_TEXT,
        plabel=_TEXT,
        release=_TEXT,
    ),
    "tag_defs": _build_schema(
        tag=_TEXT,
        version=_TEXT,
        custom=_INT,
        abstract=_INT,
        datatype=_TEXT,
        iord=_TEXT,
        crdr=_TEXT,
        tlabel=_TEXT,
        doc=_TEXT,
    ),
    "release_zips": _build_schema(
        path=_TEXT, arrived_at=TimestampNTZType(), content=BinaryType()
    ),
    "index_members": _build_schema(
        member_name=_TEXT, cik=_LONG, start_date=_TEXT, end_date=_TEXT
    ),
    "member_overrides": _build_schema(cik=_LONG, end_date=DateType()),
    "tickers": _build_schema(symbol=_TEXT, cik=_LONG),
    "daily_prices": _build_schema(
        symbol=_TEXT,
        trade_date=DateType(),
        open_price=_DOUBLE,
        high_price=_DOUBLE,
        low_price=_DOUBLE,
        close_price=_DOUBLE,
        volume=_LONG,
    ),
}

# Schema of the stored quarterly and annual fact tables.
LATEST_FACTS_SCHEMA = _build_schema(
    cik=_LONG,
    name=_TEXT,
    tag=_TEXT,
    ddate=_INT,
    value=AMOUNT_TYPE,
    period=_INT,
    footnote=_TEXT,
)

# Maps each release file name (without ".txt") to its target table.
RELEASE_TABLES = {
    "num": "facts",
    "pre": "statement_lines",
    "sub": "filings",
    "tag": "tag_defs",
}
