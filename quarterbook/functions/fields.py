"""Strict parsing of text fields. A plain cast also accepts spaces, plus signs and exponents."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty or invalid for the type."""
    match data_type:
        case StringType():
            return when(text != "", text)
        case IntegralType():
            pattern = r"^-?[0-9]+\z"
        case DecimalType(scale=scale):
            pattern = rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"
        case TimestampNTZType():
            pattern = _TIMESTAMP
        case _:
            raise TypeError(f"text fields cannot be read as {data_type.simpleString()}")
    return when(text.rlike(pattern), text.try_cast(data_type))


def infer_field_type(text: Column) -> Column:
    """Infer the narrowest type (int, bigint, decimal, timestamp or text); null if empty."""
    int_case = when(text.try_cast("bigint").between(-(2**31), 2**31 - 1), "int")
    return (
        when(text.rlike(r"^-?[0-9]{1,18}\z"), int_case.otherwise("bigint"))
        .when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), "decimal")
        .when(parse_field(text, TimestampNTZType()).isNotNull(), "timestamp")
        .when(text != "", "text")
    )


def parse_company_id(text: Column) -> Column:
    """Parse a company ID of 1 to 18 digits, optionally zero-padded; null for any other text."""
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))
