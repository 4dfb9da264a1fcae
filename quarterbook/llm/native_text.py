"""Native Column expressions for text operators that run entirely in the JVM."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# Matches a word after A-Z are lowercased: anything but ASCII controls, spaces and symbols.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_column(text: Column) -> Column:
    """Split text into an array of words with A-Z lowercased. Null returns an empty array."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def tokenize_string(text: str) -> list[str]:
    """Tokenize a Python string the same way as ``tokenize_column``, for use in a query plan."""
    return re.findall(WORD_PATTERN, text.translate(_LOWER))
