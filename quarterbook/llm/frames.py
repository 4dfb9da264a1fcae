"""Shared helpers for corpus operators: document keys, passthrough columns and scratch tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    lpad,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from quarterbook.sources.storage import materialize

_SIGN_BIT = -(2**63)
_KEY_BYTES = 16
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build a non-null binary document key that sorts in ``doc_id`` order, nulls last.

    Rows with the same id but different text are distinct documents, ordered by text hash.
    Rows with the same id and text are treated as one document and all receive the same result.
    """
    sortable_id = lpad(F.hex(col("doc_id").cast("long").bitwiseXOR(_SIGN_BIT)), 16, "0")
    text_hash = lpad(F.hex(xxhash64("text")), 16, "0")
    return coalesce(
        unhex(concat(coalesce(sortable_id, lit("FF" * _KEY_BYTES)), text_hash)),
        lit(b""),
    )


def id_of(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key."""
    sortable_id = conv(F.hex(substring(key, 1, 8)), 16, -10).cast("long")
    return when(length(key) == _KEY_BYTES, sortable_id.bitwiseXOR(_SIGN_BIT))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to the UTF-8 bytes that tasks expect, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias("text")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add a document ``key`` and nest the input columns in a ``row`` struct to avoid collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def flatten_row(rows: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing fields of the same name."""
    row = col("row")
    columns = {
        name.lower(): row[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return rows.select(*columns.values())


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def stored(
    rows: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` to a scratch table in shared storage and clean up its shuffle files.

    Downstream steps and their retries read from the table, so a multi-step job only needs enough
    local disk for its largest step.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label, options)


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a bounded result as an Arrow table, leaving no scratch or shuffle files on disk."""
    with _shuffle_cleanup(rows.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one with select.
        return rows.select("*").toArrow()
