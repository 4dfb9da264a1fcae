"""Validate raw facts and split them into clean and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from quarterbook.operators import quality
from quarterbook.sources.storage import cached, materialize
from quarterbook.sources.tables import (
    raise_if_exists,
    store_table,
    table_path,
    write_table,
)

CLEAN = "clean_facts"
QUARANTINE = "quarantined_facts"


def validate_facts(
    facts: DataFrame,
    filings: DataFrame,
    tag_defs: DataFrame,
    out_dir: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write each fact to the clean or quarantine table, and return counts by release and verdict.

    Nearly all rows are clean, so they are counted from the cache to avoid reading them back.
    """
    clean_path = table_path(out_dir, CLEAN)
    quarantine_path = table_path(out_dir, QUARANTINE)
    if not overwrite:
        raise_if_exists(facts.sparkSession, clean_path, quarantine_path)
    with cached(quality.check_facts(facts, filings, tag_defs)) as checked:
        clean = quality.clean_facts(checked)
        write_table(clean, clean_path, overwrite=overwrite)
        quarantined = store_table(
            quality.quarantined_facts(checked), quarantine_path, overwrite=overwrite
        )
        report = (
            clean.withColumn("verdict", lit(quality.OK))
            .unionByName(quarantined)
            .groupBy("release", "verdict")
            .agg(
                count("*").alias("row_count"),
                count_distinct("adsh").alias("filing_count"),
            )
        )
        return materialize(report, "verdicts")
