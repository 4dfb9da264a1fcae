"""Parse a release's TSV files, which have a header row, no quoting and varying columns.

Spark's CSV reader maps the columns of all files by position, but releases reorder, add and omit
columns. To handle this schema drift, lines are read as text, joined to their file's header and
mapped to columns by name.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    bool_and,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    size,
    split,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField

from quarterbook.functions.arrays import with_optimizer_barrier
from quarterbook.functions.fields import infer_field_type, parse_field
from quarterbook.sources import storage
from quarterbook.sources.schemas import RELEASE_TABLES, SCHEMAS
from quarterbook.sources.tables import empty_table

_TEXT_FILE_REGEX = (
    rf"(?s)^({'|'.join(RELEASE_TABLES)})/(?:.*/)?([0-9]{{4}}q[1-4])\1\.txt\z"
)

# Files below this size are rebalanced. Otherwise a task would read many of them at once and write
# an output file for each release among them.
_SMALL_FILE_BYTES = 8 << 20


def read_uniform_folder(
    spark: SparkSession, folder: str, *, infer_types: bool = True
) -> DataFrame:
    """Read TSV files as one table, inferring types by default. Fails if their headers differ."""
    return spark.read.csv(
        folder,
        sep="\t",
        quote="",
        header=True,
        inferSchema=infer_types,
        enforceSchema=False,
    )


def _with_table_and_release(files_df: DataFrame) -> DataFrame:
    """Filter to extracted release files and derive ``table_name`` and ``release`` from ``path``."""
    table_name, release = (
        regexp_extract("path", _TEXT_FILE_REGEX, group) for group in (1, 2)
    )
    enriched_df = files_df.withColumns({"table_name": table_name, "release": release})
    return enriched_df.filter(col("path").rlike(_TEXT_FILE_REGEX))


def _read_folder_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    if not storage.exists(spark, folder):
        return empty_table(
            spark, "file string, name string, size long, at long, raw_line string"
        )
    text = make_valid_utf8("value")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    raw_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "name", "size", "block_start")
    )
    return raw_df.select(*metadata_cols, line).toDF(
        "file", "name", "size", "at", "raw_line"
    )


def read_lines(spark: SparkSession, text_dir: str) -> dict[str, DataFrame]:
    """Read each table's extracted files as ``raw_line`` rows with ``file`` and split offset."""
    return {
        table: _read_folder_lines(spark, f"{text_dir}/{table}", f"*q[1-4]{table}.txt")
        for table in RELEASE_TABLES
    }


def read_headers(lines_by_table: Mapping[str, DataFrame], text_dir: str) -> DataFrame:
    """Return one row per extracted file, with its first non-empty line (if any) as ``heading``."""
    lines_df = reduce(DataFrame.union, lines_by_table.values()).withColumn(
        "n", monotonically_increasing_id()
    )
    spark = lines_df.sparkSession
    first_line = F.min(when(col("raw_line") != "", struct("at", "n", "raw_line")))
    prefix = storage.qualify_path(spark, text_dir).rstrip("/") + "/"
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    headers_df = (
        lines_df.groupBy("file")
        .agg(first_line["raw_line"].alias("heading"))
        .withColumn("path", substr(decoded_path, lit(len(prefix) + 1)))
    )
    empty_files_df = storage.find_empty_files(spark, text_dir).select("path")
    return _with_table_and_release(
        headers_df.unionByName(empty_files_df, allowMissingColumns=True)
    )


def explode_data_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode text blocks into one ``raw_line`` row per non-empty data line."""
    lines_df = blocks_df.withColumn("raw_line", explode(split("text", "\n"))).drop(
        "text"
    )
    return lines_df.filter(col("raw_line") != "")


def get_declared_columns(table_name: str) -> list[StructField]:
    """Return the expected columns of the text file ``table_name``."""
    return [
        field
        for field in SCHEMAS[RELEASE_TABLES[table_name]]
        if field.name != "release"
    ]


def _extract_unknown_fields() -> Column:
    """Build a map of column name to value for the fields at the ``unknown`` positions."""
    entries = transform(
        "unknown",
        lambda i: struct(get("header", i), parse_field(get("fields", i), StringType())),
    )
    return when(size("unknown") > 0, map_from_entries(entries))


def _with_column_positions(df: DataFrame, table_name: str) -> DataFrame:
    """Filter to one table and add the header positions of its ``known`` and ``unknown`` columns."""
    names = lit([column.name for column in get_declared_columns(table_name)])
    header = col("header")

    def get_position(name: Column) -> Column:
        return (array_position(header, name) - 1).cast("int")

    return df.filter(col("table_name") == table_name).withColumns(
        {
            "known": transform(names, get_position),
            "unknown": transform(array_except(header, names), get_position),
        }
    )


def parse_blocks(blocks_df: DataFrame, table_name: str) -> DataFrame:
    """Parse one table's text blocks into typed rows. ``reason`` is set only for rejected lines.

    Empty fields and missing columns are null. Unknown columns go to ``extra_fields`` as strings.
    """
    return _parse(
        explode_data_lines(_with_column_positions(blocks_df, table_name)), table_name
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, table_name: str
) -> DataFrame:
    """Parse extracted files as in ``parse_blocks``. Pass the result to ``drop_header_rows``.

    Only lines from small files are shuffled, to co-locate rows from the same release.
    """
    positions_df = _with_column_positions(
        headers_df.withColumn("header", split("heading", "\t")), table_name
    )
    is_small_file = col("size") < _SMALL_FILE_BYTES
    rebalanced_df = lines_df.filter(~is_small_file).union(
        lines_df.filter(is_small_file).hint("rebalance", "name")
    )
    joined_df = rebalanced_df.filter(col("raw_line") != "").join(positions_df, "file")
    flagged_df = joined_df.withColumn("as_heading", col("raw_line") == col("heading"))
    return _parse(flagged_df, table_name, "as_heading")


def drop_header_rows(parsed: DataFrame) -> DataFrame:
    """Drop one header row per file. Later lines identical to the header are kept as data."""
    header_matches_df = parsed.filter("as_heading").withColumn(
        "copy", row_number().over(Window.partitionBy("path").orderBy("path"))
    )
    data_df = parsed.filter("NOT as_heading").union(
        header_matches_df.filter("copy > 1").drop("copy")
    )
    return data_df.drop("as_heading")


def _parse(lines_df: DataFrame, table_name: str, *passthrough_cols: str) -> DataFrame:
    columns = get_declared_columns(table_name)
    header = col("header")
    names = [column.name for column in columns]
    lines_df = lines_df.withColumn(
        "fields", with_optimizer_barrier(split("raw_line", "\t"))
    )
    raw_values = {
        name: expr(f"nullif(get(fields, known[{i}]), '')")
        for i, name in enumerate(names)
    }
    reason = when(size("fields") != size(header), "field count differs from the header")
    for column in columns:
        if column.dataType != StringType():
            raw_value = raw_values.pop(column.name)
            lines_df = lines_df.withColumn(
                column.name,
                with_optimizer_barrier(parse_field(raw_value, column.dataType)),
            )
            message = f"{column.name} is not of type {column.dataType.simpleString()}"
            reason = reason.when(isnull(column.name) & raw_value.isNotNull(), message)
    parsed = lines_df.withColumns(
        {**raw_values, "extra_fields": _extract_unknown_fields(), "reason": reason}
    )
    rejected_line = when(col("reason").isNotNull(), col("raw_line")).alias("raw_line")
    return parsed.select(
        "path",
        "table_name",
        "release",
        *names,
        "extra_fields",
        "reason",
        rejected_line,
        *passthrough_cols,
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed rows with their source ``path`` and ``release``."""
    return parsed.filter("reason IS NULL").drop("table_name", "reason", "raw_line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with their source file and rejection reason."""
    rejected_df = parsed.filter("reason IS NOT NULL")
    return rejected_df.select("path", "table_name", "release", "reason", "raw_line")


def infer_column_types(blocks_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per table and column found in any header."""
    line = col("raw_line")
    # Append an empty line to each block so that columns without data are still reported.
    padded_lines = split(concat("text", lit("\n")), "\n")
    lines_df = blocks_df.filter(size("header") > 0).withColumn(
        "raw_line", explode(padded_lines)
    )
    fields_df = (
        lines_df.select(
            "path", "table_name", "header", line, split(line, "\t").alias("fields")
        )
        .filter((line == "") | (size("fields") == size("header")))
        .select("path", "table_name", inline(arrays_zip("header", "fields")))
    )
    field_type = col("kind")

    def count_fields(*type_names: str) -> Column:
        return F.sum(when(field_type.isin(*type_names), col("count")).otherwise(0))

    def all_types_in(*type_names: str) -> Column:
        return bool_and(field_type.isin(*type_names))

    inferred_type = (
        when(all_types_in("int"), "int")
        .when(all_types_in("int", "bigint"), "bigint")
        .when(all_types_in("int", "bigint", "decimal"), "double")
        .when(all_types_in("timestamp"), "timestamp")
        .otherwise("string")
    )
    return (
        fields_df.groupBy(
            "table_name",
            col("header").alias("column_name"),
            "path",
            infer_field_type(col("fields")).alias("kind"),
        )
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            count_distinct("path").alias("files"),
            count_fields("int", "bigint").alias("integer_fields"),
            count_fields("decimal").alias("decimal_fields"),
            count_fields("timestamp").alias("timestamp_fields"),
            count_fields("text").alias("text_fields"),
        )
    )
