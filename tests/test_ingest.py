"""Tests for ingesting archives into text files and typed tables, using a pure-Python reference."""

import re
import zipfile
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from quarterbook.conventions import ReleaseRange
from quarterbook.jobs import ingest
from quarterbook.plans import releases
from quarterbook.sources import file_tasks, text_tables
from quarterbook.sources.archives import read_archives
from quarterbook.sources.storage import materialize
from quarterbook.sources.tables import read_table, table_path
from quarterbook.sources.text_tables import read_uniform_folder
from tests import deliveries
from tests.building import settings, write_files, make_zip
from tests.comparing import assert_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=["small_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def text_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd deliveries")
    ingest.unpack_releases(
        spark,
        write_files(folder / "in", deliveries.make_edge_case_archives()),
        f"{folder}/text",
    )
    return f"{folder}/text"


def read_unpacked_files(folder: Path) -> dict[str, bytes]:
    paths = (
        path for table in deliveries.TABLE_NAMES for path in (folder / table).rglob("*")
    )
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in paths
        if path.is_file()
    }


def test_unpack_copies_members_exactly_and_is_idempotent(spark, tmp_path):
    archives = deliveries.make_edge_case_archives()
    archive_dir = write_files(tmp_path / "in", archives)
    out_dir = tmp_path / "text"
    expected = {
        str(Path(table, path).with_name(f"{release}{table}.txt")): data
        for path, table, release, status, data in deliveries.members(archives)
        if status == "copied"
    }
    ingest.unpack_releases(
        spark, archive_dir, str(out_dir), ReleaseRange("2012q2", "2012q2")
    )
    assert read_unpacked_files(out_dir) == {"pre/2012q2pre.txt": b""}
    for _ in range(2):
        assert_rows(
            ingest.unpack_releases(spark, archive_dir, str(out_dir)),
            deliveries.manifest(archives),
        )
        assert read_unpacked_files(out_dir) == expected
    expected_unreadable = {
        (path, release)
        for path, _, release, status, _ in deliveries.members(archives)
        if status == "unreadable"
    }
    assert_rows(
        ingest.read_unreadable_archives(spark, str(out_dir)), expected_unreadable
    )


def test_unpack_opens_only_selected_archives(spark, tmp_path):
    valid_archives = {"2012q1.zip": make_zip({"num.txt": b"value\n1\n"})}
    oversized_files = dict.fromkeys(["2012q1.zip.bak", "1999q1.zip"], bytes(5000))
    archive_dir = write_files(tmp_path / "in", valid_archives | oversized_files)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        manifest_df = ingest.unpack_releases(spark, archive_dir, f"{tmp_path}/text")
    assert_rows(manifest_df, deliveries.manifest(valid_archives))


def test_paths_with_special_characters_use_native_spark_reader(spark, tmp_path):
    path = "num/é 100%+/2015q1num.txt"
    text_dir = write_files(
        tmp_path, {path: "\N{BYTE ORDER MARK}\n\r\nvalue\n7".encode()}
    )
    lines = text_tables.read_lines(spark, text_dir)
    headers_df = materialize(text_tables.read_headers(lines, text_dir), "headings")
    parsed_df = text_tables.parse_lines(lines["num"], headers_df, "num")
    assert_rows(parsed_df.filter("NOT as_heading").select("path", "value"), [(path, 7)])
    assert "MapInArrow" not in parsed_df._jdf.queryExecution().executedPlan().toString()


def test_interrupted_copy_leaves_no_destination_file(tmp_path):
    class FailingStream:
        chunks = [b"half"]

        def read(self, size):
            return self.chunks.pop()

    fs, root = file_tasks.resolve_filesystem(f"file:{tmp_path}")
    with pytest.raises(IndexError):
        file_tasks.copy_atomically(
            FailingStream(), fs, f"{root}/_staging", f"{root}/num/a.txt"
        )
    assert read_unpacked_files(tmp_path) == {}


def unpack_one(content: bytes, folder: Path) -> list[str]:
    batch = pa.record_batch(
        {"path": ["2012q1.zip"], "release": ["2012q1"], "content": [content]}
    )
    (manifest,) = file_tasks.unpack(
        [batch], ["num", "sub"], f"file:{folder}", "_staging"
    )
    return manifest["status"].to_pylist()


def make_uncompressed_archive(folder: Path) -> bytes:
    with zipfile.ZipFile(folder / "archive.zip", "w") as archive:
        for name in ("num.txt", "sub.txt", "readme.htm"):
            archive.writestr(name, f"text of {name}")
    return (folder / "archive.zip").read_bytes()


def test_unpack_opens_each_member_once(tmp_path):
    content = make_uncompressed_archive(tmp_path)
    real_open = zipfile.ZipFile.open
    with mock.patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=real_open
    ) as spy:
        assert unpack_one(content, tmp_path / "text") == ["copied", "copied"]
    assert [call.args[1] for call in spy.call_args_list] == [
        "num.txt",
        "sub.txt",
        "readme.htm",
    ]


@pytest.mark.parametrize("member", [b"sub.txt", b"readme.htm"])
def test_checksum_failure_discards_all_archive_members(tmp_path, member):
    # Simulate corruption by changing one member's bytes so that its checksum fails.
    content = make_uncompressed_archive(tmp_path).replace(
        b"text of " + member, b"TEXT OF " + member
    )
    assert unpack_one(content, tmp_path / "text") == ["unreadable", "unreadable"]
    assert not any(path.is_file() for path in (tmp_path / "text").rglob("*"))


def test_write_failure_raises_instead_of_marking_archive_unreadable(tmp_path):
    (tmp_path / "text").write_text("a file where the folder should be")
    with pytest.raises(OSError):
        unpack_one(make_uncompressed_archive(tmp_path), tmp_path / "text")


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_conversion_loads_or_rejects_every_line(spark, text_dir, tmp_path, split_bytes):
    archives = deliveries.make_edge_case_archives()
    out_dir = str(tmp_path)
    with settings(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        report_df = ingest.convert_text_tables(spark, text_dir, out_dir)
    assert_rows(report_df, deliveries.expected_load_report(archives))
    for raw_table, table in (("num", "facts"), ("sub", "filings")):
        stored_df = read_table(spark, out_dir, table)
        rows = deliveries.loaded_rows(archives, raw_table)
        assert_rows(
            stored_df,
            [tuple(row[column] for column in stored_df.columns) for row in rows],
        )
    expected_rejected = [
        (str(Path(table, path).with_name(f"{release}{table}.txt")), line)
        for path, table, release, _, data in deliveries.members(archives)
        for line in deliveries.load(table, data)[1]
    ]
    assert_rows(
        ingest.read_rejected(spark, out_dir).select("path", "raw_line"),
        expected_rejected,
    )


def test_conversion_keeps_extra_columns_records_reject_reasons_and_requires_overwrite(
    spark, text_dir, tmp_path
):
    out_dir = str(tmp_path)
    ingest.convert_text_tables(spark, text_dir, out_dir)
    with pytest.raises(FileExistsError):
        ingest.convert_text_tables(spark, text_dir, out_dir)
    ingest.convert_text_tables(spark, text_dir, out_dir, overwrite=True)
    with_remark_df = ingest.read_loaded(spark, out_dir, "num").filter("value = 1.5")
    assert_rows(with_remark_df.select("extra_fields.remark"), [("first",), ("first",)])
    assert {row.reason for row in ingest.read_rejected(spark, out_dir).collect()} == {
        "field count differs from the header",
        "value is not of type decimal(28,4)",
        "ddate is not of type int",
        "cik is not of type bigint",
        "accepted is not of type timestamp_ntz",
    }


def test_loads_all_lines_of_multi_block_member(spark, tmp_path):
    row_count = 3 * file_tasks.BLOCK_BYTES // 50
    text = "value\tfootnote\r\n" + "".join(
        f"{n}\t{'é' * (n % 40)}\r\n" for n in range(row_count)
    )
    archive_dir = write_files(
        tmp_path / "in", {"2015q1.zip": make_zip({"num.txt": text.encode()})}
    )
    expected = [("num", "2015q1", 1, row_count, 0, sum(range(row_count)))]
    ingest.unpack_releases(spark, archive_dir, f"{tmp_path}/text")
    with settings(spark, {MAX_PARTITION_BYTES_KEY: file_tasks.BLOCK_BYTES * 3 // 2}):
        report_df = ingest.convert_text_tables(
            spark, f"{tmp_path}/text", f"{tmp_path}/a"
        )
    assert_rows(report_df, expected)
    archives_df = read_archives(spark, archive_dir)
    assert_rows(ingest.convert_archives(archives_df, f"{tmp_path}/b"), expected)


def test_reads_facts_directly_from_archives(spark, data_dir):
    rows = deliveries.loaded_rows(deliveries.read_stored_archives(data_dir), "num")
    assert_rows(
        releases.scan_release_facts(spark, data_dir),
        [tuple(row.values()) for row in rows],
    )


def test_reads_raw_lines_directly_from_archives(spark, data_dir):
    archives = deliveries.read_stored_archives(data_dir)
    expected = [
        (path, release, table, line)
        for path, table, release, _, data in deliveries.members(archives)
        for line in deliveries.split_text(data)[1]
    ]
    assert_rows(releases.archive_lines(spark, data_dir), expected)


def test_archives_are_routed_to_their_tables(spark, data_dir, tmp_path):
    archives = deliveries.read_stored_archives(data_dir)
    report_df = releases.load_archives(spark, data_dir, out_dir=str(tmp_path))
    assert_rows(report_df, deliveries.expected_load_report(archives))
    expected_unreadable = {
        (row[0],) for row in deliveries.members(archives) if "unreadable" in row
    }
    unreadable_df = spark.read.parquet(
        table_path(str(tmp_path), ingest.UNREADABLE_ARCHIVES)
    )
    assert_rows(unreadable_df.select("path"), expected_unreadable)


def narrowest_type(text: str) -> str:
    if re.fullmatch(r"-?[0-9]{1,18}", text):
        return "int" if -(2**31) <= int(text) < 2**31 else "bigint"
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return "double"
    try:
        deliveries.parse_value(text, "timestamp_ntz")
    except ValueError:
        return "string"
    return "timestamp"


def test_schema_inference_uses_all_values(spark, data_dir):
    file_counts = Counter()
    type_counts = defaultdict(Counter)
    for _, table, _, _, data in deliveries.members(
        deliveries.read_stored_archives(data_dir)
    ):
        header, lines = deliveries.split_text(data)
        file_counts.update((table, name) for name in header)
        for fields in (line.split("\t") for line in lines):
            for name, text in zip(header, fields):
                if text and len(fields) == len(header):
                    type_counts[table, name][narrowest_type(text)] += 1
    expected = []
    for column, file_count in file_counts.items():
        seen = type_counts[column]
        inferred_type = "string"
        for type_group in (
            ["timestamp"],
            ["int", "bigint", "double"],
            ["int", "bigint"],
            ["int"],
        ):
            if seen and set(seen) <= set(type_group):
                inferred_type = type_group[-1]
        counts = (
            seen["int"] + seen["bigint"],
            seen["double"],
            seen["timestamp"],
            seen["string"],
        )
        expected.append((*column, inferred_type, file_count, *counts))
    assert_rows(releases.infer_raw_schema(spark, data_dir), expected)


def test_read_uniform_folder_infers_schema_and_disables_quoting(spark, tmp_path):
    files = {"a.txt": b'label\tline\n"open\t1\n', "b.txt": b"label\tline\n plain \t2\n"}
    df = read_uniform_folder(spark, write_files(tmp_path, files))
    assert df.dtypes == [("label", "string"), ("line", "int")]
    assert_rows(df, [('"open', 1), (" plain ", 2)])
