"""Edge-case release archives and a pure-Python reference implementation of archive ingestion."""

import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterator, Mapping
from datetime import datetime
from decimal import Decimal
from hashlib import sha256

import pyarrow.parquet as pq

from quarterbook.conventions import ALL_RELEASES, STUDY_RELEASES, ReleaseRange
from quarterbook.sources.text_tables import get_declared_columns
from tests.building import make_zip

TABLE_NAMES = ("num", "pre", "sub", "tag")

# Synthetic test data with deliberately malformed lines.
_NUM_CONTENT = "\n".join(
    [
        "value\tadsh\tremark\ttag\tddate\tqtrs\tfootnote",
        '1.5\tA1\tfirst\tRevenues\t20120331\t1\t"an open quote',
        '1.5\tA1\tfirst\tRevenues\t20120331\t1\t"an open quote',
        "-0007.1234\t A1 \t\tÜber\t00020120331\t-0\tback\\slash \r and \u2028 stay",
        "",
        "\t\t\t\t\t\t",
        " ",
        "value\tadsh\tremark\ttag\tddate\tqtrs\tfootnote",
        "1\tA1\ttoo\tfew",
        "1\tA1\t\tRevenues\t20120331\t1\ttoo\tmany",
        *(
            f"{value}\tA1\t\tRevenues\t20120331\t1\t"
            for value in (
                "1.23456",
                "+1",
                " 1",
                "1e3",
                "1.",
                ".5",
                "n/a",
                "٣",
                "9" * 25,
                "9" * 24,
            )
        ),
        *(
            f"1\tA1\t\tRevenues\t{ddate}\t1\t"
            for ddate in ("2147483647", "2147483648", "1.0", "-")
        ),
    ]
).encode()
_SUB_CONTENT = b"\r\n".join(
    [
        b"adsh\tcik\tname\tform\tperiod\taccepted",
        b"A1\t0000320193\tBAD \xff\xe2\x82 BYTES\t10-Q\t20120331\t2012-04-30 16:05:00",
        b"A2\t9223372036854775808\tTOO LONG\t10-Q\t20120331\t2012-04-30 16:05:00",
        b"A3\t7\tNO SUCH DAY\t10-Q\t20120331\t2012-02-30 16:05:00",
        b"A4\t7\tNO SUCH HOUR\t10-Q\t20120331\t2012-04-30 24:00:00",
        b"A5\t7\tFRACTION\t10-Q\t20120331\t2012-04-30 16:05:00.0",
        b"A6\t9000000000\tCLOCKS CHANGE\t10-Q\t\t2012-03-11 02:30:00",
        b"",
        b"",
    ]
)
_COMPLETE_ARCHIVE_MEMBERS = {
    "num.txt": _NUM_CONTENT,
    "sub.txt": _SUB_CONTENT,
    "pre.txt": b"adsh\tline\tseen\nA1\t3\t2012-04-30 16:05:00",
    "tag.txt": b"tag\tabstract\tunused\n",
}


def make_edge_case_archives() -> dict[str, bytes]:
    """Build valid, incomplete, corrupt and misnamed archives, keyed by path."""
    complete_zip = make_zip({**_COMPLETE_ARCHIVE_MEMBERS, "readme.htm": b"<p>"})
    return {
        "north/2012q1.zip": complete_zip,
        "south side/a=1/50%+/2012q1.zip": make_zip(
            {"num.txt": b"adsh\tvalue\nB1\t2\n", "tag.txt": b""}
        ),
        "2012q2.zip": make_zip(
            {"NUM.txt": _NUM_CONTENT, "inner/sub.txt": _SUB_CONTENT, "pre.txt": b""}
        ),
        "north/2012q3.zip": complete_zip[: len(complete_zip) // 2],
        "north/2012q4.zip": make_zip(
            _COMPLETE_ARCHIVE_MEMBERS, zipfile.ZIP_STORED
        ).replace(b"FRACTION", b"FRICTION"),
        "north/2014q1.zip": b"",
        "north/2011q2.zip": complete_zip,
        "north/2019q3.zip": make_zip({}),
        "north/2013q1.zip.bak": complete_zip,
        "north/2013Q2.zip": complete_zip,
        "north/old2013q3.zip": complete_zip,
        "spare/2013q5.zip": complete_zip,
    }


def read_stored_archives(data_dir: str) -> dict[str, bytes]:
    rows = pq.read_table(f"{data_dir}/release_zips.parquet").to_pylist()
    return {row["path"]: row["content"] for row in rows}


def members(
    archives: Mapping[str, bytes], releases: ReleaseRange = STUDY_RELEASES
) -> Iterator[tuple[str, str, str, str, bytes | None]]:
    """Yield (path, table, release, status, content) for the four tables of each selected archive."""
    archive_names = {f"{label}.zip" for label in releases.labels}
    for path, content in archives.items():
        name = path.split("/")[-1]
        if name not in archive_names:
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                files, error_status = {
                    member: archive.read(member) for member in archive.namelist()
                }, "missing"
        except zipfile.BadZipFile:
            files, error_status = {}, "unreadable"
        for table in TABLE_NAMES:
            data = files.get(f"{table}.txt")
            yield path, table, name[:6], (
                error_status if data is None else "copied"
            ), data


def split_text(data: bytes | None) -> tuple[list[str], list[str]]:
    """Split TSV content into header column names and non-empty data lines."""
    lines = [
        line
        for line in re.split(r"\r?\n", (data or b"").decode(errors="replace"))
        if line
    ]
    return (lines[0].split("\t"), lines[1:]) if lines else ([], [])


def parse_value(text: str, dtype: str) -> object:
    if text == "" or dtype == "string":
        return text or None
    if dtype == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text
    ):
        return datetime.fromisoformat(text)
    if dtype == "decimal(28,4)" and re.fullmatch(
        r"-?0*[0-9]{1,24}(\.[0-9]{1,4})?", text
    ):
        return Decimal(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(dtype, 0)
    if re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def load(table: str, data: bytes | None) -> tuple[list[dict], list[str]]:
    """Parse an archive member and return its typed rows and rejected lines."""
    header, lines = split_text(data)
    dtypes = {
        column.name: column.dataType.simpleString()
        for column in get_declared_columns(table)
    }
    loaded, rejected = [], []
    for line in lines:
        try:
            fields = dict(zip(header, line.split("\t"), strict=True))
            loaded.append(
                {
                    name: parse_value(fields.get(name, ""), dtype)
                    for name, dtype in dtypes.items()
                }
            )
        except ValueError:
            rejected.append(line)
    return loaded, rejected


def expected_load_report(archives: Mapping[str, bytes]) -> list[tuple]:
    """Return file, loaded-row and rejected-row counts and a control total per table and release."""
    control_columns = {"num": "value", "pre": "line", "sub": "cik", "tag": "abstract"}
    totals: dict[tuple[str, str], Counter] = {}
    for _, table, release, status, data in members(archives):
        if status == "copied":
            loaded, rejected = load(table, data)
            scaled_total = sum(
                int((row[control_columns[table]] or 0) * 10_000) for row in loaded
            )
            counts = {
                "files": 1,
                "loaded": len(loaded),
                "rejected": len(rejected),
                "units": scaled_total,
            }
            totals.setdefault((table, release), Counter()).update(counts)
    return [
        (
            *key,
            sums["files"],
            sums["loaded"],
            sums["rejected"],
            Decimal(f"{sums['units']}e-4"),
        )
        for key, sums in totals.items()
    ]


def manifest(archives: Mapping[str, bytes]) -> list[tuple]:
    """Return the status and the extracted file's name, size and SHA-256 per archive and table."""
    rows = []
    for path, table, release, status, data in members(archives):
        file_metadata = None, None, None
        if data is not None:
            file_metadata = f"{release}{table}.txt", len(data), sha256(data).hexdigest()
        rows.append((path, table, release, status, *file_metadata))
    return rows


def expected_ingest_report(archives: Mapping[str, bytes]) -> list[tuple]:
    """Return each archive's status, table row counts and rejected-line count, for all releases."""
    counts_by_path: dict[str, Counter] = {}
    for path, table, _, status, data in members(archives, ALL_RELEASES):
        loaded, rejected = load(table, data)
        member_counts = {status: 1, table: len(loaded), "rejected": len(rejected)}
        counts_by_path.setdefault(path, Counter()).update(member_counts)
    return [
        (
            path,
            (
                "unreadable"
                if counts["unreadable"]
                else "incomplete" if counts["missing"] else "loaded"
            ),
            *(counts[name] for name in ("sub", "num", "pre", "tag", "rejected")),
        )
        for path, counts in counts_by_path.items()
    ]


def loaded_rows(archives: Mapping[str, bytes], target_table: str) -> list[dict]:
    """Return a table's typed rows from all selected archives, each with its path and release."""
    return [
        {"path": path, "release": release, **row}
        for path, table, release, _, data in members(archives)
        if table == target_table
        for row in load(table, data)[0]
    ]
