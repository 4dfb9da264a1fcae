"""Byte-level operations with no Spark built-in, run on executors through ``mapInArrow``.

Archive text is emitted in *blocks* of complete lines, each with its member's header, so Python
never processes individual lines and no task holds more than one block of a member.
"""

import hashlib
import io
import lzma
import posixpath
import re
import struct
import sys
import uuid
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPIED = "copied"
MISSING = "missing"
UNREADABLE = "unreadable"
BLOCK_BYTES = 1 << 20
# Large members are distributed across tasks in splits of this size.
SPLIT_BYTES = 16 << 20

BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "release": pa.string(),
        "table_name": pa.string(),
        "status": pa.string(),
        "header": pa.list_(pa.string()),
        "offset": pa.int64(),
        "text": pa.string(),
    }
)
MANIFEST_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "table_name": pa.string(),
        "release": pa.string(),
        "status": pa.string(),
        "file_name": pa.string(),
        "byte_count": pa.int64(),
        "sha256": pa.string(),
    }
)
EMPTY_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.timestamp("us", "UTC")}
)

# Exceptions that zipfile raises for corrupt or encrypted content, or unsupported compression.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Record = dict[str, Any]
Batches = Iterable[pa.RecordBatch]


def _iter_records(batches: Batches) -> Iterator[Record]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _batch_blocks(blocks: Iterable[Record]) -> Batches:
    pending, size = [], 0
    for block in blocks:
        pending.append(block)
        size += len(block["path"]) + len(block.get("text", ""))
        if size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(pending, BLOCK_SCHEMA)
            pending, size = [], 0
    yield pa.RecordBatch.from_pylist(pending, BLOCK_SCHEMA)


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow filesystem and path."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def _open_if_intact(content: bytes) -> zipfile.ZipFile | None:
    """Open the archive if every member passes its checksum, otherwise return ``None``.

    The content is already in memory, so errors are never transient.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return archive if archive.testzip() is None else None
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def _members(
    batches: Batches, tables: Sequence[str]
) -> Iterator[tuple[Record, BinaryIO | None]]:
    """Yield metadata and the open member (``None`` if unavailable) for each archive and table."""
    for record in _iter_records(batches):
        archive = _open_if_intact(record.pop("content"))
        for table in tables:
            metadata = {**record, "table_name": table}
            name = f"{table}.txt"
            if archive is None:
                yield {**metadata, "status": UNREADABLE}, None
            elif name not in archive.namelist():
                yield {**metadata, "status": MISSING}, None
            else:
                with archive.open(name) as member:
                    yield {**metadata, "status": COPIED}, member


def _iter_chunks(source: BinaryIO) -> Iterator[bytes]:
    while chunk := source.read(BLOCK_BYTES):
        yield chunk


def _write_chunks(
    chunks: Iterable[bytes], filesystem: fs.FileSystem, path: str
) -> tuple[int, str]:
    digest, size = hashlib.sha256(), 0
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as sink:
        for chunk in chunks:
            digest.update(chunk)
            size += sink.write(chunk)
    return size, digest.hexdigest()


def _move(filesystem: fs.FileSystem, staged_path: str, target: str) -> None:
    filesystem.create_dir(posixpath.dirname(target))
    filesystem.move(staged_path, target)


def copy_atomically(
    source: BinaryIO, filesystem: fs.FileSystem, staging: str, target: str
) -> tuple[int, str]:
    """Copy to a unique staging path, then rename, so a retried task leaves one complete file.

    Returns the size and the SHA-256 digest.
    """
    staged_path = f"{staging}/{uuid.uuid4().hex}"
    size_and_digest = _write_chunks(_iter_chunks(source), filesystem, staged_path)
    _move(filesystem, staged_path, target)
    return size_and_digest


@contextmanager
def _translate_archive_errors() -> Iterator[None]:
    """Re-raise corruption errors as ``BadZipFile`` to distinguish them from storage failures."""
    try:
        yield
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise zipfile.BadZipFile(error) from error


def _decompress_member(archive: zipfile.ZipFile, name: str) -> Iterator[bytes]:
    with _translate_archive_errors(), archive.open(name) as member:
        yield from _iter_chunks(member)


def _stage_members(
    content: bytes, member_names: Sequence[str], filesystem: fs.FileSystem, staging: str
) -> dict[str, tuple[str, int, str]] | None:
    """Decompress every member once, writing those in ``member_names`` to ``staging``.

    Returns the path, size and digest of each staged member. If any member fails its checksum,
    deletes the staged files and returns ``None``.
    """
    paths, staged = [], {}
    try:
        with _translate_archive_errors():
            archive = zipfile.ZipFile(io.BytesIO(content))
        for name in dict.fromkeys(archive.namelist()):
            if name in member_names:
                paths.append(f"{staging}/{uuid.uuid4().hex}")
                staged[name] = paths[-1], *_write_chunks(
                    _decompress_member(archive, name), filesystem, paths[-1]
                )
            else:
                deque(_decompress_member(archive, name), maxlen=0)
    except zipfile.BadZipFile:
        for path in paths:
            filesystem.delete_file(path)
        return None
    return staged


def _unpack_archive(
    archive: Record,
    tables: Sequence[str],
    filesystem: fs.FileSystem,
    root: str,
    staging: str,
) -> Iterator[Record]:
    folder = posixpath.dirname(archive["path"])
    members = [f"{table}.txt" for table in tables]
    if folder.startswith("/") or ".." in folder.split("/"):
        raise ValueError(f"{archive['path']} would be unpacked outside {root}")
    staged = _stage_members(
        archive.pop("content"), members, filesystem, f"{root}/{staging}"
    )
    for table, member in zip(tables, members):
        entry = {**archive, "table_name": table}
        if staged is None or member not in staged:
            yield {**entry, "status": UNREADABLE if staged is None else MISSING}
            continue
        name, (path, size, digest) = f"{archive['release']}{member}", staged[member]
        _move(filesystem, path, posixpath.join(root, table, folder, name))
        yield {
            **entry,
            "status": COPIED,
            "file_name": name,
            "byte_count": size,
            "sha256": digest,
        }


def unpack(
    batches: Batches, tables: Sequence[str], out_dir: str, staging: str
) -> Batches:
    """Extract archive members to ``out_dir`` and emit a manifest row for each.

    An archive's members are published only after all of them have passed their checksums.
    """
    filesystem, root = resolve_filesystem(out_dir)
    for batch in batches:
        manifests = (
            _unpack_archive(archive, tables, filesystem, root, staging)
            for archive in _iter_records([batch])
        )
        yield pa.RecordBatch.from_pylist(
            list(chain.from_iterable(manifests)), MANIFEST_SCHEMA
        )


def _decode(raw: bytes) -> str:
    return raw.replace(b"\r\n", b"\n").decode("utf-8", "replace")


def _iter_blocks(source: BinaryIO, metadata: Record) -> Iterator[Record]:
    """Yield a member's data lines in blocks. Always yields at least one block."""
    header_line = ""
    while not header_line and (line := source.readline()):
        header_line = (
            _decode(line).removeprefix("\N{BYTE ORDER MARK}").removesuffix("\n")
        )
    header = header_line.split("\t") if header_line else []
    while True:
        offset = source.tell()
        raw = source.read(BLOCK_BYTES)
        at_eof = len(raw) < BLOCK_BYTES
        if raw and not raw.endswith(b"\n"):
            raw += source.readline()
        yield {**metadata, "header": header, "offset": offset, "text": _decode(raw)}
        if at_eof:
            return


def archive_blocks(batches: Batches, tables: Sequence[str]) -> Batches:
    """Read archive members as blocks. A missing or unreadable member emits one row without text."""

    def generate_blocks() -> Iterator[Record]:
        for metadata, member in _members(batches, tables):
            yield from [metadata] if member is None else _iter_blocks(member, metadata)

    return _batch_blocks(generate_blocks())


def mended_archives(batches: Batches, folder: str) -> Batches:
    """Re-read the listed archives and yield ``path`` and ``content`` for those now intact."""
    filesystem, root = resolve_filesystem(folder)
    for record in _iter_records(batches):
        if filesystem.get_file_info(f"{root}/{record['path']}").is_file:
            with filesystem.open_input_file(f"{root}/{record['path']}") as source:
                content = source.read()
            if _open_if_intact(content) is not None:
                yield pa.record_batch({"path": [record["path"]], "content": [content]})


def folder_entries(_: Batches, folder: str) -> Batches:
    """List the names of the non-hidden entries in a folder."""
    filesystem, root = resolve_filesystem(folder)
    names = [
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(root))
    ]
    yield pa.record_batch(
        {"path": pa.array([n for n in names if n[0] not in "._"], pa.string())}
    )


def empty_files(batches: Batches, folder: str) -> Batches:
    """Find zero-byte files at or under the given paths, which are relative to ``folder``."""
    filesystem, root = resolve_filesystem(folder)
    for record in _iter_records(batches):
        path_info = filesystem.get_file_info(f"{root}/{record['path']}")
        selector = fs.FileSelector(path_info.path, allow_not_found=True, recursive=True)
        empty_entries = [
            {"path": entry.path[len(root) + 1 :], "modified": entry.mtime}
            for entry in (
                [path_info] if path_info.is_file else filesystem.get_file_info(selector)
            )
            if entry.is_file
            and not entry.size
            and not re.search("/[._]", entry.path[len(root) :])
        ]
        yield pa.RecordBatch.from_pylist(empty_entries, EMPTY_FILES_SCHEMA)
