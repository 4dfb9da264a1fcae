"""Tests for atomic writes and file listings."""

from functools import partial

import pytest

from quarterbook.sources import storage
from tests.building import write_files
from tests.comparing import assert_rows
from tests.stopping import Stopped, crash_after


def test_write_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = f"{tmp_path}/result"

    def make_writer(text: str):
        return partial(storage.write_text, spark, text=text)

    with pytest.raises(Stopped):
        storage.write_atomically(spark, path, crash_after(make_writer("stopped")))
    assert not storage.exists(spark, path)
    assert storage.write_atomically(spark, path, make_writer("first"))
    assert not storage.write_atomically(spark, path, make_writer("second"))
    assert storage.read_text(spark, path) == "first"


def test_relative_path_is_staged_under_target_parent_dir(spark):
    def raise_with_path(staging_path: str) -> None:
        raise Stopped(staging_path)

    with pytest.raises(Stopped) as exc_info:
        storage.write_atomically(spark, "./result", raise_with_path)
    assert str(exc_info.value).startswith(
        storage.qualify_path(spark, storage.STAGING_FOLDER)
    )


def test_find_empty_files_skips_hidden_paths(spark, tmp_path):
    empty_paths = ["a b/c/50%.zip", "empty.zip"]
    files = dict.fromkeys([*empty_paths, "_staging/x.zip", "a b/.x.zip"], b"") | {
        "a b/full.zip": b"1"
    }
    root_dir = write_files(tmp_path / "_outer", files)
    assert_rows(
        storage.find_empty_files(spark, f"{root_dir}/").select("path"), zip(empty_paths)
    )
