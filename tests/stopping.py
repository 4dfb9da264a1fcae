"""Fault injection helpers that simulate job crashes at critical points."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from quarterbook.sources.snapshots import Snapshot


class Stopped(Exception):
    """Raised to simulate a process crash."""


def crash_after(func: Callable) -> Callable:
    """Wrap ``func`` so that it runs to completion and then raises ``Stopped``."""

    def wrapper(*args: object, **kwargs: object) -> None:
        func(*args, **kwargs)
        raise Stopped

    return wrapper


@contextmanager
def stop_after(owner: object, name: str) -> Iterator[None]:
    with mock.patch.object(owner, name, crash_after(getattr(owner, name))):
        yield


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Simulate a crash when the files for commit ``number`` are written but not yet committed."""
    original_commit = Snapshot.commit

    def commit_or_crash(snapshot: Snapshot) -> Snapshot:
        if snapshot.number + 1 == number:
            raise Stopped
        return original_commit(snapshot)

    with mock.patch.object(Snapshot, "commit", commit_or_crash):
        yield
