"""Helpers for injecting faults into a job and detecting which files it modified."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch


class Fault(Exception):
    """A failure injected by a test."""


@contextmanager
def failing_at(
    owner: object, name: str, *, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Patch a function to raise :class:`Fault` on the given call. With ``afterwards``, the original runs first."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Fault(name)

    with patch.object(owner, name, inject_fault):
        yield


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
