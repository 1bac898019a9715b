"""Fault injection: interrupt a job after it writes its files but before it publishes them."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatch

import pytest

from tarmac.sources.folders import Folder


@contextmanager
def stopped_before_publishing(name: str = "*") -> Iterator[None]:
    """Fail the first publish matching `name` and expect the block to raise. Staged files remain."""
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, source: str, target: str) -> None:
        if fnmatch(posixpath.basename(target), name):
            raise InterruptedError("stopped by the test")
        original_rename(folder, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_or_fail)
        patch.setattr(Folder, "_discard", lambda folder: None)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
