"""Fault injection for writes to a single stored table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from revloom.storage.files import Folder


@contextmanager
def expect_commit_failure(table: str) -> Iterator[None]:
    """Fail the table's version pointer write after its data is written, and assert that the block raises."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}/versions"):
            raise OSError("storage outage")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="storage outage"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield
