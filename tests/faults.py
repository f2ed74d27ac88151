"""Fault injection helpers that simulate a job crashing mid-write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from offerlens.sources.stored_table import StoredTable

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_while_writing(
    table: StoredTable, mode: str | None = None
) -> Iterator[None]:
    """Fail the first write to ``table`` (in ``mode``, if given) and assert that the block raises.

    The failed write persists only about half of its rows, so any partition it overwrites is left
    incomplete.
    """
    original_write = table._write

    def partial_write(df, write_mode):
        if mode not in (None, write_mode):
            return original_write(df, write_mode)
        original_write(
            df.filter(f"hash({', '.join(table.columns)}) % 2 = 0"), write_mode
        )
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(table, "_write", partial_write)
        yield
