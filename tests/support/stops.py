"""Fault injection for simulating a job crash after a specific write."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest


@contextmanager
def inject_failure_after(warehouse, method, table, nth=1):
    """Raise right after the ``nth`` call to ``method`` for ``table`` and assert the block fails."""
    original_write = getattr(warehouse, method)
    call_counter = count(1)

    def write_then_fail(target_table, df):
        result = original_write(target_table, df)
        if target_table is table and next(call_counter) == nth:
            raise RuntimeError("stopped on purpose")
        return result

    with patch.object(warehouse, method, write_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
