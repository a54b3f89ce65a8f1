"""Fault injection for simulating a machine failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_after(owner: object, method: str, n_calls: int = 1) -> Iterator[None]:
    """Patch a method to raise once `n_calls` calls complete, and assert that the enclosed job fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        call_count = next(call_counter)
        result = original(*args, **kwargs) if call_count <= n_calls else None
        if call_count >= n_calls:
            raise SimulatedFailure("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(owner, method, inject_failure)
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="stopped by the test"
        ):
            yield
