"""Fault injection that interrupts a job at a chosen point to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Fail invocation number ``call`` of ``owner.name`` before it runs; expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
