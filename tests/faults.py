"""Fault injection for simulating an application crash in the middle of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to fail on call number ``call`` and assert that the block raises that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise ConnectionAbortedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
