"""Fault injection for simulating a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_after(owner: object, name: str) -> Iterator[None]:
    """Inject a failure right after `owner.name` returns and assert that the block raises it."""
    original = getattr(owner, name)

    def call_and_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, call_and_raise)
        yield
