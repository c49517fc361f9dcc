"""Fault injection for simulating a crash at a chosen step of a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

INJECTED_FAULT_MESSAGE = "a fault made up for the test"


@contextmanager
def broken(owner, method, when=lambda *args: True):
    """Patch a method to fail on calls matching `when`, and assert the block raises that error."""
    original = getattr(owner, method)

    def inject_fault(*args, **kwargs):
        if when(*args):
            raise OSError(INJECTED_FAULT_MESSAGE)
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_fault), pytest.raises(
        Exception, match=INJECTED_FAULT_MESSAGE
    ):
        yield
