"""Fault injection for simulating a crash partway through a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from flagfall.storage.files import HadoopFileSystem

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at_move(number: int) -> Iterator[None]:
    """Inject a failure at file move `number` (1-based) and assert that the block raises it."""
    original_move = HadoopFileSystem.move
    call_counter = itertools.count(1)

    def failing_move(fs: HadoopFileSystem, source: str, target: str) -> None:
        if next(call_counter) == number:
            raise OSError(_MESSAGE)
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        yield
