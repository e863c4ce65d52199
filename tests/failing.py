"""Fault injection: simulate a job crashing at a chosen write."""

import contextlib
from collections.abc import Callable, Iterator

import pytest

from millwatch.sources.storage import Storage


@contextlib.contextmanager
def crash_before_publishing(part_of_path: str) -> Iterator[None]:
    """Fail the first write whose path contains `part_of_path` and expect the block to raise. Other writes succeed."""

    def inject_failure(operation: Callable, path_arg_index: int) -> Callable:
        def wrapper(storage: Storage, *args: str):
            if part_of_path in args[path_arg_index]:
                raise OSError("made-up crash")
            return operation(storage, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Storage, "publish", inject_failure(Storage.publish, 1))
        patch.setattr(Storage, "create_text", inject_failure(Storage.create_text, 0))
        yield
