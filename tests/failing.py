"""Fault injection helpers that simulate a node failure partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class Stopped(Exception):
    pass


@contextmanager
def stop_at(
    owner: object,
    name: str,
    call: int = 1,
    only_if: Callable[..., bool] | None = None,
    afterwards: bool = False,
) -> Iterator[None]:
    """Temporarily patch `owner.name` to raise `Stopped` on invocation number `call`.

    If `afterwards` is set, that invocation completes before raising. `only_if` filters which calls are counted.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if (only_if is None or only_if(*args, **kwargs)) and next(call_counter) == call:
            if afterwards:
                original(*args, **kwargs)
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        yield
