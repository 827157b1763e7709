"""Fault injection helpers that simulate a job crashing between writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from claimspan.sources.files import Folder
from claimspan.sources.warehouse import Warehouse


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_before_step(step: int):
    """Allow the first ``step`` move or append calls, then raise ``Stopped`` on each later call."""
    write_counter = count()

    def inject_failure(write_fn):
        def write_or_fail(*args):
            if next(write_counter) >= step:
                raise Stopped
            return write_fn(*args)

        return write_or_fail

    with (
        patch.object(Folder, "move", inject_failure(Folder.move)),
        patch.object(Warehouse, "append", inject_failure(Warehouse.append)),
    ):
        yield


def interrupt_at_each_step(job: Callable[[], object]) -> Iterator[int]:
    """Rerun a job until it completes, failing one write later each time and yielding that step."""
    for step in count():
        try:
            with stop_before_step(step):
                job()
        except Stopped:
            yield step
        else:
            assert step > 0, "the job took no step"
            return
