"""Fault injection that crashes a job after a step's data is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from barflow.sources import storage


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before_marker(ending: str) -> Iterator[None]:
    """Raise ``Stopped`` instead of creating a marker whose path ends with ``ending``."""
    original_mark = storage.mark

    def mark_or_crash(spark, path):
        if path.endswith(ending):
            raise Stopped(path)
        original_mark(spark, path)

    with mock.patch.object(storage, "mark", mark_or_crash):
        yield
