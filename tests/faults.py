"""Fault injection helpers that simulate a crash immediately before or after a staged write is published."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from unittest.mock import patch

from pedalcast.sources.tables import StagedWrite

_ORIGINAL_PUBLISH = StagedWrite.publish


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at(location_ending: str) -> Iterator[None]:
    """Raise `Stopped` just before publishing a table whose location ends with `location_ending`."""

    def publish(staged_write: StagedWrite, **metadata: Any) -> None:
        if staged_write.table.location.endswith(location_ending):
            raise Stopped
        _ORIGINAL_PUBLISH(staged_write, **metadata)

    with patch.object(StagedWrite, "publish", publish):
        yield


@contextmanager
def stopping_once_after_each_table() -> Iterator[set[str]]:
    """Raise `Stopped` after each table's first publish. Yields the set of table locations that have crashed so far."""
    crashed_locations: set[str] = set()

    def publish(staged_write: StagedWrite, **metadata: Any) -> None:
        _ORIGINAL_PUBLISH(staged_write, **metadata)
        if staged_write.table.location not in crashed_locations:
            crashed_locations.add(staged_write.table.location)
            raise Stopped

    with patch.object(StagedWrite, "publish", publish):
        yield crashed_locations
