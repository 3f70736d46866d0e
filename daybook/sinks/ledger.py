"""Durable commit records used to detect deliveries and runs that were already processed."""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from daybook.storage import Folder

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,199}")


class Ledger:
    """A persistent set of names, stored as one marker file each so that adding one is atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def __contains__(self, name: str) -> bool:
        return self._folder.has(validate_name(name))

    def __iter__(self) -> Iterator[str]:
        return iter(self._folder.names())

    def record(self, name: str, metadata: str = "") -> None:
        """Record `name` with optional metadata. Does nothing if it is already recorded."""
        if name not in self:
            self._folder.write(name, metadata)

    def note(self, name: str) -> str:
        """Return the metadata recorded for `name`."""
        return self._folder.read(validate_name(name))


class Journal:
    """A sequentially numbered log whose latest entry holds the current state.

    The latest entry is found by binary search, which avoids listing the directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = Ledger(spark, path)

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry atomically."""
        self._entries.record(str(self._length()), json.dumps(entry))

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        length = self._length()
        return json.loads(self._entries.note(str(length - 1))) if length else {}

    def _length(self) -> int:
        upper_bound = 1
        while str(upper_bound) in self._entries:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda n: str(n) not in self._entries
        )


def validate_name(name: str) -> str:
    """Return `name` if it is a valid ledger entry name, otherwise raise `ValueError`."""
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name of up to 200 letters, digits, '.', '_' and '-'"
        )
    return name
