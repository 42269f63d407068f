"""An atomic commit log of numbered JSON files, where the latest file holds the current state."""

import json
import re
import time
import uuid
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ridelake.storage import files

_WRITE_ID_RE = re.compile(r"(?:v(\d+)-)?[0-9a-f]{32}")


@dataclass(frozen=True)
class VersionLog:
    """The commit log at ``location``. Versions start at 1; version 0 is the empty record."""

    spark: SparkSession
    location: str

    def has(self, version: int) -> bool:
        return files.exists(self.spark, self._file(version))

    def newest(self) -> int:
        """Return the latest version number.

        Uses binary search because a stream creates too many versions to list on every batch.
        """
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=lambda n: not self.has(n)
        )

    def in_force_at(self, timestamp: float) -> int:
        versions = range(1, self.newest() + 1)
        return bisect_right(
            versions, timestamp, key=lambda n: self.read(n).get("written_at", 0)
        )

    def read(self, version: int) -> dict:
        return (
            json.loads(files.read_text(self.spark, self._file(version)))
            if version
            else {}
        )

    def write(self, version: int, record: dict) -> None:
        """Commit ``record`` as ``version``. Raise ``FileExistsError`` if another job did so first."""
        text = json.dumps({**record, "written_at": time.time()})
        files.write_new_text(
            self.spark, self._file(version), text, f"{uuid.uuid4().hex}.draft"
        )

    def _file(self, version: int) -> str:
        return f"{self.location}/_versions/{version:08d}.json"


def new_write_id(version: int) -> str:
    """Generate a unique ID for a write targeting ``version``."""
    return f"v{version:08d}-{uuid.uuid4().hex}"


def is_write_at_or_before(name: str, version: int) -> bool:
    """Return whether ``name`` is the ID of a write targeting ``version`` or earlier.

    Such a write is no longer in progress: it was either committed or aborted.
    """
    match = _WRITE_ID_RE.fullmatch(name)
    return bool(match) and int(match[1] or 1) <= version
