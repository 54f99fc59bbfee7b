"""A write-ahead log: each change is fully persisted before it is applied, so it can be replayed after a crash."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from blocktime.sources import storage


@dataclass(frozen=True)
class Journal:
    """A log in ``folder`` with at most one pending entry. ``apply`` takes an entry's path and must be idempotent."""

    spark: SparkSession
    folder: str
    apply: Callable[[str], None]

    @property
    def _pending(self) -> str:
        return f"{self.folder}/pending"

    def recover(self) -> None:
        """Replay the pending entry of an interrupted run, if any. Its files are kept as a record of the failure."""
        if storage.exists(self.spark, self._pending):
            self.apply(self._pending)
            storage.rename(
                self.spark, self._pending, f"{self.folder}/recovered-{uuid.uuid4().hex}"
            )

    @contextmanager
    def entry(self) -> Iterator[str]:
        """Yield a staging path for a change. If the block succeeds, the change is applied now or on recovery."""
        with storage.draft_beside(self.spark, self._pending) as staging_path:
            yield staging_path
            storage.rename(self.spark, staging_path, self._pending)
            self.apply(self._pending)
            storage.rename(self.spark, self._pending, staging_path)
