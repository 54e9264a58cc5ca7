"""The standard data lake directory layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from condolake.model import FLAT_FEED, Feed, Table
from condolake.runtime import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Standard paths under a lake's ``root``. Jobs that take explicit paths need not use them."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Return the lake at ``root``, defaulting to a new path in shared scratch storage."""
        return cls(str(root).rstrip("/") if root else new_scratch_path(spark, "lake"))

    @property
    def raw(self) -> str:
        """Append-only logs of flat records, still wire-encoded."""
        return self.folder("raw")

    @property
    def csv(self) -> str:
        """The after-image of every envelope, stored as CSV."""
        return self.folder("csv")

    @property
    def snapshots(self) -> str:
        """Typed snapshots of the raw tables, one per run date."""
        return self.folder("transform")

    @property
    def refined(self) -> str:
        """Data marts and reporting tables, overwritten on every run."""
        return self.folder("refined")

    @property
    def quarantine(self) -> str:
        """Rejected messages and rows, each with its rejection reason."""
        return self.folder("quarantine")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def raw_table(self, table: Table, feed: Feed = FLAT_FEED) -> str:
        return f"{self.raw}/{feed.folder(table)}"

    def typed_table(self, table: Table, feed: Feed = FLAT_FEED) -> str:
        """Return the path of the typed table, which is updated incrementally from the raw table."""
        return self.folder(f"typed/{feed.folder(table)}")

    def checkpoints(self, job: str) -> str:
        """Return a streaming job's checkpoint path, which is outside the data directories."""
        return self.folder(f"checkpoints/{job}")
