"""Keyed tables that later loads update in place: a merge appends its own rows, a full version follows now and then.

A table lives in one folder. ``v=00000001`` holds the whole table as of that version, ``d=00000002`` only the rows
that a merge brought. A folder counts once its write committed (the ``_SUCCESS`` marker is there). Readers take the
latest whole version and the changes after it, so a failed or half-written merge is never seen and a retried one
simply writes its folder again. When the changes have grown as large as the whole version, or many, they are put
together into a new one, so a row is rewritten a few times in all, however many merges there are. Old versions are
kept; removing them is an operator's decision.

Per key the greatest row by the table's order columns counts. So a row is replaced only by a later one, new keys are
inserted, and merging the same input twice leaves the content unchanged. Where a transactional table format with
``MERGE`` is available on the cluster, it is the drop-in for this class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.latest import latest_per_key

_WHOLE, _CHANGES = "v=", "d="


class SnapshotTable:
    """A keyed table under ``root`` whose rows are replaced only by rows later in ``order``.

    ``most_changes`` is how many merges may follow a whole version before the next one is written.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], most_changes: int = 30):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.most_changes = most_changes

    def _committed(self, prefix: str) -> list[int]:
        """Numbers of the complete folders of one kind, ascending."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        path = hadoop.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(prefix) and name[len(prefix):].isdigit():
                if fs.exists(hadoop.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[len(prefix):]))
        return sorted(found)

    def _bytes(self, *paths: str) -> int:
        hadoop, conf = self.spark.sparkContext._jvm.org.apache.hadoop.fs, self.spark.sparkContext._jsc.hadoopConfiguration()
        return sum(hadoop.Path(p).getFileSystem(conf).getContentSummary(hadoop.Path(p)).getLength() for p in paths)

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted({*self._committed(_WHOLE), *self._committed(_CHANGES)})

    def path_of(self, version: int) -> str:
        """Where the whole table is written as of a version."""
        return f"{self.root}/{_WHOLE}{version:08d}"

    def changes_path(self, version: int) -> str:
        """Where the rows that a merge brought are written."""
        return f"{self.root}/{_CHANGES}{version:08d}"

    def _parts(self, before: int | None, whole_before: int | None) -> tuple[list[int], list[int]]:
        """The latest whole version, if any, and the changes after it, that make up the table."""
        whole = [v for v in self._committed(_WHOLE) if whole_before is None or v < whole_before][-1:]
        changes = [v for v in self._committed(_CHANGES) if (before is None or v < before) and (not whole or v > whole[0])]
        return whole, changes

    def _content(self, whole: list[int], changes: list[int]) -> DataFrame | None:
        paths = [*map(self.path_of, whole), *map(self.changes_path, changes)]
        if not paths:
            return None
        if not changes:
            return self.spark.read.parquet(*paths)
        return latest_per_key(self.spark.read.parquet(*paths), self.keys, self.order)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest committed version (or the latest below ``before``); None when there is none."""
        return self._content(*self._parts(before, before))

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Make ``rows`` the whole table from ``version`` (default: one past the latest) on; returns it.

        Readers see the earlier version until the write has committed. ``rows`` may be derived from it.
        """
        version = version or self._next()
        rows.write.mode("overwrite").parquet(self.path_of(version))
        return version

    def _next(self) -> int:
        return max(self.versions(), default=0) + 1

    def merge(self, updates: DataFrame, version: int | None = None) -> int:
        """Merge ``updates`` into the table as ``version`` (default: one past the latest); returns it.

        Re-running a merge with the same ``version`` and input rewrites the same content, so a replayed
        stream batch leaves the table unchanged.
        """
        version = version or self._next()
        changes = latest_per_key(updates, self.keys, self.order)
        if not any(v < version for v in self.versions()):
            return self.replace(changes, version)
        changes.write.mode("overwrite").parquet(self.changes_path(version))
        # A whole version of the same number may be there from before a replay: it is rewritten, not read.
        whole, later = self._parts(version + 1, version)
        size = self._bytes(*map(self.path_of, whole))
        if len(later) > self.most_changes or self._bytes(*map(self.changes_path, later)) >= size:
            self.replace(self._content(whole, later), version)
        return version


def upsert_latest(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` and return its new current content."""
    table = SnapshotTable(spark, root, keys, order)
    table.merge(updates)
    return table.read()


def with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Tag rows with the stream batch that produced them, as an order column for replace-by-key tables."""
    return df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
