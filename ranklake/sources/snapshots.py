"""Versioned Parquet tables that stay readable during overwrites."""

import json
from collections import deque
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from ranklake.session import get_task_slots
from ranklake.sources.filesystem import ManagedFolder, StoragePath
from ranklake.sources.tables import load_file_tree, parallel_writes

BUCKET = "bucket"
# Enough for a small update to touch few buckets, and for a large one to keep every task slot busy.
_BUCKETS_PER_SLOT = 8


class SnapshotTable:
    """A table that writes each version to its own folder and commits it by creating a small version file.

    A new version can therefore be computed from the current one, and a failed write leaves the table unchanged.
    A writer retains the last `keep` versions it published and never deletes versions from earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 10) -> None:
        self._spark = spark
        self._folder = StoragePath.of(spark, path)
        self._versions = self._folder / "versions"
        self._keep = keep
        self._published: deque[ManagedFolder] = deque()

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self._current()
        schema = StructType.fromJson(version["schema"])
        return self._spark.read.schema(schema).parquet(
            str(self._folder / version["folder"])
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata published with the current version, or an empty dict if no version exists."""
        return self._current()["notes"] if self.exists() else {}

    def publish(self, rows: DataFrame, **notes: Any) -> None:
        """Atomically commit `rows` as a new version, with `notes` as its metadata."""
        version_file = self._version_file(self._latest() + 1)
        folder = self._folder.new_folder("rows")
        rows.write.parquet(str(folder))
        version = {
            "folder": folder.name,
            "schema": rows.schema.jsonValue(),
            "notes": notes,
        }
        version_file.create_text(json.dumps(version))
        self._published.append(folder)
        if len(self._published) > max(self._keep, 1):
            self._published.popleft().remove()

    def _current(self) -> dict[str, Any]:
        latest_version = self._latest()
        if not latest_version:
            raise FileNotFoundError(f"nothing has been published to {self._folder}")
        return json.loads(self._version_file(latest_version).read_text())

    def _latest(self) -> int:
        """Find the latest version by binary search to avoid a listing. Versions are consecutive, starting at 1."""
        low, high = 0, 1
        while self._version_file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._version_file(mid).exists() else (low, mid)
        return low

    def _version_file(self, version_number: int) -> StoragePath:
        return self._versions / f"{version_number}.json"


class BucketedTable:
    """A table hash-partitioned by key, where each new version overwrites only selected buckets.

    The bucket-to-folder mapping is stored in the metadata of a `SnapshotTable`, whose rows are a small summary of
    the buckets. The number of `buckets` is fixed by the first version.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None, keep: int = 10
    ) -> None:
        self._spark = spark
        self._folder = StoragePath.of(spark, path)
        self._own: list[ManagedFolder] = []
        self._in_use: deque[set[str]] = deque(maxlen=max(keep, 1))
        self.summary = SnapshotTable(spark, path, keep)
        self._buckets = self.summary.notes().get(
            "buckets", buckets or _BUCKETS_PER_SLOT * get_task_slots(spark)
        )

    def bucket_of(self, key: str) -> Column:
        return pmod(xxhash64(key), self._buckets).cast("int").alias(BUCKET)

    def buckets_of(self, rows: DataFrame, key: str) -> set[int]:
        """Return the distinct bucket IDs that `rows` hash to."""
        return {
            row[BUCKET] for row in rows.select(self.bucket_of(key)).distinct().collect()
        }

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without scanning other folders."""
        notes = self.summary.notes()
        return self._load(
            notes["schema"],
            {
                b: name
                for b, name in notes["folders"]
                if buckets is None or b in buckets
            },
        )

    def replace(
        self,
        buckets: Collection[int],
        rows: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Atomically overwrite `buckets` with `rows` and recompute their summary with `summarize`."""
        folder = self._folder.new_folder("buckets")
        schema = rows.schema.jsonValue()
        rebalanced_df = rows.withColumn("part", col(BUCKET)).hint("rebalance", "part")
        with parallel_writes(rows.sparkSession):
            rebalanced_df.write.parquet(str(folder), partitionBy="part")
        new_folders = {
            int(name.partition("=")[2]): folder.name for name in folder.folders()
        }
        bucket_folders = {
            b: name
            for b, name in self.summary.notes().get("folders", ())
            if b not in buckets
        } | new_folders
        summary_df = summarize(self._load(schema, new_folders))
        if self.summary.exists():
            summary_df = summary_df.unionByName(
                self.summary.read().filter(~col(BUCKET).isin(list(buckets)))
            )
        notes = {
            "buckets": self._buckets,
            "schema": schema,
            "folders": list(bucket_folders.items()),
        }
        self.summary.publish(summary_df.hint("rebalance"), **notes)

        self._own.append(folder)
        self._in_use.append(set(bucket_folders.values()))
        for unused_folder in [
            owned
            for owned in self._own
            if not any(owned.name in names for names in self._in_use)
        ]:
            self._own.remove(unused_folder)
            unused_folder.remove()

    def _load(self, schema: dict, bucket_folders: dict[int, str]) -> DataFrame:
        paths = [
            f"{self._folder}/{name}/part={bucket}"
            for bucket, name in bucket_folders.items()
        ]
        return load_file_tree(
            self._spark, paths, "parquet", StructType.fromJson(schema)
        )
