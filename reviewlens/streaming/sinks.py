"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same
``batch_id`` and the same rows. These sinks key everything they write by that
id, so a replay overwrites its own output instead of adding to it:

- ``EpochTable``: an append-only table made of one folder per batch id;
  writing a batch again replaces that folder.
- ``VersionedTable``: a table rewritten per batch; version ``batch_id`` is
  built from the newest complete version before it. A complete version is
  never rewritten, and readers always see one complete version.
- ``MergeOnReadTable``: a keyed upsert table whose batches write only their
  own rows (deltas), compacted into a new base every few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.storage import list_files, path_exists

_VERSION_PREFIX = "version="


class EpochTable:
    """One folder per micro-batch id under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/epoch={batch_id}")

    def read(self, spark: SparkSession, schema=None) -> DataFrame | None:
        if not path_exists(spark, self.root):
            return None
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(self.root)
        return df.drop("epoch") if "epoch" in df.columns else df


def _folders(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


class VersionedTable:
    """A table whose every micro-batch writes a complete new version."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version:012d}"

    def complete_versions(self, spark: SparkSession) -> list[int]:
        found = []
        for name in _folders(spark, self.root):
            if name.startswith(_VERSION_PREFIX):
                v = int(name[len(_VERSION_PREFIX):])
                if "_SUCCESS" in list_files(spark, self._path(v)):
                    found.append(v)
        return sorted(found)

    def latest_before(self, spark: SparkSession, version: int) -> int | None:
        older = [v for v in self.complete_versions(spark) if v < version]
        return older[-1] if older else None

    def is_complete(self, spark: SparkSession, version: int) -> bool:
        return path_exists(spark, f"{self._path(version)}/_SUCCESS")

    def read_version(self, spark: SparkSession, version: int) -> DataFrame:
        return spark.read.parquet(self._path(version))

    def read_latest(self, spark: SparkSession) -> DataFrame | None:
        versions = self.complete_versions(spark)
        return self.read_version(spark, versions[-1]) if versions else None

    def write_version(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._path(version))


class MergeOnReadTable:
    """A keyed table upserted per micro-batch: a compacted base plus deltas.

    Each micro-batch writes only its own rows, reduced to one per key, as the
    delta folder of its batch id, so the cost of an upsert grows with the batch
    and not with the table. Every ``compact_every`` batches the base is
    rewritten as the reduction of the previous base and the deltas since it;
    a base version covers every delta up to its own batch id. Reading applies
    ``reduce`` to the newest base and the later deltas.

    ``reduce`` must pick one row per key so that applying it again, to any
    union or split of its input, gives the same rows (for example "latest
    version wins"); then replays and compaction order cannot change a read.
    """

    def __init__(self, root: str, reduce, compact_every: int = 8):
        self.root = root.rstrip("/")
        self.reduce = reduce
        self.compact_every = compact_every
        self.base = VersionedTable(f"{self.root}/base")
        self.delta_root = f"{self.root}/delta"

    def _delta_path(self, batch_id: int) -> str:
        return f"{self.delta_root}/epoch={batch_id:012d}"

    def complete_deltas(self, spark: SparkSession, after: int | None = None) -> list[int]:
        """Batch ids of the complete deltas, only those after ``after`` if given."""
        found = []
        for name in _folders(spark, self.delta_root):
            if name.startswith("epoch="):
                e = int(name[len("epoch="):])
                if after is not None and e <= after:
                    continue
                if "_SUCCESS" in list_files(spark, self._delta_path(e)):
                    found.append(e)
        return sorted(found)

    def next_batch(self, spark: SparkSession) -> int:
        """The batch id after the newest recorded one, for callers without ids of their own."""
        return max(self.complete_deltas(spark), default=-1) + 1

    def upsert(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        """Record micro-batch ``batch_id``; compact when enough deltas have gathered."""
        self.reduce(batch).write.mode("overwrite").parquet(self._delta_path(batch_id))
        base_v = self.base.latest_before(spark, batch_id + 1)
        pending = [e for e in self.complete_deltas(spark, after=base_v) if e <= batch_id]
        if len(pending) >= self.compact_every and not self.base.is_complete(spark, batch_id):
            self.base.write_version(self.read(spark, as_of=batch_id), batch_id)

    def read(self, spark: SparkSession, as_of: int | None = None, schema=None) -> DataFrame | None:
        """The table as of batch ``as_of`` (default: everything recorded so far)."""
        limit = as_of if as_of is not None else 1 << 62
        base_v = self.base.latest_before(spark, limit + 1)
        parts = []
        if base_v is not None:
            parts.append(self.base.read_version(spark, base_v))
        deltas = [e for e in self.complete_deltas(spark, after=base_v) if e <= limit]
        if deltas:
            reader = spark.read if schema is None else spark.read.schema(schema)
            parts.append(reader.parquet(*[self._delta_path(e) for e in deltas]))
        if not parts:
            return None
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        return self.reduce(combined)
