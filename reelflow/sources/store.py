"""Stored tables that are replaced whole, and the current-state table of a change log.

Plain Parquet overwrite deletes the old files before the new ones are
complete, so a reader (or a failed run) can see a half-written table.  A
``VersionedTable`` instead writes every refresh to a new folder and then
appends one commit record naming it; readers take the newest committed
version.  Both steps are ordinary Spark writes, so this works on any file
system Spark writes to, and a retried run simply commits another complete
version.  Old versions are kept for readers still on them.

Layout::

    <location>/data/<version>/part-*.parquet
    <location>/_commits/hour=<h>/part-*.json   {"version": ..., "batch_id": ..., "tag": ...}

Commit records are bucketed by the hour of their version, and readers look
at the newest buckets first, so finding the current version reads a few
small files however many refreshes a table has had.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.changes import ORDER_STATE_COLUMNS, latest_per_key, live_rows

COMMIT_SCHEMA = "version string, batch_id bigint, tag string, committed_at timestamp"
COMMIT_FIELDS = ("version", "batch_id", "tag", "committed_at")
MICROS_PER_HOUR = 3_600_000_000


def _new_version() -> str:
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


def _hour_of(version: str) -> int:
    return int(version.split("-")[0]) // MICROS_PER_HOUR


class VersionedTable:
    """A table replaced atomically on each write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        # Data of several versions may be written side by side, but commits share a folder.
        self._committing = threading.Lock()

    @property
    def commits_path(self) -> str:
        return f"{self.location}/_commits"

    def data_path(self, version: str) -> str:
        return f"{self.location}/data/{version}"

    def _commits(self, hour: int | None = None) -> DataFrame | None:
        """Commit records of one hour bucket, or of all buckets; None when there are none."""
        path = self.commits_path if hour is None else f"{self.commits_path}/hour={hour}"
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(path).select(*COMMIT_FIELDS)
        except AnalysisException:
            return None

    def _recent_then_all(self):
        """Commit frames to try in turn: the newest hour buckets, then every bucket."""
        now = time.time_ns() // 1000 // MICROS_PER_HOUR
        for hour in (now + 1, now, now - 1):
            yield self._commits(hour)
        yield self._commits()

    def latest_commit(self):
        """The newest commit row (version, batch_id, tag, committed_at), or None."""
        for commits in self._recent_then_all():
            if commits is None:
                continue
            row = commits.agg(F.max(F.struct(*COMMIT_FIELDS)).alias("c")).first()
            if row and row.c is not None:
                return row.c
        return None

    def last_batch(self, tag: str | None) -> int | None:
        """The largest batch id committed by stream ``tag``, or None."""
        cond = F.col("tag").isNull() if tag is None else F.col("tag") == F.lit(tag)
        for commits in self._recent_then_all():
            if commits is None:
                continue
            found = commits.where(cond).agg(F.max("batch_id")).first()[0]
            if found is not None:
                return found
        return None

    def committed(self) -> list:
        """Every commit row, oldest first (for small tables such as delta folders)."""
        commits = self._commits()
        return sorted(commits.collect()) if commits is not None else []

    def current_version(self) -> str | None:
        commit = self.latest_commit()
        return commit.version if commit else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def write(self, df: DataFrame, batch_id: int | None = None,
              partition_by: Sequence[str] = (), tag: str | None = None) -> str:
        """Write ``df`` as a new version and commit it; returns the version.

        ``batch_id`` and ``tag`` record which streaming batch (of which
        stream) produced the version.
        """
        version = _new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.data_path(version))
        commit = self.spark.createDataFrame([(version, batch_id, tag)],
                                            "version string, batch_id bigint, tag string")
        with self._committing:
            (commit.withColumn("committed_at", F.current_timestamp())
                   .coalesce(1).write.mode("append").json(f"{self.commits_path}/hour={_hour_of(version)}"))
        return version

    def read(self, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.location}")
        return self.spark.read.parquet(self.data_path(version))


class CurrentStateTable:
    """Latest version of every key of a change log, kept merge-on-read.

    Layout: ``base/`` is a versioned table with the compacted state; each
    merge appends one delta (the batch's latest record per key) under
    ``deltas/<base version>/``.  A merge therefore writes only its own batch,
    not the whole state; readers fold the base and the deltas with the same
    position-ordered ``latest_per_key``; every ``compact_every`` merges the
    fold is written as a new base and later deltas start a fresh folder.

    Stored rows carry ``_position`` and ``_op`` so newer records win and
    deleted keys stay as tombstones: an older, late update cannot bring a
    key back.  Merging the same records again gives the same state, and a
    streaming batch id that is already committed is skipped.  One writer
    (the streaming query's ``foreachBatch``) is assumed.
    """

    def __init__(self, spark: SparkSession, location: str, key: str = "order_id",
                 columns: Sequence[str] = ORDER_STATE_COLUMNS, compact_every: int = 32):
        self.spark = spark
        self.location = location.rstrip("/")
        self.base = VersionedTable(spark, f"{self.location}/base")
        self.key = key
        self.columns = list(columns)
        self.compact_every = compact_every
        self._parts = None

    def _deltas(self, base_version: str | None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.location}/deltas/{base_version or 'initial'}")

    def _state_parts(self):
        """(base commit, delta table, committed delta versions with batch ids).

        Cached until this object writes again (it is the only writer).
        """
        if self._parts is None:
            self._parts = self._load_parts()
        return self._parts

    def _load_parts(self):
        base = self.base.latest_commit()
        deltas = self._deltas(base.version if base else None)
        return base, deltas, deltas.committed()

    def _stored(self) -> DataFrame | None:
        base, deltas, versions = self._state_parts()
        frames = []
        if base is not None:
            frames.append(self.base.read(base.version))
        if versions:
            frames.append(self.spark.read.parquet(*[deltas.data_path(v.version) for v in versions]))
        if not frames:
            return None
        combined = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
        return latest_per_key(combined, self.key, self.columns) if versions else combined

    def rows_for_keys(self, keys: DataFrame) -> DataFrame | None:
        """Stored rows (tombstones included) of the given keys, folded to one per key.

        The base and deltas are filtered by a semi join with ``keys`` before
        folding, so only the touched keys are shuffled; with ``keys``
        broadcast the stored state is only scanned.  None when nothing is
        stored yet.
        """
        base, deltas, versions = self._state_parts()
        parts = []
        if base is not None:
            parts.append(self.base.read(base.version))
        if versions:
            parts.append(self.spark.read.parquet(*[deltas.data_path(v.version) for v in versions]))
        columns = [*self.columns, "_position", "_op"]
        if not parts:
            return None
        stored = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        touched = stored.select(*columns).join(keys, self.key, "left_semi")
        return latest_per_key(touched, self.key, self.columns)

    def merge(self, changes: DataFrame, batch_id: int | None = None,
              tag: str | None = None, reduced: bool = False) -> str:
        """Append ``changes`` as one delta; compact when enough deltas piled up.

        Returns the delta version.  Merging the same records twice gives the
        same state, so a replayed batch needs no check.  ``reduced`` says the
        changes already hold one latest record per key.
        """
        _, deltas, versions = self._state_parts()
        incoming = changes.select(*self.columns, "_position", "_op")
        if not reduced:
            incoming = latest_per_key(incoming, self.key, self.columns)
        version = deltas.write(incoming, batch_id=batch_id, tag=tag)
        self._parts = None
        if len(versions) + 1 >= self.compact_every:
            self.compact(batch_id, tag)
        return version

    def compact(self, batch_id: int | None = None, tag: str | None = None) -> str | None:
        """Write the folded state (tombstones included) as the new base."""
        stored = self._stored()
        if stored is None:
            return None
        version = self.base.write(stored, batch_id=batch_id, tag=tag)
        self._parts = None
        return version

    def read(self) -> DataFrame:
        """The live rows: latest version per key, deleted keys absent."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"no state under {self.location}")
        return live_rows(stored).select(*self.columns)
