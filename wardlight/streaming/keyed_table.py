"""A merge-on-read Parquet table with upserts and deletes by key, at a cost proportional to the micro-batch size.

Corrections span years of data, so rewriting the affected files would rewrite nearly all of them on every
batch. Each batch therefore writes only a delta segment. Recent segments are periodically compacted into one,
and merged into the snapshot only once they are comparable in size. Large segments are range-partitioned by
period and key hash, so a lookup reads only the partitions that can contain its keys.

Segment names encode their batch range, so replaying a batch after a restart is idempotent.
Nothing is overwritten; segments older than the latest snapshot can be expired.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight import folders
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import long_array, find_range_index
from wardlight.scratch import Stored, materialize, store

# Batch ID for data loaded before the stream starts.
INITIAL_BATCH_ID = -1

# An older segment is compacted with the newer ones if it has at most this many times their total row count.
_COMPACTION_RATIO = 4


def build_clustering_key(
    columns: Sequence[str], period: Column | None = None
) -> Column:
    """Build a numeric key that clusters rows by `period`, then by a hash of `columns`."""
    key_hash = F.pmod(F.xxhash64(*columns), F.lit(1 << 30))
    return (
        key_hash
        if period is None
        else F.coalesce(period, F.lit(0)).cast("long") * (1 << 30) + key_hash
    )


class _Segment(NamedTuple):
    """A directory with the net result of `batches` batches ending at `last_batch`. Snapshots span all prior batches."""

    last_batch: int
    batches: int
    is_snapshot: bool
    rows: int
    path: str


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table defined by the DDL string `schema`, with `keys` as its primary key.

    Tables used for lookups need a clustering key, `place`, built by `build_clustering_key` from the lookup columns.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    place: Column | None = None
    batches_per_fold: int = 50
    slice_rows: int = 1_000_000

    def is_started(self) -> bool:
        return bool(self._parts())

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as a full snapshot of the table as of this batch."""
        self._write(store(df), INITIAL_BATCH_ID, batch_id)

    def merge(self, changes: DataFrame | Stored, batch_id: int) -> None:
        """Upsert `changes` (one row per key), deleting keys where the optional `deleted` column is true."""
        changes = changes if isinstance(changes, Stored) else store(changes)
        is_deleted = (
            F.col("deleted") if "deleted" in changes.frame.columns else F.lit(False)
        )
        prior_segments = self._parts(before=batch_id)
        if not prior_segments:
            self._write(
                changes.derive(changes.frame.filter(~is_deleted).drop("deleted")),
                INITIAL_BATCH_ID,
                batch_id,
            )
            return
        delta = changes.frame.withColumns(
            {"deleted": is_deleted, "batch_id": F.lit(batch_id).cast("long")}
        )
        new_segment = self._write(changes.derive(delta), batch_id, batch_id)
        if len(prior_segments) >= self.batches_per_fold:
            self._fold([new_segment, *prior_segments])

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ID `before`.

        If given, `matching` filters the result with a semi join on its columns, which are some or all of the keys.
        """
        return self._resolve(self._parts(before), matching)

    def _resolve(
        self, segments: Sequence[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema).limit(0)
        lookup_keys = None if matching is None else store(matching)
        snapshot = self._scan(segments[-1:], self.schema, lookup_keys)
        if len(segments) == 1:
            return snapshot
        latest = materialize(self._latest_changes(segments[:-1], lookup_keys))
        unchanged = join_lookup(
            snapshot, latest.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            latest.filter(~F.col("deleted")).drop("deleted", "batch_id")
        )

    def _latest_changes(
        self, segments: Sequence[_Segment], lookup_keys: Stored | None = None
    ) -> DataFrame:
        changes = self._scan(
            segments, f"{self.schema}, deleted boolean, batch_id bigint", lookup_keys
        )
        latest = F.max_by(F.struct(*changes.columns), "batch_id")
        return (
            changes.groupBy(*self.keys).agg(latest.alias("latest")).select("latest.*")
        )

    def _scan(
        self, segments: Sequence[_Segment], schema: str, lookup_keys: Stored | None
    ) -> DataFrame:
        paths = [
            path for segment in segments for path in self._slices(segment, lookup_keys)
        ]
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return (
            df
            if lookup_keys is None
            else join_lookup(df, lookup_keys, lookup_keys.frame.columns, "left_semi")
        )

    def _slices(self, segment: _Segment, lookup_keys: Stored | None) -> list[str]:
        """Return the paths in `segment` that may contain `lookup_keys`. Partitions are named by their lower bound."""
        names = (
            []
            if lookup_keys is None
            else folders.list_child_names(self.spark, segment.path)
        )
        lower_bounds = sorted(
            int(name.removeprefix("_from="))
            for name in names
            if name.startswith("_from=")
        )
        if not lower_bounds:
            return [segment.path]
        partition_indices = (
            lookup_keys.frame.select(find_range_index(self.place, lower_bounds))
            .distinct()
            .collect()
        )
        return [
            f"{segment.path}/_from={lower_bounds[index]}"
            for (index,) in partition_indices
        ]

    def _write(self, stored: Stored, first_batch: int, last_batch: int) -> _Segment:
        num_batches = last_batch - first_batch + 1
        kind = "snapshot" if first_batch == INITIAL_BATCH_ID else "changes"
        segment = self._part(
            f"{last_batch - INITIAL_BATCH_ID:012d}-{kind}-{num_batches}-{stored.rows}-{uuid.uuid4().hex}"
        )
        writer = stored.frame.write
        num_partitions = -(-stored.rows // self.slice_rows)
        if self.place is not None and num_partitions > 1:
            clustering_keys = stored.frame.select(self.place.alias("place"))
            quantiles = clustering_keys.approxQuantile(
                "place",
                [i / num_partitions for i in range(num_partitions)],
                0.25 / num_partitions,
            )
            lower_bounds = sorted(set(map(int, quantiles))) or [0]
            partitioned = stored.frame.withColumn(
                "_from",
                long_array(lower_bounds)[find_range_index(self.place, lower_bounds)],
            )
            writer = partitioned.hint("rebalance", "_from").write.partitionBy("_from")
        writer.parquet(segment.path)
        return segment

    def _fold(self, segments: Sequence[_Segment]) -> None:
        to_compact = list(segments[:2])
        for segment in segments[2:]:
            if segment.rows > _COMPACTION_RATIO * sum(
                newer.rows for newer in to_compact
            ):
                break
            to_compact.append(segment)
        newest, oldest = to_compact[0], to_compact[-1]
        compacted = (
            self._resolve(to_compact)
            if oldest.is_snapshot
            else self._latest_changes(to_compact)
        )
        self._write(
            store(compacted), oldest.last_batch - oldest.batches + 1, newest.last_batch
        )

    def _parts(self, before: int | None = None) -> list[_Segment]:
        """List the committed segments that make up the table, from the newest delta back to the snapshot."""
        segments = []
        for segment in sorted(
            map(self._part, folders.list_child_names(self.spark, self.folder)),
            reverse=True,
        ):
            if (before is None or segment.last_batch < before) and folders.is_complete(
                self.spark, segment.path
            ):
                segments.append(segment)
                before = segment.last_batch - segment.batches + 1
        return segments

    def _part(self, name: str) -> _Segment:
        batch_offset, kind, num_batches, num_rows, _ = name.split("-")
        return _Segment(
            int(batch_offset) + INITIAL_BATCH_ID,
            int(num_batches),
            kind == "snapshot",
            int(num_rows),
            f"{self.folder}/{name}",
        )
