"""A log-structured table for streaming sinks, whose write cost depends on the batch rather than the table's history.

Rows are partitioned by a hash of their key and, optionally, by event-time period. A batch adds one *layer* of Parquet
files to each partition that it has rows for. Different layers may hold partial results for the same key; ``combine``
merges them on read and whenever ``FAN_IN`` layers of the same tier in a partition are compacted. As a result, a row is
rewritten a logarithmic number of times, and executors keep no state.

A batch is committed once its manifest, which lists the live layers, is written. Adding it again is a no-op. Superseded
and uncommitted layers are not cleaned up. Assumes a single writer at a time.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.sources.storage import list_child_names, exists, read_json, write_json

# Both settings are fixed by a table's first batch. The default bucket count scales with the cluster's cores.
BUCKETS_SETTING = "spark.chartloom.streamBuckets"
PERIOD_DAYS_SETTING = "spark.chartloom.streamPeriodDays"
DEFAULT_PERIOD_DAYS = 128

FAN_IN = 8

_PARTITION = "partition"
_CORES_PER_PERIOD_BUCKET = 16


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table at ``folder``, partitioned by a hash of the ``hashed`` columns and by period of ``day`` (epoch days).

    ``combine`` must give the same result regardless of how the rows are split into batches.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    hashed: Sequence[str]
    day: Column | None = None
    combine: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df`` as a batch. Its rows must already be combined, and batch IDs must be consecutive from 0."""
        if exists(self.spark, self._manifest_path(batch_id)):
            return
        manifest = self._manifest(before=batch_id)
        layers = manifest["layers"]
        to_compact = defaultdict(list)
        for partition in self._add_layer(df, manifest, batch_id, 1):
            # Tiered compaction: layers hold 1, FAN_IN, FAN_IN**2, ... batches, and a full tier merges into the next.
            total_batches, size = sum(count for _, count in layers[partition]), 1
            while total_batches % (size * FAN_IN) == 0:
                size *= FAN_IN
            if size > 1:
                to_compact[size].append(partition)
        for size, partitions in to_compact.items():
            lower_tiers_df = self._load(
                (p, name)
                for p in partitions
                for name, count in layers[p]
                if count < size
            )
            for partition in partitions:
                layers[partition] = [
                    (name, count) for name, count in layers[partition] if count >= size
                ]
            self._add_layer(self.combine(lower_tiers_df), manifest, batch_id, size)
        write_json(self.spark, self._manifest_path(batch_id), manifest)

    def read(
        self,
        before: int | None = None,
        near: DataFrame | None = None,
        within_days: int = 0,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``.

        If ``near`` is given, prune to the partitions that cover its rows' keys within ``within_days`` of their day.
        """
        manifest = self._manifest(before)
        layers = manifest["layers"]
        if near is not None and layers:
            # Collects at most one value per period and bucket.
            partitions = (
                near.select(F.explode(self._partitions(manifest, within_days)))
                .distinct()
                .collect()
            )
            layers = {
                partition: layers[partition]
                for (partition,) in partitions
                if partition in layers
            }
        single_layer_df = self._load(
            (p, name)
            for p, entries in layers.items()
            if len(entries) == 1
            for name, _ in entries
        )
        to_merge = [
            (p, name)
            for p, entries in layers.items()
            if len(entries) > 1
            for name, _ in entries
        ]
        return (
            single_layer_df.unionByName(self.combine(self._load(to_merge)))
            if to_merge
            else single_layer_df
        )

    def batches(self) -> int:
        """Return the number of committed batches."""
        return sum(
            name.endswith(".json")
            for name in list_child_names(self.spark, f"{self.folder}/manifests")
        )

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.folder}/manifests/{batch_id:012d}.json"

    def _manifest(self, before: int | None) -> dict:
        before = self.batches() if before is None else before
        if before > 0:
            return read_json(self.spark, self._manifest_path(before - 1))
        cores = self.spark.sparkContext.defaultParallelism
        default_buckets = (
            cores if self.day is None else math.ceil(cores / _CORES_PER_PERIOD_BUCKET)
        )
        return {
            "buckets": int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets))),
            "period_days": int(
                self.spark.conf.get(PERIOD_DAYS_SETTING, str(DEFAULT_PERIOD_DAYS))
            ),
            "layers": {},
        }

    def _partitions(self, manifest: dict, within_days: int = 0) -> Column:
        """Return an array of the ``<period>_<bucket>`` partition names within ``within_days`` of each row."""
        bucket = F.pmod(F.xxhash64(*self.hashed), F.lit(manifest["buckets"]))
        if self.day is None:
            return F.array(F.concat(F.lit("all_"), bucket))
        first, last = (
            F.floor((self.day + offset) / manifest["period_days"])
            for offset in (-within_days, within_days)
        )
        return F.transform(
            F.sequence(first, last), lambda period: F.concat(period, F.lit("_"), bucket)
        )

    def _add_layer(
        self, df: DataFrame, manifest: dict, batch_id: int, num_batches: int
    ) -> list[str]:
        """Write a layer covering ``num_batches`` batches, register it in ``manifest`` and return its partitions."""
        name = f"{batch_id}-{num_batches}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/layers/{name}"
        # Rebalancing, unlike repartitioning, lets Spark split a partition skewed by a hot key.
        rebalanced = df.withColumn(_PARTITION, self._partitions(manifest)[0]).hint(
            "rebalance", _PARTITION
        )
        rebalanced.sortWithinPartitions(_PARTITION, *self.hashed).write.parquet(
            path, partitionBy=_PARTITION
        )
        written = [
            child.partition("=")[2]
            for child in list_child_names(self.spark, path)
            if child.startswith(_PARTITION)
        ]
        for partition in written:
            manifest["layers"].setdefault(partition, []).append((name, num_batches))
        return written

    def _load(self, layers: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [
            f"{self.folder}/layers/{name}/{_PARTITION}={partition}"
            for partition, name in layers
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)
