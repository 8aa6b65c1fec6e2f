"""Versioned Parquet tables whose previous version stays readable during a write and for a retention period after.

Data is written to unused numbered directories (slots) and committed by renaming a small manifest into place.
A failed write therefore leaves the table unchanged, and a new version can be derived from the previous one.
A retired slot is reused only after its retention period expires. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.reshape import create_empty_df
from clickmill.operators.skew import split_by_possible_match
from clickmill.schema import column_names
from clickmill.sources import filesystem, parquet

# How long a version stays readable after it has been replaced.
RETENTION = timedelta(hours=1)

# Default partition count for tables with one row per user. Large partitions are written as multiple files.
USER_PARTITIONS = 16


@dataclass
class Manifest:
    """Tracks each partition's active slots, oldest first, and the times at which its other slots were retired."""

    version: int = 0
    parted_by: str | None = None
    current: dict[str, list[int]] = field(default_factory=dict)
    retired: dict[str, dict[str, float]] = field(default_factory=dict)

    def free_slot(self, partition: str, retention: timedelta) -> int:
        """Return the lowest slot number that is neither active nor within its retention period."""
        cutoff = time.time() - retention.total_seconds()
        retained = {
            int(slot)
            for slot, retired_at in self.retired.get(partition, {}).items()
            if retired_at > cutoff
        }
        return next(
            slot
            for slot in count(1)
            if slot not in retained and slot not in self.current.get(partition, ())
        )

    def retire(self, partition: str) -> None:
        """Mark all active slots of a partition as retired."""
        for slot in self.current.pop(partition, ()):
            self.retired.setdefault(partition, {})[str(slot)] = time.time()


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: str
    retention: timedelta = field(default=RETENTION, kw_only=True)

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._manifest().version

    def _manifest(self) -> Manifest:
        return Manifest(
            **json.loads(
                filesystem.read_text(self.spark, f"{self.path}/manifest.json") or "{}"
            )
        )

    def _commit(
        self, manifest: Manifest, written_slots: dict[str, int], replaced: Iterable[str]
    ) -> None:
        for partition in replaced:
            manifest.retire(partition)
        for partition, slot in written_slots.items():
            manifest.current.setdefault(partition, []).append(slot)
        manifest.version += 1
        filesystem.write_text(
            self.spark, f"{self.path}/manifest.json", json.dumps(asdict(manifest))
        )


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten on every write."""

    def folder(self) -> str:
        """Return the current snapshot's directory, or a placeholder that never holds data if there is no snapshot."""
        (slot,) = self._manifest().current.get("", [0])
        return f"{self.path}/slot={slot}"

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if nothing has been written yet."""
        if not self.version():
            return create_empty_df(self.spark, self.schema)
        return parquet.read(self.spark, self.folder(), self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it back."""
        manifest = self._manifest()
        slot = manifest.free_slot("", self.retention)
        parquet.overwrite_writer(df.select(*column_names(self.schema))).parquet(
            f"{self.path}/slot={slot}"
        )
        self._commit(manifest, {"": slot}, [""])
        return self.read()


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null ``key``, where an upsert writes only the changed rows.

    ``parted_by`` is a SQL expression over the key with bounded cardinality, such as :func:`hash_partition_expr`.
    An upsert adds a delta layer, sorted by key, to each affected partition, and reads return the latest row per
    key. A partition that already has ``max_layers`` layers is compacted into a single layer.
    """

    key: Sequence[str]
    parted_by: str
    max_layers: int = 8

    def parts(self) -> list[str]:
        """Return the ``parted_by`` values of the non-empty partitions."""
        return list(self._manifest().current)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to ``partitions``. Pruned directories are never listed."""
        layers = self._layers(self.parts() if partitions is None else partitions)
        columns = column_names(self.schema)
        base_df = self._read_folders([paths[0] for paths in layers])
        delta_paths = [path for paths in layers for path in paths[1:]]
        if not delta_paths:
            return base_df.select(*columns)
        delta_df = self._read_folders(delta_paths)
        return (
            base_df.join(delta_df, list(self.key), "left_anti")
            .select(*columns)
            .union(self._newest(delta_df))
        )

    def candidates_for(self, df: DataFrame) -> DataFrame:
        """Return all current rows whose key appears in ``df``, plus a few false positives.

        Only these candidates are shuffled. ``df`` should be materialized.
        """
        existing_df = self._read_folders(
            [path for paths in self._layers(self._parts_of(df)) for path in paths]
        )
        return self._newest(split_by_possible_match(existing_df, df, self.key)[0])

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key. ``df`` should be materialized."""
        manifest = self._manifest()
        partitions = self._parts_of(df)
        to_compact = [
            part
            for part in partitions
            if len(manifest.current.get(part, ())) >= self.max_layers
        ]
        unchanged_df = self.read(to_compact).join(df, list(self.key), "left_anti")
        self._write(
            manifest,
            unchanged_df.unionByName(df.select(*unchanged_df.columns)),
            partitions,
            replaced=to_compact,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which should be materialized."""
        manifest = self._manifest()
        self._write(manifest, df, self._parts_of(df), replaced=list(manifest.current))

    def _manifest(self) -> Manifest:
        manifest = super()._manifest()
        if manifest.version and manifest.parted_by != self.parted_by:
            raise ValueError(
                f"The table {self.path} is parted by {manifest.parted_by}, not by {self.parted_by}."
            )
        manifest.parted_by = self.parted_by
        return manifest

    def _parts_of(self, df: DataFrame) -> list[str]:
        return [
            part
            for (part,) in df.selectExpr(f"string({self.parted_by})")
            .distinct()
            .collect()
        ]

    def _layers(self, partitions: Iterable[str]) -> list[list[str]]:
        slots = self._manifest().current
        return [
            [f"{self.path}/part=p{part}/slot={slot}" for slot in slots[part]]
            for part in slots.keys() & partitions
        ]

    def _read_folders(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, written_in int, part string, slot int"
        return (
            parquet.read(self.spark, self.path, schema, paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = column_names(self.schema)
        latest_values = [
            F.max_by(name, "written_in").alias(name)
            for name in columns
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(*latest_values).select(*columns)

    def _write(
        self,
        manifest: Manifest,
        df: DataFrame,
        partitions: list[str],
        replaced: list[str],
    ) -> None:
        slots = {part: manifest.free_slot(part, self.retention) for part in partitions}
        if slots:
            partition_value = F.expr(f"string({self.parted_by})")
            output_df = df.select(
                *column_names(self.schema),
                F.lit(manifest.version + 1).alias("written_in"),
                F.concat(F.lit("p"), partition_value).alias("part"),
                F.map_from_arrays(F.lit(list(slots)), F.lit(list(slots.values())))[
                    partition_value
                ].alias("slot"),
            )
            sorted_df = parquet.gathered_by(output_df, "part").sortWithinPartitions(
                "part", "slot", *self.key
            )
            parquet.replacing_partitions(sorted_df, "part", "slot").parquet(self.path)
        self._commit(manifest, slots, replaced)


def hash_partition_expr(key_columns: Sequence[str], num_partitions: int) -> str:
    """Return a SQL expression that hashes keys evenly into a fixed number of partitions."""
    return f"pmod(xxhash64({', '.join(key_columns)}), {num_partitions})"
