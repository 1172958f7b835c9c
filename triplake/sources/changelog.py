"""Versioned keyed storage whose upsert cost scales with the change size, not the history."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from triplake.sources import files
from triplake.sources.staging import archive_previous_attempt

_MIN_BUCKETS = 8
# With n keys per bucket, about exp(-n) of the buckets can be pruned: under 1% at this threshold.
_FULL_SCAN_KEYS_PER_BUCKET = 5


@dataclass
class _VersionManifest:
    """A version's schema and the data folders of each bucket."""

    schema: dict[str, Any]
    parts: list[list[str]]


class Changelog:
    """A keyed dataset with versions numbered from 0. Each version stores only its changed rows.

    Rows are bucketed by a hash of the first key, so a lookup reads only the buckets of the
    requested keys. A bucket with more than `fold_after` folders is compacted into one,
    independently of the others. Version 0 fixes the bucket count, `parts` (default: one per core).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        parts: int | None = None,
        fold_after: int = 16,
    ) -> None:
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.parts = parts or max(_MIN_BUCKETS, spark.sparkContext.defaultParallelism)
        self.fold_after = fold_after

    def publish(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Write the next version, or rewrite the latest, and return its changed rows as stored."""
        df = changes_df.withColumn("_version", lit(version))
        buckets = (
            self._contents(version - 1).parts
            if version
            else [[] for _ in range(self.parts)]
        )
        manifest = _VersionManifest(df.schema.jsonValue(), buckets)

        archive_previous_attempt(self.spark, self.location, f"version={version}")
        written = self._write(df, f"version={version}/changed", len(buckets))
        for bucket, folder in written.items():
            buckets[bucket].append(folder)
        if to_compact := [
            bucket for bucket in written if len(buckets[bucket]) > self.fold_after
        ]:
            latest_df = self._newest(self._read_parts(manifest, to_compact))
            latest_df = latest_df.withColumn("_version", lit(version))
            compacted = self._write(
                latest_df, f"version={version}/folded", len(buckets)
            )
            for bucket, folder in compacted.items():
                buckets[bucket] = [folder]
        files.create_json(self.spark, self._contents_file(version), asdict(manifest))
        return self._read(manifest, written.values()).drop("_version")

    def read(self, version: int) -> DataFrame:
        """Return the latest row for each key as of `version`."""
        manifest = self._contents(version)
        return self._newest(self._read_parts(manifest, range(len(manifest.parts))))

    def look_up(
        self, keys_df: DataFrame, version: int, key_count: int = 0
    ) -> DataFrame:
        """Return a version's rows matching `keys_df` on the first key and any other keys it has.

        `key_count` is the number of distinct first-key values, if known. A large key set touches
        nearly every bucket, so the bucket pruning pass is skipped. It does not affect the result.
        """
        manifest = self._contents(version)
        buckets = range(len(manifest.parts))
        if key_count < _FULL_SCAN_KEYS_PER_BUCKET * len(buckets):
            (buckets,) = keys_df.agg(collect_set(self._part(len(buckets)))).first()
        keys = [key for key in self.keys if key in keys_df.columns]
        return self._newest(
            self._read_parts(manifest, buckets).join(keys_df, keys, "left_semi")
        )

    def _part(self, parts: int) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(parts))

    def _write(self, df: DataFrame, folder: str, parts: int) -> dict[int, str]:
        location = f"{self.location}/{folder}"
        bucketed_df = df.withColumn("part", self._part(parts)).hint("rebalance", "part")
        bucketed_df.write.partitionBy("part").parquet(location)
        names = (
            name
            for name in files.list_folder(self.spark, location)
            if name.startswith("part=")
        )
        return {int(name.removeprefix("part=")): f"{folder}/{name}" for name in names}

    def _read_parts(
        self, manifest: _VersionManifest, parts: Iterable[int]
    ) -> DataFrame:
        return self._read(
            manifest, (folder for part in parts for folder in manifest.parts[part])
        )

    def _read(self, manifest: _VersionManifest, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*(f"{self.location}/{folder}" for folder in folders))

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*df.drop(*self.keys, "_version").columns)
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, "_version").alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*")

    def _contents(self, version: int) -> _VersionManifest:
        return _VersionManifest(
            **files.read_json(self.spark, self._contents_file(version))
        )

    def _contents_file(self, version: int) -> str:
        return f"{self.location}/version={version}/changed/_contents.json"
