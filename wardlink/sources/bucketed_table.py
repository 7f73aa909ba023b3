"""Upserts into a Parquet table that is hash-partitioned by its lookup column."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.text import string_literal
from wardlink.operators.bloom import BloomFilter
from wardlink.operators.skew import fits_broadcast, spread_join
from wardlink.sources import storage
from wardlink.sources.schemas import Columns, to_ddl
from wardlink.sources.scratch import COMPACT_CODEC, materialize, scratch_scope
from wardlink.sources.tables import empty_table

# Number of buckets for a new table; defaults to two per cluster core. Aim for at most 1 GB per bucket.
BUCKETS_SETTING = "spark.wardlink.tableBuckets"

# Lookups of up to this many ids use a pushed-down filter so Parquet can skip pages; larger lookups use a join.
_MAX_LISTED_IDS = 200

# Copying existing rows without a shuffle adds files to their buckets, so every Nth merge compacts them.
_MERGES_PER_COMPACTION = 8


class _CommitMarker(NamedTuple):
    """Metadata of a committed merge: its number, each bucket's folder, and the batch ids applied so far."""

    buckets: int
    merge_no: int = 0
    folders: Mapping[str, str] = {}
    deliveries: Sequence[str | int] = ()


class BucketedTable:
    """A table hash-bucketed by the first column in `keys`. Reads are plain scans.

    A merge is copy-on-write: it rewrites the affected buckets to a new folder, dropping existing rows with incoming
    keys and adding the incoming rows, then writes the commit marker. Until then readers see the previous snapshot.
    Keys must not be null, and concurrent writers are not supported. For a large table, existing rows that cannot
    match the batch are copied by the tasks that read them, without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, root: str, columns: Columns, keys: Sequence[str]
    ):
        self.spark = spark
        self.root = str(root)
        self.columns = dict(columns)
        self.keys = list(keys)

    def has_applied(self, batch_id: str | int) -> bool:
        """Return whether a named batch has been merged, or a numbered streaming batch was the last one merged."""
        return batch_id in self._marker().deliveries

    def read(self, flag_latest: str | None = None) -> DataFrame:
        """Read all rows. `flag_latest` names an extra column that flags the rows of the latest batch."""
        marker = self._marker()
        flags = (
            [f"_merge_no = {marker.merge_no} AS {flag_latest}"] if flag_latest else []
        )
        return self._scan(marker, marker.folders).selectExpr(*self.columns, *flags)

    def read_matching(
        self, lookup_df: DataFrame, column: str, sieve: BloomFilter | None = None
    ) -> DataFrame:
        """Read the rows whose integer or string id in `column` appears in `lookup_df`.

        Buckets are pruned when `column` is the first key. `sieve`, a Bloom filter of the lookup ids, drops nearly
        all non-matching rows before the shuffle.
        """
        marker = self._marker()
        ids = (
            lookup_df.selectExpr(
                f"CAST({column} AS {self.columns[column]}) AS {column}"
            )
            .dropna()
            .distinct()
        )
        buckets = (
            self._touched(marker, ids)
            if column == self.keys[0] and marker.folders
            else marker.folders
        )
        df = self._scan(marker, buckets).select(*self.columns)
        id_rows = ids.take(_MAX_LISTED_IDS + 1) if buckets else []
        if len(id_rows) > _MAX_LISTED_IDS:
            return spread_join(
                sieve.sift(df) if sieve else df, ids, [column], "left_semi"
            )
        # Parquet checks pages against each equality predicate, but only against the min and max of a long IN list.
        literals = (
            string_literal(value) if isinstance(value, str) else f"{value}L"
            for (value,) in id_rows
        )
        return df.filter(
            " OR ".join(f"{column} = {literal}" for literal in literals) or "false"
        )

    @scratch_scope()
    def apply(
        self, batch_id: str | int, df: DataFrame, removed_keys: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all rows with the same keys, and delete any other keys in `removed_keys`.

        Replaying a batch is a no-op.
        """
        marker = self._marker()
        if batch_id in marker.deliveries:
            return
        merge_no = marker.merge_no + 1
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        df = materialize(
            df.selectExpr(*cast_exprs, f"{merge_no}L AS _merge_no"), compact=True
        )
        keys = df.select(self.keys)
        if removed_keys is not None:
            keys = keys.union(materialize(removed_keys.select(self.keys)))
        affected_buckets = self._touched(marker, keys)
        folder = f"{merge_no:08d}-{uuid.uuid4().hex[:8]}"
        if marker.folders.keys() & affected_buckets:
            existing_df = self._scan(marker, affected_buckets)
            if merge_no % _MERGES_PER_COMPACTION and not fits_broadcast(existing_df):
                bloom = BloomFilter.of(
                    keys.select(
                        *(F.col(key).try_cast(self.columns[key]) for key in self.keys)
                    )
                )
                self._write(
                    bloom.sift_out(existing_df).selectExpr("*", self._bucket(marker)),
                    folder,
                )
                existing_df = bloom.sift(existing_df)
            df = spread_join(
                existing_df, keys.distinct(), self.keys, "left_anti"
            ).union(df)
        self._write(
            df.selectExpr("*", self._bucket(marker)).hint("rebalance", "bucket"), folder
        )

        # A stream replays only its last batch, so earlier numeric batch ids need not be retained.
        batch_ids = [
            *(name for name in marker.deliveries if isinstance(name, str)),
            batch_id,
        ]
        unchanged = {
            name: marker.folders[name]
            for name in marker.folders.keys() - affected_buckets
        }
        written = (
            name
            for name in affected_buckets
            if storage.exists(self.spark, storage.join(self.root, folder, name))
        )
        new_marker = _CommitMarker(
            marker.buckets,
            merge_no,
            unchanged | dict.fromkeys(written, folder),
            batch_ids,
        )
        storage.write_line(
            self.spark, self._marker_path(merge_no), json.dumps(new_marker._asdict())
        )

    def superseded(self) -> list[str]:
        """List the bucket folders replaced by later merges, for a retention job to delete."""
        marker = self._marker()

        def is_superseded(path: str) -> bool:
            *_, folder, bucket = path.split("/")
            return (
                int(folder[:8]) <= marker.merge_no
                and marker.folders.get(bucket) != folder
            )

        paths = storage.glob(
            self.spark, storage.join(storage.literal(self.root), "[0-9]*-*", "bucket=*")
        )
        return list(filter(is_superseded, paths))

    def _write(self, bucketed_df: DataFrame, folder: str) -> None:
        writer = bucketed_df.sortWithinPartitions(
            "bucket", *self.keys
        ).write.partitionBy("bucket")
        writer.parquet(
            storage.join(self.root, folder), mode="append", compression=COMPACT_CODEC
        )

    def _bucket(self, marker: _CommitMarker) -> str:
        return f"pmod(xxhash64({self.keys[0]}), {marker.buckets}) AS bucket"

    def _touched(self, marker: _CommitMarker, df: DataFrame) -> list[str]:
        bucket_ids = (
            df.selectExpr(self._bucket(marker))
            .select(F.collect_set("bucket"))
            .first()[0]
        )
        return [f"bucket={bucket_id}" for bucket_id in bucket_ids]

    def _scan(self, marker: _CommitMarker, buckets: Iterable[str]) -> DataFrame:
        columns = {**self.columns, "_merge_no": "bigint"}
        paths = [
            storage.join(self.root, marker.folders[name], name)
            for name in buckets
            if name in marker.folders
        ]
        if not paths:
            return empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *map(storage.literal, paths)
        )

    def _marker(self) -> _CommitMarker:
        markers = filter(
            None,
            (storage.read_json(self.spark, self._marker_path(slot)) for slot in (0, 1)),
        )
        num_buckets = int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(2 * self.spark.sparkContext.defaultParallelism)
            )
        )
        return _CommitMarker(
            **max(
                markers,
                key=lambda marker: marker["merge_no"],
                default={"buckets": num_buckets},
            )
        )

    def _marker_path(self, merge_no: int) -> str:
        """Return one of two alternating marker paths, so an interrupted write leaves the previous marker intact."""
        return storage.join(self.root, f"_commit-{merge_no % 2}.json")
