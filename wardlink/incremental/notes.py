"""Incremental upserts that keep the latest version of each note from batches of new and amended notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.times import parse_strict_timestamp
from wardlink.operators.bloom import BloomFilter
from wardlink.sources import storage
from wardlink.sources.bucketed_table import BucketedTable
from wardlink.sources.schemas import TABLES
from wardlink.sources.scratch import materialize, scratch_scope
from wardlink.sources.tables import conform_to_schema

_NOTE_SCHEMA = {
    "note_id": "string",
    "subject_id": "bigint",
    "hadm_id": "bigint",
    "charttime": "timestamp_ntz",
    "stored_at": "timestamp_ntz",
    "text": "string",
}

# Note versions are ranked by these columns, nulls lowest. They define a total order, so the result does
# not depend on how rows are split into batches or on the order in which batches arrive.
_VERSION_ORDER = ("stored_at", "text", "charttime", "hadm_id", "subject_id")


class LatestNotesTable:
    """Table with one row per note id, stored under `root`, plus a quarantine table for rows with a null id."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BucketedTable(
            spark, storage.join(root, "notes"), _NOTE_SCHEMA, ["note_id"]
        )
        self.quarantine = BucketedTable(
            spark,
            storage.join(root, "quarantine"),
            {"delivery": "string", **TABLES["notes"]},
            ["delivery"],
        )

    @scratch_scope()
    def merge(self, batch_id: str, notes: DataFrame) -> None:
        """Upsert incoming notes that are new or rank above the stored version. Replays are idempotent."""
        notes = conform_to_schema(notes, "notes")
        notes_without_id = notes.filter("note_id IS NULL").withColumn(
            "delivery", F.lit(batch_id)
        )
        self.quarantine.apply(batch_id, notes_without_id)

        valid_notes = notes.filter("note_id IS NOT NULL").selectExpr(
            "*", f"{parse_strict_timestamp('storetime')} AS stored_at"
        )
        existing = self.table.read_matching(valid_notes, "note_id")
        # Most notes appear once and are new or newer than the stored row, so only read and compare text for conflicts.
        batch_stats = valid_notes.groupBy("note_id").agg(
            F.max("stored_at").alias("delivered_at"), F.count("*").alias("versions")
        )
        version_stats = batch_stats.join(
            existing.selectExpr("note_id", "stored_at", "true AS is_stored"),
            "note_id",
            "left",
        )
        has_conflict = "versions > 1 OR is_stored AND (delivered_at IS NULL OR delivered_at <= stored_at)"
        conflict_ids = materialize(version_stats.filter(has_conflict).select("note_id"))
        bloom_filter = BloomFilter.of(conflict_ids)
        existing_versions = self.table.read_matching(
            conflict_ids, "note_id", bloom_filter
        )

        version_struct = f"struct({', '.join(_VERSION_ORDER)})"
        resolved_notes = (
            bloom_filter.sift(valid_notes)
            .groupBy("note_id")
            .agg(F.expr(f"max({version_struct}) AS delivered"))
            .join(
                existing_versions.selectExpr("note_id", f"{version_struct} AS rival"),
                "note_id",
                "left",
            )
            .filter("rival IS NULL OR delivered > rival")
        )
        conflict_free_notes = bloom_filter.sift_out(valid_notes).select(*_NOTE_SCHEMA)
        self.table.apply(
            batch_id,
            conflict_free_notes.unionByName(
                resolved_notes.select("note_id", "delivered.*")
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest version of each note."""
        return self.table.read()
