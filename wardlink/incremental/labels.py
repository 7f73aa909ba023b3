"""Incremental updates to outcome labels as admissions arrive, in any order."""

from pyspark.sql import DataFrame, SparkSession

from wardlink.incremental.changes import upsert_and_relabel_admissions, with_last_change
from wardlink.operators.outcomes import LABEL_COLUMNS, label_admissions
from wardlink.sources.bucketed_table import BucketedTable
from wardlink.sources.schemas import STAY_KEY, TABLES
from wardlink.sources.scratch import scratch_scope
from wardlink.sources.tables import conform_to_schema

_LABEL_SCHEMA = {
    "next_hadm_id": "bigint",
    "days_to_next_admission": "bigint",
    **dict.fromkeys(LABEL_COLUMNS, "int"),
    "change_kind": "string",
}


class IncrementalLabelTable:
    """Table with one labelled row per admission, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BucketedTable(
            spark, root, {**TABLES["admissions"], **_LABEL_SCHEMA}, STAY_KEY
        )

    @scratch_scope()
    def merge(
        self,
        batch_id: str,
        admissions: DataFrame,
        patients: DataFrame,
        icustays: DataFrame,
    ) -> None:
        """Label the incoming admissions and update the labels of the stays that precede them."""
        if self.table.has_applied(batch_id):
            return
        upsert_and_relabel_admissions(
            self.table,
            batch_id,
            conform_to_schema(admissions, "admissions"),
            lambda history: label_admissions(patients, history, icustays),
        )

    def read(self) -> DataFrame:
        """Return each admission's labels and its `change_kind` for the latest batch."""
        return with_last_change(self.table).select(
            "hadm_id", "subject_id", *_LABEL_SCHEMA
        )
