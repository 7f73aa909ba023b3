"""Incremental updates to per-stay link counts as late-arriving diagnoses add stays to the cohort."""

from pyspark.sql import DataFrame, SparkSession

from wardlink.incremental.changes import detect_changed_rows, with_last_change
from wardlink.operators.cohort import WINDOW_COLUMNS, cohort_stays
from wardlink.operators.events import with_link_counts
from wardlink.operators.intervals import StayIndex
from wardlink.operators.sampling import filter_by_patients
from wardlink.sources.bucketed_table import BucketedTable
from wardlink.sources.schemas import MODALITIES, MODALITY_TABLES, STAY_KEY, TABLES
from wardlink.sources.scratch import materialize, scratch_scope
from wardlink.sources.tables import Sources

_WINDOW_SCHEMA = {name: TABLES["admissions"][name] for name in WINDOW_COLUMNS}
_LINK_COUNT_SCHEMA = {f"{modality}_rows": "bigint" for modality in MODALITIES}


class IncrementalLinkCountTable:
    """Table of link counts by modality, with one row per cohort stay, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BucketedTable(
            spark,
            root,
            {**_WINDOW_SCHEMA, **_LINK_COUNT_SCHEMA, "change_kind": "string"},
            STAY_KEY,
        )

    @scratch_scope()
    def merge(self, batch_id: str, diagnoses: DataFrame, sources: Sources) -> None:
        """Add stays that the incoming diagnoses qualify for the cohort; `sources` provides the other tables.

        Notes can be reassigned from an existing stay to a new one, so all of that patient's stays are
        relinked. Patients with no new stays are skipped.
        """
        if self.table.has_applied(batch_id):
            return
        qualifying_stays = materialize(
            cohort_stays(sources.replace(diagnoses=diagnoses)).select(*WINDOW_COLUMNS)
        )
        new_stays = materialize(
            qualifying_stays.join(
                self.table.read_matching(qualifying_stays, "hadm_id"),
                "hadm_id",
                "left_anti",
            )
        )
        existing_stays = self.table.read_matching(new_stays, "subject_id")

        event_table_names = [tables[0] for tables in MODALITY_TABLES.values()]
        patient_events = {
            name: filter_by_patients(sources[name], new_stays)
            for name in event_table_names
        }
        index = StayIndex.of(
            existing_stays.select(*WINDOW_COLUMNS).unionByName(new_stays)
        )
        link_counts = with_link_counts(sources.replace(**patient_events), index).select(
            *_WINDOW_SCHEMA, *_LINK_COUNT_SCHEMA
        )
        self.table.apply(
            batch_id, detect_changed_rows(link_counts, existing_stays, self.table.keys)
        )

    def read(self) -> DataFrame:
        """Return each stay's link counts and its `change_kind` for the latest batch."""
        return with_last_change(self.table).drop("admittime", "dischtime")
