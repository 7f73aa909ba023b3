"""Streaming jobs that maintain cohort membership and readmission labels."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlink.incremental.changes import upsert_and_relabel_admissions
from wardlink.operators.cohort import WINDOW_COLUMNS, classes_per_stay, cohort_diagnoses
from wardlink.operators.outcomes import with_readmission
from wardlink.operators.skew import spread_join
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.scratch import materialize
from wardlink.streaming.feeds import UpsertTable


class StreamingCohortStays(UpsertTable):
    """Cohort stays and their diagnosis classes, updated as diagnoses are coded."""

    columns = {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "cohort_rows": "bigint",
        "coarse_classes": "array<string>",
        "main_class": "string",
    }
    keys = ("hadm_id",)

    def start(
        self, diagnoses: DataFrame, admissions: DataFrame, classes: DataFrame
    ) -> StreamingQuery:
        """Start processing the diagnoses stream. `admissions` and `classes` are static DataFrames."""
        matched = spread_join(
            cohort_diagnoses(diagnoses, classes),
            admissions.select(STAY_KEY),
            STAY_KEY,
            "left_semi",
        )
        return self._upsert(classes_per_stay(matched).select(*self.columns))


class StreamingReadmissionLabels(UpsertTable):
    """Readmission labels, recomputed when late admission records arrive.

    The output table also serves as the state. Keeping each patient's history in the state store would
    put all of a placeholder patient's admissions into a single state value.
    """

    columns = {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "next_hadm_id": "bigint",
        "next_admittime": "timestamp_ntz",
        "days_to_next_admission": "bigint",
        "readmission_30d_hosp": "int",
    }
    keys = ("subject_id", "hadm_id")

    def start(self, admissions: DataFrame) -> StreamingQuery:
        """Start labeling the admissions stream."""
        return self._upsert(admissions.select(*WINDOW_COLUMNS))

    def read(self) -> DataFrame:
        """Return each admission with its next admission and readmission label."""
        return super().read().drop("admittime", "dischtime")

    def _merge(self, batch_id: int, batch_df: DataFrame) -> None:
        upsert_and_relabel_admissions(
            self.table, batch_id, materialize(batch_df), with_readmission
        )
