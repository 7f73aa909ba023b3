"""Streaming ECG aggregation, sessionization and pairing with chest X-rays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlink.functions.measures import HEART_RATE
from wardlink.functions.times import days_between, time_bucket
from wardlink.incremental.changes import detect_changed_rows
from wardlink.operators.ecg import match_ecgs, timed_ecgs
from wardlink.operators.events import EVENT_TIME
from wardlink.operators.intervals import StayIndex, sessionize_intervals
from wardlink.sources.scratch import materialize
from wardlink.streaming.feeds import AppendOnlyTable, UpsertTable


class StreamingEcgStayDays(UpsertTable):
    """ECG count and heart rate range for each 24-hour period of each cohort stay."""

    columns = {
        "hadm_id": "bigint",
        "stay_day": "int",
        "ecg_studies": "bigint",
        "min_heart_rate": "double",
        "max_heart_rate": "double",
    }
    keys = ("hadm_id", "stay_day")

    def start(self, ecgs: DataFrame, index: StayIndex) -> StreamingQuery:
        """Start aggregating ECGs. Linking precedes deduplication, so state holds only cohort IDs."""
        return self._upsert(
            match_ecgs(ecgs, index, ["admittime"])
            .selectExpr(
                "hadm_id",
                "study_id",
                f"CAST({days_between('admittime', 'ecg_time')} AS int) AS stay_day",
                f"{HEART_RATE} AS heart_rate",
            )
            .dropDuplicates(["hadm_id", "study_id"])
            .groupBy(*self.keys)
            .agg(
                F.expr("count(*) AS ecg_studies"),
                F.expr("min(heart_rate) AS min_heart_rate"),
                F.expr("max(heart_rate) AS max_heart_rate"),
            )
        )


class StreamingEcgSeries(UpsertTable):
    """Each patient's ECGs, sessionized into series of closely spaced studies.

    A late ECG can extend a series or merge two at any time, which a watermarked session window
    does not support. The table therefore stores every series, including single ECGs. Each new ECG
    is treated as a singleton series and merged with the patient's existing series.
    """

    columns = {
        "subject_id": "bigint",
        "series_start": "timestamp_ntz",
        "series_end": "timestamp_ntz",
        "ecg_studies": "bigint",
        "first_study_id": "bigint",
    }
    keys = ("subject_id", "series_start")
    max_gap_minutes = 60

    def start(self, ecgs: DataFrame) -> StreamingQuery:
        """Start sessionizing the ECG stream."""
        timestamped_ecgs = timed_ecgs(ecgs).filter("ecg_time IS NOT NULL")
        singleton_series = timestamped_ecgs.selectExpr(
            "subject_id",
            "ecg_time AS series_start",
            "ecg_time AS series_end",
            "1L AS ecg_studies",
            "study_id AS first_study_id",
        )
        return self._upsert(singleton_series.dropDuplicates(["first_study_id"]))

    def read(self) -> DataFrame:
        """Return the series with at least two ECGs."""
        return super().read().filter("ecg_studies >= 2")

    def _merge(self, batch_id: int, batch_df: DataFrame) -> None:
        singleton_series = materialize(batch_df)
        existing_series = materialize(
            self.table.read_matching(singleton_series, "subject_id")
        )
        intervals = existing_series.unionByName(singleton_series)
        series = materialize(
            sessionize_intervals(
                intervals,
                "series_start",
                "series_end",
                "first_study_id",
                self.max_gap_minutes,
            )
            .groupBy("subject_id", "run_no")
            .agg(
                F.expr("min(series_start) AS series_start"),
                F.expr("max(series_end) AS series_end"),
                F.expr("sum(ecg_studies) AS ecg_studies"),
                F.expr(
                    "min(struct(series_start, first_study_id)).first_study_id AS first_study_id"
                ),
            )
            .drop("run_no")
        )
        stale_series = existing_series.join(series, list(self.keys), "left_anti")
        self.table.apply(
            batch_id,
            detect_changed_rows(series, existing_series, self.keys),
            removed_keys=stale_series,
        )


class StreamingCxrEcgPairs(AppendOnlyTable):
    """Pairs of a patient's X-ray images and ECGs within `max_minutes_apart`, regardless of arrival delay."""

    columns = {
        "dicom_id": "string",
        "ecg_study_id": "bigint",
        "subject_id": "bigint",
        "cxr_study_id": "bigint",
        "cxr_time": "timestamp_ntz",
        "ecg_time": "timestamp_ntz",
    }
    max_minutes_apart = 60
    placeholder_salts = 16

    def start(
        self, images: DataFrame, ecgs: DataFrame, placeholder_ids: Sequence[int] = ()
    ) -> StreamingQuery:
        """Start a stream-stream join on patient and time bucket, which keeps per-key state small.

        For patients in `placeholder_ids`, ECGs are salted and images are replicated to every salt value.
        The salted join keys are part of the state, so every restart must use the same patient IDs.
        """
        num_salts = F.when(
            F.col("subject_id").isin(*placeholder_ids), self.placeholder_salts
        ).otherwise(1)
        tolerance = f"INTERVAL {self.max_minutes_apart} MINUTES"

        def to_bucket(time_expr: str) -> str:
            return time_bucket(time_expr, 2 * 60 * self.max_minutes_apart)

        candidate_buckets = f"sequence({to_bucket(f'cxr_time - {tolerance}')}, {to_bucket(f'cxr_time + {tolerance}')})"
        distinct_images = (
            images.selectExpr(
                "dicom_id", "subject_id", "study_id", f"{EVENT_TIME['cxr']} AS cxr_time"
            )
            .filter("cxr_time IS NOT NULL")
            .dropDuplicates(["dicom_id"])
            .selectExpr(
                "*", "study_id AS cxr_study_id", f"explode({candidate_buckets}) AS cell"
            )
            .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        )
        distinct_ecgs = (
            timed_ecgs(ecgs)
            .filter("ecg_time IS NOT NULL")
            .selectExpr(
                "study_id AS ecg_study_id",
                "subject_id",
                "ecg_time",
                f"{to_bucket('ecg_time')} AS cell",
            )
            .dropDuplicates(["ecg_study_id"])
            .withColumn("salt", F.pmod(F.hash("ecg_study_id"), num_salts))
        )
        pairs = distinct_images.join(distinct_ecgs, ["subject_id", "cell", "salt"])
        return self._append(pairs.filter(f"abs(ecg_time - cxr_time) <= {tolerance}"))
