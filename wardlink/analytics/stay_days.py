"""Daily event counts and latest measurements for each hospital stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.measures import HEART_RATE
from wardlink.operators.cohort import index_cohort
from wardlink.operators.events import to_events
from wardlink.operators.intervals import (
    USABLE_WINDOW,
    StayIndex,
    count_contained_events,
)
from wardlink.operators.skew import spread_join
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import FINDINGS, STUDY_KEY
from wardlink.sources.tables import Sources

_STUDY_COUNTS = {"cxr": "day_images", "ecg": "day_ecgs", "echo": "day_echos"}
_DAY_KEY = ["hadm_id", "stay_day", "subject_id"]


def stay_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cohort stay and 24-hour period, with distinct event counts and forward-filled values.

    The latest valid heart rate and the latest X-ray findings are forward-filled, each with the day it was recorded,
    and are null until first observed. Timestamp ties go to the higher study id. Events are linked by time only.

    Uses a single sweep over each patient's studies to avoid joining a study to every stay that contains it.
    """
    sources = open_sources(spark, data_dir)
    index = index_cohort(sources)
    modality_filters = {key: f"modality = '{key}'" for key in _STUDY_COUNTS}
    daily_studies = count_contained_events(
        _build_daily_windows(index),
        _get_distinct_studies(sources),
        modality_filters,
        by=[*_DAY_KEY, "admitted"],
        latest=["beat", "image"],
    )

    def build_forward_fill_exprs(
        event: str, field: str, value_alias: str, day_alias: str
    ) -> list[str]:
        exprs = {
            value_alias: f"{event}.{field}",
            day_alias: _stay_day(f"{event}.event_time"),
        }
        return [
            f"if({event}.event_time >= admitted, {expr}, NULL) AS {alias}"
            for alias, expr in exprs.items()
        ]

    return daily_studies.join(
        _aggregate_daily_notes(sources, index), _DAY_KEY, "left"
    ).selectExpr(
        *_DAY_KEY,
        "coalesce(day_notes, 0) AS day_notes",
        *(f"{key}_rows AS {name}" for key, name in _STUDY_COUNTS.items()),
        *build_forward_fill_exprs("beat", "rate", "heart_rate", "heart_rate_day"),
        *build_forward_fill_exprs("image", "findings", "cxr_findings", "cxr_day"),
    )


def _build_daily_windows(index: StayIndex) -> DataFrame:
    """Explode each stay into one window per day; `admitted` is the start of the stay."""
    start = "admitted + stay_day * INTERVAL 1 DAY"
    end = f"if(stay_day = {_stay_day('dischtime')}, dischtime, {start} + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)"
    return (
        index.stays.filter(USABLE_WINDOW)
        .withColumnRenamed("admittime", "admitted")
        .selectExpr("*", f"explode(sequence(0, {_stay_day('dischtime')})) AS stay_day")
        .selectExpr(
            *_DAY_KEY, "admitted", f"{start} AS admittime", f"{end} AS dischtime"
        )
    )


def _get_distinct_studies(sources: Sources) -> DataFrame:
    """Return distinct image, ECG and echo events, with valid heart rates in `beat` and findings in `image`."""
    images, labels, ecgs, echos = sources.require(
        "cxr_images", "cxr_studies", "ecg_measurements", "echo_studies"
    )
    positive_findings = ", ".join(
        f"if({finding} = 1, '{finding}', NULL)" for finding in FINDINGS
    )
    images = spread_join(
        images, labels.select(*STUDY_KEY, *FINDINGS), STUDY_KEY, "left"
    )
    images = to_events(
        images,
        "cxr",
        ["study_id", f"array_compact(array({positive_findings})) AS findings"],
    )
    return (
        to_events(ecgs, "ecg", ["study_id", f"{HEART_RATE} AS rate"])
        .unionByName(images, allowMissingColumns=True)
        .unionByName(to_events(echos, "echo"), allowMissingColumns=True)
        .distinct()
        .selectExpr(
            "*",
            "nvl2(rate, struct(event_time, study_id, rate), NULL) AS beat",
            "nvl2(findings, struct(event_time, study_id, findings), NULL) AS image",
        )
    )


def _aggregate_daily_notes(sources: Sources, index: StayIndex) -> DataFrame:
    notes_with_stays = index.first_containing(
        to_events(sources["notes"], "note"), "event_time"
    )
    return (
        notes_with_stays.withColumnsRenamed(
            {"containing_hadm_id": "hadm_id", "containing_admittime": "admitted"}
        )
        .filter("hadm_id IS NOT NULL")
        .withColumn("stay_day", F.expr(_stay_day("event_time")))
        .groupBy(_DAY_KEY)
        .agg(F.count_distinct("event_id").alias("day_notes"))
    )


def _stay_day(time: str) -> str:
    return f"extract(DAY FROM {time} - admitted)"
