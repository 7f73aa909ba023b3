"""Match chest X-rays to cohort stays."""

from pyspark.sql import DataFrame

from wardlink.operators.bloom import prefilter_by_keys
from wardlink.operators.events import EVENT_TIME
from wardlink.operators.intervals import StayIndex
from wardlink.operators.rollup import Rollup, distinct, collect_non_null
from wardlink.operators.skew import fits_broadcast, spread_join
from wardlink.sources.report_tree import attach_report_text
from wardlink.sources.schemas import FINDINGS, STUDY_KEY

REPORT_KEY_COLUMNS = ("subject_id", "hadm_id", "study_id", "cxr_time")

CXR_ROLLUP = Rollup(
    modality="cxr",
    order=("cxr_time", "study_id", "dicom_id"),
    lists={
        "study_ids": distinct("study_id"),
        "dicom_ids": collect_non_null("dicom_id"),
        "times": collect_non_null("cxr_time"),
        "positions": collect_non_null("view_position"),
        "image_paths": collect_non_null("image_path"),
        "report_paths": collect_non_null("report_path"),
        **{finding: collect_non_null(finding) for finding in FINDINGS},
    },
    counts={"cxr_image_count": "dicom_ids", "cxr_study_count": "study_ids"},
)


def match_images(images: DataFrame, index: StayIndex) -> DataFrame:
    """Return one row per image and containing stay, with `cxr_time` and the stay's `hadm_id`."""
    timestamped = images.selectExpr(
        "* EXCEPT (study_date, study_time)", f"{EVENT_TIME['cxr']} AS cxr_time"
    )
    return index.every_containing(timestamped, "cxr_time")


def match_labelled_images(
    images: DataFrame, studies: DataFrame, index: StayIndex
) -> DataFrame:
    """Match images to stays and add their study's `report_path` and findings (null if the study is missing)."""
    labels = studies.drop("report_file")
    return spread_join(
        match_images(images, index), labels, STUDY_KEY, "left", like=images
    )


def cxr_metadata(labelled_images: DataFrame) -> DataFrame:
    """Build the output table of matched images and their findings."""
    return labelled_images.selectExpr(
        "subject_id",
        "hadm_id",
        "study_id",
        "dicom_id",
        "cxr_time",
        "view_position",
        "image_path AS cxr_image_path_relative",
        *FINDINGS,
    )


def study_visits(matched_images: DataFrame) -> DataFrame:
    """Return the distinct (stay, study, time) combinations, each of which needs one report."""
    return matched_images.select(*REPORT_KEY_COLUMNS).distinct()


def load_reports_for_visits(
    visits: DataFrame, studies: DataFrame, report_root: str | None
) -> DataFrame:
    """Load reports for the studies in `visits` using `attach_report_text`. No other files are opened."""
    study_keys = visits.select(*STUDY_KEY).distinct()
    studies = studies.select(*STUDY_KEY, "report_path", "report_file")
    if report_root is None and not fits_broadcast(studies):
        studies = prefilter_by_keys(studies, study_keys)
    return attach_report_text(
        studies.join(study_keys, STUDY_KEY, "left_semi"), report_root
    )


def cxr_reports(visits: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the output table of reports from `load_reports_for_visits`. Unreadable reports have null text."""
    return spread_join(visits, reports, STUDY_KEY, "left").selectExpr(
        *REPORT_KEY_COLUMNS, "report_text", "report_path AS cxr_report_path"
    )
