"""Match ECGs to cohort stays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.times import parse_strict_timestamp
from wardlink.operators.events import EVENT_TIME
from wardlink.operators.intervals import StayIndex
from wardlink.operators.notes import with_note_text
from wardlink.operators.rollup import Rollup, distinct, collect_non_null
from wardlink.sources.schemas import ECG_AXES, ECG_READINGS, ECG_STATEMENTS, ECG_TIMINGS

ECG_ROLLUP = Rollup(
    modality="ecg",
    order=("ecg_time", "study_id"),
    lists={
        "study_ids": distinct("study_id"),
        "cart_ids": collect_non_null("cart_id"),
        "times": collect_non_null("ecg_time"),
        "waveform_paths": collect_non_null("waveform_path"),
        "note_ids": distinct("note_id"),
        "note_charttimes": distinct("charttime"),
        **{
            f"{name}s": collect_non_null(name)
            for name in ("bandwidth", "filtering", *ECG_TIMINGS)
        },
        **{name: collect_non_null(name) for name in (*ECG_AXES, *ECG_STATEMENTS)},
    },
    counts={"ecg_count": "cart_ids"},
)


def timed_ecgs(ecgs: DataFrame) -> DataFrame:
    """Parse `ecg_time` as a timestamp. Invalid values become null."""
    return ecgs.withColumn("ecg_time", F.expr(EVENT_TIME["ecg"]))


def match_ecgs(
    ecgs: DataFrame, index: StayIndex, stay_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ECG row and containing stay, with `hadm_id` and `stay_columns`."""
    return index.every_containing(timed_ecgs(ecgs), "ecg_time", stay_columns)


def expand_note_links(ecgs: DataFrame) -> DataFrame:
    """Explode each ECG into one row per note link, keeping a single row if it has none.

    The output tables, the rollup lists and `ecg_count` are all defined at this grain.
    """
    return ecgs.selectExpr(
        "* EXCEPT (note_links)", "inline_outer(note_links)"
    ).withColumn("charttime", F.expr(parse_strict_timestamp("charttime")))


def ecg_readings(matched_ecgs: DataFrame) -> DataFrame:
    """Build the output table of machine measurements and statements."""
    return expand_note_links(matched_ecgs).selectExpr(
        "subject_id", "study_id", "cart_id", "ecg_time", *ECG_READINGS, "hadm_id"
    )


def ecg_details(matched_ecgs: DataFrame, linked_notes: DataFrame) -> DataFrame:
    """Build the output table with waveform paths, note links and linked note text."""
    details = expand_note_links(matched_ecgs).selectExpr(
        "subject_id",
        "hadm_id",
        "study_id",
        "cart_id",
        "ecg_time",
        "waveform_path AS ecg_waveform_path_relative",
        "note_id",
        "note_seq",
        "charttime",
        *ECG_READINGS,
    )
    return with_note_text(details, linked_notes, "ecg_note_text")
