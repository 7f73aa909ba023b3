"""The seven stages of the build.

A stage first saves typed tables and then publishes CSV tables from them. Each modality is matched
against the narrow stays table and aggregated per stay, independently of the others; the
roll-ups are then joined to the diagnosis rows once, and all wide tables reuse the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from wardlink.operators.clean import clean_details, clean_labels, compute_retention
from wardlink.operators.cohort import cohort_diagnoses, linkable_stays
from wardlink.operators.cxr import (
    CXR_ROLLUP,
    REPORT_KEY_COLUMNS,
    cxr_metadata,
    cxr_reports,
    match_labelled_images,
    study_visits,
    load_reports_for_visits,
)
from wardlink.operators.ecg import (
    ECG_ROLLUP,
    ecg_details,
    ecg_readings,
    match_ecgs,
    expand_note_links,
)
from wardlink.operators.echo import (
    ECHO_ROLLUP,
    echo_details,
    match_echos,
    join_image_files,
)
from wardlink.operators.intervals import StayIndex
from wardlink.operators.notes import (
    CONTENT_COLUMNS,
    NOTE_ROLLUP,
    assign_notes,
    link_referenced_notes,
    prefilter_referenced_notes,
)
from wardlink.operators.outcomes import (
    ANCHOR_COLUMNS,
    label_admissions,
    label_diagnoses,
)
from wardlink.operators.rollup import attach_rollups
from wardlink.plans.folder import BuildFolder
from wardlink.sources.csv_files import format_for_csv
from wardlink.sources.schemas import MODALITIES, MODALITY_TABLES, TABLES
from wardlink.sources.tables import Sources, empty_table


@dataclass(frozen=True)
class StageContext:
    """State shared by the stages of one run. `max_reports` limits the report table in debug mode."""

    sources: Sources
    folder: BuildFolder
    max_reports: int | None = None

    @cached_property
    def index(self) -> StayIndex:
        """Index of the cohort's stays, used to match events."""
        return StayIndex(self.folder["stays"])

    def notes_named_by(self, studies: DataFrame) -> DataFrame:
        """Return the linked notes referenced by `studies`.

        Reuses the note stage's output if it has run. The result is empty for a site without notes.
        """
        if "note_content" in self.folder:
            return prefilter_referenced_notes(self.folder["note_content"], studies)
        if "notes" in self.sources:
            return link_referenced_notes(self.sources["notes"], studies, self.index)
        return empty_table(self.sources.spark, TABLES["notes"])

    def widened_cohort(self, last_modality: str = MODALITIES[-1]) -> DataFrame:
        """Return the cohort joined with this run's roll-ups through `last_modality`, with lists formatted for CSV.

        Each list is serialized before the join replicates it across all diagnoses of its stay.
        """
        rollup_names = (
            f"{modality}_rollup"
            for modality in MODALITIES[: MODALITIES.index(last_modality) + 1]
        )
        cohort = self.folder["cohort"]
        rollups = [self.folder[name] for name in rollup_names if name in self.folder]
        if "widened_cohort" not in self.folder:
            return attach_rollups(
                cohort, [format_for_csv(rollup) for rollup in rollups]
            )
        columns = dict.fromkeys(
            name for table in (cohort, *rollups) for name in table.columns
        )
        return self.folder["widened_cohort"].selectExpr(*columns)

    def widen_once(self) -> None:
        """Materialize the cohort with all roll-ups, so that each wide table is just a projection of it."""
        self.folder.save("widened_cohort", self.widened_cohort())


@dataclass(frozen=True)
class StageOutput:
    """The tables a stage publishes, keyed by name, and single-row DataFrames of its metrics."""

    tables: Mapping[str, DataFrame]
    counts: Sequence[DataFrame]


class Stage(ABC):
    """One step of the build."""

    name: str
    reads: Sequence[str] = ()
    follows: Sequence[str] = ()
    saves: Sequence[str]
    publishes: Sequence[str]
    # Name of the published wide table, if any: the cohort joined with the roll-ups through this stage.
    widens: str | None = None

    @abstractmethod
    def save(self, ctx: StageContext) -> None:
        """Write the typed tables in `saves` from the sources in `reads` and the upstream stages in `follows`."""

    @abstractmethod
    def publication(self, ctx: StageContext) -> StageOutput:
        """Build the tables in `publishes`, except `widens`, from the saved tables of this and all upstream stages."""


class LabelStage(Stage):
    """Enriches each diagnosis with its title and its admission's outcome labels."""

    name = "labels"
    reads = ("patients", "admissions", "icustays", "diagnoses", "icd_titles")
    saves = ("labels_details",)
    publishes = ("labels", "labels_details")

    def save(self, ctx: StageContext) -> None:
        ctx.folder.save("labels_details", labelled_diagnoses(ctx.sources))

    def publication(self, ctx: StageContext) -> StageOutput:
        details = ctx.folder["labels_details"]
        return StageOutput(
            {"labels": details.drop(*ANCHOR_COLUMNS), "labels_details": details},
            [
                _compute_counts(ctx.sources["admissions"], "loaded"),
                details.selectExpr("count(*) AS diagnosis_rows"),
            ],
        )


class CohortStage(Stage):
    """Filters the labelled diagnoses to those with a coarse class."""

    name = "cohort"
    reads = ("disease_classes",)
    follows = ("labels",)
    saves = ("cohort", "stays")
    publishes = ("cohort",)

    def save(self, ctx: StageContext) -> None:
        details = ctx.folder["labels_details"]
        classes = ctx.sources["disease_classes"]
        self.save_cohort(ctx, cohort_diagnoses(details, classes))

    def save_cohort(self, ctx: StageContext, cohort: DataFrame) -> None:
        """Write the cohort rows and the stays that events will be matched against."""
        ctx.folder.save("stays", linkable_stays(ctx.folder.save("cohort", cohort)))

    def publication(self, ctx: StageContext) -> StageOutput:
        details = ctx.folder["labels_details"]
        cohort = ctx.folder["cohort"]
        return StageOutput(
            {"cohort": cohort},
            [_compute_counts(details, "diagnosis"), _compute_counts(cohort, "cohort")],
        )


class NoteStage(Stage):
    """Assigns notes to stays."""

    name = "note"
    reads = MODALITY_TABLES[name]
    follows = ("cohort",)
    saves = ("note_content", "note_rollup")
    publishes = ("note_content", "with_note")
    widens = "with_note"

    def save(self, ctx: StageContext) -> None:
        linked = assign_notes(ctx.sources["notes"], ctx.index).select(*CONTENT_COLUMNS)
        content = ctx.folder.save("note_content", linked)
        ctx.folder.save("note_rollup", NOTE_ROLLUP.with_lists(content))

    def publication(self, ctx: StageContext) -> StageOutput:
        content = ctx.folder["note_content"]
        return StageOutput(
            {"note_content": content},
            [_compute_match_counts(content, ctx.folder["note_rollup"])],
        )


class CxrStage(Stage):
    """Matches X-ray images to stays and loads their findings and reports."""

    name = "cxr"
    reads = MODALITY_TABLES[name]
    follows = ("cohort",)
    saves = ("cxr_matches", "cxr_rollup")
    publishes = ("cxr_reports", "cxr_metadata", "with_cxr")
    widens = "with_cxr"

    def save(self, ctx: StageContext) -> None:
        images = match_labelled_images(*ctx.sources.require(*self.reads), ctx.index)
        matched = ctx.folder.save("cxr_matches", images)
        ctx.folder.save("cxr_rollup", CXR_ROLLUP.with_lists(matched))

    def publication(self, ctx: StageContext) -> StageOutput:
        matched = ctx.folder["cxr_matches"]
        visits = study_visits(matched)
        visits_to_load = (
            visits
            if ctx.max_reports is None
            else visits.orderBy(*REPORT_KEY_COLUMNS).limit(ctx.max_reports)
        )
        reports = load_reports_for_visits(
            visits_to_load, ctx.sources["cxr_studies"], ctx.sources.report_root
        )
        counts = [
            _compute_match_counts(matched, ctx.folder["cxr_rollup"]),
            visits.selectExpr("count(*) AS matched_studies"),
        ]
        if ctx.sources.report_root:
            counts.append(reports.selectExpr("count(read_error) AS failed_reads"))
        tables = {
            "cxr_reports": cxr_reports(visits_to_load, reports),
            "cxr_metadata": cxr_metadata(matched),
        }
        return StageOutput(tables, counts)


class EcgStage(Stage):
    """Matches ECGs to stays and attaches the text of their linked notes."""

    name = "ecg"
    reads = MODALITY_TABLES[name]
    follows = ("cohort",)
    saves = ("ecg_matches", "ecg_rollup")
    publishes = ("ecg_measurements", "ecg_details", "with_ecg")
    widens = "with_ecg"

    def save(self, ctx: StageContext) -> None:
        matched = ctx.folder.save(
            "ecg_matches", match_ecgs(ctx.sources["ecg_measurements"], ctx.index)
        )
        ctx.folder.save("ecg_rollup", ECG_ROLLUP.with_lists(expand_note_links(matched)))

    def publication(self, ctx: StageContext) -> StageOutput:
        matched = ctx.folder["ecg_matches"]
        tables = {
            "ecg_measurements": ecg_readings(matched),
            "ecg_details": ecg_details(
                matched, ctx.notes_named_by(expand_note_links(matched))
            ),
        }
        return StageOutput(
            tables, [_compute_match_counts(matched, ctx.folder["ecg_rollup"])]
        )


class EchoStage(Stage):
    """Matches echo studies to stays and lists their image files."""

    name = "echo"
    reads = MODALITY_TABLES[name]
    follows = ("cohort",)
    saves = ("echo_matches", "echo_rollup")
    publishes = ("echo_details", "with_all")
    widens = "with_all"

    def save(self, ctx: StageContext) -> None:
        matched = ctx.folder.save(
            "echo_matches", match_echos(ctx.sources["echo_studies"], ctx.index)
        )
        files = join_image_files(matched, ctx.sources["echo_records"])
        ctx.folder.save("echo_rollup", ECHO_ROLLUP.with_lists(files))

    def publication(self, ctx: StageContext) -> StageOutput:
        matched = ctx.folder["echo_matches"]
        records = ctx.sources["echo_records"]
        tables = {
            "echo_details": echo_details(matched, records, ctx.notes_named_by(matched))
        }
        paths = ctx.folder["echo_rollup"].selectExpr(
            "explode(matched_echo_dicom_paths) AS path"
        )
        file_count = paths.selectExpr("count(DISTINCT path) AS distinct_files")
        return StageOutput(
            tables,
            [_compute_match_counts(matched, ctx.folder["echo_rollup"]), file_count],
        )


class CleanStage(Stage):
    """Filters the cohort to rows whose stay has at least one modality."""

    name = "clean"
    follows = ("cohort", *MODALITIES)
    saves = ("clean_labels",)
    publishes = ("clean_labels", "clean_details")

    def save(self, ctx: StageContext) -> None:
        ctx.folder.save("clean_labels", clean_labels(ctx.widened_cohort()))

    def publication(self, ctx: StageContext) -> StageOutput:
        labels = ctx.folder["clean_labels"]
        tables = {
            "clean_labels": labels,
            "clean_details": clean_details(ctx.widened_cohort()),
        }
        return StageOutput(
            tables,
            [
                _compute_counts(labels, "clean"),
                compute_retention(ctx.folder["cohort"], labels),
            ],
        )


LABELS = LabelStage()
COHORT = CohortStage()
CLEAN = CleanStage()
NOTE = NoteStage()
CXR = CxrStage()
ECG = EcgStage()
ECHO = EchoStage()
STAGES = (LABELS, COHORT, NOTE, CXR, ECG, ECHO, CLEAN)


def labelled_diagnoses(
    sources: Sources, diagnoses: DataFrame | None = None
) -> DataFrame:
    """Add titles and admission labels to `diagnoses`, or to all diagnoses if omitted."""
    patients, admissions, icustays, all_diagnoses, titles = sources.require(
        *LabelStage.reads
    )
    labelled_admissions = label_admissions(patients, admissions, icustays)
    return label_diagnoses(
        all_diagnoses if diagnoses is None else diagnoses, titles, labelled_admissions
    )


def build_labelled_cohort(sources: Sources) -> DataFrame:
    """Build the cohort directly from the sources. Classifying first keeps non-cohort diagnoses out of the joins."""
    return labelled_diagnoses(
        sources, cohort_diagnoses(*sources.require("diagnoses", "disease_classes"))
    )


def _compute_match_counts(matched: DataFrame, rollup: DataFrame) -> DataFrame:
    """Count a modality's matched rows, admissions and patients, like `_compute_counts`.

    The roll-up already has one row per admission, so only patient ids are shuffled.
    """
    counts = matched.selectExpr(
        "count(*) AS matched_rows", "count(DISTINCT subject_id) AS matched_patients"
    )
    admission_count = rollup.selectExpr("count(hadm_id) AS matched_admissions")
    return counts.crossJoin(admission_count).select(
        "matched_rows", "matched_admissions", "matched_patients"
    )


def _compute_counts(df: DataFrame, prefix: str) -> DataFrame:
    return df.selectExpr(
        f"count(*) AS {prefix}_rows",
        f"count(DISTINCT hadm_id) AS {prefix}_admissions",
        f"count(DISTINCT subject_id) AS {prefix}_patients",
    )
