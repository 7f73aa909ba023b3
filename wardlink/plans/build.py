"""End-to-end build pipeline, from the raw hospital tables to the 15 published tables."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from wardlink.concurrency import map_concurrently, submit
from wardlink.errors import ConfigurationError
from wardlink.operators.census import summarize_table_counts
from wardlink.operators.clean import clean_details
from wardlink.operators.rollup import attach_rollups
from wardlink.operators.sampling import PatientSample, first_rows_per_group
from wardlink.plans.folder import BuildFolder
from wardlink.plans.stages import CLEAN, STAGES, Stage, StageContext
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import (
    CORE_TABLES,
    MODALITIES,
    MODALITY_TABLES,
    NOTE_FILES,
    TABLES,
)
from wardlink.sources.tables import Sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DebugLimits:
    """Input size limits for debug mode."""

    patients: int = 100
    rows_per_note_file: int = 700_000
    reports: int = 20

    def cap_notes(self, sources: Sources, sample: PatientSample) -> Sources:
        """Limit each note file to its first rows, dropping patient ids above the highest sampled id."""
        if "notes" not in sources:
            return sources
        # Higher ids sort after all sampled rows, so filtering them first does not change which sampled rows are kept.
        notes = sample.up_to_highest(sources["notes"])
        sort_columns = ["subject_id", "note_id", "charttime", "hadm_id", "storetime"]
        return sources.replace(
            notes=first_rows_per_group(
                notes, ["note_file"], sort_columns, self.rows_per_note_file
            )
        )


@dataclass(frozen=True)
class Build:
    """Result of a completed run: the output folder, published table names and per-stage counts."""

    folder: BuildFolder
    published: Sequence[str]
    counts: Mapping[str, Mapping[str, float]]

    @classmethod
    def open(cls, spark: SparkSession, root: str, mode: str = "full") -> Build:
        """Load the completed stages of the latest run in the given mode, without writing anything."""
        folder = BuildFolder(spark, root, mode)
        folder.take_over()
        counts_by_stage = {
            stage: folder.restore(stage.name, published=()) for stage in STAGES
        }
        completed = [
            stage for stage, counts in counts_by_stage.items() if counts is not None
        ]
        published = [name for stage in completed for name in stage.publishes]
        return cls(
            folder,
            published,
            {stage.name: counts_by_stage[stage] for stage in completed},
        )

    @property
    def labels(self) -> DataFrame:
        """The final labels table."""
        return self.folder["clean_labels"]

    @property
    def rollups(self) -> list[DataFrame]:
        """The per-stay rollup (lists, counts and flag) of each linked modality."""
        return [
            self.folder[name]
            for modality in MODALITIES
            if (name := f"{modality}_rollup") in self.folder
        ]

    @property
    def details(self) -> DataFrame:
        """The final details table, with its list columns as typed arrays."""
        return clean_details(attach_rollups(self.folder["cohort"], self.rollups))

    def inventory(self) -> DataFrame:
        """Count the rows, admissions and patients in each published table by reading its files."""
        id_columns = {"subject_id": "bigint", "hadm_id": "bigint"}
        read_ids = partial(self.folder.read_published, columns=id_columns)
        tables = map_concurrently(self.folder.spark, read_ids, self.published)
        return summarize_table_counts(dict(zip(self.published, tables)), "output_name")


def run_build(
    spark: SparkSession,
    input_root: str,
    output_root: str | None,
    mode: str = "full",
    **options,
) -> Build:
    """Build the cohort from the tables or raw data delivery at `input_root`; see `build_cohort`."""
    return build_cohort(open_sources(spark, input_root), output_root, mode, **options)


def build_cohort(
    sources: Sources,
    output_root: str | None,
    mode: str = "full",
    *,
    resume: bool = False,
    stop_after: str = STAGES[-1].name,
    limits: DebugLimits = DebugLimits(),
) -> Build:
    """Run the stages and publish their tables under `output_root`, suffixing each name with the mode.

    Nothing is written if a core source or required column is missing. Modalities that the site
    lacks are skipped. Mode 'debug' runs on a sample bounded by `limits`. With `resume`, the folder's latest
    run is resumed: completed stages are restored from their checkpoints without rereading their sources.
    """
    stage_names = [stage.name for stage in STAGES]
    if stop_after not in stage_names:
        raise ConfigurationError(
            f"Stage must be one of {', '.join(stage_names)}, not '{stop_after}'."
        )
    folder = BuildFolder(sources.spark, output_root, mode)
    resumed_stages = folder.take_over() if resume else None
    planned_stages = resumed_stages or get_runnable_stages(sources)
    stages = [
        stage
        for stage in STAGES[: stage_names.index(stop_after) + 1]
        if stage.name in planned_stages
    ]
    if resumed_stages is None:
        folder.begin(planned_stages)
    return run_stages(create_stage_context(sources, folder, limits), stages)


def create_stage_context(
    sources: Sources, folder: BuildFolder, limits: DebugLimits
) -> StageContext:
    """Create the stage context for a run, applying `limits` to the sources in debug mode."""
    if folder.mode != "debug":
        return StageContext(sources, folder)
    log.warning("This is a trial, cut to %s; mode 'full' builds from all rows.", limits)
    return StageContext(limit_sources(sources, limits), folder, limits.reports)


def run_stages(work: StageContext, stages: Sequence[Stage]) -> Build:
    """Run `stages` from the first one without a checkpoint, truncating the tables of later stages not being rerun.

    Each stage starts as soon as its upstream tables are saved, so the four modalities are matched
    concurrently while earlier stages are still exporting to CSV.
    """
    folder = work.folder
    counts = _restore_completed_stages(folder, stages)
    pending = stages[len(counts) :]
    widening_stages = [
        stage for stage in pending if stage.name in MODALITIES or stage is CLEAN
    ]
    save_futures: dict[str, Future] = {}
    with ThreadPoolExecutor(2 * len(stages) + 1) as pool:
        schedule = partial(submit, folder.spark, pool, _run_after)
        for stage in pending:
            if stage is not CLEAN:
                prerequisites = [
                    save_futures[name] for name in stage.follows if name in save_futures
                ]
                save_futures[stage.name] = schedule(prerequisites, stage.save, work)
        # If a modality fails, this shared join fails too, and earlier stages fall back to joining their own rollups.
        widening = (
            [schedule(list(save_futures.values()), work.widen_once)]
            if len(widening_stages) > 1
            else []
        )
        if CLEAN in pending:
            save_futures[CLEAN.name] = schedule(
                [*save_futures.values(), *widening], CLEAN.save, work
            )
        ordered_saves = list(save_futures.values())
        commit_futures = {
            stage.name: schedule(
                ordered_saves[: i + 1], _commit_stage, work, stage, widening
            )
            for i, stage in enumerate(pending)
        }
        counts.update(
            (name, future.result()) for name, future in commit_futures.items()
        )
    return Build(folder, [name for stage in stages for name in stage.publishes], counts)


def limit_sources(sources: Sources, limits: DebugLimits) -> Sources:
    """Restrict the sources to the full histories of the lowest patient ids and the first rows of each note file."""
    sample = PatientSample(sources["admissions"], limits.patients)
    # ICU stays and echo files are not filtered: they join on admission and study, regardless of their patient id.
    patient_tables = sources.available(
        "patients",
        "admissions",
        "diagnoses",
        "cxr_images",
        "cxr_studies",
        "ecg_measurements",
        "echo_studies",
    )
    sampled_tables = {name: sample.restrict(sources[name]) for name in patient_tables}
    return limits.cap_notes(sources.replace(**sampled_tables), sample)


def select_sources(
    sources: Sources,
    modalities: Sequence[str] = MODALITIES,
    note_files: Sequence[str] | None = None,
) -> Sources:
    """Keep only the given modalities and, if `note_files` is set, only the notes from those files."""
    excluded_tables = (
        name
        for key, tables in MODALITY_TABLES.items()
        if key not in modalities
        for name in tables
    )
    sources = sources.replace(**dict.fromkeys(excluded_tables))
    if note_files is None or "notes" not in sources:
        return sources
    for note_file in NOTE_FILES:
        if note_file not in note_files:
            log.warning(
                "Note file '%s' is missing from this build; going on without it.",
                note_file,
            )
    notes = sources["notes"]
    return sources.replace(notes=notes.filter(notes.note_file.isin(*note_files)))


def get_runnable_stages(sources: Sources) -> list[str]:
    """Return the names of the stages whose sources are available. A modality that is present needs all its tables."""
    available = sources.available(*TABLES)
    sources.require(*CORE_TABLES)
    runnable = []
    for stage in STAGES:
        if stage.name in MODALITIES and stage.reads[0] not in available:
            log.warning(
                "Source '%s' is missing; stage '%s' is skipped.",
                stage.reads[0],
                stage.name,
            )
        else:
            sources.require(*stage.reads)
            runnable.append(stage.name)
    return runnable


def _restore_completed_stages(
    folder: BuildFolder, stages: Sequence[Stage]
) -> dict[str, Mapping[str, float]]:
    """Restore completed stages in order, then invalidate the first incomplete stage and all later ones."""
    counts = {}
    for stage in stages:
        stage_counts = folder.restore(stage.name, stage.publishes)
        if stage_counts is None:
            _invalidate_stages(folder, STAGES[STAGES.index(stage) :], stages)
            break
        log.info("Stage '%s' had finished; its tables are reloaded.", stage.name)
        counts[stage.name] = stage_counts
    return counts


def _invalidate_stages(
    folder: BuildFolder, outdated: Sequence[Stage], scheduled: Sequence[Stage]
) -> None:
    """Invalidate the checkpoints of outdated stages and truncate the tables of those not scheduled to rerun.

    Checkpoints are invalidated first, so an interruption cannot leave a truncated table marked as complete.
    """
    for stage in outdated:
        folder.reopen(stage.name)
    stale = [stage for stage in outdated if stage not in scheduled]
    tasks = [
        partial(folder.retract, name) for stage in stale for name in stage.publishes
    ]
    tasks += [
        partial(folder.retract_saved, name) for stage in stale for name in stage.saves
    ]
    map_concurrently(
        folder.spark,
        operator.call,
        [*tasks, partial(folder.retract_saved, "widened_cohort")],
    )


def _run_after(prerequisites: Sequence[Future], action: Callable, *arguments):
    for prerequisite in prerequisites:
        prerequisite.result()
    return action(*arguments)


def _commit_stage(
    work: StageContext, stage: Stage, widening: Sequence[Future]
) -> dict[str, float]:
    """Publish a stage's tables and collect its counts, writing its checkpoint only after both succeed."""
    folder = work.folder

    def publish_stage_tables() -> list[Row]:
        result = stage.publication(work)
        writes = [
            partial(folder.publish, name, table)
            for name, table in result.tables.items()
        ]
        reads = [counts_df.first for counts_df in result.counts]
        return map_concurrently(folder.spark, operator.call, writes + reads)[
            len(writes) :
        ]

    def publish_widened_cohort() -> None:
        if stage.widens:
            wait(widening)
            folder.publish(stage.widens, work.widened_cohort(stage.name))

    count_rows, _ = map_concurrently(
        folder.spark, operator.call, [publish_stage_tables, publish_widened_cohort]
    )
    counts = {name: value for row in count_rows for name, value in row.asDict().items()}
    folder.record(stage.name, stage.saves, counts)
    log.info("Stage '%s' finished: %s", stage.name, counts)
    return counts


def multimodal_cohort(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the full build and return its final labels: one row per cohort diagnosis with a linked event."""
    return run_build(spark, data_dir, output_root).labels


def multimodal_cohort_sample(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run a debug build on 100 patients and return the size of each published table."""
    return run_build(spark, data_dir, output_root, "debug").inventory()


def clean_dataset_partial(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the final labels from discharge notes and ECGs only, as a site without imaging would."""
    sources = select_sources(
        open_sources(spark, data_dir), ("note", "ecg"), ("discharge",)
    )
    return build_cohort(sources, output_root).labels
