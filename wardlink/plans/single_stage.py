"""Standalone jobs for each stage. Each publishes its tables, logs its counts and returns its main table.

Run in order with the same `output_root` and `mode`, the jobs produce the same output as a build in that mode. Each
reads the saved upstream tables and only its own sources, and truncates the downstream tables. The other mode's
output is neither read nor modified. Modalities are optional; the cohort stage is required, and it needs the label
stage or a label file. Without an output root, a job's upstream dependencies are computed first but not published.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlink.concurrency import map_concurrently
from wardlink.errors import ConfigurationError, MissingInputError
from wardlink.operators.rollup import attach_rollups
from wardlink.operators.sampling import PatientSample
from wardlink.plans.build import (
    Build,
    DebugLimits,
    create_stage_context,
    run_stages,
    get_runnable_stages,
    select_sources,
)
from wardlink.plans.folder import BuildFolder
from wardlink.plans.stages import (
    CLEAN,
    COHORT,
    CXR,
    ECG,
    ECHO,
    LABELS,
    NOTE,
    STAGES,
    Stage,
    StageContext,
    build_labelled_cohort,
)
from wardlink.sources import storage
from wardlink.sources.inputs import open_sources
from wardlink.sources.label_file import read_label_file
from wardlink.sources.schemas import CORE_TABLES
from wardlink.sources.tables import Sources


def outcome_labels(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Return every diagnosis with its title and its admission's mortality and readmission labels."""
    return _run_stage_from_dir(spark, data_dir, output_root, LABELS, mode)[
        "labels_details"
    ]


def disease_cohort(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
    label_file: str | None = None,
) -> DataFrame:
    """Return the labelled diagnoses that have a coarse class, with their coarse and fine classes; see `run_stage`."""
    return _run_stage_from_dir(
        spark, data_dir, output_root, COHORT, mode, label_file=label_file
    )["cohort"]


def link_notes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Return the cohort with the ids, types, times and count of each stay's notes."""
    return _run_link_stage(spark, data_dir, output_root, NOTE, mode)


def link_cxr(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Return the cohort with each stay's X-ray studies, images, paths and findings."""
    return _run_link_stage(spark, data_dir, output_root, CXR, mode)


def link_ecg(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Return the cohort with each stay's ECG measurements, statements, waveform paths and note links."""
    return _run_link_stage(spark, data_dir, output_root, ECG, mode)


def link_echo(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Return the cohort with each stay's echo studies, their notes and their image files."""
    return _run_link_stage(spark, data_dir, output_root, ECHO, mode)


def clean_cohort(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Return the final labels: the cohort rows whose stay has at least one of the modalities linked so far."""
    return _run_stage_from_dir(spark, data_dir, output_root, CLEAN, mode)[
        "clean_labels"
    ]


def run_stage(
    sources: Sources,
    output_root: str | None,
    stage: Stage,
    mode: str = "full",
    *,
    label_file: str | None = None,
    limits: DebugLimits = DebugLimits(),
) -> Build:
    """Run one stage. Nothing is written if a source, a required column or an upstream table is missing.

    The cohort stage reads `label_file` if given, falling back to the label stage's output and then to a
    `labels_details_<mode>.csv.gz` placed in the output root. From that stage on, the patients, admissions, ICU stays,
    diagnoses and titles are not required. In debug mode the label stage samples the patients, the note stage limits
    the note files and the X-ray stage limits the reports.
    """
    if label_file is not None and stage is not COHORT:
        raise ConfigurationError(
            f"Only the cohort stage starts from a label file, not '{stage.name}'."
        )
    folder = BuildFolder(sources.spark, output_root, mode)
    if stage is LABELS or not (output_root or label_file):
        sources.require(
            *dict.fromkeys(
                stage.reads if stage is LABELS else (*CORE_TABLES, *stage.reads)
            )
        )
        folder.begin([])
        ctx = create_stage_context(
            select_sources(sources, ()) if stage in (LABELS, COHORT) else sources,
            folder,
            limits,
        )
        _compute_upstream_stages(ctx, stage)
    elif stage is COHORT:
        sources.require(*stage.reads)
        _load_labels(folder, label_file)
        ctx = StageContext(sources, folder)
    else:
        _restore_upstream_stages(folder, stage)
        sources.require(*stage.reads)
        # Only the stages that match notes or include their text depend on the debug sample of the sources.
        if (
            mode == "debug"
            and stage in (NOTE, ECG, ECHO)
            and "note_content" not in folder
        ):
            sources = limits.cap_notes(sources, PatientSample(folder["stays"]))
        ctx = StageContext(sources, folder, limits.reports if mode == "debug" else None)
    folder.reopen(stage.name)
    return run_stages(ctx, [stage])


def _run_link_stage(
    spark: SparkSession, data_dir: str, output_root: str | None, stage: Stage, mode: str
) -> DataFrame:
    folder = _run_stage_from_dir(spark, data_dir, output_root, stage, mode)
    return attach_rollups(folder["cohort"], [folder[f"{stage.name}_rollup"]])


def _run_stage_from_dir(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    stage: Stage,
    mode: str,
    **options,
) -> BuildFolder:
    return run_stage(
        open_sources(spark, data_dir, required=()), root, stage, mode, **options
    ).folder


def _load_labels(folder: BuildFolder, label_file: str | None) -> None:
    """Restore the label stage's output, or start a new run from a label file.

    Loading a file writes no stage record, so the next cohort job reads whichever file is present at that time.
    """
    if label_file is None:
        folder.take_over()
        if folder.restore(LABELS.name, LABELS.publishes) is not None:
            return
        label_file = folder.published_path("labels_details")
    if not storage.exists(folder.spark, label_file):
        raise MissingInputError(
            f"The label file {label_file} is missing; put it there or run stage 'labels' first."
        )
    details = read_label_file(folder.spark, label_file)
    folder.begin([])
    folder.save("labels_details", details)


def _restore_upstream_stages(folder: BuildFolder, stage: Stage) -> None:
    folder.take_over()
    for upstream in STAGES[STAGES.index(COHORT) : STAGES.index(stage)]:
        if (
            folder.restore(upstream.name, upstream.publishes) is None
            and upstream is COHORT
        ):
            raise MissingInputError(
                f"The {folder.mode} mode's table 'cohort' is missing from {folder.root}; run stage 'cohort' first."
            )


def _compute_upstream_stages(ctx: StageContext, stage: Stage) -> None:
    if stage is COHORT:
        LABELS.save(ctx)
    elif stage is not LABELS:
        COHORT.save_cohort(ctx, build_labelled_cohort(ctx.sources))
    if stage is CLEAN:
        runnable = get_runnable_stages(ctx.sources)
        modalities = [
            modality for modality in (NOTE, CXR, ECG, ECHO) if modality.name in runnable
        ]
        map_concurrently(
            ctx.sources.spark, lambda modality: modality.save(ctx), modalities
        )
