"""Load the hospital tables from a delivery directory of 18 CSV files and a tree of report files.

CSV is slow to parse and does not support pruning, so each dataset is parsed once and materialized as
Parquet for downstream stages.
"""

import logging
import posixpath
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink.errors import MissingInputError
from wardlink.functions.times import parse_strict_timestamp
from wardlink.operators.skew import spread_join
from wardlink.sources import storage
from wardlink.sources.csv_files import read_csv
from wardlink.sources.schemas import (
    CORE_TABLES,
    ECG_READINGS,
    FINDINGS,
    NOTE_FILES,
    TABLES,
    Columns,
    get_table_columns,
)
from wardlink.sources.scratch import materialize
from wardlink.sources.tables import Sources, empty_table, write_table

log = logging.getLogger(__name__)

# Glob pattern for each dataset, relative to the delivery root. A match may be a file or a directory of
# part files, plain or gzipped. The core directories may be nested one level down, in a release directory.
LAYOUT = {
    "patients": "{hosp,*/hosp}/patients.csv*",
    "admissions": "{hosp,*/hosp}/admissions.csv*",
    "diagnoses": "{hosp,*/hosp}/diagnoses_icd.csv*",
    "icd_titles": "{hosp,*/hosp}/d_icd_diagnoses.csv*",
    "icustays": "{icu,*/icu}/icustays.csv*",
    "coarse": "classes/*coarse*.csv",
    "fine": "classes/*fine*.csv",
    "radiology": "note/radiology.csv*",
    "discharge": "note/discharge.csv*",
    "cxr_images": "cxr/*metadata.csv*",
    "cxr_findings": "cxr/*chexpert.csv*",
    "cxr_studies": "cxr/cxr-study-list.csv*",
    "cxr_files": "cxr/cxr-record-list.csv*",
    "ecg_measurements": "ecg/machine_measurements.csv*",
    "ecg_files": "ecg/record_list.csv*",
    "ecg_note_links": "ecg/waveform_note_links.csv*",
    "echo_studies": "echo/echo-study-list.csv*",
    "echo_records": "echo/echo-record-list.csv*",
}
REPORT_FOLDER = "cxr"

# These datasets contain only IDs and file paths, so uncompressed files can be split without a multiline check.
_PATH_LISTS = ("cxr_studies", "cxr_files", "ecg_files", "echo_records")
_TIERS = ("coarse", "fine")
_STUDY_KEY_COLUMNS = {"subject_id": "bigint", "study_id": "bigint"}


def open_delivery(
    spark: SparkSession,
    root: str,
    layout: Mapping[str, str] = LAYOUT,
    disease_classes: DataFrame | None = None,
    required: Sequence[str] = CORE_TABLES,
) -> Sources:
    """Open the tables of a CSV delivery, failing fast if a `required` core table is missing.

    `disease_classes` overrides the two disease class files, for sites that do not provide their own.
    """
    reader = _DeliveryReader(spark, root, layout)
    required_tiers = _TIERS if disease_classes is None else ()
    for table in required:
        for name in required_tiers if table == "disease_classes" else [table]:
            reader.locate(name)
    sources = Sources(spark, reader.load, str(root), storage.join(root, REPORT_FOLDER))
    return (
        sources
        if disease_classes is None
        else sources.replace(disease_classes=disease_classes)
    )


def read_note_files(spark: SparkSession, patterns: Mapping[str, str]) -> DataFrame:
    """Read and union the note sources, recording each row's source in `note_file`.

    Missing sources are skipped with a warning, since few sites provide every note type.
    """
    dfs = []
    for note_file, pattern in patterns.items():
        if not storage.glob(spark, pattern):
            log.warning(
                "Note file '%s' is missing at %s; going on without it.",
                note_file,
                pattern,
            )
            continue
        notes = read_csv(
            spark, pattern, get_table_columns("notes", without=("note_file",))
        )
        dfs.append(notes.withColumn("note_file", F.lit(note_file)))
    return reduce(DataFrame.unionByName, dfs, empty_table(spark, TABLES["notes"]))


def read_class_files(
    spark: SparkSession, paths_by_tier: Mapping[str, str]
) -> DataFrame:
    """Read each tier's disease classes from a file, or from part files in name order. Earlier rows take precedence."""
    columns = get_table_columns("disease_classes", without=("line_no", "tier"))
    # Each file is read sequentially by a single task, so these IDs preserve its row order.
    sort_key = F.struct(F.input_file_name(), F.monotonically_increasing_id())
    tier_dfs = [
        read_csv(spark, path, columns, in_order=True).withColumns(
            {"tier": F.lit(tier), "place": sort_key}
        )
        for tier, path in paths_by_tier.items()
    ]
    line_no = F.row_number().over(Window.orderBy("tier", "place")).cast("bigint")
    classes = reduce(DataFrame.unionByName, tier_dfs).withColumn("line_no", line_no)
    return classes.select(*TABLES["disease_classes"])


def read_class_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the disease classes from a standalone directory that uses the same file names as a delivery."""
    return _DeliveryReader(
        spark, folder, {tier: posixpath.basename(LAYOUT[tier]) for tier in _TIERS}
    ).load("disease_classes")


def load_note_files(
    spark: SparkSession, patterns: Mapping[str, str], output_root: str | None = None
) -> DataFrame:
    """Load the note sources into the typed `notes` table used by downstream stages."""
    return write_table(read_note_files(spark, patterns), output_root, "notes")


def load_ecg_files(
    spark: SparkSession, patterns: Sequence[str], output_root: str | None = None
) -> DataFrame:
    """Load ECG machine exports, in any column order, into one table with parsed timestamps."""
    readings = _read_ecg_files(spark, patterns).selectExpr(
        "subject_id",
        "study_id",
        "cart_id",
        f"{parse_strict_timestamp('ecg_time')} AS ecg_time",
        *ECG_READINGS,
    )
    return write_table(readings, output_root, "ecg_readings")


def _read_ecg_files(spark: SparkSession, patterns: str | Sequence[str]) -> DataFrame:
    columns = get_table_columns(
        "ecg_measurements", without=("waveform_path", "note_links")
    )
    return read_csv(spark, patterns, columns)


def _materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize with the compact codec, since these copies of the full delivery persist until the application ends."""
    return materialize(df, compact=True)


class _DeliveryReader:
    """Builds each hospital table from its source CSV datasets."""

    def __init__(self, spark: SparkSession, root: str, layout: Mapping[str, str]):
        self.spark = spark
        self.patterns = {
            name: storage.join(storage.literal(root), pattern)
            for name, pattern in layout.items()
        }

    def load(self, table: str) -> DataFrame | None:
        """Load a table joined with its auxiliary datasets, or return None if its modality was not delivered."""
        if table in self.patterns and not storage.glob(
            self.spark, self.patterns[table]
        ):
            return None
        loaders = {
            "disease_classes": self._disease_classes,
            "notes": self._notes,
            "cxr_images": self._cxr_images,
            "cxr_studies": self._cxr_studies,
            "ecg_measurements": self._ecg_measurements,
        }
        return (
            loaders[table]()
            if table in loaders
            else _materialize_parsed(self._read(table, TABLES[table]))
        )

    def locate(self, name: str) -> str:
        """Return a dataset's glob-escaped path. Exactly one match is required, to avoid duplicate rows."""
        matches = storage.glob(self.spark, self.patterns[name])
        if len(matches) != 1:
            raise MissingInputError(
                f"The delivery needs exactly one '{name}' list at {self.patterns[name]}; "
                f"found {', '.join(matches) or 'none'}."
            )
        return storage.literal(matches[0])

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return read_csv(
            self.spark, self.locate(name), columns, multiline=name not in _PATH_LISTS
        )

    def _disease_classes(self) -> DataFrame:
        return _materialize_parsed(
            read_class_files(self.spark, {tier: self.locate(tier) for tier in _TIERS})
        )

    def _notes(self) -> DataFrame:
        patterns = {name: self.patterns[name] for name in NOTE_FILES}
        resolved_paths = {
            name: self.locate(name)
            for name in NOTE_FILES
            if storage.glob(self.spark, patterns[name])
        }
        return _materialize_parsed(
            read_note_files(self.spark, patterns | resolved_paths)
        )

    def _cxr_images(self) -> DataFrame:
        images = self._read(
            "cxr_images", get_table_columns("cxr_images", without=("image_path",))
        )
        files = self._read("cxr_files", {"dicom_id": "string", "path": "string"})
        paths = files.withColumnRenamed("path", "image_path")
        # Matching scans the images three times, so materialize the join to avoid recomputing it.
        return _materialize_parsed(
            spread_join(
                _materialize_parsed(images),
                _materialize_parsed(paths),
                ["dicom_id"],
                "left",
            )
        )

    def _cxr_studies(self) -> DataFrame:
        reports = self._read("cxr_studies", {**_STUDY_KEY_COLUMNS, "path": "string"})
        findings = self._read(
            "cxr_findings", {**_STUDY_KEY_COLUMNS, **dict.fromkeys(FINDINGS, "int")}
        )
        paths = reports.withColumnRenamed("path", "report_path")
        return _materialize_parsed(paths.join(findings, [*_STUDY_KEY_COLUMNS], "full"))

    def _ecg_measurements(self) -> DataFrame:
        files = self._read("ecg_files", {**_STUDY_KEY_COLUMNS, "path": "string"})
        link_columns = {
            "note_id": "string",
            "note_seq": "bigint",
            "charttime": "string",
        }
        links = (
            self._read("ecg_note_links", {**_STUDY_KEY_COLUMNS, **link_columns})
            .groupBy(*_STUDY_KEY_COLUMNS)
            .agg(
                F.sort_array(F.collect_list(F.struct(*link_columns))).alias(
                    "note_links"
                )
            )
        )
        study_metadata = files.withColumnRenamed("path", "waveform_path").join(
            links, [*_STUDY_KEY_COLUMNS], "full"
        )
        readings = _read_ecg_files(self.spark, self.locate("ecg_measurements"))
        return spread_join(
            _materialize_parsed(readings),
            _materialize_parsed(study_metadata),
            [*_STUDY_KEY_COLUMNS],
            "left",
        )
