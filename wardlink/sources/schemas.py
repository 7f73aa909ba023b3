"""Schemas of the twelve hospital tables."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The 14 chest X-ray finding labels: 1 present, 0 absent, -1 uncertain, null not mentioned.
FINDINGS = (
    "atelectasis",
    "cardiomegaly",
    "consolidation",
    "edema",
    "enlarged_cardiomediastinum",
    "fracture",
    "lung_lesion",
    "lung_opacity",
    "no_finding",
    "pleural_effusion",
    "pleural_other",
    "pneumonia",
    "pneumothorax",
    "support_devices",
)

# ECG machine output columns: statement lines, wave timings in milliseconds and axes in degrees.
ECG_STATEMENTS = tuple(f"report_{i}" for i in range(18))
ECG_TIMINGS = ("rr_interval", "p_onset", "p_end", "qrs_onset", "qrs_end", "t_end")
ECG_AXES = ("p_axis", "qrs_axis", "t_axis")
ECG_MEASURES = ECG_TIMINGS + ECG_AXES
ECG_READINGS = (*ECG_STATEMENTS, "bandwidth", "filtering", *ECG_MEASURES)

NOTE_FILES = ("radiology", "discharge")

# Join keys for admissions, studies and diagnosis codes.
STAY_KEY = ["subject_id", "hadm_id"]
STUDY_KEY = ["subject_id", "study_id"]
CODE_KEY = ["icd_code", "icd_version"]

TABLES: Mapping[str, Columns] = {
    "patients": {
        "subject_id": "bigint",
        "gender": "string",
        "anchor_age": "int",
        "dod": "timestamp_ntz",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "deathtime": "timestamp_ntz",
        "admission_type": "string",
        "hospital_expire_flag": "int",
    },
    "icustays": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "intime": "timestamp_ntz",
    },
    "diagnoses": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "seq_num": "bigint",
        "icd_code": "string",
        "icd_version": "bigint",
    },
    "icd_titles": {
        "icd_code": "string",
        "icd_version": "bigint",
        "long_title": "string",
    },
    "disease_classes": {
        "line_no": "bigint",
        "tier": "string",
        "internal_code": "string",
        "icd9_code": "string",
        "icd10_code": "string",
        "english_name": "string",
    },
    "notes": {
        "note_id": "string",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "note_file": "string",
        "note_type": "string",
        "note_seq": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "string",
        "text": "string",
    },
    "cxr_images": {
        "dicom_id": "string",
        "subject_id": "bigint",
        "study_id": "bigint",
        "study_date": "string",
        "study_time": "string",
        "view_position": "string",
        "image_path": "string",
    },
    "cxr_studies": {
        "study_id": "bigint",
        "subject_id": "bigint",
        "report_path": "string",
        "report_file": "binary",
        **dict.fromkeys(FINDINGS, "int"),
    },
    "ecg_measurements": {
        "study_id": "bigint",
        "subject_id": "bigint",
        "cart_id": "bigint",
        "ecg_time": "string",
        **dict.fromkeys(ECG_STATEMENTS, "string"),
        "bandwidth": "string",
        "filtering": "string",
        **dict.fromkeys(ECG_MEASURES, "bigint"),
        "waveform_path": "string",
        "note_links": "array<struct<note_id:string,note_seq:bigint,charttime:string>>",
    },
    "echo_studies": {
        "study_id": "bigint",
        "subject_id": "bigint",
        "study_datetime": "string",
        "note_id": "string",
        "note_charttime": "string",
    },
    "echo_records": {
        "study_id": "bigint",
        "subject_id": "bigint",
        "dicom_filepath": "string",
    },
}

# These columns are filled with nulls when missing from a source.
OPTIONAL_COLUMNS = frozenset(
    {"gender", "anchor_age", "admission_type", "english_name", "report_file", *FINDINGS}
)

# Tables required to build a cohort.
CORE_TABLES = (
    "patients",
    "admissions",
    "icustays",
    "diagnoses",
    "icd_titles",
    "disease_classes",
)

# Tables for each modality. The first is the event table; any others hold event metadata.
MODALITY_TABLES = {
    "note": ("notes",),
    "cxr": ("cxr_images", "cxr_studies"),
    "ecg": ("ecg_measurements",),
    "echo": ("echo_studies", "echo_records"),
}
MODALITIES = tuple(MODALITY_TABLES)


def get_table_columns(table: str, without: tuple[str, ...] = ()) -> dict[str, str]:
    """Return a table's column names and types, excluding the columns in `without`."""
    return {name: dtype for name, dtype in TABLES[table].items() if name not in without}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
