"""Helpers for building hospital test tables. All patients, codes, notes and reports are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wardlink.sources.schemas import ECG_AXES, ECG_STATEMENTS, FINDINGS, TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["ecg_measurements"]["note_links"]: pa.list_(
        pa.struct(
            {"note_id": pa.string(), "note_seq": pa.int64(), "charttime": pa.string()}
        )
    ),
}

CLASSES = [
    {
        "line_no": line_no,
        "tier": tier,
        "internal_code": code,
        "icd9_code": icd9,
        "icd10_code": icd10,
    }
    for line_no, (tier, code, icd9, icd10) in enumerate(
        [
            ("coarse", "A", "410–414", "I20-I25 / I5A"),
            ("coarse", "B", " 412 - 429 ", "i30–i52"),
            ("coarse", "C", "430-438/", None),
            ("fine", "A1", "410.0–410.4", "I21"),
            ("fine", "A2", "410 / 414", "I21-I22-I25"),
            ("fine", "B1", "428 / -420", "I50 / I30-"),
            ("fine", "X", "435", "G45"),
        ],
        start=1,
    )
]

# Synthetic edge-case strings that exercise quoting and newline handling.
EDGE_CASE_TEXTS = [
    'say "no", twice',
    " padded ",
    "two\r\nlines\rand\nmore",
    "back\\slash\\",
    "NA",
    "疲れ µ",
    "#1",
]


def make_timestamp(text: str) -> datetime:
    """Parse `MM-DD` with an optional time into a timestamp in the year 2150."""
    return datetime.fromisoformat(f"2150-{text}")


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the source table's schema, filling omitted columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the source table's schema, filling omitted columns with nulls."""
    return _create_ntz_df(spark, create_arrow_table(table_name, rows))


def create_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame from lists of column values, inferring the schema."""
    return _create_ntz_df(spark, pa.table(columns))


def _create_ntz_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=repr)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all twelve source tables as Parquet; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate tables covering each rule's edge cases, skewed so one patient has over a third of the rows.

    Timestamps are coarse-grained, so ties, back-to-back stays and gaps of exactly 30 days are common.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_probability: float = 0.08):
        return None if rng.random() < null_probability else value

    def random_subject_id() -> int:
        return 1 if rng.random() < 0.36 else rng.randint(2, 22)

    def random_timestamp() -> datetime:
        jitter = choice(
            [timedelta()] * 8
            + [timedelta(hours=1), timedelta(hours=2, minutes=30), timedelta(seconds=1)]
        )
        return (
            make_timestamp("02-20")
            + timedelta(hours=12 * rng.randint(0, 90), days=choice([0, 0, 0, 365]))
            + jitter
        )

    def random_timestamp_str() -> str | None:
        malformed = choice(
            [
                "",
                "soon",
                "2150-02-30 10:00:00",
                "2150-03-01",
                "0000-01-01 00:00:00",
                None,
            ]
        )
        return malformed if rng.random() < 0.1 else str(random_timestamp())

    def random_note_id() -> str | None:
        return maybe_null(f"n{rng.randint(1, 220)}")

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        return rng.sample(all_rows, len(all_rows))

    admissions = []
    for hadm_id in rng.sample(range(100, 999), 110):
        start = random_timestamp()
        end = start + timedelta(
            hours=12 * rng.randint(-1, 24), microseconds=choice([0, 0, 0, 1])
        )
        admissions.append(
            {
                "hadm_id": hadm_id,
                "subject_id": random_subject_id(),
                "admittime": maybe_null(start),
                "dischtime": maybe_null(end),
                "deathtime": maybe_null(end + timedelta(hours=choice([0, 1])), 0.9),
                "admission_type": maybe_null(choice(["PLANNED", "URGENT", "urgent"])),
                "hospital_expire_flag": maybe_null(choice([0, 0, 0, 0, 1])),
            }
        )
    admissions[0].update(
        admittime=make_timestamp("03-01"), dischtime=datetime(2153, 1, 1)
    )

    def random_admission_keys() -> dict:
        admission = choice(admissions)
        return {
            "subject_id": (
                admission["subject_id"] if rng.random() < 0.95 else random_subject_id()
            ),
            "hadm_id": admission["hadm_id"] if rng.random() < 0.97 else 7,
        }

    codes = [
        ("41001", 9),
        ("410.9", 9),
        ("4140", 9),
        ("4280", 9),
        ("435", 9),
        ("41", 9),
        (" 4101", 9),
        ("0410", 9),
    ]
    codes += [
        ("i21.4", 10),
        ("I214", 10),
        ("I25", 10),
        ("I5A", 10),
        ("I509", 10),
        ("G459", 10),
        ("E119", 10),
    ]
    codes += [("I214", 9), ("I214", None), (None, 10), ("", 10)]
    diagnoses = [
        {
            **random_admission_keys(),
            "seq_num": rng.randint(1, 3),
            "icd_code": code,
            "icd_version": version,
        }
        for code, version in rng.choices(codes, k=420)
    ]

    studies, images = [], []
    for study_id in range(1, 121):
        subject_id, study_time = random_subject_id(), random_timestamp()
        path = f"files/p1/p{subject_id}/s{study_id}.txt"
        studies.append(
            {
                "study_id": study_id,
                "subject_id": (
                    subject_id if rng.random() < 0.95 else random_subject_id()
                ),
                "report_path": choice([path] * 8 + ["", None]),
                "report_file": choice(
                    [b"Edema.\r\nNo more.\r", "Größe".encode(), b"", b"\xff\xfe", None]
                ),
                **{
                    finding: choice([1, 1, 0, -1, 2, None, None])
                    for finding in FINDINGS
                },
            }
        )
        for image_index in range(rng.randint(1, 3)):
            image_time = study_time + timedelta(hours=choice([0, 0, 12]))
            images.append(
                {
                    "dicom_id": f"d{study_id}-{image_index}",
                    "subject_id": subject_id,
                    "study_id": study_id,
                    "study_date": choice(
                        [f"{image_time:%Y%m%d}"] * 12 + ["2150-03-04", None]
                    ),
                    "study_time": choice(
                        [f"{int(f'{image_time:%H%M%S}')}.25"] * 12 + ["1234567", "nan"]
                    ),
                    "view_position": maybe_null(choice(["AP", "PA"])),
                    "image_path": maybe_null(f"images/{study_id}-{image_index}.dcm"),
                }
            )

    def random_measurement(baseline: int) -> int | None:
        return choice([baseline + rng.randint(-60, 60)] * 9 + [0, 30000, None])

    ecgs = [
        {
            "study_id": study_id,
            "subject_id": random_subject_id(),
            "cart_id": maybe_null(2**62 + rng.randint(1, 3)),
            "ecg_time": random_timestamp_str(),
            **{
                column: maybe_null(
                    choice(["Even beat", " EVEN\t beat ", " ", "Slow, wide"]), 0.8
                )
                for column in ECG_STATEMENTS
            },
            "bandwidth": maybe_null("0.05-150 Hz"),
            "filtering": maybe_null(choice(EDGE_CASE_TEXTS)),
            **{
                "rr_interval": random_measurement(800),
                "p_onset": random_measurement(70),
                "p_end": random_measurement(150),
            },
            **{
                "qrs_onset": random_measurement(180),
                "qrs_end": random_measurement(280),
                "t_end": random_measurement(600),
            },
            **{axis: random_measurement(30) for axis in ECG_AXES},
            "waveform_path": maybe_null(f"waves/{study_id % 200}"),
            "note_links": maybe_null(
                [
                    {
                        "note_id": random_note_id(),
                        "note_seq": n,
                        "charttime": random_timestamp_str(),
                    }
                    for n in range(rng.randint(0, 3))
                ]
            ),
        }
        for study_id in rng.sample(range(1, 999), 260)
    ]
    notes = [
        {
            **random_admission_keys(),
            "note_id": random_note_id(),
            "note_file": choice(["radiology", "radiology", "discharge"]),
            "note_type": maybe_null(choice(["RR", "rr", "DS"])),
            "note_seq": 1,
            "charttime": maybe_null(
                random_timestamp() + timedelta(microseconds=choice([0, 0, 0, 1]))
            ),
            "storetime": random_timestamp_str(),
            "text": maybe_null(choice([*EDGE_CASE_TEXTS, ""])),
        }
        | ({"hadm_id": None} if rng.random() < 0.4 else {})
        for _ in range(300)
    ]
    return {
        "patients": [
            {
                "subject_id": subject_id,
                "gender": maybe_null(choice("FM")),
                "anchor_age": maybe_null(rng.randint(30, 90)),
                "dod": maybe_null(
                    make_timestamp("03-01") + timedelta(days=rng.randint(0, 60)), 0.6
                ),
            }
            for subject_id in (*range(1, 21), 99)
        ],
        "admissions": admissions,
        "icustays": [
            {
                "stay_id": n,
                **random_admission_keys(),
                "intime": maybe_null(make_timestamp("03-01"), 0.4),
            }
            for n in range(60, 0, -1)
        ],
        "diagnoses": with_duplicates(diagnoses),
        "icd_titles": [
            {
                "icd_code": code,
                "icd_version": version,
                "long_title": maybe_null(f"Title of {code}"),
            }
            for code, version in codes[:12:3] + codes[12:16]
        ],
        "disease_classes": rng.sample(CLASSES, len(CLASSES)),
        "notes": with_duplicates(notes),
        "cxr_images": with_duplicates(images),
        "cxr_studies": studies[5:],
        "ecg_measurements": with_duplicates(ecgs),
        "echo_studies": [
            {
                "study_id": study_id,
                "subject_id": random_subject_id(),
                "study_datetime": random_timestamp_str(),
                "note_id": random_note_id(),
                "note_charttime": random_timestamp_str(),
            }
            for study_id in range(1, 61)
        ],
        "echo_records": with_duplicates(
            [
                {
                    "study_id": rng.randint(5, 65),
                    "subject_id": random_subject_id(),
                    "dicom_filepath": maybe_null(f"e/{n % 130}"),
                }
                for n in range(150)
            ]
        ),
    }
