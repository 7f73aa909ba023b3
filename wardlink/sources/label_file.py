"""Reader for CSV exports of the label stage's details table, which are shared between teams."""

from pyspark.sql import DataFrame, SparkSession

from wardlink.sources import storage
from wardlink.sources.csv_files import read_csv
from wardlink.sources.schemas import TABLES

LABEL_FILE_COLUMNS = {
    **TABLES["diagnoses"],
    "long_title": "string",
    "mortality_in_hospital": "int",
    "mortality_30d": "int",
    "readmission_30d_hosp": "int",
    "readmission_30d_icu": "int",
    "admittime": "timestamp_ntz",
    "dischtime": "timestamp_ntz",
    "dod": "timestamp_ntz",
    "final_death_date": "timestamp_ntz",
    "days_disch_to_death": "bigint",
    "curr_stay_id": "bigint",
    "next_hadm_id": "bigint",
    "next_admittime": "timestamp_ntz",
    "days_to_next_admission": "bigint",
    "next_stay_id": "bigint",
}


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled diagnoses from a plain or gzipped CSV file, or a directory of them, written by any tool.

    Columns are matched by header name and extra columns are ignored. Integers may end in `.0` and retain full
    precision. Dates without a time are parsed as midnight. Strings are read verbatim; only empty values are null.
    """
    return read_csv(spark, storage.literal(path), LABEL_FILE_COLUMNS)
