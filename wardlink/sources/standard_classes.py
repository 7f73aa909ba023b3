"""Built-in disease classes for the circulatory chapters of ICD-9 and ICD-10."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlink.sources.schemas import TABLES

# Each entry is (class code, ICD-9 ranges, ICD-10 ranges, name). Earlier entries take precedence if ranges overlap.
COARSE_CLASSES = (
    ("CVD_A", "390-398", "I00-I09", "Rheumatic heart disease"),
    ("CVD_B", "401-405", "I10-I16", "Hypertensive disease"),
    ("CVD_C", "410-414", "I20-I25", "Ischemic heart disease"),
    ("CVD_D", "415-417", "I26-I28", "Disease of the pulmonary circulation"),
    ("CVD_E", "420-429", "I30-I52 / I5A", "Other heart disease"),
    ("CVD_F", "430-438", "I60-I69", "Cerebrovascular disease"),
    ("CVD_G", "440-448", "I70-I79", "Disease of arteries, arterioles and capillaries"),
    ("CVD_H", "451-459", "I80-I89", "Disease of veins and lymphatics"),
)
FINE_CLASSES = (
    ("CVD_A1", "394-397", "I05-I09", "Rheumatic valve disease"),
    ("CVD_E1", "424", "I34-I37", "Nonrheumatic valve disease"),
    ("CVD_C1", "410", "I21-I22", "Acute myocardial infarction"),
    ("CVD_C2", "414", "I24-I25", "Chronic ischemic heart disease"),
    ("CVD_C3", "413", "I20", "Angina pectoris"),
    ("CVD_E2", "428", "I50", "Heart failure"),
    ("CVD_E3", "425", "I42", "Cardiomyopathy"),
    ("CVD_E4", "420", "I30-I32", "Pericarditis"),
    ("CVD_E5", "422", "I40", "Myocarditis"),
    ("CVD_E6", "421 / 424", "I33-I38", "Endocarditis"),
    ("CVD_E7", None, "I5A", "Non-ischemic myocardial injury"),
    ("CVD_D1", "416", "I26-I28", "Pulmonary heart disease"),
    ("CVD_F1", "430", "I60", "Subarachnoid hemorrhage"),
    ("CVD_F2", "431", "I61", "Intracerebral hemorrhage"),
    ("CVD_F3", "432", "I62", "Other intracranial hemorrhage"),
    ("CVD_F4", "433-434", "I63", "Cerebral infarction"),
    ("CVD_F5", "435", "G45", "Transient ischemic attack"),
    ("CVD_F6", "438", "I69", "Sequelae of cerebrovascular disease"),
    ("CVD_G1", "440", "I70", "Atherosclerosis"),
    ("CVD_G2", "441", "I71", "Aneurysm"),
    ("CVD_G3", "443", "I73", "Peripheral arterial disease"),
    ("CVD_H1", "451", "I80", "Phlebitis and thrombophlebitis"),
    ("CVD_H2", "457", "I88-I89", "Disease of lymphatic vessels"),
    ("CVD_H3", "458-459", "I95-I99", "Other circulatory disorders"),
)


def standard_classes(spark: SparkSession) -> DataFrame:
    """Return the built-in coarse and fine classes as a `disease_classes` DataFrame."""
    entries = [("coarse", *entry) for entry in COARSE_CLASSES] + [
        ("fine", *entry) for entry in FINE_CLASSES
    ]
    rows = [
        dict(zip(TABLES["disease_classes"], (line_no, *entry)))
        for line_no, entry in enumerate(entries, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
