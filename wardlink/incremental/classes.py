"""Incremental updates to a stored cohort when its class list changes."""

from pyspark.sql import DataFrame, SparkSession

from wardlink.operators.outcomes import DIAGNOSIS_COLUMNS
from wardlink.operators.skew import spread_join
from wardlink.operators.taxonomy import Taxonomy
from wardlink.sources.bucketed_table import BucketedTable
from wardlink.sources.schemas import CODE_KEY, TABLES
from wardlink.sources.scratch import materialize


class IncrementalCohortTable:
    """Table of diagnoses that have a coarse class, stored under `root`.

    The class depends only on the code, so the table is keyed by code: changes are computed on the
    distinct codes, and only buckets containing reclassified codes are written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BucketedTable(
            spark,
            root,
            {**TABLES["diagnoses"], "cvd_coarse_category": "string"},
            CODE_KEY,
        )

    def classify(
        self, version: str, diagnoses: DataFrame, classes: DataFrame
    ) -> DataFrame:
        """Update the table to match this version of the class list; the first version does the initial load.

        `diagnoses` must be the same complete table each time. Returns the rows that were 'added', 'removed'
        or 'changed', with their `old_class` and `new_class`.
        """
        old_classes = (
            self.table.read()
            .selectExpr(*CODE_KEY, "cvd_coarse_category AS old_class")
            .distinct()
        )
        new_classes = Taxonomy(classes).classify(
            diagnoses.select(CODE_KEY).distinct(), {"coarse": "new_class"}
        )
        change_kind_expr = "nvl2(old_class, nvl2(new_class, 'changed', 'removed'), 'added') AS change_kind"
        changed_codes = new_classes.join(old_classes, CODE_KEY, "left").filter(
            "NOT old_class <=> new_class"
        )
        class_changes = materialize(
            changed_codes.selectExpr(
                *CODE_KEY, "old_class", "new_class", change_kind_expr
            )
        )
        changed_diagnoses = spread_join(
            diagnoses.select(*DIAGNOSIS_COLUMNS), class_changes, CODE_KEY
        )
        upserts = changed_diagnoses.filter("new_class IS NOT NULL").withColumnRenamed(
            "new_class", "cvd_coarse_category"
        )
        self.table.apply(
            version, upserts, removed_keys=class_changes.filter("new_class IS NULL")
        )
        return changed_diagnoses

    def read(self) -> DataFrame:
        """Return the cohort rows for the latest version of the class list."""
        return self.table.read()
