"""Diff two builds to review a new data delivery or disease class list before it is used."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.clean import MODALITY_COLUMNS
from wardlink.operators.outcomes import DIAGNOSIS_COLUMNS, LABEL_COLUMNS
from wardlink.operators.taxonomy import CLASS_COLUMNS
from wardlink.plans.build import Build
from wardlink.sources.tables import write_table

log = logging.getLogger(__name__)

COMPARED_COLUMNS = (
    "long_title",
    *CLASS_COLUMNS.values(),
    *LABEL_COLUMNS,
    *MODALITY_COLUMNS,
)


def compare_builds(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    output_root: str | None = None,
    *,
    old_mode: str = "full",
    new_mode: str = "full",
) -> DataFrame:
    """Write and return the `diff_labels` result for two completed builds, logging the count per change type.

    Each build has its own mode, so a debug build can be compared with a full build, even in the same root.
    """
    changes = diff_labels(
        Build.open(spark, old_root, old_mode).labels,
        Build.open(spark, new_root, new_mode).labels,
    )
    changes = write_table(changes, output_root, "build_diff")
    counts = dict.fromkeys(("added", "removed", "changed"), 0) | dict(
        changes.groupBy("change_kind").count().collect()
    )
    log.info("Differences between the builds: %s", counts)
    return changes


def diff_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per diagnosis that was 'added', 'removed' or 'changed' between two final labels tables.

    Diagnoses are keyed on their five raw columns, using null-safe equality. A diagnosis has changed if its row count
    differs or any compared column does (listed in `changed_columns`). The output includes old and new values, null
    where a side lacks the diagnosis. Counts default to 0 for modalities that a build skipped.
    """

    def pack_values(labels: DataFrame, side: str) -> DataFrame:
        fields = ", ".join(
            name if name in labels.columns else f"0L AS {name}"
            for name in COMPARED_COLUMNS
        )
        return labels.selectExpr(*DIAGNOSIS_COLUMNS, f"struct({fields}) AS {side}")

    sides = ("old", "new")
    diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPARED_COLUMNS
    )
    return (
        pack_values(old, "old")
        .unionByName(pack_values(new, "new"), allowMissingColumns=True)
        .groupBy(*DIAGNOSIS_COLUMNS)
        .agg(
            *(F.max(side).alias(side) for side in sides),
            *(F.count(side).alias(f"{side}_rows") for side in sides),
        )
        .filter("old_rows <> new_rows OR old <> new")
        .selectExpr(
            *DIAGNOSIS_COLUMNS,
            "CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS change_kind",
            f"if(least(old_rows, new_rows) > 0, array_compact(array({diff_sql})), array()) AS changed_columns",
            "old_rows",
            "new_rows",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in COMPARED_COLUMNS
                for side in sides
            ),
        )
    )
