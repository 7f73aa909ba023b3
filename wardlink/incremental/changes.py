"""Change detection for incoming batches, so that only affected buckets are written."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardlink.sources.bucketed_table import BucketedTable
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.scratch import materialize


def detect_changed_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return new or modified incoming rows, with `change_kind` set to 'inserted' or 'updated'."""
    row_struct = f"struct({', '.join(incoming.columns)})"
    return (
        incoming.join(
            existing.selectExpr(*keys, f"{row_struct} AS _stored"), list(keys), "left"
        )
        .filter(f"NOT {row_struct} <=> _stored")
        .selectExpr(
            *incoming.columns, "nvl2(_stored, 'updated', 'inserted') AS change_kind"
        )
    )


def with_last_change(table: BucketedTable) -> DataFrame:
    """Read the table, with `change_kind` showing how the latest batch affected each row."""
    return table.read(flag_latest="_is_latest").selectExpr(
        "* EXCEPT (change_kind, _is_latest)",
        "if(_is_latest, change_kind, 'unchanged') AS change_kind",
    )


def upsert_and_relabel_admissions(
    table: BucketedTable,
    batch_id: str | int,
    admissions: DataFrame,
    label_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a batch into a table of labelled admissions keyed by patient and admission.

    A new admission can become the next admission of any existing one, so `label_fn` is rerun on the full
    history of the affected patients only. The table must include the columns of `admissions`.
    A redelivered admission replaces the existing row, even if its patient id has changed.
    """
    redelivered_keys = materialize(
        table.read_matching(admissions, "hadm_id").select(STAY_KEY)
    )
    affected_patients = admissions.select("subject_id").union(
        redelivered_keys.select("subject_id")
    )
    existing = materialize(table.read_matching(affected_patients, "subject_id"))
    retained_admissions = existing.join(admissions, "hadm_id", "left_anti")
    history = retained_admissions.select(*admissions.columns).unionByName(admissions)
    labelled = label_fn(history).select(
        *(name for name in table.columns if name != "change_kind")
    )
    reassigned_keys = redelivered_keys.join(admissions, STAY_KEY, "left_anti")
    table.apply(
        batch_id,
        detect_changed_rows(labelled, existing, ["hadm_id"]),
        removed_keys=reassigned_keys,
    )
