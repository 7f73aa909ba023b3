"""Assign clinical notes to stays and join their text to other modalities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.bloom import BloomFilter, prefilter_by_keys
from wardlink.operators.intervals import StayIndex
from wardlink.operators.ordered import nulls_last
from wardlink.operators.rollup import Rollup, collect_aligned, distinct
from wardlink.operators.skew import fits_broadcast, spread_join
from wardlink.sources.scratch import materialize

CONTENT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "note_id",
    "note_type",
    "charttime",
    "storetime",
    "text",
)

# These columns fully determine which stay a note is assigned to.
_LINK_KEY_COLUMNS = ("subject_id", "hadm_id", "charttime")
_LINK_KEY_STRUCT = f"struct({', '.join(_LINK_KEY_COLUMNS)}) AS _facts"
_ASSIGNMENT_EXPRS = (
    "coalesce(containing_hadm_id, claimed_hadm_id) AS assigned_hadm_id",
    "nvl2(containing_hadm_id, 'time', nvl2(claimed_hadm_id, 'key', NULL)) AS linked_by",
)

NOTE_ROLLUP = Rollup(
    modality="note",
    order=("charttime", "note_id"),
    lists={
        "ids": collect_aligned("note_id"),
        "types": distinct("note_type"),
        "times": collect_aligned("charttime"),
    },
    counts={"note_count": "ids"},
)


def assign_notes(notes: DataFrame, index: StayIndex) -> DataFrame:
    """Return the notes that link to a stay, with that stay's `hadm_id` and the link method in `linked_by`.

    The earliest stay containing the note's timestamp takes precedence over the note's own `hadm_id`. If there
    is none, fall back to that id, provided it references a stay of the same patient with both timestamps.
    """
    if _would_shuffle_text(notes, index):
        linked = _link_with_prefilter(notes, index)
    else:
        linked = with_assignment(notes, index).filter("assigned_hadm_id IS NOT NULL")
    columns = (
        "assigned_hadm_id AS hadm_id" if name == "hadm_id" else name
        for name in notes.columns
    )
    return linked.selectExpr(*columns, "linked_by")


def with_assignment(notes: DataFrame, index: StayIndex) -> DataFrame:
    """Add `assigned_hadm_id` and `linked_by` to every note. Both are null for unlinked notes."""
    if _would_shuffle_text(notes, index):
        return spread_join(
            notes.selectExpr("*", _LINK_KEY_STRUCT),
            _compute_assignments(notes, index),
            ["_facts"],
        ).drop("_facts")
    return index.containing_or_claimed(notes, "charttime").selectExpr(
        *notes.columns, *_ASSIGNMENT_EXPRS
    )


def prefilter_referenced_notes(notes: DataFrame, references: DataFrame) -> DataFrame:
    """Keep notes whose `note_id` is in `references`, without shuffling text. A few false positives may remain."""
    return prefilter_by_keys(notes, references.select("note_id"))


def link_referenced_notes(
    notes: DataFrame, references: DataFrame, index: StayIndex
) -> DataFrame:
    """Return the notes from `prefilter_referenced_notes` that link to a stay.

    Only the prefiltered notes are assigned, and their text is joined last.
    """
    version_key = f"struct(note_id, {', '.join(_LINK_KEY_COLUMNS)}) AS _version"
    assigned = with_assignment(
        prefilter_referenced_notes(
            notes.select("note_id", *_LINK_KEY_COLUMNS), references
        ),
        index,
    )
    linked_versions = materialize(
        assigned.filter("linked_by IS NOT NULL").selectExpr(version_key).distinct()
    )
    return _join_with_prefilter(
        notes.selectExpr("*", version_key), linked_versions, "_version"
    )


def first_text_per_note(note_content: DataFrame) -> DataFrame:
    """Deduplicate to one `text` per note id, keeping the earliest version and breaking ties by lowest text."""
    earliest_text = F.expr(
        f"min(struct({', '.join(nulls_last(['charttime', 'text']))})).text AS text"
    )
    return (
        note_content.filter("note_id IS NOT NULL").groupBy("note_id").agg(earliest_text)
    )


def with_note_text(
    df: DataFrame, linked_notes: DataFrame, output_column: str
) -> DataFrame:
    """Add the text of the note referenced by each row's `note_id` as `output_column`.

    All of `linked_notes` is aggregated with its text, so filter it to the referenced notes first. Rows with a null
    `note_id` bypass the join.
    """
    texts = first_text_per_note(linked_notes).withColumnRenamed("text", output_column)
    joined = spread_join(df.filter("note_id IS NOT NULL"), texts, ["note_id"], "left")
    return joined.unionByName(df.filter("note_id IS NULL"), allowMissingColumns=True)


def _would_shuffle_text(notes: DataFrame, index: StayIndex) -> bool:
    """Return whether the two stay assignment joins would shuffle the note text.

    If so, callers run them without the text so that it is shuffled only once.
    """
    return (
        "text" in notes.columns
        and not notes.isStreaming
        and not fits_broadcast(index.stays)
    )


def _compute_assignments(notes: DataFrame, index: StayIndex) -> DataFrame:
    assignments = with_assignment(
        materialize(notes.select(*_LINK_KEY_COLUMNS).distinct()), index
    )
    return assignments.selectExpr(_LINK_KEY_STRUCT, "assigned_hadm_id", "linked_by")


def _link_with_prefilter(notes: DataFrame, index: StayIndex) -> DataFrame:
    """Return the linked rows of `with_assignment`, avoiding a shuffle for nearly all confirmed notes.

    A note is confirmed if its own `hadm_id` equals the one matched by timestamp. A Bloom filter holds the
    unconfirmed keys, so every note it rejects is confirmed. Notes that pass it, including false positives, and
    notes without an `hadm_id` are joined to their assignments.
    """
    matches = index.first_containing(
        notes.select(*_LINK_KEY_COLUMNS), "charttime"
    ).drop("containing_admittime")
    matches = materialize(
        matches.filter("hadm_id IS NOT NULL OR containing_hadm_id IS NOT NULL"),
        compact=True,
    )
    with_hadm_id = matches.filter("hadm_id IS NOT NULL").selectExpr(
        "*", _LINK_KEY_STRUCT
    )
    unconfirmed_filter = BloomFilter.of(
        with_hadm_id.filter("NOT containing_hadm_id <=> hadm_id").select("_facts")
    )
    assignments = (
        index.with_claims(unconfirmed_filter.sift(with_hadm_id).drop("_facts"))
        .unionByName(matches.filter("hadm_id IS NULL"), allowMissingColumns=True)
        .selectExpr(_LINK_KEY_STRUCT, *_ASSIGNMENT_EXPRS)
        .filter("assigned_hadm_id IS NOT NULL")
        .distinct()
    )

    notes = notes.selectExpr("*", _LINK_KEY_STRUCT)
    confirmed_notes = unconfirmed_filter.sift_out(
        notes.filter("hadm_id IS NOT NULL")
    ).drop("_facts")
    return _join_with_prefilter(
        notes, materialize(assignments, compact=True), "_facts"
    ).unionByName(
        confirmed_notes.selectExpr(
            "*", "hadm_id AS assigned_hadm_id", "'time' AS linked_by"
        )
    )


def _join_with_prefilter(
    notes: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Inner join notes to a materialized lookup with unique keys, shuffling almost no text of unmatched notes."""
    if not fits_broadcast(lookup):
        notes = BloomFilter.of(lookup.select(join_key)).sift(notes)
    return spread_join(notes, lookup, [join_key]).drop(join_key)
