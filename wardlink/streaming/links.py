"""Streaming jobs that link notes and studies to cohort stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlink.operators.events import all_links
from wardlink.operators.intervals import StayIndex
from wardlink.operators.notes import CONTENT_COLUMNS, assign_notes
from wardlink.sources.schemas import TABLES
from wardlink.sources.tables import Sources
from wardlink.streaming.feeds import AppendOnlyTable, UpsertTable

_DISTINCT_COUNTS = {
    "note": "distinct_notes",
    "cxr": "distinct_images",
    "ecg": "distinct_ecgs",
    "echo": "distinct_echos",
}


class StreamingNoteContent(AppendOnlyTable):
    """Notes linked to cohort stays. Each note is assigned independently, so the query is stateless."""

    columns = {
        **{name: TABLES["notes"][name] for name in CONTENT_COLUMNS},
        "linked_by": "string",
    }

    def start(self, notes: DataFrame, index: StayIndex) -> StreamingQuery:
        """Start linking the notes stream to stays."""
        return self._append(assign_notes(notes, index))


class StreamingModalityCounts(UpsertTable):
    """Distinct note and study counts and latest event time per stay, from feeds with duplicate rows."""

    columns = {
        "hadm_id": "bigint",
        **dict.fromkeys(_DISTINCT_COUNTS.values(), "bigint"),
        "last_event_time": "timestamp_ntz",
    }
    keys = ("hadm_id",)

    def start(self, feeds: Sources, index: StayIndex) -> StreamingQuery:
        """Start aggregating `feeds`, whose four event tables are streaming DataFrames.

        State holds one row per ID instead of a set per stay. An amended note reuses its ID but may
        have a later timestamp, so each note also emits a timestamp row that is deduplicated separately.
        """
        id_struct = "struct(event_id, CAST(NULL AS timestamp_ntz) AS stated_time)"
        time_struct = (
            "struct(CAST(NULL AS string) AS event_id, event_time AS stated_time)"
        )
        dedup_keys_expr = f"inline(if(modality = 'note', array({id_struct}, {time_struct}), array({id_struct})))"
        count_exprs = (
            F.expr(f"count(if(modality = '{modality}', event_id, NULL)) AS {name}")
            for modality, name in _DISTINCT_COUNTS.items()
        )
        return self._upsert(
            all_links(feeds, index)
            .selectExpr("hadm_id", "modality", "event_time", dedup_keys_expr)
            .dropDuplicates(["hadm_id", "modality", "event_id", "stated_time"])
            .groupBy("hadm_id")
            .agg(*count_exprs, F.max("event_time").alias("last_event_time"))
        )
