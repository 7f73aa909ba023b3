"""Point-in-interval joins between events and the stays that contain them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlink.functions.times import SECONDS_PER_DAY, seconds_between, time_bucket
from wardlink.operators.bloom import BloomFilter
from wardlink.operators.ordered import (
    max_before,
    min_after,
    ordered_groups,
    ordered_groups_with_tiebreaker,
    sum_before,
)
from wardlink.operators.sampling import filter_by_patients
from wardlink.operators.skew import (
    fits_broadcast,
    is_small,
    spread_join,
    with_origin_partition,
)
from wardlink.operators.tiles import get_dense_key_threshold, tiled_join
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.scratch import materialize

# A stay can contain an event only if this holds. A null bound evaluates to null, which filters treat as false.
USABLE_WINDOW = "admittime <= dischtime"
HAS_BOTH_TIMES = "admittime IS NOT NULL AND dischtime IS NOT NULL"

# An interval uses the first tier in which it is at most this many cells long, which equals one cell of the next tier.
MAX_CELLS = 64
_FIRST_CELL_SECONDS = 4 * SECONDS_PER_DAY

_CELL_KEY = ["subject_id", "_cell"]


class StayIndex:
    """Index of stays for range joins with batch or streaming events.

    Joining on the patient alone would compare all of a placeholder patient's events with all of their
    stays in a single task. Time is therefore bucketed into cells: a stay is exploded to every cell it
    overlaps, an event falls in one, and the join key is (patient, cell). The rare stays that last many
    months, especially open-ended ones, are joined separately on coarser cells so they do not affect the rest.

    A single cell can still be skewed by thousands of stays. When all matches are needed, a tiled join
    distributes its pairs across tasks. When one match is enough, a sweep line finds it without generating pairs.
    """

    def __init__(self, materialized_stays: DataFrame):
        self.stays = materialized_stays
        self._filter_lock = Lock()

    @classmethod
    def of(cls, stays: DataFrame) -> StayIndex:
        """Build an index, materializing `stays` first because they are read several times."""
        return cls(materialize(stays))

    def every_containing(
        self, events: DataFrame, time: str, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per event and containing stay, with the stay's `hadm_id` and `carry` columns."""
        join_fn = tiled_join if self._is_crowded_for(events) else spread_join
        matches = (
            join_fn(
                (
                    self._near_a_stay(events, time)
                    if tier == 0
                    else _with_time_cell(events, time, tier)
                ),
                stay_cells.select(*_CELL_KEY, "hadm_id", "_from", "_until", *carry),
                _CELL_KEY,
                where=_contains(time),
            )
            for tier, stay_cells in self._listed_stays
        )
        return reduce(DataFrame.union, matches).selectExpr(
            *events.columns, "hadm_id", *carry
        )

    def containing_any(self, events: DataFrame, time: str) -> DataFrame:
        """Return the `hadm_id` of each stay containing an event, at most once per cell, without enumerating matches."""
        if self._is_crowded_for(events):
            counts = count_contained_events(
                self.stays,
                events.withColumn("event_time", F.col(time)),
                {"any": "true"},
            )
            return counts.filter("any_rows > 0").select("hadm_id")
        times = filter_by_patients(
            events.select("subject_id", time).dropna(), self.stays
        ).distinct()
        matched_stays = (
            spread_join(
                stay_cells,
                _with_time_cell(times, time, tier),
                _CELL_KEY,
                "left_semi",
                where=_contains(time),
            )
            for tier, stay_cells in self._listed_stays
        )
        return reduce(DataFrame.union, matched_stays).select("hadm_id")

    def first_containing(self, events: DataFrame, time: str) -> DataFrame:
        """Return one row per event, with the id and admission time of the earliest containing stay, if any."""
        joined = self._for_several_joins(events)
        stay_cols = []
        is_skewed = self._is_crowded_for(events)
        if is_skewed:
            stay_cols.append("_owner")
            found = _find_containing_stays(
                filter_by_patients(self._stored_parts, self._crowded_patients),
                events,
                time,
            )
            joined = spread_join(
                joined, materialize(found), ["subject_id", time], "left", like=events
            )
        for tier, parts in (
            self._listed_uncrowded_parts if is_skewed else self._listed_parts
        ):
            stay_cols.append(f"_owner_{tier}")
            parts = parts.selectExpr(
                *_CELL_KEY,
                "_from",
                "_until",
                f"struct(hadm_id, admittime) AS {stay_cols[-1]}",
            )
            joined = spread_join(
                _with_time_cell(joined, time, tier),
                # Materialize for streams to avoid recomputing the parts in every micro-batch.
                materialize(parts) if events.isStreaming else parts,
                _CELL_KEY,
                "left",
                where=_contains(time),
                like=_with_time_cell(events, time, tier),
            ).drop("_cell", "_from", "_until")
        stay = f"coalesce({', '.join(stay_cols)})"
        return joined.selectExpr(
            *events.columns,
            f"{stay}.hadm_id AS containing_hadm_id",
            f"{stay}.admittime AS containing_admittime",
        )

    def containing_or_claimed(self, events: DataFrame, time: str) -> DataFrame:
        """Return one row per event, with `containing_hadm_id` from `first_containing` or else `claimed_hadm_id`.

        The fallback is the event's own `hadm_id`, if it references a stay of the same patient with both timestamps.
        """
        joined = self.with_claims(
            self.first_containing(self._for_several_joins(events), time), like=events
        )
        return joined.selectExpr(
            *events.columns, "containing_hadm_id", "claimed_hadm_id"
        )

    def with_claims(
        self, events: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Add the fallback `claimed_hadm_id` to the output of `first_containing`."""
        stay_keys = self.stays.filter(HAS_BOTH_TIMES).selectExpr(
            *STAY_KEY, "hadm_id AS _claimed"
        )
        claimed_expr = "nvl2(containing_hadm_id, NULL, _claimed) AS claimed_hadm_id"
        return spread_join(events, stay_keys, STAY_KEY, "left", like=like).selectExpr(
            *events.columns, claimed_expr
        )

    def _near_a_stay(self, events: DataFrame, time: str) -> DataFrame:
        """Add each event's first-tier cell. Before a large shuffle, drop most events in cells that have no stay."""
        bucketed_events = _with_time_cell(events, time, 0)
        key_types_match = (
            events.select("subject_id").dtypes == self.stays.select("subject_id").dtypes
        )
        if (
            events.isStreaming
            or not key_types_match
            or fits_broadcast(self.stays)
            or is_small(events)
        ):
            return bucketed_events
        # Modalities are matched concurrently and share one Bloom filter.
        with self._filter_lock:
            return self._occupied_cells.sift(bucketed_events)

    @cached_property
    def _occupied_cells(self) -> BloomFilter:
        _, stay_cells = self._listed_stays[0]
        return BloomFilter.of(stay_cells.select(*_CELL_KEY))

    def _is_crowded_for(self, events: DataFrame) -> bool:
        """Return whether any cell is skewed enough to need a tiled join or sweep line.

        Always false for streams, which cannot be counted or swept. `spread_join` salts their hot keys instead.
        """
        return (
            not events.isStreaming
            and self._extremes.crowd > get_dense_key_threshold(events.sparkSession)
        )

    def _for_several_joins(self, events: DataFrame) -> DataFrame:
        return events if fits_broadcast(self.stays) else with_origin_partition(events)

    @cached_property
    def _listed_stays(self) -> list[tuple[int, DataFrame]]:
        intervals = self.stays.filter(USABLE_WINDOW).selectExpr(
            "*", "admittime AS _from", "dischtime AS _until"
        )
        return list(self._by_cell(intervals))

    @cached_property
    def _listed_parts(self) -> list[tuple[int, DataFrame]]:
        return list(self._by_cell(self._parts()))

    @cached_property
    def _listed_uncrowded_parts(self) -> list[tuple[int, DataFrame]]:
        return list(
            self._by_cell(
                spread_join(
                    self._stored_parts,
                    self._crowded_patients,
                    ["subject_id"],
                    "left_anti",
                )
            )
        )

    @cached_property
    def _stored_parts(self) -> DataFrame:
        return materialize(self._parts())

    def _parts(self) -> DataFrame:
        """Trim each stay to the part that no earlier stay of the same patient covers.

        The parts are disjoint, so an event matches at most one. This avoids fanning out wide
        event rows and then aggregating them to select the earliest stay.
        """
        stays = self.stays.filter(USABLE_WINDOW).select(
            *STAY_KEY, "admittime", "dischtime"
        )
        scanned = ordered_groups(stays, ["subject_id"], ["admittime", "hadm_id"]).scan(
            taken=max_before("dischtime")
        )
        start_expr = "greatest(admittime, if(taken < dischtime, taken, NULL) + INTERVAL 1 MICROSECOND) AS _from"
        parts = scanned.rows.filter("taken IS NULL OR taken < dischtime")
        return parts.selectExpr(
            *STAY_KEY, "admittime", start_expr, "dischtime AS _until"
        )

    def _by_cell(self, intervals: DataFrame) -> Iterator[tuple[int, DataFrame]]:
        """Yield tier 0 and each higher tier in use, with its intervals exploded to one row per overlapping cell."""
        duration = seconds_between("_from", "_until")
        tiers = [0]
        long_intervals = None
        if self._extremes.seconds > _cell_seconds(1):
            tier = (
                f"int(ceil(log({MAX_CELLS}, {duration} / {_cell_seconds(1)}))) AS _tier"
            )
            # Materialize the few long intervals separately so their size estimate is small enough to broadcast.
            long_intervals = materialize(
                intervals.filter(f"{duration} > {_cell_seconds(1)}").selectExpr(
                    "*", tier
                )
            )
            intervals = intervals.filter(f"{duration} <= {_cell_seconds(1)}")
            tiers += long_intervals.selectExpr(
                "sort_array(collect_set(greatest(_tier, 1)))"
            ).first()[0]
        for tier in tiers:
            tier_intervals = (
                long_intervals.filter(f"greatest(_tier, 1) = {tier}").drop("_tier")
                if tier
                else intervals
            )
            cell_bounds = ", ".join(
                time_bucket(bound, _cell_seconds(tier)) for bound in ("_from", "_until")
            )
            yield tier, tier_intervals.selectExpr(
                "*", f"explode(sequence({cell_bounds})) AS _cell"
            )

    @cached_property
    def _extremes(self) -> Row:
        """The maximum stay duration (`seconds`) and the maximum number of stays per cell (`crowd`)."""
        return (
            self._crowds()
            .selectExpr(
                *(f"nvl(max({name}), 0) AS {name}" for name in ("seconds", "crowd"))
            )
            .first()
        )

    @cached_property
    def _crowded_patients(self) -> DataFrame:
        skewed_cells = self._crowds().filter(
            f"crowd > {get_dense_key_threshold(self.stays.sparkSession)}"
        )
        return materialize(skewed_cells.select("subject_id").distinct())

    def _crowds(self) -> DataFrame:
        """Compute the stay count and maximum duration per cell. A patient's higher-tier stays share one null cell."""
        duration = seconds_between("admittime", "dischtime")
        cell_bounds = ", ".join(
            time_bucket(bound, _cell_seconds(0)) for bound in ("admittime", "dischtime")
        )
        cell_expr = f"explode_outer(if({duration} > {_cell_seconds(1)}, NULL, sequence({cell_bounds}))) AS _cell"
        stay_cells = self.stays.filter(USABLE_WINDOW).selectExpr(
            "subject_id", f"{duration} AS seconds", cell_expr
        )
        return stay_cells.groupBy(_CELL_KEY).agg(
            F.count("*").alias("crowd"), F.max("seconds").alias("seconds")
        )


def _find_containing_stays(parts: DataFrame, events: DataFrame, time: str) -> DataFrame:
    """Return each (patient, event time) within one of the disjoint `parts`, with that part's stay as `_owner`."""
    event_times = filter_by_patients(
        events.select("subject_id", time).dropna(), parts
    ).distinct()
    starts = parts.selectExpr(
        "subject_id",
        f"_from AS {time}",
        "_until",
        "struct(hadm_id, admittime) AS _owner",
    )
    timeline = materialize(starts.unionByName(event_times, allowMissingColumns=True))
    latest_part = max_before("nvl2(_until, struct(_until, _owner), NULL)")
    scanned = (
        ordered_groups(timeline, ["subject_id"], [time, "_until"])
        .scan(latest=latest_part)
        .rows
    )
    return scanned.filter(f"_until IS NULL AND {time} <= latest._until").select(
        "subject_id", time, "latest._owner"
    )


def _cell_seconds(tier: int) -> int:
    return _FIRST_CELL_SECONDS * MAX_CELLS**tier


def _with_time_cell(events: DataFrame, time: str, tier: int) -> DataFrame:
    return events.selectExpr("*", f"{time_bucket(time, _cell_seconds(tier))} AS _cell")


def _contains(time: str) -> str:
    return f"{time} >= _from AND {time} <= _until"


def count_contained_events(
    stays: DataFrame,
    events: DataFrame,
    kinds: Mapping[str, str],
    *,
    by: Sequence[str] = STAY_KEY,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Compute the event count (`<kind>_rows`) and first event time (`first_<kind>`) within each usable stay.

    `kinds` maps each name to a SQL predicate that selects its events, or to a per-event weight.
    A stay's count is the patient's running total at discharge minus the total at admission, so the cost
    stays linear even when thousands of stays overlap, which enumerating the matches would not.

    `by` lists the key columns of a stay, or part of a stay. For each event column in `latest`, the
    result holds its maximum over all of the patient's events up to the discharge.
    """
    weights = (
        f"bigint({weight_expr}) AS {kind}" for kind, weight_expr in kinds.items()
    )
    weighted_events = filter_by_patients(
        events.filter("event_time IS NOT NULL"), stays
    ).selectExpr("subject_id", "event_time", "0 AS side", *weights, *latest)
    bounds = stays.filter(USABLE_WINDOW).selectExpr(
        *by, "stack(2, -1, admittime, 1, dischtime) AS (side, event_time)"
    )
    timeline = weighted_events.unionByName(bounds, allowMissingColumns=True)
    scanned = ordered_groups_with_tiebreaker(
        timeline, ["subject_id"], ["event_time", "side"]
    ).scan(
        **{f"{kind}_so_far": sum_before(kind) for kind in kinds},
        **{
            f"next_{kind}": min_after(f"if({kind} > 0, event_time, NULL)")
            for kind in kinds
        },
        **{f"{name}_so_far": max_before(name) for name in latest},
    )
    agg_exprs = [f"max({name}_so_far) AS {name}" for name in latest]
    for kind in kinds:
        count_expr = f"sum(side * {kind}_so_far)"
        agg_exprs += [
            f"{count_expr} AS {kind}_rows",
            f"if({count_expr} > 0, min(next_{kind}), NULL) AS first_{kind}",
        ]
    return scanned.rows.filter("side <> 0").groupBy(*by).agg(*map(F.expr, agg_exprs))


def sessionize_intervals(
    intervals: DataFrame,
    start: str,
    end: str,
    tiebreaker: str,
    max_gap_minutes: int = 0,
) -> DataFrame:
    """Add a per-patient session id, `run_no`, chaining intervals that overlap or are within `max_gap_minutes`."""
    is_new_session = (
        f"reach IS NULL OR {start} - reach > INTERVAL {max_gap_minutes} MINUTES"
    )
    return (
        ordered_groups(intervals, ["subject_id"], [start, tiebreaker])
        .scan(reach=max_before(end))
        .derive(opens_run=f"if({is_new_session}, 1, 0)")
        .scan(runs_before=sum_before("opens_run"))
        .rows.selectExpr(*intervals.columns, "runs_before + opens_run AS run_no")
    )
