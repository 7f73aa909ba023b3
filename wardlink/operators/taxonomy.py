"""Classify diagnosis codes using ordered range rules."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlink.functions.codes import STEM_LENGTH, clean_code, starts_in_range
from wardlink.functions.text import strip_whitespace
from wardlink.operators.skew import spread_join
from wardlink.sources.schemas import CODE_KEY
from wardlink.sources.scratch import materialize

# Output column for each tier's class.
CLASS_COLUMNS = {"coarse": "cvd_coarse_category", "fine": "cvd_fine_category"}

# Maximum number of rules to collect, flatten and broadcast.
MAX_BROADCAST_RULES = 1_000

_MAX_FIRST_BYTE = 128


def parse_range_rules(classes: DataFrame) -> DataFrame:
    """Parse the class definitions into one rule per code range.

    Ranges are separated by `/` and their bounds by en dashes, or by hyphens if there is no en
    dash. A single code is used as both bounds; ranges without a lower bound are dropped.
    """
    return (
        classes.selectExpr(
            "*", "stack(2, 9L, icd9_code, 10L, icd10_code) AS (icd_version, ranges)"
        )
        .selectExpr("*", "posexplode(split(ranges, '/')) AS (piece_index, piece)")
        .selectExpr("*", "split(piece, if(contains(piece, '–'), '–', '-')) AS bounds")
        .selectExpr(
            "*",
            f"{strip_whitespace('element_at(bounds, 1)')} AS low",
            f"{strip_whitespace('element_at(bounds, -1)')} AS high",
        )
        .filter("low <> ''")
        .selectExpr(
            "line_no",
            "icd_version",
            "piece_index + 1 AS piece_no",
            "tier",
            "internal_code",
            f"{clean_code('low')} AS range_min",
            f"{clean_code('high')} AS range_max",
        )
    )


class Taxonomy:
    """A rule-based diagnosis classifier. Within each tier, the first matching line takes precedence."""

    def __init__(
        self, classes: DataFrame, max_broadcast_rules: int = MAX_BROADCAST_RULES
    ):
        self.rules = parse_range_rules(classes)
        self._max_broadcast_rules = max_broadcast_rules

    def classify(
        self, df: DataFrame, columns: Mapping[str, str] = CLASS_COLUMNS
    ) -> DataFrame:
        """Add a class column per tier based on `icd_code` and `icd_version`, null where no rule matches.

        Small rule sets are flattened into disjoint ranges and broadcast to avoid shuffling the batch or
        streaming input. Large rule sets are joined against the distinct codes instead.
        """
        rules = self.rules.take(self._max_broadcast_rules + 1)
        if len(rules) <= self._max_broadcast_rules:
            classified_df = _join_ranges(df, _build_disjoint_ranges(rules, columns))
        else:
            classified_df = self._join_codes(df, columns)
        return classified_df.selectExpr(*df.columns, *columns.values())

    def matches(self, codes_df: DataFrame) -> DataFrame:
        """Return one row per matching (code, rule) pair, regardless of rule precedence."""
        # Bucket by first character so each code is compared only with rules that span that character.
        start_byte = _first_byte_expr("range_min")
        end_byte = (
            f"if(range_min = '', {_MAX_FIRST_BYTE}, {_first_byte_expr('range_max')})"
        )
        rules_df = self.rules.selectExpr(
            "*", f"explode(sequence({start_byte}, {end_byte})) AS _initial"
        )
        return (
            codes_df.selectExpr("*", f"{clean_code('icd_code')} AS _code")
            .filter(f"length(_code) >= {STEM_LENGTH}")
            .selectExpr("*", f"{_first_byte_expr('_code')} AS _initial")
            .join(rules_df, ["icd_version", "_initial"])
            .filter(starts_in_range("_code", "range_min", "range_max"))
            .drop("_code", "_initial")
        )

    def _join_codes(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        first_match_exprs = (
            F.expr(
                f"min_by(internal_code, line_no) FILTER (WHERE tier = '{tier}') AS {name}"
            )
            for tier, name in columns.items()
        )
        lookup_df = (
            self.matches(df.select(CODE_KEY).distinct())
            .groupBy(CODE_KEY)
            .agg(*first_match_exprs)
        )
        return spread_join(df, materialize(lookup_df), CODE_KEY, "left")


def _join_ranges(df: DataFrame, ranges: pa.Table) -> DataFrame:
    code = clean_code("icd_code")
    binary_code_expr = (
        f"CAST(if(length({code}) >= {STEM_LENGTH}, {code}, NULL) AS binary) AS _code"
    )
    join_condition = """icd_version = _version AND left(_code, 1) = left(_from, 1)
               AND _code >= _from AND _code < _to"""
    ranges_df = F.broadcast(df.sparkSession.createDataFrame(ranges))
    return df.selectExpr("*", binary_code_expr).join(
        ranges_df, F.expr(join_condition), "left"
    )


def _first_byte_expr(code: str) -> str:
    return f"least(ascii({code}), {_MAX_FIRST_BYTE})"


def _get_byte_range(rule: Row) -> tuple[bytes, bytes]:
    """Return the half-open UTF-8 byte range of codes whose prefix is within the rule's bounds."""
    low, high = rule.range_min, rule.range_max
    if len(high) < len(low):
        return low.encode(), high.encode() + b"\x00"
    return low.encode(), high[: len(low)].encode() + b"\xff"


def _build_disjoint_ranges(
    rules: Sequence[Row], columns: Mapping[str, str]
) -> pa.Table:
    """Split the code space at each rule bound and first byte, keeping each range's first match per tier."""
    sorted_rules = sorted(rules, key=lambda rule: rule.line_no)
    disjoint_ranges = []
    for version in {rule.icd_version for rule in rules}:
        rule_ranges = [
            (rule, *_get_byte_range(rule))
            for rule in sorted_rules
            if rule.icd_version == version
        ]
        boundaries = {bound for _, *bounds in rule_ranges for bound in bounds} | {
            bytes([byte]) for byte in range(256)
        }
        for start, end in pairwise(sorted(boundaries)):
            matched_classes = {}
            for rule, low, high in rule_ranges:
                if rule.tier in columns and low <= start < high:
                    matched_classes.setdefault(columns[rule.tier], rule.internal_code)
            if matched_classes:
                disjoint_ranges.append(
                    {"_version": version, "_from": start, "_to": end, **matched_classes}
                )
    range_fields = {"_version": pa.int64(), "_from": pa.binary(), "_to": pa.binary()}
    return pa.Table.from_pylist(
        disjoint_ranges,
        pa.schema(range_fields | dict.fromkeys(columns.values(), pa.string())),
    )
