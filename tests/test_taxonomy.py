"""Tests for range rule parsing and first-match classification."""

import itertools
import random

import pytest

from tests.ward import frame, create_df_from_columns, collect_sorted_rows
from wardlink.operators.taxonomy import MAX_BROADCAST_RULES, Taxonomy, parse_range_rules
from wardlink.sources.standard_classes import standard_classes

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_RULES, 0], ids=["broadcast", "joined"]
)

STANDARD_CASES = [
    ("41071", 9, "CVD_C", "CVD_C1"),
    ("i21.4", 10, "CVD_C", "CVD_C1"),
    ("4019", 9, "CVD_B", None),
    ("4240", 9, "CVD_E", "CVD_E1"),
    ("4210", 9, "CVD_E", "CVD_E6"),
    ("I350", 10, "CVD_E", "CVD_E1"),
    ("I38", 10, "CVD_E", "CVD_E6"),
    ("I5A", 10, "CVD_E", "CVD_E7"),
    ("4359", 9, "CVD_F", "CVD_F5"),
    ("4589", 9, "CVD_H", "CVD_H3"),
    ("G459", 10, None, "CVD_F5"),
    ("I959", 10, None, "CVD_H3"),
    ("I1A0", 10, None, None),
    (" I214", 10, None, None),
    ("I214", 9, None, None),
    ("I214", None, None, None),
    ("0410", 9, None, None),
    ("4.1", 9, None, None),
    (None, 9, None, None),
]


@PARAMETRIZE_JOIN_STRATEGIES
def test_standard_classes(spark, limit):
    codes, versions, *_ = zip(*STANDARD_CASES)
    diagnoses = create_df_from_columns(spark, icd_code=codes, icd_version=versions)
    classified_df = Taxonomy(standard_classes(spark), limit).classify(diagnoses)
    assert collect_sorted_rows(classified_df) == sorted(STANDARD_CASES, key=repr)


def test_parses_irregular_range_formats(spark):
    raw_ranges = [
        "410–414",
        "421 / 424",
        "a-b-c",
        "-414",
        "410-",
        None,
        "/ 4.1-2 – v.3\t",
    ]
    classes = [{"line_no": n, "icd9_code": text} for n, text in enumerate(raw_ranges)]
    rules = parse_range_rules(frame(spark, "disease_classes", classes))
    assert collect_sorted_rows(
        rules, "line_no", "piece_no", "range_min", "range_max"
    ) == [
        (0, 1, "410", "414"),
        (1, 1, "421", "421"),
        (1, 2, "424", "424"),
        (2, 1, "A", "C"),
        (4, 1, "410", ""),
        (6, 2, "41-2", "V3"),
    ]


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize("seed", range(3))
def test_variable_length_bounds_match_brute_force(spark, limit, seed):
    rng = random.Random(seed)
    codes = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("4AÉ疲", repeat=length)
    ]
    lower_bounds = rng.sample(codes[1:], 60)
    bounds = [
        (low, low[: rng.randint(0, 3)] + rng.choice(codes)[: rng.randint(0, 3)])
        for low in lower_bounds
    ] + [("", "")]
    classes = [
        {
            "line_no": n,
            "tier": "coarse",
            "internal_code": str(n),
            "icd9_code": f".{low}-{high}",
        }
        for n, (low, high) in enumerate(bounds)
    ]

    def find_first_match(code: str) -> str | None:
        matches = (
            str(n)
            for n, (low, high) in enumerate(bounds)
            if low <= code[: len(low)] <= high
        )
        return next(matches) if len(code) >= 3 else None

    codes_df = create_df_from_columns(
        spark, icd_code=codes, icd_version=[9] * len(codes)
    )
    classified_df = Taxonomy(frame(spark, "disease_classes", classes), limit).classify(
        codes_df
    )
    assert dict(
        collect_sorted_rows(classified_df, "icd_code", "cvd_coarse_category")
    ) == {code: find_first_match(code) for code in codes}
