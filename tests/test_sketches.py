"""Test that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.comparison import run_sql
from tests.ward import collect_sorted_rows, write_tables
from wardlink.analytics.classes import approx_class_sizes
from wardlink.analytics.ecg import approx_ecg_quantiles
from wardlink.definitions import load_sql_definition
from wardlink.quality.validation import find_heavy_hitter_patients
from wardlink.sources.schemas import ECG_AXES, ECG_MEASURES


@pytest.fixture(scope="module", params=["given", "messy", "empty"])
def folder(request, data_root, messy_dir, tmp_path_factory) -> str:
    data_dirs = {"given": str(data_root / "sf0.1"), "messy": messy_dir}
    return data_dirs.get(request.param) or write_tables(
        tmp_path_factory.mktemp("empty"), {}
    )


def test_approx_class_sizes_are_within_tolerance(spark, folder):
    groups = defaultdict(list, {("all", "all"): []})
    for row in run_sql(load_sql_definition("classified_cohort"), folder).to_pylist():
        for group in (
            ("all", "all"),
            ("coarse", row["cvd_coarse_category"]),
            ("fine", row["cvd_fine_category"]),
        ):
            if group[1]:
                groups[group].append(row)
    result = {
        (tier, code): sizes
        for tier, code, *sizes in collect_sorted_rows(approx_class_sizes(spark, folder))
    }
    assert result == {
        group: [
            len(rows),
            *(
                pytest.approx(len({row[name] for row in rows}), rel=0.02, abs=1)
                for name in ("subject_id", "hadm_id")
            ),
        ]
        for group, rows in groups.items()
    }


def test_approx_ecg_quantiles_are_within_rank_tolerance(spark, folder):
    valid_values = defaultdict(list)
    for ecg in run_sql(load_sql_definition("linked_ecgs"), folder).to_pylist():
        for name in ECG_MEASURES:
            if ecg[name] is not None and ecg[name] in (
                range(-180, 181) if name in ECG_AXES else range(1, 5001)
            ):
                valid_values[ecg["main_class"], name].append(ecg[name])
    result = collect_sorted_rows(approx_ecg_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in valid_values.items()
    }
    for main_class, name, count, *estimates in result:
        values, rank_tolerance = (
            sorted(valid_values[main_class, name]),
            0.002 * count + 1,
        )
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_heavy_hitter_patients_are_within_error_bounds(spark, folder):
    events = run_sql(load_sql_definition("event_times"), folder).to_pydict()
    totals = Counter(events["modality"])
    counts = Counter(zip(events["modality"], events["subject_id"]))
    result = collect_sorted_rows(find_heavy_hitter_patients(spark, folder))
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for modality, subject_id, estimate, total in result:
        assert total == totals[modality]
        assert counts[modality, subject_id] >= 0.005 * total
        assert abs(estimate - counts[modality, subject_id]) <= 0.001 * total
