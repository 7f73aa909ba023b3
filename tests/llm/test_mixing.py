"""Tests for entropy balancing constraints and for rounding sampling rates to copy counts."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    table,
    add_conflicting_columns,
)
from wardlink.errors import ConfigurationError
from wardlink.llm.jobs import compute_source_targets
from wardlink.llm.mixing import Mixer, allocate_by_weight


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [
        (n, "word " * rng.randint(1, 60), rng.choice("xxy"), rng.choice("aaaabbc"))
        for n in range(1_500)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def count_words_by(rows, group_column, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row["size"] * row[weight_column]
    return totals


def test_excess_from_capped_sources_is_redistributed():
    allocations = allocate_by_weight(
        {"a": 10, "b": 100, "c": 890, "d": 0},
        {"a": 5, "b": 2, "c": 1, "d": 5},
        1_000,
        3,
    )
    assert allocations == {"a": 30, "b": 300, "c": 670, "d": 0}


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last():
    assert compute_source_targets({None: 130, "é": 130, "a": 130, "Z": 130}, 3) == {
        "Z": 200,
        "a": 80,
        "é": 40,
        None: 200,
    }


def test_balances_two_columns_with_multiplicative_rates(corpus):
    mixer = Mixer(corpus, by=["source", "lang"])
    targets = {
        "source": {"a": 15_000, "b": 15_000, "c": 10_000},
        "lang": {"x": 20_000, "y": 20_000},
    }
    rows = mixer.plan(targets).collect()
    for column, column_targets in targets.items():
        assert count_words_by(rows, column, "rate") == pytest.approx(
            column_targets, rel=1e-6
        )
        assert count_words_by(rows, column, "copies") == pytest.approx(
            column_targets, abs=10
        )
    rates = {(row.source, row.lang): row.rate for row in rows}
    rate_ratios = [rates[source, "x"] / rates[source, "y"] for source in "abc"]
    assert rate_ratios == pytest.approx([rate_ratios[0]] * 3)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)


def test_mixes_capped_zero_and_unconstrained_sources_regardless_of_partitioning(
    corpus, small_slices
):
    mixer = Mixer(corpus)
    targets = {"source": {"a": 9_000, "c": 3 * mixer.sizes("source")["c"]}}
    rows = collect_sorted_by_id(mixer.plan(targets))
    assert {(row.source, row.copies) for row in rows} == {
        ("a", 0),
        ("a", 1),
        ("b", 1),
        ("c", 3),
    }

    mixed_df = Mixer(corpus.repartition(5, "text")).mix(
        {"source": targets["source"] | {"b": 0}}
    )
    expected = Counter({row.doc_id: row.copies for row in rows if row.source != "b"})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_mix_does_not_shuffle_documents(spark, corpus, tmp_path, no_broadcast):
    corpus.write.parquet(str(tmp_path / "corpus"))
    mixed_df = Mixer(spark.read.parquet(str(tmp_path / "corpus"))).mix(
        {"source": {"a": 9_000}}
    )
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_infeasible_targets(corpus):
    with pytest.raises(ConfigurationError, match="No rates"):
        Mixer(corpus).plan({"source": {"c": 1e6}})


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "a " * 50_000, None, "s"),
        (2, None, None, "t"),
    ]
    docs = add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "size", "cell")
    mixer = Mixer(docs)
    assert mixer.sizes("source") == {None: 4, "s": 50_000, "t": 0}
    result = collect_sorted_by_id(
        mixer.plan({"source": {None: 6, "s": 100_000, "t": 0}})
    )
    assert sorted((row["size"], row.copies) for row in result) == [
        (0, 0),
        (2, 1),
        (2, 2),
        (50_000, 2),
    ]
    assert preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert Mixer(create_documents_df(spark, [])).plan({"source": {}}).collect() == []


def test_rates_match_iterative_proportional_fitting(corpus):
    targets = {
        "source": {"a": 12_000, "b": 20_000, "c": 9_000},
        "lang": {"x": 24_000, "y": 17_000},
    }
    plan_pdf = Mixer(corpus, by=list(targets)).plan(targets).toPandas()
    word_counts = plan_pdf.text.str.count("word")
    rates = 1.0
    for _ in range(100):
        for column, column_targets in targets.items():
            rates = (
                rates
                * plan_pdf[column].map(column_targets)
                / (word_counts * rates).groupby(plan_pdf[column]).transform("sum")
            )
    assert list(plan_pdf.rate) == pytest.approx(list(rates), rel=1e-6)
