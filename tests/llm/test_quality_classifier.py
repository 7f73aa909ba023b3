"""Tests for the positive-unlabelled (PU) quality classifier, which uses trusted documents as positives."""

import logging
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    table,
    add_conflicting_columns,
)
from wardlink.llm import quality_classifier
from wardlink.llm.arrays import iter_text_blocks
from wardlink.llm.familiarity import (
    compute_frequency_levels,
    compute_cumulative_level_shares,
)
from wardlink.llm.quality_classifier import QualityModel, text_features


def generate_quality_samples(seed, num_clean, num_corrupted):
    """Generate synthetic clean texts followed by deliberately corrupted ones."""
    generator = TextGenerator(seed)
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:12]} " * 40,
    )
    return [generator.text(100) for _ in range(num_clean)] + [
        corruptions[n % 3](generator.text(100)) for n in range(num_corrupted)
    ]


def extract_features(texts, levels):
    return np.vstack(
        [text_features(block, levels) for _, block in iter_text_blocks(pa.array(texts))]
    ).astype(float)


def test_fit_separates_gibberish_from_prose_and_minimises_risk(spark):
    generator = TextGenerator(4)

    def generate_gibberish():
        """Generate corrupted text by randomising every lowercase letter while preserving word lengths."""
        return re.sub(
            "[a-z]",
            lambda _: generator.random.choice(string.ascii_lowercase),
            generator.text(100),
        )

    texts = [generator.text(100) for _ in range(700)] + [
        generate_gibberish() for _ in range(200)
    ]
    model = QualityModel.fit(
        create_documents_df(spark, texts), spark.range(250).toDF("doc_id")
    )
    held_out = [generator.text(100) for _ in range(50)] + [
        generate_gibberish() for _ in range(50)
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            model.score(create_documents_df(spark, held_out + texts[700:]))
        )
    ]
    assert min(scores[:50]) > 0.5 and max(scores[50:]) < 0.3

    def compute_risk(weights):
        positive_loss = np.logaddexp(0, -features @ weights)
        negative_loss = np.logaddexp(0, features @ weights)
        negative_risk = max(
            negative_loss.mean() - model.low_prior * negative_loss[:250].mean(), 0
        )
        return (
            model.low_prior * positive_loss[:250].mean()
            + negative_risk
            + 0.01 / 250**0.5 * weights @ weights / 2
        )

    features = extract_features(texts, model.levels)
    perturbations = np.random.default_rng(0).normal(0, 0.05, (300, len(model.weights)))
    assert (
        compute_risk(model.weights)
        <= min(compute_risk(model.weights + delta) for delta in perturbations) + 1e-4
    )


def test_familiarity_excludes_self_matches_and_is_independent_of_batching(spark):
    texts = ["one of a kind", "", "ab", "and more of it"]
    levels = compute_frequency_levels(create_documents_df(spark, texts[:1] * 9))
    assert (
        levels.max() == 2
        and list(
            compute_cumulative_level_shares(
                next(iter_text_blocks(pa.array(texts)))[1], levels
            )[0, ::16]
        )
        == [1] * 3
    )
    assert (
        extract_features(texts, levels)
        == np.vstack([extract_features([text], levels) for text in texts])
    ).all()


def test_estimates_class_prior_and_classifies_unseen_documents(spark):
    model = QualityModel.fit(
        create_documents_df(spark, generate_quality_samples(1, 700, 300)),
        spark.range(250).toDF("doc_id"),
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)
    scores = [
        row.score
        for row in collect_sorted_by_id(
            model.score(create_documents_df(spark, generate_quality_samples(2, 60, 60)))
        )
    ]
    assert min(scores[:60]) > 0.5 and max(scores[60:]) < 0.3


@pytest.mark.parametrize("prior", [0.4, 0.95])
def test_newton_method_minimises_non_negative_risk(monkeypatch, prior):
    # Drop the 48 familiarity features, which are constant when all counts are zero.
    features = np.delete(
        extract_features(
            generate_quality_samples(3, 70, 30), np.zeros((2, 3, 1 << 18), np.uint8)
        ),
        slice(1, 49),
        axis=1,
    )
    is_trusted, ridge = np.arange(100) < 30, 1e-3
    monkeypatch.setattr(
        quality_classifier,
        "_sum_over_rows",
        lambda _, aggregate, size: aggregate(features, is_trusted),
    )

    def compute_class_risks(weights):
        positive_loss = np.logaddexp(0, -features @ weights)
        negative_loss = np.logaddexp(0, features @ weights)
        return (
            prior * positive_loss[is_trusted].mean(),
            negative_loss.mean() - prior * negative_loss[is_trusted].mean(),
        )

    def compute_risk(weights):
        positive_risk, negative_risk = compute_class_risks(weights)
        return positive_risk + max(negative_risk, 0) + ridge * weights @ weights / 2

    best_weights = quality_classifier._minimise_risk(
        None, (30, 100), ridge, 60, prior, np.zeros(features.shape[1])
    )
    perturbations = np.random.default_rng(0).normal(0, 0.05, (300, len(best_weights)))
    assert (
        compute_risk(best_weights)
        <= min(compute_risk(best_weights + delta) for delta in perturbations) + 1e-4
    )
    # The estimated negative-class risk is clamped at zero only when the prior exceeds the true class prior.
    assert (compute_class_risks(best_weights)[1] <= 0) == (prior > 0.7)


def test_handles_edge_case_rows_and_warns_when_not_converged(spark, caplog):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, ""),
        (4, "long text " * 100_000),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "features", "is_trusted"
    )
    with caplog.at_level(logging.WARNING):
        model = QualityModel.fit(
            docs,
            table(spark, [(1,), (1,), (None,), (99,)], "doc_id long"),
            max_passes=1,
        )
    result = collect_sorted_by_id(model.score(docs))
    assert "not converged" in caplog.text
    assert (
        len(result) == 6
        and all(0 <= row.score <= 1 for row in result)
        and preserves_conflicting_columns(result)
    )
    assert result[1].score == result[2].score and result[3].score == result[4].score


def test_handles_empty_input_and_empty_trusted_set(spark):
    model = QualityModel.fit(
        create_documents_df(spark, []), table(spark, [], "doc_id long")
    )
    assert [
        row.score for row in model.score(create_documents_df(spark, ["text"])).collect()
    ] == [0.5]
    assert model.score(create_documents_df(spark, [])).collect() == []
