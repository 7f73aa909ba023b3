"""A document quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as positives.

Given the class `prior` (the fraction of unlabelled documents that are positive), the risk on negatives is estimated
as the loss on all unlabelled documents minus `prior` times the loss on trusted ones. Clamping this estimate at zero
prevents overfitting to the trusted rows (Kiryo et al., 2017):

    risk = prior * mean_trusted(positive loss) + max(0, mean_all(negative loss) - prior * mean_trusted(negative loss))

For a linear model with logistic loss this is the maximum of two convex functions, which Newton's method minimises in
about a dozen passes. Each pass aggregates over all documents in Spark, without sampling.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    TextBlock,
    counts_to_group_ids,
    salt_hashes,
    iter_text_blocks,
)
from wardlink.llm.familiarity import (
    compute_frequency_levels,
    compute_cumulative_level_shares,
)
from wardlink.llm.frames import map_partitions, store, text_bytes
from wardlink.llm.sieve import sieved_intersection
from wardlink.llm.text_stats import block_counts
from wardlink.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

# One feature per character group, plus one for all other bytes.
_CHARACTER_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_GROUP_OF_CHARACTER = {
    character: index
    for index, group in enumerate(_CHARACTER_GROUPS, 1)
    for character in group
}
_GROUP_OF_BYTE = bytes(_GROUP_OF_CHARACTER.get(chr(value), 0) for value in range(256))
_WORD_LENGTH_EDGES = (2, 3, 4, 6, 8, 11, 16, 32)

_RANKING_PRIOR = 0.5
_SCORE_BINS = 1_000
_PRIOR_ERROR_CHANCE = 0.1
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over `text_features`.

    `prior` is the estimated fraction of high-quality documents. Training uses `low_prior`, which is lower by roughly
    the estimation error.
    """

    levels: np.ndarray
    weights: np.ndarray
    prior: float
    low_prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        ridge: float = 0.01,
        max_passes: int = 40,
    ) -> QualityModel:
        """Train on all `docs` (`doc_id`, `text`), treating those whose `doc_id` is in `trusted` as labelled positives.

        Trusted documents should be a representative sample of the positives. The L2 penalty is `ridge` divided by
        the square root of the trusted count, so that it scales with the noise in the risk estimate.

        Null text is treated as empty, null IDs are never trusted, and `docs` is not deduplicated. With no trusted
        documents (e.g. empty input), every score is 0.5. Stops with a warning if not converged after `max_passes`.
        """
        texts = docs.select("doc_id", text_bytes().alias("text"))
        with scratch_scope():
            trusted_ids = store(
                trusted.select(
                    F.col("doc_id").cast(texts.schema[0].dataType)
                ).distinct()
            )
            levels = compute_frequency_levels(
                sieved_intersection(texts, trusted_ids, texts.select("doc_id"))
            )
            fold = F.pmod(F.xxhash64("text"), 2).alias("half")
            features_df = texts.select(
                "doc_id",
                fold,
                _extract_packed_features(F.col("text"), levels).alias("features"),
            )
            labelled_df = features_df.join(
                trusted_ids.withColumn("mark", F.lit(True)), "doc_id", "left"
            )
            train_df = store(
                labelled_df.selectExpr("features", "half", "mark IS TRUE AS is_trusted")
            )
            counts = _count_trusted_and_total(train_df)
            weights = np.zeros(
                text_features(TextBlock(b"", np.zeros(2, np.int64)), levels).shape[1]
            )
            if not counts[0]:
                return cls(levels, weights, 0.5, 0.5)
            prior, weights = _estimate_prior(train_df, ridge, max_passes, weights)
            # A slightly high prior stops penalising negatives too early, while a low one is nearly harmless.
            low_prior = prior * (1 - (counts[0] + 1) ** -0.5)
            logger.info(
                "An estimated %.1f%% of %d documents are good.", 100 * prior, counts[1]
            )
            weights = _minimise_risk(
                train_df,
                counts,
                ridge / counts[0] ** 0.5,
                max_passes,
                low_prior,
                weights,
            )
            return cls(levels, weights, prior, low_prior)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the probability that `text` is high quality.

        Null text is treated as empty, and identical texts get identical scores. A very long text is scored in a single
        task and needs tens of times its size in memory. Empty input gives empty output.
        """
        levels, weights = self.levels, self.weights

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = [
                (text_features(block, levels) * weights).sum(axis=1)
                for _, block in iter_text_blocks(texts)
            ]
            return pa.array(_sigmoid(np.concatenate(margins)))

        return docs.withColumn("score", predict_proba(text_bytes()))


def text_features(block: TextBlock, levels: np.ndarray) -> np.ndarray:
    """Return one feature vector per text.

    Features are an intercept and square-root-transformed ratios for n-gram frequency levels, character groups,
    lengths and repetition.
    """
    sizes = np.diff(block.bounds)
    words = block.words()
    counts = block_counts(block)
    groups = np.frombuffer(block.data.translate(_GROUP_OF_BYTE), np.uint8)
    bounds = block.bounds.tolist()
    char_counts = np.array(
        [
            np.bincount(groups[start:end], minlength=len(_CHARACTER_GROUPS) + 1)
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    text_ids = counts_to_group_ids(words.counts)
    num_bins = len(_WORD_LENGTH_EDGES) + 1
    length_counts = np.bincount(
        text_ids * num_bins + np.digitize(words.lengths, _WORD_LENGTH_EDGES),
        minlength=block.size * num_bins,
    )
    adjacent_repeats = np.bincount(
        text_ids[1:][np.diff(salt_hashes(block.hashes(words), text_ids)) == 0],
        minlength=block.size,
    )
    word_stats = np.column_stack(
        [
            length_counts.reshape(-1, num_bins),
            adjacent_repeats,
            counts["n_repeat_words"],
        ]
    )
    line_counts = char_counts[:, 1 + _CHARACTER_GROUPS.index("\n")] + 1
    ratios = [
        np.ones(block.size),
        compute_cumulative_level_shares(block, levels),
        np.column_stack([char_counts, counts["n_symbols"]])
        / np.maximum(sizes, 1)[:, None],
        word_stats / np.maximum(words.counts, 1)[:, None],
        counts["n_dup_lines"] / line_counts,
        1 / (words.counts + 1),
    ]
    return np.sqrt(np.column_stack(ratios)).astype(np.float32)


def _extract_packed_features(text: Column, levels: np.ndarray) -> Column:
    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for _, block in iter_text_blocks(texts)
            for row in text_features(block, levels)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return extract_features(text)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _sum_over_rows(
    df: DataFrame, aggregate_batch: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Sum `aggregate_batch(features, is_trusted)`, a vector of length `size`, over all batches of `df`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.zeros(size)
        for batch in batches:
            features = np.frombuffer(
                b"".join(batch["features"].to_pylist()), np.float32
            ).reshape(batch.num_rows, -1)
            total += aggregate_batch(
                features.astype(np.float64),
                batch["is_trusted"].to_numpy(zero_copy_only=False),
            )
        yield [np.arange(size), total]

    sums = (
        map_partitions(df, sum_partition, "place int, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _estimate_prior(
    df: DataFrame, ridge: float, max_passes: int, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the class prior from best bin estimation (Garg et al., 2021) and the last fitted weights.

    Above a score threshold that only positives reach, the fraction of all documents equals the prior times the
    fraction of trusted documents. The threshold is chosen to minimise an upper confidence bound on that ratio.

    Any prior below the true value ranks documents correctly. Scoring uses two-fold cross-fitting because a model is
    biased towards the trusted rows it was trained on.
    """

    def compute_histograms(features: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        bins = (_sigmoid(-features @ weights) * (_SCORE_BINS - 1)).astype(int)
        return np.concatenate(
            [
                np.bincount(subset, minlength=_SCORE_BINS)
                for subset in (bins[is_trusted], bins)
            ]
        )

    folds = [df.filter(f"half = {fold}") for fold in (0, 1)]
    bin_counts = 0
    for train_df, holdout_df in (folds, folds[::-1]):
        if (counts := _count_trusted_and_total(train_df))[0]:
            weights = _minimise_risk(
                train_df,
                counts,
                ridge / counts[0] ** 0.5,
                max_passes,
                _RANKING_PRIOR,
                weights,
            )
        bin_counts += _sum_over_rows(holdout_df, compute_histograms, 2 * _SCORE_BINS)
    trusted_tail, overall_tail = bin_counts.reshape(2, -1).cumsum(axis=1)
    error_bound = sum(
        np.sqrt(np.log(4 / _PRIOR_ERROR_CHANCE) / (2 * tail[-1]))
        for tail in (trusted_tail, overall_tail)
    )
    trusted_tail, overall_tail = (
        tail[trusted_tail > 0] / tail[-1] for tail in (trusted_tail, overall_tail)
    )
    return (
        min(
            float(
                (overall_tail / trusted_tail)[
                    np.argmin((overall_tail + error_bound) / trusted_tail)
                ]
            ),
            1.0,
        ),
        weights,
    )


def _count_trusted_and_total(df: DataFrame) -> tuple[int, int]:
    return tuple(df.selectExpr("count_if(is_trusted)", "count(*)").first())


class _Quadratic(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def _compute_risk_branches(
    df: DataFrame,
    counts: tuple[int, int],
    ridge: float,
    prior: float,
    weights: np.ndarray,
) -> tuple[_Quadratic, _Quadratic]:
    """Return both branches of the regularised risk: with zero negative-class loss, and with its unbiased estimate."""

    def compute_negative_loss(features: np.ndarray) -> np.ndarray:
        margins = features @ weights
        probabilities = _sigmoid(margins)
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        return np.concatenate(
            [
                [np.logaddexp(0, margins).sum()],
                probabilities @ features,
                hessian.ravel(),
            ]
        )

    def compute_branch_losses(
        features: np.ndarray, is_trusted: np.ndarray
    ) -> np.ndarray:
        trusted = features[is_trusted]
        trusted_weight = prior / counts[0]
        positive_risk = trusted_weight * compute_negative_loss(-trusted)
        return np.concatenate(
            [
                positive_risk,
                positive_risk
                + compute_negative_loss(features) / counts[1]
                - trusted_weight * compute_negative_loss(trusted),
            ]
        )

    size = len(weights)
    penalty = ridge * np.concatenate(
        [[weights @ weights / 2], weights, np.eye(size).ravel()]
    )
    branches = (
        _sum_over_rows(df, compute_branch_losses, 2 * len(penalty)).reshape(2, -1)
        + penalty
    )
    clamped, unbiased = (
        _Quadratic(
            branch[0], branch[1 : size + 1], branch[size + 1 :].reshape(size, size)
        )
        for branch in branches
    )
    return clamped, unbiased


def _minimise_risk(
    df: DataFrame,
    counts: tuple[int, int],
    ridge: float,
    max_passes: int,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise the maximum of the two risk branches using Newton's method.

    A Lagrange multiplier keeps the branches equal at the non-differentiable boundary between them.
    """
    step, risk, multiplier = np.zeros(len(weights)), np.inf, 1.0
    for _ in range(max_passes):
        clamped, unbiased = _compute_risk_branches(
            df, counts, ridge, prior, weights + step
        )
        if max(clamped.value, unbiased.value) > risk:
            step = step / 2
            continue
        weights = weights + step
        risk = max(clamped.value, unbiased.value)
        hessian = clamped.hessian + multiplier * (unbiased.hessian - clamped.hessian)
        grad_diff = unbiased.gradient - clamped.gradient
        base_step, correction = np.linalg.solve(
            hessian, -np.column_stack([clamped.gradient, grad_diff])
        ).T
        multiplier = np.clip(
            (unbiased.value - clamped.value + grad_diff @ base_step)
            / max(-grad_diff @ correction, 1e-300),
            0,
            1,
        )
        step = base_step + multiplier * correction
        if (
            risk
            - max(
                branch.value + branch.gradient @ step for branch in (clamped, unbiased)
            )
            <= _TOLERANCE
        ):
            return weights + step
    logger.warning("The quality model has not converged in %d passes.", max_passes)
    return weights
