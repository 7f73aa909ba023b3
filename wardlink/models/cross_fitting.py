"""Out-of-fold prediction and evaluation.

Patients are split into two folds and each fold is scored by a model trained on the other, so every
row gets an out-of-sample prediction with no leakage between a patient's stays.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.concurrency import map_concurrently
from wardlink.operators.ordered import ordered_groups, sum_before
from wardlink.sources.scratch import materialize

log = logging.getLogger(__name__)

FOLDS = (0, 1)
FOLD_EXPR = "CAST(pmod(subject_id, 2) AS int) AS fold"

_TOLERANCE = 1e-4


def cross_fit_logistic(
    df: DataFrame, label: str, prior_precision: float, max_iterations: int = 100
) -> DataFrame:
    """Add the out-of-fold `probability` of a binary `label` to a materialized DataFrame with `fold` and `features`.

    Rows with a null label are scored but excluded from training. The ridge penalty is a fixed prior,
    so regularization weakens as the data grows; it assumes roughly unit-scale features. If a training
    fold has only one class, the prediction is its label mean, or 0.5 if it has no labelled rows. A fit
    that reaches `max_iterations` logs a warning and is still used.
    """
    labelled_df = df.filter(f"{label} IS NOT NULL")
    summary = labelled_df.groupBy("fold").agg(F.count("*"), F.avg(label)).collect()
    stats_by_fold = {fold: (count, mean) for fold, count, mean in summary}

    def score_fold(fold: int) -> DataFrame:
        holdout_df = df.filter(f"fold = {fold}")
        train_count, label_mean = stats_by_fold.get(1 - fold, (0, 0.5))
        if train_count == 0 or label_mean in (0, 1):
            return holdout_df.withColumn("probability", F.lit(float(label_mean)))
        estimator = LogisticRegression(
            labelCol=label,
            regParam=prior_precision / train_count,
            standardization=False,
            maxIter=max_iterations,
            tol=_TOLERANCE,
            predictionCol="",
            rawPredictionCol="",
        )
        model = estimator.fit(labelled_df.filter(f"fold <> {fold}"))
        if model.summary.totalIterations >= max_iterations:
            log.warning(
                "The model of %s for fold %s has not converged in %s iterations.",
                label,
                fold,
                max_iterations,
            )
        scored_df = model.transform(holdout_df)
        return scored_df.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(df.sparkSession, score_fold, FOLDS)
    )


def area_under_roc(
    scored_df: DataFrame, group_cols: Sequence[str], label: str, score_col: str
) -> DataFrame:
    """Compute the exact `auc` per group, counting ties as half. It is null unless both classes are present."""
    counts_by_score = materialize(
        scored_df.groupBy(*group_cols, score_col).agg(
            F.expr(f"count_if({label} = 1) AS positives"),
            F.expr(f"count_if({label} = 0) AS negatives"),
        )
    )
    ranked = ordered_groups(counts_by_score, group_cols, [score_col]).scan(
        negatives_below=sum_before("negatives")
    )
    u_statistic = "sum(positives * (negatives_below + negatives / 2))"
    auc_expr = f"try_divide({u_statistic}, CAST(sum(positives) AS double) * sum(negatives)) AS auc"
    return ranked.rows.groupBy(*group_cols).agg(F.expr(auc_expr))


def report_auc(
    model_name: str, scored_df: DataFrame, group_col: str, label: str, score_col: str
) -> DataFrame:
    """Materialize and return the predictions, logging their ROC AUC per `group_col`."""
    scored_df = materialize(scored_df)
    for group_value, auc in sorted(
        area_under_roc(scored_df, [group_col], label, score_col).collect()
    ):
        log.info(
            "%s: area under the ROC curve for %s %s is %s",
            model_name,
            group_col,
            group_value,
            auc,
        )
    return scored_df
