"""Unsupervised clustering of ECGs into phenotypes."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.concurrency import map_concurrently
from wardlink.functions.measures import valid_measure_or_null
from wardlink.sources.inputs import open_sources
from wardlink.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = {
    "rr_interval": valid_measure_or_null("rr_interval"),
    "qrs_ms": f"{valid_measure_or_null('qrs_end')} - {valid_measure_or_null('qrs_onset')}",
    "qt_ms": f"{valid_measure_or_null('t_end')} - {valid_measure_or_null('qrs_onset')}",
    "qrs_axis": valid_measure_or_null("qrs_axis"),
}

# K-means can converge to a poor local minimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_TOLERANCE = 5e-3


def ecg_phenotype_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, max_iterations: int = 50
) -> DataFrame:
    """Cluster ECGs with complete measurements using k-means on RR interval, QRS duration, QT interval and QRS axis.

    If the best fit reaches `max_iterations`, a warning is logged and the model is still used.
    """
    ecgs = open_sources(spark, data_dir)["ecg_measurements"]
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    measurements = materialize(
        ecgs.selectExpr("study_id", *feature_exprs).dropna().distinct()
    )
    moments = measurements.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    ).first()
    z_score_exprs = [
        f"({name} - ({mean!r}D)) / {stddev!r}D"
        for name, (mean, stddev) in zip(_FEATURES, moments)
        if stddev
    ]
    if not z_score_exprs:
        return measurements.withColumn("cluster_no", F.lit(0))
    features_df = measurements.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_score_exprs)})"))
    )

    def fit(seed: int):
        return KMeans(
            k=clusters, seed=seed, maxIter=max_iterations, tol=_TOLERANCE
        ).fit(features_df)

    best_model = min(
        map_concurrently(spark, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= max_iterations:
        log.warning(
            "The ECG clusters have not converged in %s iterations.", max_iterations
        )
    clustered_df = best_model.transform(features_df)
    min_study_ids = dict(
        clustered_df.groupBy("prediction").agg(F.min("study_id")).collect()
    )
    cluster_no = (
        F.array_position(
            F.lit(sorted(min_study_ids, key=min_study_ids.get)), F.col("prediction")
        )
        - 1
    )
    return clustered_df.select(
        *measurements.columns, cluster_no.cast("int").alias("cluster_no")
    )
