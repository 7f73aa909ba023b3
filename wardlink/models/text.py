"""Text classification models for notes and reports."""

import logging
from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.concurrency import map_concurrently
from wardlink.functions.text import decode_report, words
from wardlink.models.cross_fitting import (
    FOLD_EXPR,
    FOLDS,
    cross_fit_logistic,
    report_auc,
)
from wardlink.operators.cohort import index_cohort
from wardlink.operators.notes import assign_notes
from wardlink.operators.skew import repartition_small_input
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import FINDINGS
from wardlink.sources.scratch import materialize
from wardlink.sources.tables import Sources

log = logging.getLogger(__name__)

HEART_FINDINGS = ("cardiomegaly", "edema", "pleural_effusion")

# Words and n-grams are hashed, so these bound feature vector and model sizes regardless of the corpus.
_WORD_BUCKETS = 1 << 18
_PHRASE_BUCKETS = 1 << 16

_PHRASE_PRIOR_PRECISION = 1.0


def note_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's main class out of fold, using naive Bayes on the words in its discharge notes."""
    stays = materialize(_extract_discharge_terms(open_sources(spark, data_dir)))
    classes_by_fold = dict(
        stays.groupBy("fold").agg(F.sort_array(F.collect_set("main_class"))).collect()
    )

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = stays.filter(f"fold = {fold}")
        classes = classes_by_fold.get(1 - fold, [None])
        if len(classes) == 1:
            return holdout_df.withColumn(
                "predicted_class", F.lit(classes[0]).cast("string")
            )
        return _fit_predict_naive_bayes(
            stays.filter(f"fold <> {fold}"), holdout_df, classes
        )

    scored_df = reduce(
        DataFrame.unionByName, map_concurrently(spark, predict_fold, FOLDS)
    )
    predictions = materialize(scored_df.drop("terms"))
    accuracy_expr = F.expr("avg(if(predicted_class = main_class, 1, 0))")
    for fold, accuracy in sorted(
        predictions.groupBy("fold").agg(accuracy_expr).collect()
    ):
        log.info("Main class from notes: accuracy for fold %s is %s", fold, accuracy)
    return predictions


def _extract_discharge_terms(sources: Sources) -> DataFrame:
    """Collect the distinct hashed words across each stay's discharge notes, skipping notes with null text."""
    index = index_cohort(sources, ["main_class"])
    notes = sources["notes"].filter("note_file = 'discharge' AND text IS NOT NULL")
    return (
        assign_notes(notes, index)
        # explode_outer emits a null for a note with no words, which keeps its stay in the result.
        .selectExpr(
            "hadm_id", f"explode_outer(array_distinct({words('text')})) AS word"
        )
        .groupBy("hadm_id")
        .agg(
            F.expr(
                f"CAST(collect_set(pmod(hash(word), {_WORD_BUCKETS})) AS array<string>) AS terms"
            )
        )
        .join(index.stays, "hadm_id")
        .selectExpr("hadm_id", "subject_id", FOLD_EXPR, "main_class", "terms")
    )


def _fit_predict_naive_bayes(
    train_df: DataFrame, holdout_df: DataFrame, classes: list[str]
) -> DataFrame:
    class_names = F.lit(classes)
    labelled_df = train_df.withColumn(
        "label", F.array_position(class_names, F.col("main_class")) - 1
    )
    count_vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_WORD_BUCKETS
    )
    count_model = count_vectorizer.fit(labelled_df)
    scored_df = (
        NaiveBayes()
        .fit(count_model.transform(labelled_df))
        .transform(count_model.transform(holdout_df))
    )
    return scored_df.select(
        *holdout_df.columns,
        class_names[F.col("prediction").cast("int")].alias("predicted_class"),
    )


def report_finding_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-fold probabilities of three cardiac findings for every decodable X-ray report.

    N-grams of up to three words let the model distinguish positive, negated and uncertain mentions.
    """
    studies = repartition_small_input(open_sources(spark, data_dir)["cxr_studies"])
    is_labelled = f"coalesce({', '.join(FINDINGS)}) IS NOT NULL"
    reports = (
        studies.selectExpr("*", f"{decode_report('report_file')} AS text")
        .filter("text IS NOT NULL")
        .selectExpr(
            "study_id",
            FOLD_EXPR,
            f"{words('text')} AS phrases_1",
            *(
                f"if({is_labelled}, if({name} = 1, 1, 0), NULL) AS {name}"
                for name in HEART_FINDINGS
            ),
        )
    )
    for n in (2, 3):
        reports = NGram(n=n, inputCol="phrases_1", outputCol=f"phrases_{n}").transform(
            reports
        )
    hasher = HashingTF(
        inputCol="phrases",
        outputCol="features",
        numFeatures=_PHRASE_BUCKETS,
        binary=True,
    )
    ngrams_df = reports.withColumn(
        "phrases", F.concat("phrases_1", "phrases_2", "phrases_3")
    )
    features_df = materialize(
        hasher.transform(ngrams_df).select(
            "study_id", "fold", "features", *HEART_FINDINGS
        )
    )

    def predict_finding(finding: str) -> DataFrame:
        return cross_fit_logistic(
            features_df, finding, _PHRASE_PRIOR_PRECISION
        ).selectExpr(
            "study_id",
            f"'{finding}' AS finding",
            "fold",
            f"{finding} AS is_present",
            "probability",
        )

    scored_df = reduce(
        DataFrame.unionByName, map_concurrently(spark, predict_finding, HEART_FINDINGS)
    )
    return report_auc(
        "Findings from reports", scored_df, "finding", "is_present", "probability"
    )
