"""Document quality filtering based on word counts and per-language perplexity bands."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.frames import KeyedRows, store, materialize_result, text_bytes
from wardlink.llm.kneser_ney import KneserNeyModel
from wardlink.llm.passages import strip_common_passages
from wardlink.llm.sieve import sieved_difference, prefiltered_join
from wardlink.llm.sketches import find_near_duplicate_rows, minhash_signature
from wardlink.llm.text_stats import BASE_COUNT_COLUMNS, text_counts
from wardlink.operators.skew import spread_join

QUALITY_COLUMNS = (
    *BASE_COUNT_COLUMNS,
    "base_failed",
    "kept",
    "n_spelled_words",
    "log_perplexity",
    "band_low",
    "band_high",
)

# Relative precision of the quartiles. This gives each language a histogram of a few thousand bins.
_HISTOGRAM_BIN_WIDTH = 0.001
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than `min_words` words or over `max_repeat_percent` repeated words.

    Perplexity is normalized per spelled word, so predictable symbols attached to or between words do not lower
    it. For scripts without spaces, set `per_word` to False to normalize per byte.

    A language's accepted band extends `spreads_below` spreads below and `spreads_above` spreads above its median log
    perplexity. A spread is the standard deviation estimated from the IQR, floored at `min_spread` times the median.
    Unlike fixed percentiles, this band rejects nothing in a clean corpus. Formulaic text falls below the band and
    gibberish above it.

    A passage is common if it appears in at least `passage_share` of a language's distinct texts and in at least
    `passage_texts` texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    per_word: bool = True
    spreads_below: float = 6.0
    spreads_above: float = 5.0
    min_spread: float = 0.02
    passage_share: float = 0.01
    passage_texts: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Add or overwrite `QUALITY_COLUMNS` on a DataFrame with `doc_id`, `text` and `lang`.

    `kept` is true if a document passes the base rules and its `log_perplexity` is within its language's band. The
    model is fitted on the input documents unless one is provided, such as a model of a trusted corpus.

    Exact and near duplicates within a language count once toward the model and bands, so a heavily duplicated text
    cannot dominate them. For the same reason, common passages are stripped from a text before fitting and scoring,
    provided at least `min_words` words remain.

    Null text is treated as empty and fails the base rules. A null `lang` is treated as a separate language. Each row
    is evaluated on its own text regardless of `doc_id`, and identical texts in a language get identical results.
    A very long text is processed whole in one task, using tens of times its size in memory. Empty input produces
    empty output.
    """
    keyed_rows = KeyedRows.of(docs, "doc_id")
    quality_results = materialize_result(
        docs.sparkSession, lambda: _apply_quality_rules(keyed_rows, rules, model)
    )
    return keyed_rows.attach(
        quality_results, lambda result: {name: result[name] for name in QUALITY_COLUMNS}
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, unchanged."""
    keyed_rows = KeyedRows.of(docs, "doc_id")
    return keyed_rows.without(
        lambda: _apply_quality_rules(keyed_rows, rules, model).filter("NOT kept")
    )


def _apply_quality_rules(
    keyed_rows: KeyedRows, rules: QualityRules, model: KneserNeyModel | None
) -> DataFrame:
    language = F.col("lang").cast("string")
    text = text_bytes()
    texts = keyed_rows.select(lang=language, text=text)
    counts = keyed_rows.select(
        language=F.xxhash64(language),
        n_bytes=F.octet_length(text),
        counts=text_counts(text),
        sketch=minhash_signature(text),
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    counts = store(
        counts.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", F.expr(base_failed))
    )
    # Deduplicate separately by `base_failed`, so a failing text never represents a near duplicate that passes.
    signatures = counts.select(
        "row", F.xxhash64("language", "base_failed").alias("kind"), "sketch"
    )
    duplicates = materialize_result(
        texts.sparkSession, lambda: find_near_duplicate_rows(signatures)
    )

    min_doc_frequency = F.expr(
        f"greatest({rules.passage_share}D * count(*), {rules.passage_texts}) AS least"
    )
    passage_thresholds = store(
        counts.join(duplicates, "row", "left_anti")
        .groupBy("language")
        .agg(min_doc_frequency)
    )
    deduplicated = prefiltered_join(texts, duplicates, "left_anti")
    stripped = materialize_result(
        texts.sparkSession,
        lambda: strip_common_passages(
            texts, deduplicated, passage_thresholds, rules.min_words
        ),
    )
    if not stripped.isEmpty():
        unchanged = sieved_difference(
            texts, store(stripped.select("row")), counts.select("row")
        )
        texts = unchanged.unionByName(stripped.select(*texts.columns))
        deduplicated = prefiltered_join(texts, duplicates, "left_anti")

    model = model or KneserNeyModel.fit(
        deduplicated.drop("row"), rules.order, min_count=2
    )
    length_column = "n_spelled_words" if rules.per_word else "n_bytes"
    scored = counts.drop("sketch").join(model.log_probabilities(texts), "row")
    scored = scored.join(
        stripped.selectExpr("row", f"{length_column} AS units_left"), "row", "left"
    )
    scored = store(
        scored.withColumn(
            "log_perplexity",
            F.expr(f"-log_probability / (nvl(units_left, {length_column}) + 1)"),
        )
    )
    return (
        spread_join(
            scored,
            store(
                _compute_perplexity_bands(
                    scored.join(duplicates, "row", "left_anti"), rules
                )
            ),
            ["language"],
        )
        .withColumn(
            "kept",
            F.expr("NOT base_failed AND log_perplexity BETWEEN band_low AND band_high"),
        )
        .select("row", *QUALITY_COLUMNS)
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's log perplexity band from its quartiles.

    Quartiles come from an exact histogram, which needs one pre-aggregated shuffle and is independent of partitioning.
    """

    def quartile(n: int) -> Column:
        return F.min(
            F.when(
                F.expr(f"4 * so_far >= {n} * total"),
                F.expm1(F.col("step") * _HISTOGRAM_BIN_WIDTH),
            )
        )

    spread = F.greatest(
        (quartile(3) - quartile(1)) / _NORMAL_IQR,
        rules.min_spread * quartile(2),
        F.lit(_HISTOGRAM_BIN_WIDTH),
    )
    return (
        scored.groupBy(
            "language",
            "base_failed",
            F.round(F.log1p("log_perplexity") / _HISTOGRAM_BIN_WIDTH).alias("step"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn(
            "all_failed", F.expr("min(base_failed) OVER (PARTITION BY language)")
        )
        .filter("all_failed OR NOT base_failed")
        .withColumn(
            "so_far", F.expr("sum(n) OVER (PARTITION BY language ORDER BY step)")
        )
        .withColumn("total", F.expr("sum(n) OVER (PARTITION BY language)"))
        .groupBy("language")
        .agg(
            (quartile(2) - rules.spreads_below * spread).alias("band_low"),
            (quartile(2) + rules.spreads_above * spread).alias("band_high"),
        )
    )
