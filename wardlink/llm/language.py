"""Identify the language of web pages by Bayesian fusion of text, markup and host signals.

    posterior  ∝  P(text | language)  ·  P(declared language | language)  ·  P(language | host)

The text likelihood comes from byte trigram counts in labelled documents. The other two factors are estimated
from the crawl itself: each page contributes a soft vote based on its text alone, and Spark aggregates the votes
by declared language and by host. Priors are smoothed hierarchically: host towards domain, domain towards suffix
(TLD), and suffix towards the global prior and the main language of the suffix's country. Each page's own vote is
excluded from its prior (leave-one-out).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.errors import ConfigurationError
from wardlink.llm.arrays import (
    to_list_array,
    find_equal_runs,
    flatten_list_array,
    iter_label_groups,
    iter_text_blocks,
)
from wardlink.llm.frames import map_batches, store, materialize_result, text_bytes
from wardlink.llm.markup import extract_host, parse_page
from wardlink.operators.skew import spread_join

_HASH_BUCKET_BITS = 16

# Main language for each country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "bg": "bg",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "eg": "ar",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "sa": "ar",
    "se": "sv",
    "sk": "sk",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
_SUFFIX_PRIOR_WEIGHT = 0.7
# Matches the last two labels of a host, or three under a country's second-level domain, as in example.co.uk.
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"

# Weight of the parent prior at each level of the hierarchy, as a pseudo-count of pages.
_PRIOR_PAGES = 5.0
# Prior probabilities that the markup declares the correct language, a wrong one, or none.
_DECLARED_RIGHTLY = 0.7
_DECLARED_WRONGLY = 0.1
_UNDECLARED = 0.2
# Trigrams overlap and repeat within a topic, so a text's effective sample size is about a third of its trigram
# count and saturates at a third of this value.
_SATURATION = 600
_SMOOTHING = 0.1

_URL_LEVELS = ("suffix", "domain", "host")
_RESULT_SCHEMA = "lang string, confidence double, text_lang string, declared_lang string, host_lang string"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of byte trigram hash buckets (rows) for each of the `languages` (columns)."""

    languages: Sequence[str]
    log_chances: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 256) -> LanguageModel:
        """Fit the model on the full `text` of each document. Rows with a null or empty `text` or `lang` are ignored.

        The model is collected and broadcast, at 256 KB per language. Exceeding `max_languages` raises an error instead
        of dropping languages; the limit prevents a wrong label column from exhausting memory.
        """
        texts = docs.select(
            F.col("lang").cast("string"), text_bytes().alias("text")
        ).filter("lang != ''")
        labels = (
            texts.select("lang").distinct().orderBy("lang").limit(max_languages + 1)
        )
        languages = [name for (name,) in labels.collect()]
        if len(languages) > max_languages:
            raise ConfigurationError(
                f"The documents have more than {max_languages} languages; raise max_languages."
            )
        bucket_counts = map_batches(
            texts,
            partial(_count_trigrams, languages=languages),
            "cell int, language int, n long",
        )
        bucket, language, n = (
            column.to_numpy()
            for column in bucket_counts.groupBy("cell", "language").sum("n").toArrow()
        )
        counts = np.zeros((1 << _HASH_BUCKET_BITS, len(languages)))
        counts[bucket, language] = n
        is_seen = counts.any(axis=0)
        counts = counts[:, is_seen] + _SMOOTHING
        seen_languages = [
            name for name, has_text in zip(languages, is_seen) if has_text
        ]
        return cls(
            seen_languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)
        )


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each (`page_id`, `url`, `html`) row.

    Returns `page_id`, `url`, `lang` and its posterior `confidence`, plus the prediction from each signal alone:
    `text_lang` (null without text), `declared_lang` (null if the markup declares none of the model's languages)
    and `host_lang`. Ties are broken alphabetically.

    Pages without text rely on the remaining signals, and pages without a host use the global prior. Every row
    votes; rows are not deduplicated by id. If the model has no languages, all predictions are null. Very long pages
    are parsed in full, in one task and in linear time. Other columns are ignored, and empty input gives empty output.
    """
    if not model.languages:
        null_columns = (
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in map(str.split, _RESULT_SCHEMA.split(", "))
        )
        return pages.select("page_id", "url", *null_columns)
    return materialize_result(
        pages.sparkSession, partial(_predict_languages, pages, model)
    )


def _predict_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    languages = list(model.languages)
    log_probs = pages.sparkSession.sparkContext.broadcast(model.log_chances)

    @F.arrow_udf("declared int, likelihoods array<double>, vote array<double>")
    def extract_signals(markup: pa.Array) -> pa.Array:
        return _extract_language_signals(markup, languages, log_probs)

    def sum_votes(votes_col: str, alias: str) -> Column:
        return F.array(
            *(F.sum(F.col(votes_col)[index]) for index in range(len(languages)))
        ).alias(alias)

    signals = pages.select(
        "page_id", "url", extract_signals(text_bytes("html")).alias("own")
    )
    signals = store(
        signals.select(
            "page_id", "url", extract_host(F.col("url")).alias("host"), "own.*"
        )
    )
    votes_by_declaration = np.zeros((len(languages) + 1, len(languages)))
    for declared, votes in (
        signals.groupBy("declared").agg(sum_votes("vote", "votes")).collect()
    ):
        votes_by_declaration[declared] = votes

    domain = F.coalesce(
        F.nullif(
            F.regexp_extract(F.substring_index("host", ".", -3), _DOMAIN_PATTERN, 1),
            F.lit(""),
        ),
        "host",
    )
    hosts = signals.groupBy("host").agg(sum_votes("vote", "host_votes"))
    priors = hosts = store(
        hosts.withColumns(
            {"domain": domain, "suffix": F.substring_index("host", ".", -1)}
        )
    )
    for level in ("domain", "suffix"):
        votes = store(
            hosts.groupBy(level).agg(sum_votes("host_votes", f"{level}_votes"))
        )
        priors = spread_join(priors, votes, [level], like=hosts)

    @F.arrow_udf(_RESULT_SCHEMA)
    def combine_signals(rows: pa.Array) -> pa.Array:
        return _combine_language_signals(rows, languages, votes_by_declaration)

    inputs = F.struct(
        "declared",
        "likelihoods",
        "vote",
        "suffix",
        *(f"{level}_votes" for level in _URL_LEVELS),
    )
    predictions = spread_join(signals, store(priors), ["host"]).withColumn(
        "fused", combine_signals(inputs)
    )
    return predictions.select("page_id", "url", "fused.*")


def _hash_trigrams(text: bytes) -> np.ndarray:
    values = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    return (
        (values[:-2] << 16 | values[1:-1] << 8 | values[2:]) * np.uint32(0x9E3779B1)
    ) >> (32 - _HASH_BUCKET_BITS)


def _count_trigrams(batch: pa.RecordBatch, languages: Sequence[str]) -> Iterator[list]:
    for language, row_indices in iter_label_groups(batch["lang"]):
        counts = np.zeros(1 << _HASH_BUCKET_BITS, np.int64)
        for _, block in iter_text_blocks(batch["text"].take(row_indices)):
            buckets = _hash_trigrams(block.data)
            boundary_indices = (block.bounds[1:-1, None] - (1, 2)).ravel()
            buckets = np.delete(
                buckets,
                boundary_indices[
                    (boundary_indices >= 0) & (boundary_indices < len(buckets))
                ],
            )
            counts += np.bincount(buckets, minlength=len(counts))
        buckets = np.flatnonzero(counts)
        yield [
            buckets,
            np.full(len(buckets), languages.index(language)),
            counts[buckets],
        ]


def _extract_language_signals(
    markup: pa.Array, languages: Sequence[str], log_probs: Broadcast
) -> pa.Array:
    """Return each page's declared language index (or -1), text log likelihoods and soft vote."""
    language_indices = {name.lower(): index for index, name in enumerate(languages)}
    declared = np.empty(len(markup), np.int32)
    log_likelihoods = np.zeros((len(markup), len(languages)))
    for row, source in enumerate(markup):
        page = parse_page(source.as_py().decode(errors="replace"))
        tag = (page.language or "").strip()
        declared[row] = language_indices.get(
            tag, language_indices.get(re.split("[-_, ]", tag)[0], -1)
        )
        # Exclude boilerplate: menus and ads are often in a different language from the main content.
        text = " ".join(
            text for text, _, element in page.blocks if not element.is_furniture
        )
        buckets = np.sort(_hash_trigrams(f" {text} ".encode()))
        run_starts, counts = find_equal_runs(buckets)
        log_likelihoods[row] = (
            counts
            @ log_probs.value[buckets[run_starts]]
            / (3 + 3 * len(buckets) / _SATURATION)
        )
    votes = _softmax(log_likelihoods) * log_likelihoods.any(axis=1, keepdims=True)
    list_arrays = (
        to_list_array(matrix.ravel(), np.full(len(markup), len(languages)))
        for matrix in (log_likelihoods, votes)
    )
    return pa.StructArray.from_arrays(
        [declared, *list_arrays], ["declared", "likelihoods", "vote"]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _combine_language_signals(
    rows: pa.StructArray, languages: Sequence[str], votes_by_declaration: np.ndarray
) -> pa.Array:
    def get_matrix(field_name: str) -> np.ndarray:
        return flatten_list_array(rows.field(field_name))[0].reshape(
            len(rows), len(languages)
        )

    def update_prior(prior: np.ndarray, votes: np.ndarray) -> np.ndarray:
        counts = np.maximum(votes - page_vote, 0) + _PRIOR_PAGES * prior
        return counts / counts.sum(axis=1, keepdims=True)

    def decode_labels(
        indices: np.ndarray, is_missing: np.ndarray | None = None
    ) -> pa.Array:
        return pa.array(languages).take(pa.array(indices, mask=is_missing))

    page_vote = get_matrix("vote")
    declared = rows.field("declared").to_numpy()
    suffixes = rows.field("suffix").to_pylist()
    prior = global_prior = update_prior(
        1 / len(languages), votes_by_declaration.sum(axis=0)
    )
    is_suffix_language = np.array(
        [SUFFIX_LANGUAGES.get(suffix, "") for suffix in suffixes]
    )[:, None] == np.array(languages)
    prior = prior + _SUFFIX_PRIOR_WEIGHT * (
        is_suffix_language - prior * is_suffix_language.any(axis=1, keepdims=True)
    )
    for level in _URL_LEVELS:
        prior = update_prior(prior, get_matrix(f"{level}_votes"))
    prior = np.where(np.array(list(map(bool, suffixes)))[:, None], prior, global_prior)

    posterior = _softmax(
        get_matrix("likelihoods")
        + np.log(
            prior * _compute_declaration_likelihoods(votes_by_declaration)[declared]
        )
    )
    results = [
        decode_labels(posterior.argmax(axis=1)),
        posterior.max(axis=1),
        decode_labels(page_vote.argmax(axis=1), ~page_vote.any(axis=1)),
        decode_labels(declared, declared < 0),
        decode_labels(prior.argmax(axis=1)),
    ]
    return pa.StructArray.from_arrays(
        results, [field.split()[0] for field in _RESULT_SCHEMA.split(", ")]
    )


def _compute_declaration_likelihoods(votes_by_declaration: np.ndarray) -> np.ndarray:
    """Return P(declaration | language), with one row per declared language and a final row for no declaration."""
    num_languages = votes_by_declaration.shape[1]
    prior = np.where(
        np.eye(num_languages + 1, num_languages),
        _DECLARED_RIGHTLY,
        _DECLARED_WRONGLY / max(num_languages - 1, 1),
    )
    prior[-1] = _UNDECLARED
    counts = votes_by_declaration + _PRIOR_PAGES * prior
    return counts / counts.sum(axis=0)
