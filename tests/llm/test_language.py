"""Test how language identification weighs text, declared language and host signals. All pages are synthetic."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    table,
    add_conflicting_columns,
)
from wardlink.errors import ConfigurationError
from wardlink.llm.language import LanguageModel, identify_languages

LANGUAGES = ("de", "en", "fr")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, TextGenerator(1, lang).text(5_000), lang) for lang in LANGUAGES] + [
        (2, None, "xx"),
        (None, "text", None),
    ]
    return LanguageModel.fit(
        add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    )


def page(lang, declared_lang=None, words=60):
    text = TextGenerator(words, lang).text(words) if lang else ""
    return f'<html lang="{declared_lang or ""}"><nav>{TextGenerator(2).text(200)}</nav><p>{text}</p></html>'


def test_combines_text_declared_language_and_host_signals(
    spark, model, no_broadcast, small_slices
):
    # Half the pages in each language declare it, so a missing declaration is uninformative.
    lang_by_host = {f"{lang}.{lang}-site.example": lang for lang in LANGUAGES} | {
        "big.example": "en"
    }
    crawl = [
        (f"http://{host}/", page(lang, n % 2 * lang, 40 + n))
        for host, lang in lang_by_host.items()
        for n in range(12)
    ]
    cases = {
        ("http://de.de-site.example/", page("fr", "de")): "fr",
        ("http://new.example/", page(None, "FR-ca")): "fr",
        ("http://de.de-site.example/", page(None)): "de",
        ("http://shop.fr-site.example/", page(None)): "fr",
        ("http://made-up-for-tests.de/", page(None)): "de",
        (None, page(None, "tlh")): "en",
    }
    rows = [(page_id, *row) for page_id, row in enumerate([*cases, *crawl])]
    actual = collect_sorted_by_id(
        identify_languages(table(spark, rows, PAGES_SCHEMA), model), "page_id"
    )

    assert [row.lang for row in actual[: len(cases)]] == list(cases.values())
    assert (actual[0].text_lang, actual[0].declared_lang, actual[0].host_lang) == (
        "fr",
        "de",
        "de",
    )
    assert (actual[5].text_lang, actual[5].declared_lang) == (None, None)
    assert actual[0].confidence > 0.99 > actual[2].confidence > actual[3].confidence


def test_posteriors_match_reference_bayes_implementation(spark, model):
    def hash_trigrams(text):
        data = text.encode().lower()
        return [
            (int.from_bytes(data[pos : pos + 3]) * 0x9E3779B1 % 2**32) >> 16
            for pos in range(len(data) - 2)
        ]

    def normalize(weights):
        return weights / weights.sum()

    trigram_counts = [
        Counter(hash_trigrams(TextGenerator(1, lang).text(5_000))) for lang in LANGUAGES
    ]
    rng = TextGenerator(5).random
    pages = []
    for seed in range(60):
        host = ".".join(
            map(
                rng.choice,
                (["a", "b"], ["made-up", "invented"], ["de", "fr", "example"]),
            )
        )
        text = TextGenerator(seed, rng.choice(LANGUAGES)).text(1)[:5]
        buckets = hash_trigrams(f" {text} ")
        log_likelihoods = [
            sum(
                np.log((counts[bucket] + 0.1) / (counts.total() + 6553.6))
                for bucket in buckets
            )
            for counts in trigram_counts
        ]
        text_probs = normalize(
            np.exp(np.array(log_likelihoods) / (3 + len(buckets) / 200))
        )
        pages.append((host.split("."), rng.choice([*LANGUAGES, ""]), text, text_probs))

    expected = []
    lang_totals = sum(text_probs for *_, text_probs in pages)
    for host_labels, declared_lang, _, text_probs in pages:
        prior = normalize(lang_totals - text_probs + 5 / 3)
        if host_labels[-1] in LANGUAGES:
            prior = 0.3 * prior + 0.7 * (np.array(LANGUAGES) == host_labels[-1])
        for depth in (1, 2, 3):
            prior = normalize(
                sum(
                    probs
                    for other_labels, *_, probs in pages
                    if other_labels[-depth:] == host_labels[-depth:]
                )
                - text_probs
                + 5 * prior
            )
        declaration_prior = np.where(
            np.array(LANGUAGES) == declared_lang, 0.7, 0.05 if declared_lang else 0.2
        )
        declaration_likelihood = (
            sum(
                probs
                for _, other_lang, _, probs in pages
                if other_lang == declared_lang
            )
            + 5 * declaration_prior
        ) / (lang_totals + 5)
        posterior = normalize(text_probs * declaration_likelihood * prior)
        expected.append(
            (LANGUAGES[posterior.argmax()], pytest.approx(posterior.max(), rel=1e-5))
        )
    rows = [
        (page_id, ".".join(host_labels), f'<html lang="{lang}">{text}')
        for page_id, (host_labels, lang, text, _) in enumerate(pages)
    ]
    actual = collect_sorted_by_id(
        identify_languages(table(spark, rows, PAGES_SCHEMA), model), "page_id"
    )
    assert [(row.lang, row.confidence) for row in actual] == expected


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs = table(
        spark,
        [(doc_id, "some text", f"l{doc_id}") for doc_id in range(4)],
        DOCUMENTS_SCHEMA,
    )
    with pytest.raises(ConfigurationError, match="raise max_languages"):
        LanguageModel.fit(docs, max_languages=3)


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    assert model.languages == list(LANGUAGES)
    rows = [
        (None, None, None),
        (1, "::", page("fr")),
        (1, "::", page("fr")),
        (2, "", page("de", words=100_000)),
    ]
    actual = collect_sorted_by_id(
        identify_languages(
            add_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "lang", "host"),
            model,
        ),
        "page_id",
    )
    assert [row.lang for row in actual] == ["fr", "fr", "fr", "de"]


def test_handles_ties_empty_input_and_empty_model(spark, model):
    blank_page_df = table(spark, [(1, None, "")], PAGES_SCHEMA)
    assert identify_languages(blank_page_df, model).select(
        "lang", "confidence"
    ).first() == ("de", pytest.approx(1 / 3))
    assert identify_languages(table(spark, [], PAGES_SCHEMA), model).collect() == []
    assert (
        identify_languages(
            blank_page_df, LanguageModel.fit(table(spark, [], DOCUMENTS_SCHEMA))
        )
        .first()
        .lang
        is None
    )
