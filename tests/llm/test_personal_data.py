"""Tests for PII patterns and the CRF against brute-force references, and for the tagger on held-out text.

All names, addresses, numbers and keys in this module are synthetic.
"""

import re
import time
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    query,
    table,
    add_conflicting_columns,
)
from wardlink.llm import jobs
from wardlink.llm.crf import Crf
from wardlink.llm.personal_data import find_personal_data, mask_personal_data
from wardlink.llm.personal_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from wardlink.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from wardlink.llm.span_tagger import SpanTagger

FRAGMENTS = [*"@@..  -+()aé07", "a.b", "255.", "256.", "0001.", "4111", "1111", "+1 "]


def find_reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        TextGenerator(seed, language).text(80).capitalize()
        for seed in range(300)
        for language in ("en", "de", "fr")
    ]
    return SpanTagger.fit(
        generate_synthetic_examples(create_documents_df(spark, texts))
    )


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=24))
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans("".join(parts)) == find_reference_pii_spans(
        "".join(parts)
    )


def test_pattern_matching_runs_in_linear_time():
    start = time.process_time()
    assert (
        find_pattern_spans(
            " ".join(part * 300_000 for part in ("a", "7", "1 ", "a@", "+1", "x"))
        )
        == []
    )
    assert time.process_time() - start < 5


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 1, 5, 2, 5])
    model = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    model.transitions[0, 2] = -np.inf
    features = rng.integers(6, size=(2, lengths.sum()))
    labels = rng.integers(2, size=lengths.sum())

    def score_path(start: int, path: tuple) -> float:
        emission_score = sum(
            model.weights[features[:, start + offset], label].sum()
            for offset, label in enumerate(path)
        )
        return emission_score + sum(
            model.transitions[transition] for transition in pairwise((0, *path))
        )

    def score_all_paths() -> list[dict]:
        return [
            {
                path: score_path(start, path)
                for path in product(range(3), repeat=end - start)
            }
            for start, end in bounds
        ]

    def compute_loss() -> float:
        log_partitions = (
            np.logaddexp.reduce(list(scores.values())) for scores in score_all_paths()
        )
        return sum(
            log_z - score_path(start, labels[start:end])
            for log_z, (start, end) in zip(log_partitions, bounds)
        )

    bounds = list(pairwise([0, *np.cumsum(lengths)]))
    assert list(model.decode(features, lengths)) == [
        label for scores in score_all_paths() for label in max(scores, key=scores.get)
    ]
    actual_loss, *gradients = model.loss_and_gradients(features, labels, lengths)
    assert actual_loss == pytest.approx(compute_loss())
    for params, gradient in zip((model.weights, model.transitions), gradients):
        loss_before = compute_loss()
        perturbation = 1e-6 * rng.normal(size=params.shape)
        params += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predicts_exact_spans_on_held_out_examples(spark, tagger):
    held_out_df = generate_synthetic_examples(
        create_documents_df(
            spark, [TextGenerator(-seed).text(80) for seed in range(1, 500)]
        ),
        600,
        seed=1,
    )
    rows = find_personal_data(
        held_out_df.withColumnRenamed("spans", "marked"), tagger
    ).collect()
    expected, predicted = (
        {(row.text, *span[:3]) for row in rows for span in row[column]}
        for column in ("marked", "spans")
    )
    assert len(expected & predicted) > 0.97 * max(len(expected), len(predicted))


def test_masks_pii_missed_by_patterns_without_false_positives(spark, tagger):
    expected_by_text = {
        "🙂 Ask Dr. Vorla Kessendrin about it.": "🙂 Ask Dr. <NAME> about it.",
        "Or call (020) 555-0142 today.": "Or call <PHONE> today.",
        "Écrivez à jo.doe@mail.example ou jodoe [at] example [dot] org": "Écrivez à <EMAIL> ou <EMAIL>",
        "paid with 4111 1111 1111 1111 and not 4111111111111112": "paid with <CARD> and not <CARD>",
        'set token = "00ff11ee22dd33cc44bb55aa66997788" there': 'set token = "<SECRET>" there',
        "from 192.0.2.7\nSSN 000-12-3456.": "from <IP>\nSSN <ACCOUNT>.",
    }
    clean = [
        "Version 2.4.1 came out on 2031-05-17 and cost $19.99, up 3.5% from 1999-2004.",
        "The New River Bank.",
    ]
    masked_df = mask_personal_data(
        find_personal_data(
            create_documents_df(spark, [*expected_by_text, *clean]), tagger
        )
    )
    assert [row.text for row in collect_sorted_by_id(masked_df)] == [
        *expected_by_text.values(),
        *clean,
    ]


def test_tagger_learns_custom_entity_types(spark):
    rows = [
        (
            f"see ward bed B{n}-{n}7 now",
            [("bed", 13, 16 + 2 * len(str(n))), (None, 0, 3)],
        )
        for n in range(40)
    ]
    rows += [
        (None, None),
        ("", []),
        ("no bed here", None),
        ("B1-\n2", [("bed", -5, 99)]),
    ]
    custom_tagger = SpanTagger.fit(table(spark, rows, EXAMPLE_SCHEMA), max_sequences=30)
    tagged_df = find_personal_data(
        create_documents_df(spark, ["see ward bed B55-123 now"]), custom_tagger
    )
    assert tagged_df.first().spans == [("bed", 13, 20, False)]


def test_handles_edge_case_rows(spark, tagger):
    long_line = TextGenerator(2).text(60_000)
    phone_or_card = "+41111111111114"
    rows = [
        (None, "a@b.example"),
        (1, phone_or_card),
        (1, phone_or_card),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    rows.append((5, f"{long_line} 020-555-0142"))
    tagged_df = find_personal_data(
        add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "spans"), tagger
    )
    start = len(long_line) + 1
    overlapping = [("phone", 0, 15, True), ("card", 1, 15, True)]
    expected = [
        [("email", 0, 11, True)],
        overlapping,
        overlapping,
        [],
        [],
        [],
        [("phone", start, start + 12, False)],
    ]
    masked = collect_sorted_by_id(mask_personal_data(tagged_df))
    assert [row.spans for row in masked] == expected and preserves_conflicting_columns(
        masked
    )
    assert [row.text for row in masked[:5]] == [
        "<EMAIL>",
        "<PHONE>",
        "<PHONE>",
        None,
        "",
    ]


def test_handles_empty_input_and_empty_training_set(spark):
    untrained = SpanTagger.fit(table(spark, [], EXAMPLE_SCHEMA))
    assert find_personal_data(create_documents_df(spark, []), untrained).collect() == []
    assert find_personal_data(
        create_documents_df(spark, ["at 192.0.2.7"]), untrained
    ).first().spans == [("ip", 3, 12, True)]
    assert generate_synthetic_examples(create_documents_df(spark, []), 50).count() == 50


def test_job_matches_reference_on_sample_dataset(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = query("SELECT text FROM documents ORDER BY doc_id", data_dir)[
        "text"
    ].to_pylist()
    for row, text in zip(
        collect_sorted_by_id(jobs.personal_data(spark, str(data_dir))),
        texts,
        strict=True,
    ):
        matches = [":".join(map(str, span)) for span in find_reference_pii_spans(text)]
        assert row.base_sha256 == sha256(",".join(matches).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(match.startswith(kind) for match in matches) for kind in PATTERN_KINDS
        )
        assert [span for span in row.spans.split(",") if span in matches] == matches
        assert bool(row.spans) == bool(
            matches or re.search(r"\d{16}|[0-9a-fA-F]{40}", text)
        )
