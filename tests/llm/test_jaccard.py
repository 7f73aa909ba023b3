"""Test the Jaccard similarity join and its connected components against brute-force implementations."""

import random
from itertools import combinations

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
from wardlink.llm.components import find_connected_components
from wardlink.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(texts, threshold_pct=80, width=5):
    shingle_sets = list(enumerate(shingles(text, width) for text in texts))
    return {
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def compute_component_ids(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def generate_near_duplicates(seed):
    """Generate near duplicates on both sides of any threshold: clusters with or without their original, and chains."""
    text_gen, texts = TextGenerator(seed), []
    for num_words in (12, 40, 150, 150):
        original = text_gen.text(num_words)
        texts += [
            text_gen.edited(original, text_gen.random.randint(num_words == 150, 4))
            for _ in range(40)
        ]
        texts += [
            " ".join(original.split()[: num_words * twentieths // 20])
            for twentieths in range(12, 20)
        ]
    chain_text, footer = text_gen.text(120), text_gen.text(50)
    texts += [chain_text := text_gen.edited(chain_text, 2) for _ in range(25)]
    texts += [
        f"{text_gen.text(text_gen.random.randint(1, 25))} {footer}" for _ in range(40)
    ]
    text_gen.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 2)])
def test_similar_pairs_and_clusters_match_brute_force(spark, percent, width):
    texts = generate_near_duplicates(percent)
    pairs = find_similar_pairs(texts, percent, width)
    join = JaccardJoin(create_documents_df(spark, texts), percent / 100, width)
    assert [
        row.first_id for row in collect_sorted_by_id(join.classes(), "row")
    ] == compute_component_ids(len(texts), pairs)

    doc_to_set = {row.doc_id: row.set_id for row in join.membership().collect()}
    expected_links = {
        tuple(sorted((doc_to_set[a], doc_to_set[b])))
        for a, b in pairs
        if doc_to_set[a] != doc_to_set[b]
    }
    assert sorted(
        (link.set_a, link.set_b) for link in join.links().collect()
    ) == sorted(expected_links)
    assert join._prefixes.select("matches").distinct().count() > 2


def test_clusters_templated_documents_with_tiled_join(spark, small_crowds):
    text_gen = TextGenerator(3)
    template = text_gen.words(60)
    texts = [
        " ".join(
            text_gen.random.choice("abc") if pos % 10 == 5 else word
            for pos, word in enumerate(template)
        )
        for _ in range(80)
    ]
    actual = [
        row.component_id
        for row in collect_sorted_by_id(
            cluster_near_duplicates(create_documents_df(spark, texts))
        )
    ]
    assert (
        actual == compute_component_ids(len(texts), find_similar_pairs(texts))
        and 10 < len(set(actual)) < 70
    )


def test_shingles_in_same_documents_share_one_join_key(spark):
    rng = random.Random(4)
    slot_values = [[rng.choice("ab") for _ in range(20)] for _ in range(120)]
    texts = [
        " ".join(
            values[pos // 10] if pos % 10 == 5 else f"w{pos}" for pos in range(200)
        )
        for values in slot_values
    ]
    join = JaccardJoin(create_documents_df(spark, texts))
    assert (
        {(link.set_a, link.set_b) for link in join.links().collect()}
        == find_similar_pairs(texts)
        != set()
    )
    # Each slot value appears in five shingles; such a group can only be truncated at the end of a prefix.
    assert {
        entry.weight for row in join._prefixes.collect() for entry in row.prefix[:-1]
    } == {5}


def test_threshold_case_folding_and_short_texts_with_salted_hot_keys(
    spark, no_broadcast, small_slices
):
    words = [f"w{i}" for i in range(300)]
    long_text = TextGenerator(1).text(40_000)
    texts = [
        *(" ".join(words[:count]) for count in (104, 84)),
        *(" ".join(words[150 : 150 + count]) for count in (104, 83)),
        *(
            "Two  WORDS",
            "two\twords\n",
            "two words more",
            "É",
            "é",
            long_text,
            long_text + " end",
        ),
        *["a copy of the very same text"] * 30,
    ]
    rows = collect_sorted_by_id(
        cluster_near_duplicates(create_documents_df(spark, texts))
    )
    assert [row.n_shingles for row in rows] == [len(shingles(text)) for text in texts]
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 9] + [
        11
    ] * 30


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "a b"),
        (5, "c"),
        (3, "C"),
        (None, "d"),
        (7, None),
        (8, None),
        (9, " \n"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "component_id", "size"
    )
    actual = cluster_near_duplicates(docs).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    components = {(row.doc_id, row.text): row.component_id for row in actual}
    assert components == dict(zip(rows, [5, 5, 5, 3, 3, None, 7, 8, 9]))

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        None,
        3,
        5,
        7,
        8,
        9,
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (200, node) for node in range(100, 200)
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(70)]
    labels = dict(
        find_connected_components(table(spark, edges, "a long, b long")).collect()
    )
    min_ids = compute_component_ids(400, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(
        label == labels[min_ids[node]] and min_ids[label] == min_ids[node]
        for node, label in labels.items()
    )
