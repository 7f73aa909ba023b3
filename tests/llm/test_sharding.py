"""Tests that shard assignment is balanced and deterministic, with contiguous slots in each shard."""

from collections import defaultdict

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
from wardlink.llm.sharding import assign_shards, write_shards


def shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row["size"] for row in shards[shard]) for shard in sorted(shards)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus of duplicate pairs plus one text whose duplicates make up a third of all bytes."""
    generator = TextGenerator(1)
    texts = [generator.text(generator.random.randint(5, 40)) for _ in range(2_000)]
    return create_documents_df(spark, texts * 2 + [generator.text(22)] * 2_000)


def test_shards_are_balanced_and_only_oversized_groups_are_split(corpus):
    rows = collect_sorted_by_id(assign_shards(corpus, 8))
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert [row.shard for row in rows[:2_000]] == [
        row.shard for row in rows[2_000:4_000]
    ]
    assert len({row.shard for row in rows[4_000:]}) >= 3
    assert rows == collect_sorted_by_id(assign_shards(corpus.repartition(7, "text"), 8))


def test_duplicate_groups_are_not_split_when_a_single_document_is_as_large(spark):
    texts = [f"text {i}" * 10 for i in range(20)] * 5 + ["x" * 500]
    rows = assign_shards(create_documents_df(spark, texts), 8).collect()
    assert (
        len(shard_sizes(rows)) == 8
        and len({(row.text, row.shard) for row in rows}) == 21
    )


def test_large_groups_are_not_split_when_shards_stay_balanced(spark):
    generator = TextGenerator(2)
    texts = [generator.text(20) for _ in range(10)] * 100 + [
        generator.text(20) for _ in range(2_200)
    ]
    rows = assign_shards(create_documents_df(spark, texts), 8).collect()
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert len({(row.text, row.shard) for row in rows}) == len(set(texts))


def test_shards_match_equal_size_ranges_of_global_hash_sort(spark):
    generator = TextGenerator(3)
    docs = create_documents_df(
        spark, [generator.text(generator.random.randint(5, 40)) for _ in range(4_000)]
    )
    rows = assign_shards(docs, 8).selectExpr("*", "xxhash64(text) AS key").collect()
    rows.sort(key=lambda row: row.key % 2**64)
    total_size = sum(len(row.text) + 1 for row in rows)
    offset = 0
    for row in rows:
        assert (
            abs((offset + len(row.text) / 2) * 8 / total_size - row.shard - 0.5) <= 0.51
        )
        offset += len(row.text) + 1
    assert [row.shard for row in rows] == sorted(row.shard for row in rows) and len(
        shard_sizes(rows)
    ) == 8


def test_identical_rows_are_split_evenly_across_shards(spark):
    rows = assign_shards(
        table(spark, [(None, "same")] * 800, DOCUMENTS_SCHEMA), 4
    ).collect()
    assert shard_sizes(rows) == pytest.approx([1_000] * 4, rel=0.01)


def test_write_shards_preserves_all_rows(spark, corpus, tmp_path):
    write_shards(corpus, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(shard_sizes(written_df.collect())) == 3
    assert collect_sorted_by_id(
        written_df.select(*corpus.columns)
    ) == collect_sorted_by_id(corpus)


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (None, ""), (1, "é"), (2, "x" * 1_000_000)] + [
        (3, "same")
    ] * 50
    result = collect_sorted_by_id(
        assign_shards(
            add_conflicting_columns(
                table(spark, rows, DOCUMENTS_SCHEMA), "size", "shard", "slot"
            ),
            8,
        )
    )
    assert [row["size"] for row in result] == [1, 1, 3, 1_000_001] + [5] * 50
    assert sum(shard_sizes(result)) == 1_000_256 and all(
        0 <= row.shard < 8 for row in result
    )
    assert preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), 8).collect() == []
