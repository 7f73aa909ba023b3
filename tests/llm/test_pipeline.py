"""End-to-end tests for the corpus pipeline, and edge case tests for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ITEMS_SCHEMA,
    TextGenerator,
    preserves_conflicting_columns,
    table,
    add_conflicting_columns,
)
from tests.llm.test_sharding import shard_sizes

BENCHMARK_TEXT = TextGenerator(99).text(30)


def write_pipeline_inputs(spark, input_dir, rows):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(input_dir / "documents.parquet")
    )
    table(spark, [(1, BENCHMARK_TEXT)], ITEMS_SCHEMA).write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    generator = TextGenerator(1)
    clean = [generator.text(150) for _ in range(240)]
    rejected = [
        None,
        "too short",
        "spam " * 200,
        clean[0],
        generator.edited(clean[3], 1),
        f"{generator.text(120)} {BENCHMARK_TEXT}",
    ]
    rows = [(i, text, "en", "abc"[i % 3]) for i, text in enumerate(clean)]
    rows += [(1_000 + i, text, "en", "a") for i, text in enumerate(rejected)]
    result = corpus_pipeline.run_pipeline(
        spark, write_pipeline_inputs(spark, tmp_path, rows)
    ).collect()

    assert {row.doc_id for row in result if row.source == "a"} == set(range(0, 240, 3))
    assert Counter(row.source for row in result) == {"a": 150, "b": 60, "c": 30}
    assert all(row.text == clean[row.doc_id] for row in result)
    assert len(shard_sizes(result)) == 8


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_pipeline_inputs(spark, tmp_path, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 3),
        ("near_duplicates", 4),
        ("decontamination", 5),
        ("mixing", 3),
        ("sharding", 5),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tmp_path, name, kept
):
    text = TextGenerator(2).text(80)
    long_text = " ".join(map(str, range(60_000)))
    rows = [
        (None, None, None, None),
        *[(1, text, "en", "a")] * 2,
        (2, "", None, None),
        (3, long_text, "x", "a"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA),
        "kept",
        "copies",
        "contaminated",
        "component_id",
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, docs, write_pipeline_inputs(spark, tmp_path, [])
    )
    assert result_df.columns == docs.columns + (
        ["size", "shard", "slot"] if name == "sharding" else []
    )
    result = result_df.collect()
    assert len(result) == kept and preserves_conflicting_columns(result)
