"""Batch jobs that run each operator over a full table in a data directory, using production settings.

The input tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `benchmark` (item_id, text)
and `labels` (doc_id, quality), each stored as `<table>.parquet`.
"""

import os
from collections.abc import Mapping
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm import warc
from wardlink.llm.decontamination import mark_leaks
from wardlink.llm.encoders import Vocabulary
from wardlink.llm.extraction import extract_main_text
from wardlink.llm.frames import store, text_bytes
from wardlink.llm.jaccard import cluster_near_duplicates
from wardlink.llm.language import LanguageModel, identify_languages
from wardlink.llm.manifest import Manifest
from wardlink.llm.mixing import Mixer, Value, allocate_by_weight
from wardlink.llm.personal_data import find_personal_data
from wardlink.llm.personal_examples import generate_synthetic_examples
from wardlink.llm.personal_patterns import PATTERN_KINDS
from wardlink.llm.quality_classifier import QualityModel
from wardlink.llm.quality_rules import QUALITY_COLUMNS, evaluate_quality
from wardlink.llm.repeats import remove_duplicate_substrings
from wardlink.llm.sharding import assign_shards
from wardlink.llm.span_tagger import SpanTagger
from wardlink.llm.token_alignment import align_tokens, count_pairs, score_links
from wardlink.sources import storage
from wardlink.sources.scratch import create_scratch_folder

SHARDS = 8
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_CUTOFF = 0.3
FOLDS = 5
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def compute_source_targets(
    sizes: Mapping[Value, int], max_copies: int
) -> dict[Value, float]:
    """Allocate the corpus's total word count across sources by `SOURCE_WEIGHTS`; a null source sorts last."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    return allocate_by_weight(
        sizes,
        dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        sum(sizes.values()),
        max_copies,
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a text model trained on the labelled documents."""
    model = LanguageModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return per-document counts and a digest of the remaining text."""
    removed_bytes = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        f"octet_length(kept_bytes) + {removed_bytes} AS n_bytes",
        f"{removed_bytes} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and return each page's record metadata."""
    output_dir = output_dir or storage.join(create_scratch_folder(spark), "archives")
    warc.write_archives(
        warc.capture_pages(read_table(spark, data_dir, "pages")), output_dir
    )
    headers = warc.read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type"
    )
    return warc.resolve_revisits(headers)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the best-matching item, its similarity and its span."""
    flagged = mark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match_cols = ("item_id", "similarity", "leak_start", "leak_end", "is_shared")
    return flagged.select("doc_id", "contaminated", "n_items", *best_match_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with its source's size and target from `compute_source_targets`."""
    mixer = Mixer(read_table(spark, data_dir, "documents"), by=["source"])
    sizes = mixer.sizes("source")
    targets = compute_source_targets(sizes, mixer.max_copies)
    rows = [(source, sizes[source], targets[source]) for source in sizes]
    sources = F.broadcast(
        spark.createDataFrame(rows, "name string, source_size long, target double")
    )
    plan = mixer.plan({"source": targets}).select(
        "doc_id", "source", "size", "rate", "copies"
    )
    return plan.join(sources, F.expr("string(source) <=> name")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing total bytes across `SHARDS` shards."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(text_bytes()).alias("text_crc32")
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *QUALITY_COLUMNS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on positive labels with 20% of ids held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_positives = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~_is_held_out()
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    scored = QualityModel.fit(docs, train_positives).score(docs)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars", "path"
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the two tokenizations of each document and score the token links by corpus frequency.

    `TOKENIZER_FILES` are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocab_a, vocab_b = (
        Vocabulary.load(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
        for name in TOKENIZER_FILES
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"),
        vocab_a,
        vocab_b,
        (*count_cols, "groups", "link_tally"),
    )
    digest = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    stored = store(aligned.selectExpr("doc_id", *count_cols, digest, "link_tally"))
    return score_links(stored, count_pairs(stored)).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of pattern matches, plus all pattern and tagger spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    matches = "filter(spans, span -> span.by_pattern)"
    return find_personal_data(
        docs, SpanTagger.fit(generate_synthetic_examples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({matches}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_spans(matches)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def audit_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify `copy` against the Merkle manifest of `docs`, returning each document's digests and verification result."""
    proof = "sha2(array_join(siblings, ''), 256) AS proof_sha256"
    audit = Manifest.build(docs).audit(copy)
    return audit.selectExpr(
        "key AS doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
