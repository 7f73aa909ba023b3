"""Build training shards from a documents table: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except
the last preserves its input columns, regardless of their names. Null and empty texts fail the quality rules;
later stages treat them as empty. Duplicate rows are separate documents, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlink.llm.decontamination import drop_leaks
from wardlink.llm.frames import materialize_result
from wardlink.llm.jaccard import drop_near_duplicates
from wardlink.llm.jobs import SHARDS, read_table, compute_source_targets
from wardlink.llm.mixing import Mixer
from wardlink.llm.quality_rules import drop_low_quality
from wardlink.llm.sharding import assign_shards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    mixer = Mixer(docs, by=["source"])
    return mixer.mix(
        {"source": compute_source_targets(mixer.sizes("source"), mixer.max_copies)}
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards of nearly equal byte size, adding the `size`, `shard` and `slot` columns."""
    return assign_shards(docs, SHARDS)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
