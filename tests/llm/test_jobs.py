"""Validate each job on the test dataset against reference SQL, brute-force results or held-out labels."""

import hashlib
import html
import re
import zlib

import pytest

from tests.comparison import assert_same_table
from tests.llm.corpus import collect_sorted_by_id, query
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.test_sharding import shard_sizes
from wardlink.definitions import load_sql_definition
from wardlink.llm import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


def column(data_dir, column_name, table):
    return query(f"SELECT * FROM {table} ORDER BY 1", data_dir)[column_name].to_pylist()


def assert_matches_reference_sql(result, query_name, data_dir):
    expected = query(load_sql_definition(query_name), data_dir)
    assert_same_table(result.select(expected.column_names), expected)


def test_archived_pages(spark, folder):
    assert_matches_reference_sql(
        jobs.archived_pages(spark, str(folder)).toArrow(), "archive_records", folder
    )


def test_near_duplicates(spark, folder):
    assert_matches_reference_sql(
        jobs.near_duplicates(spark, str(folder)).toArrow(), "jaccard_classes", folder
    )


def test_repeated_passages(spark, folder):
    result = jobs.repeated_passages(spark, str(folder)).toArrow().sort_by("doc_id")
    assert_matches_reference_sql(result, "repeated_byte_counts", folder)
    expected = remove_repeats_brute_force(column(folder, "text", "documents"), 200)
    assert result["kept_sha256"].to_pylist() == [
        hashlib.sha256(kept_bytes).hexdigest() for _, kept_bytes in expected
    ]


def test_source_mix(spark, folder):
    result = jobs.source_mix(spark, str(folder)).toArrow()
    assert_matches_reference_sql(result, "source_sizes", folder)
    result_pdf = result.to_pandas()
    source_totals = result_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert source_totals.target.sum() == pytest.approx(result_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.05
    )
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()


def test_quality_verdicts(spark, folder):
    result = jobs.quality_verdicts(spark, str(folder)).toArrow()
    assert_matches_reference_sql(result, "base_quality_counts", folder)
    labeled_pdf = (
        result.join(query("FROM labels", folder), "doc_id", join_type="inner")
        .to_pandas()
        .query("not base_failed")
    )
    pass_rates = labeled_pdf.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.7


def test_quality_scores_on_held_out_labels(spark, folder):
    scores = jobs.quality_scores(spark, str(folder)).toArrow()
    labeled_pdf = scores.join(
        query("FROM labels", folder), "doc_id", join_type="inner"
    ).to_pandas()
    assert list(labeled_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labeled_pdf.doc_id
    ]
    assert (labeled_pdf.predicted == labeled_pdf.quality)[
        labeled_pdf.held_out
    ].mean() > 0.96


def test_byte_shards(spark, folder):
    rows = collect_sorted_by_id(jobs.byte_shards(spark, str(folder)))
    texts = [text.encode() for text in column(folder, "text", "documents")]
    assert [(row["size"], row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, abs=max(map(len, texts)))


def test_benchmark_leaks(spark, folder):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalize, column(folder, "text", "benchmark")))
    contains_item = [
        any(item in text for item in items)
        for text in map(normalize, column(folder, "text", "documents"))
    ]
    rows = collect_sorted_by_id(jobs.benchmark_leaks(spark, str(folder)))
    assert any(contains_item) and [row.similarity == 1 for row in rows] == contains_item
    assert all(row.similarity > 0.7 for row in rows if row.contaminated)


def test_page_languages_match_language_in_url_path(spark, folder):
    rows = jobs.page_languages(spark, str(folder)).collect()
    assert len(rows) == len(column(folder, "url", "pages"))
    assert sum(
        row.lang == row.text_lang == row.url.split("/")[3] for row in rows
    ) > 0.98 * len(rows)


def test_main_texts_match_article_elements(spark, folder):
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page in column(folder, "html", "pages")
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    rows = collect_sorted_by_id(jobs.main_texts(spark, str(folder)), "page_id")
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]
