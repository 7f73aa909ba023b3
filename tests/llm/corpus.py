"""Helpers for building small test corpora. All words, URLs and pages are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
ITEMS_SCHEMA = "item_id long, text string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "_row",
    "_ROW_",
    "_match",
    "_found",
    "_range",
    "_copies",
    "_salt",
    "label",
    "group",
    "a.b",
    "a b",
)

_SYLLABLES = {
    "en": "th he in er an re on at st ing ble ly".split(),
    "de": "sch ein ung keit ver ge zu ä ü ach pf tz".split(),
    "fr": "eau oi é è ou ment que aux elle ç ier ai".split(),
}


class TextGenerator:
    """Generate random text from a fixed vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int, language: str = "en"):
        vocab_rng = random.Random(language)
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(vocab_rng.choices(_SYLLABLES[language], k=vocab_rng.randint(2, 4)))
            for _ in range(3_000)
        ]
        self._weights = list(accumulate(1 / rank for rank in range(3, 3_003)))

    def words(self, count: int) -> list[str]:
        """Sample `count` words from the vocabulary."""
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        """Return `count` random words separated by spaces."""
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
        words = text.split()
        for _ in range(num_edits):
            pos, (num_deleted, num_inserted) = self.random.randrange(
                len(words)
            ), self.random.choice([(1, 1), (1, 0), (0, 1)])
            words[pos : pos + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(rows).repartition(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    return table(
        spark,
        ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts)),
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    """Return whether the `CONFLICTING_COLUMNS` values are unchanged in the collected rows."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect the rows and sort them by ID, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is not None, row[id_column])
    )


def query(statement: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir / name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
