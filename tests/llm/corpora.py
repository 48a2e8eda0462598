"""Small corpora for testing the text operators. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.runtime import create_local_df
from tests.helpers import to_tuples

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    """row rank digest winner size target lot draw positions position source_key
    row_hash id_or_zero shingles key bare score file task ids a.b""".split()
)


class Corpus(NamedTuple):
    folder: str
    rows: list[dict]

    def texts(self) -> list[tuple[int | None, str]]:
        return [(row["doc_id"], row["text"] or "") for row in self.rows]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_words(seed: int, count: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows that cover edge cases.

    Includes nulls, ties, duplicates, special characters and long texts.
    """
    base_text = " ".join(random_words(1, 120))
    long_doc_words = random_words(2, 60_000)
    return [
        (5, base_text, "en", "web"),
        (5, base_text, "en", "web"),
        (5, " ".join(random_words(3, 40)) + " " + base_text[:300], "en", "web"),
        (3, base_text.replace(" ", " \t\r\n"), None, "web"),
        (4, base_text.upper(), "en", None),
        (None, base_text, "en", "books"),
        (None, "only a row without an id says this", "en", ""),
        (None, None, None, None),
        (
            -(2**63),
            " ".join(apply_random_edits(base_text.split(), 4, 1)),
            "en",
            "books",
        ),
        (2**63 - 1, f" {base_text} ", "en", "Books"),
        (0, "", "fr", "web"),
        (6, None, "fr", "void"),
        (7, " \t\n\x0b\x0c\r", "fr", "void"),
        (8, "12 345 !?", "de", "web"),
        (9, "Two words", "en", "web"),
        (10, "two  WORDS", "en", "web"),
        (11, "É é é ΟΔΟΣ İ ß x y\x1cz\x85 \x00 中文 😀𐍈 ́a", "el", "𐍈"),
        (
            12,
            "<s> </s><unk> <0x41> <|endoftext|> a<|startoftext|>b it's ▁x▁▁ y",
            "en",
            "￮",
        ),
        (13, "x" * 5_000 + " " * 700 + "thereandback" * 300, "en", "web"),
        (14, "la " * 3_000, "fr", "web"),
        (15, "la " * 2_000 + "di da " * 500, "fr", "web"),
        (
            16,
            "\n".join(
                " ".join(long_doc_words[i : i + 50]) for i in range(0, 60_000, 50)
            ),
            "en",
            "books",
        ),
        (17, " ".join(apply_random_edits(long_doc_words, 5, 300)), "en", "books"),
    ]


def write(output_dir: Path, rows: Iterable[tuple]) -> Corpus:
    records = [dict(zip(DOCUMENTS_SCHEMA.names, (*row, None))) for row in rows]
    labels = [
        {"doc_id": record["doc_id"], "toxic": (0, 0, 1, None)[i % 4]}
        for i, record in enumerate(records)
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return Corpus(str(output_dir), records)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs from 0 and extra columns named after internal ones."""
    docs = create_local_df(spark, enumerate(texts), "doc_id long, text string")
    return docs.select(
        "*",
        *(
            F.create_map(F.lit(1), "doc_id").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    return Counter(to_tuples(table))


def run_corpus_sql(query: str, corpus: Corpus) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.Table.from_pylist(corpus.rows, DOCUMENTS_SCHEMA)
        )
        return pa.table(connection.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
