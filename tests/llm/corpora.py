"""Helpers for building small test corpora. All texts, keys and personal data in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.sources.small import create_small_df

SYLLABLES = {
    "en": "the an in er on re ed ing th st".split(),
    "de": "sch ein ung ver ach lich keit zu ü ß".split(),
    "fr": "eau ou ai é que ment elle è oi ç".split(),
    "ru": "на по ст ко ли ра то не во ж".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two words",
    "İstanbul ÄÖÜ ß \U0001f600 e\u0301 \ufeffmark\u00a0joined\u2003wide \x00 nul",
    "12345 67890 !!! ???",
    "same " * 300,
    "line of text\nline of text\n\n \nline of text\r\nline of text",
    "漢字だけの文章です。" * 20,
]


def generate_text(seed: int, num_words: int = 200, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def create_edge_case_documents_df(
    spark: SparkSession, texts: Sequence[str | None], *conflicting_columns: str
) -> DataFrame:
    """Create documents with IDs from 0, plus three duplicates of the first text: two with its ID and one with a null ID.

    Some ``lang`` and ``source`` values are null, and extra columns collide with column names that the operators generate.
    """
    docs = [*enumerate(texts), (0, texts[0]), (0, texts[0]), (None, texts[0])]
    rows = [
        (*row, "en" if i % 3 else None, "web" if i % 4 else None)
        for i, row in enumerate(docs)
    ]
    df = create_small_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    extra_columns = (
        "document",
        "text_hash",
        "result",
        "row",
        "count",
        "a.b",
        *conflicting_columns,
    )
    tags = F.create_map(F.lit("k"), "doc_id").alias("tags")
    return df.select("*", tags, *(F.lit("x").alias(name) for name in extra_columns))


def write_corpus(
    corpus_dir: Path,
    texts: Sequence[str | None],
    benchmark_items: Sequence[tuple] = (),
    **columns: Sequence,
) -> str:
    """Write a Parquet corpus and return its directory. ``columns`` adds or overrides columns of the documents table."""
    null_strings = pa.nulls(len(texts), pa.string())
    docs = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    docs |= {
        "lang": null_strings,
        "source": null_strings,
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    benchmark_rows = [
        {"item_id": item_id, "text": text} for item_id, text in benchmark_items
    ]
    tables = {
        "documents": pa.table(docs | columns),
        "benchmark": pa.Table.from_pylist(
            benchmark_rows, _schema(item_id="int64", text="string")
        ),
        "labels": _schema(doc_id="int64", quality="int32").empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def sort_by_doc_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by ``doc_id``, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def _schema(**types: str) -> pa.Schema:
    return pa.schema(types.items())
