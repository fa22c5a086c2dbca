"""Tests that token counts match the tokenizer libraries and that histogram statistics match the raw lengths."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from regiscale.llm import queries, token_counts, vocabularies
from regiscale.llm.vocabularies import Vocabulary, resolve_vocabulary_path
from regiscale.sources.small import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    generate_text,
    read_rows,
    write_corpus,
)


def encode_unchunked(name: str, texts: list[str]) -> list[list[int]]:
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_vocabulary_path(name)
        ).encode(texts)
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(name.replace(".tiktoken", ".json"))
    )
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.tiktoken",
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(vocabularies, "MAX_CACHE_BYTES", 200_000)
    rng = random.Random(1)
    vocabulary = Vocabulary(resolve_vocabulary_path(name))
    fragments = [*"  \n  　▁é!😀", "  ", "it", "'s", "42", "<|endoftext|>", "<s>"]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
        ]
        texts += [generate_text(1), "a" + " " * 30_000 + "b", *EDGE_CASE_TEXTS[1:], ""]
        tokens, lengths = vocabulary.encode(pa.array(texts))
        expected = encode_unchunked(name, texts)
        assert lengths.tolist() == list(map(len, expected))
        assert tokens.tolist() == [token for encoded in expected for token in encoded]


def test_long_whitespace_run_does_not_overflow_tokenizer():
    vocabulary = Vocabulary(resolve_vocabulary_path(queries.COUNTING_VOCABULARY))
    assert vocabulary.encode(pa.array([" " * 1_200_000 + "x"]))[1].tolist() == [
        1_200_000
    ]


def test_histogram_matches_reference_on_sample_documents(spark, given_dir):
    texts = [row["text"] for row in read_rows(given_dir, "documents")]
    lengths = list(map(len, encode_unchunked(queries.COUNTING_VOCABULARY, texts)))
    histogram = queries.token_length_histogram(spark, given_dir).collect()
    assert {row.n_tokens: row.n_docs for row in histogram} == Counter(lengths)
    assert {row.total_tokens for row in histogram} == {sum(lengths)}


def test_truncation_totals_and_quantiles_match_raw_lengths(spark, as_if_large):
    rng = random.Random(1)
    lengths = sorted(
        [int(rng.paretovariate(0.7)) - 1 for _ in range(699)] + [3_000_000_000]
    )
    histogram_df = token_counts.compute_length_histogram(
        create_small_df(spark, zip(lengths), "n_tokens long")
    ).cache()
    rows = histogram_df.collect()

    def compute_expected_totals(limit: int) -> tuple[int, int, int]:
        tokens_kept = sum(min(length, limit) for length in lengths)
        return (
            sum(length > limit for length in lengths),
            tokens_kept,
            sum(lengths) - tokens_kept,
        )

    assert all(
        (row.docs_truncated, row.tokens_kept, row.tokens_lost)
        == compute_expected_totals(row.n_tokens)
        for row in rows
    )
    percentiles = sorted(
        (percent, row.n_tokens) for row in rows for percent in row.percentiles
    )
    assert percentiles == [
        (percent, lengths[7 * percent - 1]) for percent in range(1, 101)
    ]
    limits = [0, 1, 7, 2048, 10**10]
    probabilities = [0, 0.07, 0.5, 0.999, 1]
    assert token_counts.compute_truncation_totals(histogram_df, limits).collect() == [
        (limit, *compute_expected_totals(limit)) for limit in limits
    ]
    ranks = [
        max(1, math.ceil(round(700 * probability, 6))) for probability in probabilities
    ]
    quantiles = token_counts.compute_length_quantiles(
        histogram_df, probabilities
    ).collect()
    assert [row.n_tokens for row in quantiles] == [lengths[rank - 1] for rank in ranks]


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    docs_df = create_edge_case_documents_df(
        spark, ["one two", None, ""], "n_tokens", "n_docs", "range"
    )
    counts_df = token_counts.count_tokens(
        docs_df, resolve_vocabulary_path(queries.COUNTING_VOCABULARY)
    )
    assert sorted(
        token_counts.compute_length_histogram(counts_df)
        .select("n_tokens", "n_docs")
        .collect()
    ) == [(0, 2), (2, 4)]
    empty_histogram_df = queries.token_length_histogram(
        spark, write_corpus(tmp_path, [])
    )
    assert empty_histogram_df.count() == 0
    assert token_counts.compute_truncation_totals(
        empty_histogram_df, [8]
    ).collect() == [(8, 0, 0, 0)]
