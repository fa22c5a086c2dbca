"""Tests for secret detection and redaction. All keys and passwords in this file are fake."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from regiscale.llm import queries, secret_scans
from regiscale.sources.small import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    sort_by_doc_id,
    read_rows,
    write_corpus,
)

IDENTIFIERS = (
    "AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS internationalization "
    "src/main/resources/templates Donaudampfschifffahrt convert_utf8_to_utf16 x86_64-unknown-linux-gnu 1234567890123456"
)


@pytest.fixture(scope="module")
def model(spark):
    return secret_scans.train_secret_model(
        secret_scans.generate_labelled_samples(spark)
    )


def test_pattern_spans_match_reference_regexes(spark, given_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        ": ",
        "abc",
        "AKIA",
        "0123456789",
        *'=" 😀\n',
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=150)) for _ in range(100)]
    texts = (
        [row["text"] for row in read_rows(given_dir, "documents")]
        + fuzz_texts
        + EDGE_CASE_TEXTS
    )
    texts += [
        "token: token: abcdefg",
        f"secret='{'a1' * 12}'",
        "a" * 23,
        "AKIA" + "Z" * 15,
        "f" * 1_000_000,
    ]
    results = sort_by_doc_id(queries.secret_spans(spark, write_corpus(tmp_path, texts)))
    for text, row in zip(texts, results, strict=True):
        spans = brute_force.find_secret_spans(text)
        assert (
            brute_force.build_span_report(spans, secret_scans.PATTERN_KINDS).items()
            <= row.items()
        )
        assert {":".join(map(str, span)) for span in spans} <= set(
            row["spans"].split(",")
        )
    assert all(
        sum(row[f"n_{kind}"] for row in results) > 3
        for kind in secret_scans.PATTERN_KINDS
    )
    assert not any(
        "random" in row["spans"] for row in results[: texts.index(fuzz_texts[0])]
    )


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    texts = [f'😀 Token = "{"a1" * 12}"', "password = abcde"]
    reported, too_short = sort_by_doc_id(
        queries.secret_spans(spark, write_corpus(tmp_path, texts))
    )
    assert reported["spans"] == "assign:2:35,hex:11:35"
    assert (
        reported["base_sha256"] == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    )
    assert (too_short["n_assign"], too_short["spans"]) == (0, "")


def test_markov_model_detects_keys_without_keywords_and_ignores_identifiers(
    spark, model
):
    rng = random.Random(2)
    encoders = (base64.urlsafe_b64encode, base64.b32encode, base64.b16encode)
    keys = [
        encode(rng.randbytes(15)).decode() for encode in encoders for _ in range(100)
    ]
    docs_df = create_documents_df(spark, [*(f"é {key}." for key in keys), IDENTIFIERS])
    *key_rows, identifiers_row = sort_by_doc_id(
        secret_scans.find_secrets(docs_df, model)
    )
    is_exact_match = [
        row["secrets"] == [{"kind": "random", "start": 2, "end": len(row["text"]) - 1}]
        for row in key_rows
    ]
    assert sum(is_exact_match) >= 0.97 * len(keys)
    assert identifiers_row["secrets"] == []


def test_model_accuracy_on_held_out_samples(spark, model):
    held_out_df = secret_scans.generate_labelled_samples(spark, size=2000, seed=1)
    is_correct = (model.log_ratio(F.col("sample")) > 0) == F.col("is_secret")
    assert held_out_df.select(F.avg(is_correct.cast("int"))).first()[0] > 0.99


def test_model_trains_on_custom_samples(spark):
    samples = [
        ("abab", True),
        ("aaaa", False),
        (None, True),
        ("", False),
        ("bb", None),
    ] * 50
    custom_model = secret_scans.train_secret_model(
        create_small_df(spark, samples, "sample string, is_secret boolean")
    )
    alternating_score, constant_score = (
        spark.range(1)
        .select(*(custom_model.log_ratio(F.lit(pair * 3)) for pair in ("ab", "aa")))
        .first()
    )
    assert alternating_score > 0 > constant_score


def test_redaction_handles_overlaps_and_thousands_of_spans(spark, model):
    texts = [
        f'\ufeff😀 token = "{"a1" * 20}" end',
        "é password=hunter22 " * 20_000,
        None,
        "nothing",
    ]
    redacted = sort_by_doc_id(
        secret_scans.redact_secrets(
            create_edge_case_documents_df(spark, texts, "secrets"), model
        )
    )
    expected_first = '\ufeff😀 token = "[SECRET]" end'
    assert [row["text"] for row in redacted] == [expected_first] * 3 + [
        "é password=[SECRET] " * 20_000,
        None,
        "nothing",
        expected_first,
    ]


def test_scan_has_no_python_udf_or_shuffle_and_handles_empty_table(
    spark, tmp_path, capsys
):
    spans_df = queries.secret_spans(spark, write_corpus(tmp_path, []))
    spans_df.explain()
    plan = capsys.readouterr().out
    assert spans_df.count() == 0
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
