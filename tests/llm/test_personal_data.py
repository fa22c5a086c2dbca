"""Tests for PII detection with regex patterns and the semi-Markov CRF. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from regiscale.llm import personal_data, queries, segments
from regiscale.llm.personal_examples import generate_synthetic_examples
from regiscale.llm.semi_crf import Lattice, SemiCrf
from regiscale.llm.spans import SPANS_SCHEMA
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    sort_by_doc_id,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.train_corpus_personal_data_model(
        create_documents_df(spark, [])
    )


def test_inference_matches_exhaustive_enumeration():
    rng, num_tokens = np.random.default_rng(1), 6
    candidates = [
        (start, length)
        for start in range(num_tokens)
        for length in (1, 2, 3)
        if start + length <= num_tokens
    ]
    starts, lengths = np.array(candidates).T
    lattice = Lattice(
        (1, num_tokens, 3),
        np.zeros_like(starts),
        starts,
        lengths,
        np.arange(len(starts))[:, None],
    )
    crf = SemiCrf(rng.normal(size=(len(starts), 2)), rng.normal(size=(3, 3)))

    def enumerate_paths(position: int, prev_label: int) -> list[tuple[float, list]]:
        if position == num_tokens:
            return [(0.0, [])]
        paths = [
            (crf.transitions[prev_label, 0] + score, rest)
            for score, rest in enumerate_paths(position + 1, 0)
        ]
        for index, label in (
            (i, label) for i in np.flatnonzero(starts == position) for label in (1, 2)
        ):
            segment_score = (
                crf.transitions[prev_label, label] + crf.weights[index, label - 1]
            )
            paths += [
                (segment_score + score, [(index, label), *rest])
                for score, rest in enumerate_paths(position + lengths[index], label)
            ]
        return paths

    all_paths = enumerate_paths(0, 0)
    expected = np.zeros_like(crf.weights)
    for score, entities in all_paths:
        for index, label in entities:
            expected[index, label - 1] += np.exp(score)
    assert crf.marginals(lattice, crf.weights)[0] == pytest.approx(
        expected / sum(np.exp(score) for score, _ in all_paths)
    )
    assert list(crf.decode(lattice)) == [
        (0, *candidates[index], label) for index, label in max(all_paths)[1]
    ]


def test_pattern_spans_match_reference_regexes(spark, given_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a_@..+ -(😀\n",
        "b.c",
        "+1 ",
        "25",
        "256",
        "007",
        "1.2",
        "4111",
        "1111",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=200)) for _ in range(60)]
    texts = (
        [row["text"] for row in read_rows(given_dir, "documents")]
        + fuzz_texts
        + EDGE_CASE_TEXTS
    )
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        "4111 1111 1111 1111 1",
    ]
    actual = sort_by_doc_id(
        queries.personal_data_spans(spark, write_corpus(tmp_path, texts))
    )
    for text, row in zip(texts, actual, strict=True):
        spans = brute_force.find_pii_spans(text)
        assert (
            brute_force.build_span_report(spans, personal_data.PATTERN_KINDS).items()
            <= row.items()
        )
        assert {":".join(map(str, span)) for span in spans} <= set(
            row["spans"].split(",")
        )
        assert spans or row["doc_id"] >= texts.index(fuzz_texts[0]) or not row["spans"]
    assert all(
        sum(row[f"n_{kind}"] for row in actual) > 1
        for kind in personal_data.PATTERN_KINDS
    )


def test_predicts_entity_boundaries_and_kinds_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, size=400, seed=1)
    rows = held_out_df.select(
        "spans", personal_data.predict_entities(held_out_df.text, model)
    ).collect()
    true_positives = sum(
        len(set(expected) & set(predicted)) for expected, predicted in rows
    )
    assert true_positives > 0.95 * max(
        sum(len(row[column_index]) for row in rows) for column_index in (0, 1)
    )


def test_model_detects_pii_missed_by_patterns_and_ignores_hard_negatives(spark, model):
    cases = {
        "Please call (415) 555-2671 before noon.": "Please call [PHONE] before noon.",
        "Write to jane at example dot org or to j.doe@example.org.": "Write to [EMAIL] or to [EMAIL].",
        "Then Dr. Alma Quill moved to 42 Larch Street, it seems.": "Then [NAME] moved to [ADDRESS], it seems.",
        "SSN 219-09-9999, seen from 2001:db8::ff00:42 today": "SSN [NATIONAL_ID], seen from [IP] today",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
    }
    cases |= {
        text: text
        for text in [
            "Release 3.12.1 came on 2024-03-15 at 14:30 and costs $49.99, see page 212."
        ]
    }
    redacted = sort_by_doc_id(
        personal_data.redact_personal_data(create_documents_df(spark, cases), model)
    )
    assert [row["text"] for row in redacted] == list(cases.values())


def test_learns_entities_without_digits_or_titles_from_annotated_examples(spark):
    # The person and street names are synthetic.
    rng, examples = random.Random(1), []
    for _ in range(120):
        first_name, last_name = (
            "".join(rng.choices("abcdefghiklmnoprstu", k=6)).capitalize()
            for _ in range(2)
        )
        examples.append(
            (
                f"Contact {first_name} {last_name} today.",
                [{"kind": "name", "start": 8, "end": 21}],
            )
        )
        examples.append(
            (
                f"We live on {first_name} Lane now.",
                [{"kind": "address", "start": 11, "end": 22}],
            )
        )
        examples.append((f"{last_name} is {first_name.lower()} today.", []))
    trained_model = personal_data.train_personal_data_model(
        spark.createDataFrame(examples, f"text string, spans {SPANS_SCHEMA}")
    )
    cases = {
        "Contact Jane Smith today.": "Contact [NAME] today.",
        "We live on Larch Lane now.": "We live on [ADDRESS] now.",
        "Nothing is private today.": "Nothing is private today.",
        " \u2003": " \u2003",
        None: None,
    }
    redacted = sort_by_doc_id(
        personal_data.redact_personal_data(
            create_documents_df(spark, cases), trained_model
        )
    )
    assert [row["text"] for row in redacted] == list(cases.values())


def test_model_uses_trigger_pattern_when_all_examples_have_triggers(model):
    assert model.trigger == segments.TRIGGER_PATTERN


def test_handles_edge_case_rows_long_texts_and_empty_table(spark, model):
    texts = [
        "é a@b.org",
        None,
        "",
        "x" * 300_000 + " @ " + "7" * 100_000,
        "call 415-555-2671, " * 500,
    ]
    docs_df = create_edge_case_documents_df(
        spark, texts, "certain", "learned", "personal_data"
    )
    actual = sort_by_doc_id(personal_data.find_personal_data(docs_df, model))
    assert [len(row["personal_data"]) for row in actual if row["doc_id"] != 3] == [
        1,
        1,
        1,
        0,
        0,
        500,
        1,
    ]
    assert [len(row["pattern_spans"]) for row in actual] == [1, 1, 1, 0, 0, 0, 0, 1]
    assert {row["certain"] for row in actual} == {"x"}
    assert personal_data.find_personal_data(docs_df.limit(0), model).count() == 0
