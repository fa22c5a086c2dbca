"""Detect personal data (PII) with regular expressions and a semi-Markov conditional random field.

The regexes handle unambiguous cases. The model scores each candidate span as a whole, using features such as its
punctuation, digit count, checksum and context words. This lets it also detect local phone numbers, obfuscated email
addresses, IPv6 addresses, national IDs, bank accounts, titled names and street addresses, and ignore dates and versions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches, segments, spans
from regiscale.llm.corpus import (
    sample_words,
    store,
    pack_document,
    unpack_document_with_results,
)
from regiscale.llm.personal_examples import generate_synthetic_examples
from regiscale.llm.segments import Passage
from regiscale.llm.semi_crf import Lattice, SemiCrf, train_semi_crf
from regiscale.llm.spans import bind_once

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "iban", "name", "address")

# Lookbehinds and possessive quantifiers do not change the matches. They avoid quadratic time and deep recursion on long runs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_CARD_DIGIT_RANGE = (13, 19)
_PHONE_DIGIT_RANGE = (9, 15)
_TRAIN_BATCH_SIZE = 16
_DECODE_BATCH_SIZE = 48


@dataclass(frozen=True)
class PersonalDataModel(SemiCrf):
    """A trained semi-CRF and the ``trigger`` regex for the tokens that generate candidate spans."""

    trigger: str


def train_personal_data_model(
    examples: DataFrame, shards: int = 4, epochs: int = 2
) -> PersonalDataModel:
    """Train the model on all rows of ``examples``, each a ``text`` with non-overlapping ``spans`` of ``KINDS``.

    If any span lacks the default trigger (for example, a name without a title), training and decoding use all tokens,
    which is slower. Rows with null text are ignored, as are spans of other kinds, spans that start or end inside a
    token, and spans longer than ``segments.MAX_TOKENS`` tokens.
    """
    train_df = store(examples.filter(F.col("text").isNotNull()).select("text", "spans"))
    untriggered_df = train_df.filter(
        batches.make_text_udf(_has_untriggered_span, "boolean")("text", "spans")
    )
    trigger = (
        segments.TRIGGER_PATTERN
        if untriggered_df.isEmpty()
        else segments.ANY_TOKEN_PATTERN
    )
    crf = train_semi_crf(
        train_df, partial(_iter_labelled_lattices, trigger), len(KINDS), shards, epochs
    )
    return PersonalDataModel(crf.weights, crf.transitions, trigger)


def train_corpus_personal_data_model(
    docs: DataFrame, max_documents: int = 500, max_words: int = 5000
) -> PersonalDataModel:
    """Train on synthetic examples built from up to ``max_words`` words sampled from up to ``max_documents`` documents."""
    return train_personal_data_model(
        generate_synthetic_examples(
            docs.sparkSession, sample_words(docs, max_documents, max_words)
        )
    )


def find_pattern_entities(text: Column) -> Column:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers by regex."""

    def find_numeric_spans(text_with_digits: Column) -> Column:
        return F.concat(
            spans.pattern_spans(text_with_digits, "ip", _IP_PATTERN, _has_valid_octets),
            spans.pattern_spans(
                text_with_digits, "card", _CARD_PATTERN, _is_card_number
            ),
            spans.pattern_spans(
                text_with_digits, "phone", _PHONE_PATTERN, _is_phone_number
            ),
        )

    # Prefilter so that each regex runs only on texts containing a character it requires.
    email_spans = spans.pattern_spans(
        F.when(text.contains("@"), text), "email", _EMAIL_PATTERN
    )
    return F.concat(
        email_spans, bind_once(F.when(text.rlike("[0-9]"), text), find_numeric_spans)
    )


def predict_entities(text: Column, model: PersonalDataModel) -> Column:
    """Return the entities in the model's highest-scoring segmentation of ``text``, ordered by position."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = []
        for batch in _iter_passage_batches(texts, model.trigger, _DECODE_BATCH_SIZE):
            for sequence, start, length, label in model.decode(
                segments.build_lattice(batch, model.trigger)
            ):
                row, _, token_offsets, core_range = batch[sequence]
                if start in core_range:
                    predictions.append(
                        (
                            row,
                            token_offsets[start, 0],
                            token_offsets[start + length - 1, 1],
                            label,
                        )
                    )
        rows, starts, ends, labels = (
            np.array(sorted(predictions), np.int64).reshape(-1, 4).T
        )
        entities = batches.to_struct_array(
            kind=pa.array(KINDS).take(labels - 1), start=starts, end=ends
        )
        return batches.to_list_array(entities, rows, len(texts))

    return batches.make_text_udf(predict_batch, spans.SPANS_SCHEMA)(text)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``personal_data`` (those plus model spans not contained in any of them).

    Both columns cover the full text and are sorted in ``KINDS`` order, then by start. Null or empty text has no spans.
    Rows are processed independently without a shuffle, so duplicate rows and nulls in other columns pass through.
    """
    text = F.col("text")
    pattern_spans = find_pattern_entities(text).alias("certain")
    model_spans = predict_entities(text, model).alias("learned")
    combined_spans = F.concat(
        "certain", spans.drop_contained_spans(F.col("learned"), F.col("certain"))
    )
    return unpack_document_with_results(
        docs.select(pack_document(), pattern_spans, model_spans),
        pattern_spans=F.col("certain"),
        personal_data=spans.sort_spans(combined_spans, KINDS, kind_first=True),
    )


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Run ``find_personal_data`` and replace each entity in ``text`` with a placeholder for its kind, such as ``[EMAIL]``."""
    redacted = spans.redact(
        F.col("text"),
        F.col("personal_data"),
        lambda kind: F.format_string("[%s]", F.upper(kind)),
    )
    return find_personal_data(docs, model).withColumn("text", redacted)


def _has_untriggered_span(texts: pa.Array, entities: pa.Array) -> pa.Array:
    search = re.compile(segments.TRIGGER_PATTERN).search
    return pa.array(
        any(
            span["kind"] in KINDS and not search(text[span["start"] : span["end"]])
            for span in labelled_spans or ()
        )
        for text, labelled_spans in zip(
            texts.to_pylist(), entities.to_pylist(), strict=True
        )
    )


def _iter_passage_batches(
    texts: pa.Array, trigger: str, batch_size: int
) -> Iterator[list[Passage]]:
    rows = np.flatnonzero(pc.match_substring_regex(texts, trigger)).tolist()
    passages = (
        passage
        for row in rows
        for passage in segments.extract_passages(row, texts[row].as_py(), trigger)
    )
    while batch := list(islice(passages, batch_size)):
        yield batch


def _iter_labelled_lattices(
    trigger: str, examples: pa.RecordBatch
) -> Iterator[tuple[Lattice, np.ndarray]]:
    entities = examples["spans"].to_pylist()
    for batch in _iter_passage_batches(examples["text"], trigger, _TRAIN_BATCH_SIZE):
        lattice = segments.build_lattice(batch, trigger)
        labels = np.zeros(lattice.shape, int)
        for sequence, (row, _, token_offsets, _) in enumerate(batch):
            token_by_start, token_by_end = (
                {offset: token for token, offset in enumerate(offsets)}
                for offsets in token_offsets.T.tolist()
            )
            for span in entities[row] or ():
                first = token_by_start.get(span["start"])
                last = token_by_end.get(span["end"])
                if (
                    span["kind"] in KINDS
                    and None not in (first, last)
                    and 0 <= last - first < segments.MAX_TOKENS
                ):
                    labels[sequence, first, last - first] = 1 + KINDS.index(
                        span["kind"]
                    )
        yield lattice, labels[lattice.sequence, lattice.start, lattice.length - 1]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(*_PHONE_DIGIT_RANGE)


def _is_card_number(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        return (
            F.aggregate(
                weighted,
                F.lit(0),
                lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
            )
            % 10
            == 0
        )

    return bind_once(
        _extract_digits(match),
        lambda digits: F.when(
            F.length(digits).between(*_CARD_DIGIT_RANGE), passes_luhn(digits)
        ),
    )
