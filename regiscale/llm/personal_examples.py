"""Generate labelled training sentences for the personal data model when no annotated text is available.

Synthetic entities in common formats and hard negatives (non-personal look-alikes) are mixed with words from the corpus.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regiscale.llm.segments import TITLES
from regiscale.llm.spans import SPANS_SCHEMA

# Templates by kind; None holds hard negatives. ``#`` is any digit, ``N`` a digit from 2 to 9, and braces mark a placeholder.
_ENTITY_TEMPLATES = {
    "email": (
        "{user}@{host}|{user}@{host}|{user} @ {host}|{user} [at] {host}|{user}(at){host}|{user} at {word} dot {tld}|"
        "{word} dot {word} at {word} dot {tld}|{user} [at] {word} [dot] {tld}|{user} (at) {word} (dot) {tld}"
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}|{byte}.{byte}.{byte}.{byte}|2001:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}|"
        "2001:{hex}::{hex}:{hex}|fe80::{hex}:{hex}:{hex}:{hex}"
    ),
    "card": "{card}|{card}|{spaced_card}|{dashed_card}",
    "phone": (
        "+1 (N##) N##-####|+1 (N##) N##-####|(N##) N##-####|N##-N##-####|N##.N##.####|+1-N##-N##-####|+N# N# #### ####|"
        "+N# N## #######|+N#N########|+N# N ## ## ## ##|0N ## ## ## ##|0N# #### ####|0N## #######|+N# (0)N# #######"
    ),
    "national_id": "N##-##-####|1##-##-####|0##-##-####",
    "iban": "{country}## #### #### #### #### ##|{country}####################|{country}## #### #### #### #### ####",
    "name": "{title} {Name}|{title}. {Name}|{title} {Name} {Name}|{title}. {Name} {Name}|{title}. {Name}-{Name}",
    "address": (
        "N# {Name} {street}|1## {Name} {street}|N### {Name} {street}|N {Name} {street}|N# {Name} {Name} {street}"
    ),
    None: (
        "#|N#|N##|19##|20##|N####|N,###|N,###,###|#.#|N#.##|#.#.#|#.##.#|v#.#.##|Version #.#.|version #.|N#%|$N#.##|"
        "20##-0N-1#|1#/0N/20##|1#.0N.20##|1#:N#|1#:N#:N#|19##-20##|pp. N##-N##|N#.####, -N#.####|(19##)|[N#]|#N###|"
        "ISBN 978-#-###-#####-#|{not_card}|{not_card}|9##.{byte}.7##.{byte}|{byte}.3##.{byte}.{byte}|#.#.#.#.#.#|"
        "N# N# N# N#|N## N### N# N## #|N# {word}|N {Name}|N# {Name} {Name}|{Name} N#|@{word}|N# @ $N.##|"
        '{word} dot {word}|{digest}|{word}={digest}|{word} = "{digest}"|{code}|{code}|{code}-N###|{word}#|'
        "CC BY-NC #.#.|N#x N##|+N#|-N.#"
    ),
}
# Context words that often precede an entity or a hard negative.
_CONTEXT_CUES = {
    "email": ("email", "e-mail:", "write to", "contact"),
    "ip": ("IP", "host", "from", "address:"),
    "card": ("card", "card number:", "Visa", "paid with"),
    "phone": ("call", "phone:", "Tel.", "fax", "mobile", "reach us at"),
    "national_id": ("SSN", "SSN:", "social security number"),
    "iban": ("IBAN", "IBAN:", "account"),
    "name": ("Dear", "by", "with", "said"),
    "address": ("at", "lives at", "address:", "to"),
    None: (
        "order",
        "invoice",
        "page",
        "on",
        "in",
        "at",
        "about",
        "no.",
        "release",
        "total:",
    ),
}
_STREET_SUFFIXES = (
    "Street",
    "St",
    "Road",
    "Rd",
    "Avenue",
    "Ave",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
    "Court",
    "Square",
)
_USERNAME_SUFFIXES = ("", "", ".{word}", "_{word}", "##", ".##", "-{word}")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es")
_COUNTRY_CODES = ("DE", "FR", "ES", "GB", "NL", "IT", "AT", "CH")
_COMMON_WORDS = "the of and to in is for on that with as was it by at from or this be are we you please our see".split()


def generate_synthetic_examples(
    spark: SparkSession, words: Sequence[str] = (), size: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` rows of ``text`` and labelled ``spans``, using ``words`` and common English words as filler."""
    schema = StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(
        id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in id_batches:
            generators = (
                _ExampleGenerator(random.Random(f"{seed} {row_id}"), words)
                for row_id in batch["id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [generator.example() for generator in generators], arrow_schema
            )

    return spark.range(size).mapInArrow(generate_batches, schema)


class _ExampleGenerator:
    def __init__(self, rng: random.Random, words: Sequence[str]):
        self._chance, self._words = rng, words

    def example(self) -> dict:
        rng = self._chance
        text = self._filler(0)
        spans = []
        for kind in rng.choices(
            [*_ENTITY_TEMPLATES, None, None, None, None, "phone", "email"],
            k=rng.randint(1, 3),
        ):
            text += f"{rng.choice(_CONTEXT_CUES[kind])} " if rng.random() < 0.4 else ""
            entity = self._spell(rng.choice(_ENTITY_TEMPLATES[kind].split("|")))
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(entity)}
                )
            separator = rng.choice(
                (" ", " ", " ", ", ", ". ", ".\n", "; ", "!! ", "*** ", " | ", ") ")
            )
            text += (
                entity + separator + self._filler(1, is_new_sentence="." in separator)
            )
        return {
            "text": (
                text
                if rng.random() < 0.9
                else text[: text.rindex(entity) + len(entity)]
            ),
            "spans": spans,
        }

    def _filler(self, min_words: int, is_new_sentence: bool = False) -> str:
        text = ""
        for _ in range(self._chance.randint(min_words, 4)):
            word = (
                self._chance.choice(_COMMON_WORDS)
                if self._chance.random() < 0.4
                else self._word()
            )
            punctuation = self._chance.choice(("", "", "", "", "", "", ",", "."))
            text += f"{word.capitalize() if is_new_sentence else word}{punctuation} "
            is_new_sentence = punctuation == "."
        return text

    def _word(self) -> str:
        if self._words and self._chance.random() < 0.7:
            return self._chance.choice(self._words).lower()
        return self._letters(string.ascii_lowercase, 3, 9)

    def _letters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._chance.choices(
                alphabet, k=self._chance.randint(min_length, max_length)
            )
        )

    def _card(self, length: int, checksum_error: int = 0) -> str:
        payload = self._chance.choice("3456") + self._letters(
            string.digits, length - 2, length - 2
        )
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        return f"{payload}{(checksum_error - luhn_sum) % 10}"

    def _spell(self, template: str) -> str:
        rng = self._chance
        placeholders = {
            "#": lambda: rng.choice(string.digits),
            "N": lambda: rng.choice("23456789"),
            "word": self._word,
            "Name": lambda: self._word().capitalize(),
            "title": lambda: rng.choice(TITLES),
            "street": lambda: rng.choice(_STREET_SUFFIXES),
            "country": lambda: rng.choice(_COUNTRY_CODES),
            "tld": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
            "user": lambda: self._word() + self._spell(rng.choice(_USERNAME_SUFFIXES)),
            "host": lambda: self._spell(
                rng.choice(("", "", "{word}.", "{word}#.", "{word}-")) + "{word}.{tld}"
            ),
            "byte": lambda: str(rng.randrange(256)),
            "hex": lambda: self._letters("0123456789abcdef", 2, 4),
            "digest": lambda: self._letters("0123456789abcdef", 8, 40),
            "code": lambda: self._letters(
                string.ascii_uppercase + string.digits, 4, 20
            ),
            "card": lambda: self._card(rng.choice((14, 15, 16, 16, 16, 19))),
            "spaced_card": lambda: " ".join(re.findall("....", self._card(16))),
            "dashed_card": lambda: "-".join(re.findall("....", self._card(16))),
            "not_card": lambda: self._card(
                rng.choice((13, 14, 15, 16, 16, 16, 19)), rng.randint(1, 9)
            ),
        }
        return re.sub(
            r"\{(\w+)\}|#|(?<![A-MO-Z])N(?![A-MO-Z])",
            lambda match: placeholders[match[1] or match[0]](),
            template,
        )
