"""Secret detection with regex patterns and two character-level Markov chains, using only built-in Spark functions.

One chain models random strings and the other models words and identifiers. A long token is classified as a secret if
it is much more likely under the first. This catches keys that have no preceding keyword or known prefix.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.llm import spans
from regiscale.llm.corpus import sample_words
from regiscale.llm.spans import bind_once

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MIN_TOKEN_LENGTH = 16
# Minimum log-likelihood ratio (natural log, random string vs. identifier) for a token to be classified as a secret.
MIN_LOG_RATIO = 12.0
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_VALUE_GROUP = 2
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_RUN_PATTERN = "[0-9a-f]{24,}"
_TOKEN_PATTERN = rf"[\w+/-]{{{MIN_TOKEN_LENGTH},}}"

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABET = _ALPHANUMERIC + "+/_-"
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5
# Interpolation weight of the unigram distribution, so that one unseen bigram does not get a word flagged as random.
_BACKOFF_WEIGHT = 0.1

# Common key encodings: hexadecimal, base 32, base 36, base 62, and standard and URL-safe base 64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
)
# Words that are common in identifiers and paths.
_IDENTIFIER_WORDS = """
    abstract access account adapter add address application argument array async attribute authentication background
    batch binary block buffer build button byte cache callback change check child class click client column command
    compare component configuration connection container content context controller convert copy count create current
    customer data database debug default delete description device directory display document download dynamic element
    empty enable environment error event exception execute export factory field file filter find first folder format
    framework function gateway get global graph group handler header height helper http image import index information
    initialize input instance interface internal item java job json key language layout length library link list
    listener load local lookup manager mapping maximum memory message method model module name network next number
    object offset option output package page parameter parse path payload policy process project property provider
    proxy public query queue random read reference remove request resource response result schedule search security
    select sequence server service session set settings size source start status storage stream string switch system
    table task template test thread timeout transaction type unique update user utility validate value version view
    widget window with worker write zone
""".split()
_IDENTIFIER_NUMBERS = (
    "0 1 2 3 4 5 8 01 10 16 32 64 86 100 128 256 512 1997 2019 2024".split()
)


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio (random strings vs. other strings) of each state transition."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a string. A positive value means the string looks random."""
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + self._table[transition],
        )

    @cached_property
    def _table(self) -> Column:
        return F.lit(np.array(self.log_ratios).round(3))


def train_secret_model(samples_df: DataFrame) -> SecretModel:
    """Fit both Markov chains on all rows of ``samples_df``, which has a ``sample`` string and an ``is_secret`` label.

    Rows with a null in either column are ignored. A chain with no samples gets uniform transition probabilities.
    """
    transitions_df = samples_df.select(
        "is_secret", F.explode(_encode_transitions(F.col("sample"))).alias("transition")
    )
    counts = {label: np.full(_NUM_STATES**2, _SMOOTHING) for label in (True, False)}
    for is_secret, transition, count in (
        transitions_df.dropna().groupBy("is_secret", "transition").count().collect()
    ):
        counts[is_secret][transition] += count
    return SecretModel(
        tuple(
            (
                _log_probabilities(counts[True]) - _log_probabilities(counts[False])
            ).tolist()
        )
    )


def generate_labelled_samples(
    spark: SparkSession, words: Sequence[str] = (), size: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` random keys in common encodings and ``size`` identifiers in common naming styles.

    About half of the identifiers are built from common programming words, and the rest from ``words``.
    """

    def random_int(bound: int, *salt: Column | str) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(seed), *map(F.lit, salt)), F.lit(bound)
        ).cast("int")

    def random_choice(options: Sequence[str], *salt: Column | str) -> Column:
        return F.split(F.lit(" ".join(options)), " ")[random_int(len(options), *salt)]

    def generate_key(alphabet: Column) -> Column:
        positions = F.sequence(F.lit(1), MIN_TOKEN_LENGTH + random_int(32, "length"))
        chars = F.transform(
            positions,
            lambda i: alphabet.substr(
                random_int(2**30, i) % F.length(alphabet) + 1, F.lit(1)
            ),
        )
        return F.array_join(chars, "")

    def generate_identifier_part(i: Column) -> Column:
        common_word = random_choice(_IDENTIFIER_WORDS, i)
        corpus_word = random_choice(words or _IDENTIFIER_WORDS, i)
        word = F.lower(
            F.when(random_int(2, "origin") == 0, common_word).otherwise(corpus_word)
        )
        style = random_int(5, "style")
        is_capitalised = (style == 1) | (style == 2) & (i > 1)
        styled_word = (
            F.when(style == 0, F.upper(word))
            .when(is_capitalised, F.initcap(word))
            .otherwise(word)
        )
        numeric_suffix = F.when(
            random_int(6, i, "numbered") == 0,
            random_choice(_IDENTIFIER_NUMBERS, i, "number"),
        )
        return F.concat_ws("", styled_word, numeric_suffix)

    parts = F.transform(
        F.sequence(F.lit(1), 2 + random_int(3, "parts")), generate_identifier_part
    )
    identifier = F.call_function(
        "array_join", parts, random_choice(("", "", "_", "_", "-", "/"), "separator")
    )
    is_secret = F.col("id") % 2 == 0
    sample = F.when(
        is_secret, bind_once(random_choice(_KEY_ALPHABETS, "alphabet"), generate_key)
    ).otherwise(identifier)
    return spark.range(2 * size).select(
        sample.alias("sample"), is_secret.alias("is_secret")
    )


def train_corpus_secret_model(
    docs: DataFrame, max_documents: int = 500, max_words: int = 5000
) -> SecretModel:
    """Train a model adapted to the corpus, using up to ``max_words`` words from up to ``max_documents`` documents."""
    return train_secret_model(
        generate_labelled_samples(
            docs.sparkSession, sample_words(docs, max_documents, max_words)
        )
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    values_only: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in the full text, sorted by start and then by ``KINDS`` order.

    ``assign`` matches a value of six or more characters assigned to a keyword such as ``password``. Its span runs from
    the keyword to the end of the value, or covers only the value if ``values_only`` is set. ``access`` matches an
    access key id, and ``hex`` a run of 24 or more hexadecimal digits. These three kinds may overlap. ``random`` matches
    a non-numeric token that the model classifies as random and that is not contained in any of the other spans.

    A null or empty text has no spans. Rows are scanned independently with no shuffle, so duplicate rows and nulls in
    other columns pass through.
    """
    text = F.col("text")

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.log_ratio(token) >= min_log_ratio)

    def has_long_value(match: Column) -> Column:
        value = (
            match
            if values_only
            else F.regexp_extract(match, _ASSIGNMENT_PATTERN, _VALUE_GROUP)
        )
        return F.length(value) >= _MIN_VALUE_LENGTH

    def find_spans(candidate_text: Column) -> Column:
        assignment_text = F.when(text.contains("=") | text.contains(":"), text)
        pattern_spans = F.concat(
            spans.pattern_spans(
                assignment_text,
                "assign",
                _ASSIGNMENT_PATTERN,
                has_long_value,
                _VALUE_GROUP if values_only else 0,
            ),
            spans.pattern_spans(candidate_text, "access", _ACCESS_KEY_PATTERN),
            spans.pattern_spans(candidate_text, "hex", _HEX_RUN_PATTERN),
        )
        model_spans = spans.pattern_spans(
            candidate_text, "random", _TOKEN_PATTERN, is_random
        )
        return bind_once(
            pattern_spans,
            lambda matches: F.concat(
                matches, spans.drop_contained_spans(model_spans, matches)
            ),
        )

    # Access keys, hexadecimal runs and random strings only occur in long tokens, so one scan prefilters all three.
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    has_key = F.exists(
        tokens,
        lambda token: token.rlike(f"{_ACCESS_KEY_PATTERN}|{_HEX_RUN_PATTERN}")
        | is_random(token),
    )
    return docs.withColumn(
        "secrets", spans.sort_spans(bind_once(F.when(has_key, text), find_spans), KINDS)
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Run ``find_secrets`` and replace each secret in ``text`` with ``PLACEHOLDER``.

    Span offsets refer to the original text. For assignments only the value is replaced, so that the keyword still
    shows what was redacted.
    """
    redacted_text = spans.redact(
        F.col("text"), F.col("secrets"), lambda kind: F.lit(PLACEHOLDER)
    )
    return find_secrets(docs, model, min_log_ratio, values_only=True).withColumn(
        "text", redacted_text
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each state transition in a string as ``previous_state * _NUM_STATES + state``."""
    states = F.transform(
        F.array_remove(F.split(token, ""), ""),
        lambda char: F.instr(F.lit(_ALPHABET), char),
    )
    return bind_once(
        states,
        lambda path: F.transform(
            path,
            lambda state, i: F.zeroifnull(F.get(path, i - 1)) * _NUM_STATES + state,
        ),
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    bigram_counts = counts.reshape(_NUM_STATES, _NUM_STATES)
    bigram_probs = bigram_counts / bigram_counts.sum(axis=1, keepdims=True)
    unigram_probs = bigram_counts.sum(axis=0) / bigram_counts.sum()
    return np.log(
        (1 - _BACKOFF_WEIGHT) * bigram_probs + _BACKOFF_WEIGHT * unigram_probs
    ).ravel()
