"""Tests that catalog equations parse correctly and evaluate to the same results in Spark as in Python."""

from __future__ import annotations

import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regiscale.functions.equations import Criterion, Equation, MalformedEquation
from regiscale.functions.lookups import is_in, map_values
from regiscale.sources.small import create_small_df
from tests.brute_force import evaluate_equation

OPERAND_PAIRS = list(
    itertools.product([0.0, 1.0, -1.0, 0.25, -2.5, 0.1, 7.0], repeat=2)
)
OPERATORS = ["+", "-", "*", "/", "//", "%", "**"]

equations = st.recursive(
    st.sampled_from(["a", "b", "-a", "(b*1e-1)", "(2-a)"]),
    lambda inner: st.builds(
        "({} {} {})".format, inner, st.sampled_from(OPERATORS[:-1]), inner
    ),
    max_leaves=6,
)


def assert_matches_python(spark, text: str) -> None:
    results_df = create_small_df(spark, OPERAND_PAIRS, "a double, b double").selectExpr(
        "*", Equation.from_text(text).sql(str)
    )
    for a, b, result in results_df.collect():
        expected = float(evaluate_equation(text, {"a": a, "b": b}))
        assert result == (
            pytest.approx(expected, rel=1e-12) if math.isfinite(expected) else None
        ), (text, a, b)


@pytest.mark.parametrize(
    "text",
    [
        *(f"a {operator} b" for operator in OPERATORS),
        "-a ** 2",
        "a ** -b ** 2",
        "1/(a/b)",
    ],
)
def test_operators_match_python_semantics(spark, text):
    assert_matches_python(spark, text)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(text=equations)
def test_nested_equations_match_python(spark, text):
    assert_matches_python(spark, text)


def test_deep_nesting_keeps_generated_sql_size_bounded(spark):
    text = "a" + " / b % 5" * 15
    assert len(Equation.from_text(text).sql(str)) < 30_000
    assert_matches_python(spark, text)


@pytest.mark.parametrize(
    ("text", "operands"),
    [
        ("1e-1*rail + 2E+3 - .5/rail", ("rail",)),
        ("(a\n + b)\r\n * 2", ("a", "b")),
        ("yield * None + größe", ("yield", "None", "größe")),
        ("area - Area", ("area", "Area")),
    ],
)
def test_extracts_operands(text, operands):
    assert Equation.from_text(text).operands == operands


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        "2 + 3",
        "a +",
        "a b",
        "2a",
        "(a",
        "log(a)",
        "a.b",
        "a[0]",
        "a > 1",
        "a, b",
        "a ^ 2",
        "a + ()",
        "'a'",
    ],
)
def test_rejects_malformed_equations(text):
    with pytest.raises(MalformedEquation):
        Equation.from_text(text)


def test_parses_valid_criteria_and_rejects_malformed_ones():
    criterion = Criterion.from_text("(a + b) / c >= -1e-2")
    assert (criterion.equation.operands, criterion.threshold) == (
        ("a", "b", "c"),
        -0.01,
    )
    for text in ("", "a", "a>1", "a>=b", "a>=1>=2", ">=1", "a>=nan"):
        with pytest.raises(MalformedEquation):
            Criterion.from_text(text)


@pytest.mark.parametrize("extra_entries", [0, 40])
def test_lookups_handle_special_characters(spark, extra_entries):
    # Synthetic strings that would break naive SQL quoting.
    texts = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "Ö/",
        "",
        *map(str, range(extra_entries)),
    ]
    df = create_small_df(spark, [(text,) for text in [*texts, "other"]], "text string")
    mapped_col = map_values("text", {text: f"<{text}>" for text in texts}, "string")
    expected = [*((f"<{text}>", True) for text in texts), (None, False)]
    assert df.select(mapped_col, is_in("text", texts)).collect() == expected
