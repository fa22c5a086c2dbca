"""Test rollup, disaggregation and derivation rules against hand-calculated values."""

from __future__ import annotations

import pytest

from regiscale import jobs
from regiscale.model import SAME_VALUE_PROXY
from regiscale.sources.schemas import FACTS
from tests.example import DISTRICTS, REGION_IDS, MUNICIPALITIES, ExampleBuilder

# Each case is (proxy equation, criterion, unit, source values of the two districts, expected municipality values).
DISAGGREGATION_CASES = {
    "by weight, and equally where weights total 0": (
        "pop",
        None,
        None,
        [100, 50],
        [12.5, 37.5, 50, 25, 25],
    ),
    "a source of 0": ("pop", None, None, [0, 0], [0, 0, 0, 0, 0]),
    "a source without a value": ("pop", None, None, [None, None], [None] * 5),
    "operands are normalised first": (
        "2*pop + area",
        None,
        None,
        [95, 50],
        [20, 30, 45, 40, 10],
    ),
    "an infinite weight is 0": (
        "pop / area",
        None,
        None,
        [90, 50],
        [10, 0, 80, 25, 25],
    ),
    "infinity along the way is fine": (
        "1 / (pop / area) + pop",
        None,
        None,
        [17, 50],
        [9, 3, 5, 25, 25],
    ),
    "negative weights count": (
        "pop - area",
        None,
        None,
        [50, 50],
        [-10, 30, 30, 40, 10],
    ),
    "a region on the threshold stays": (
        "pop",
        "area>=0.25",
        None,
        [100, 50],
        [20, 0, 80, 25, 25],
    ),
    "the criterion is normalised too": (
        "pop",
        "area>=2",
        None,
        [90, 50],
        [30, 30, 30, 25, 25],
    ),
    "no criterion row, no mask": (
        "pop",
        "patchy>=0.5",
        None,
        [70, 50],
        [0, 30, 40, 25, 25],
    ),
    "a constant operand is 0": (
        "pop * flat",
        None,
        None,
        [90, 50],
        [30, 30, 30, 25, 25],
    ),
    "a null makes an operand vary": (
        "nearly_flat",
        None,
        None,
        [100, 50],
        [50, 0, 50, 25, 25],
    ),
    "no operand row, no result row": (
        "patchy",
        None,
        None,
        [100, 50],
        [20, ..., 80, 25, 25],
    ),
    "counts are cut toward zero": (
        "pop",
        None,
        "number",
        [-100, 51],
        [-12, -37, -50, 25, 25],
    ),
    "copies are never cut": (
        SAME_VALUE_PROXY,
        None,
        "number",
        [1.5, 50],
        [1.5, 1.5, 1.5, 50, 50],
    ),
    "an unusable proxy": ("log(pop)", None, None, [100, 50], [...] * 5),
}
# Expected values for the country and the two districts. A mean of means would give 13.33333 for the country.
ROLLUP_CASES = {
    "SUM": [80, 80, 0],
    "avg": [16, 26.66667, 0],
    "Min": [0, 10, 0],
    "MAX": [40, 40, 0],
    "MEDIAN": [None, None, None],
    "halves": [0, 0.00002, -0.00002],
}
FORMULA_CASES = {
    "(area / pop) * 100": [40, 0, 5, 0, 0],
    "pop * area / (area + flat + area + 1)": [2.5, 0, 20 / 3, 0, 0],
    "pop + area + flat": [21, 37, 49, 15, 9],
    "patchy + area": [14, ..., 42, 8, 2],
    "nearly_flat + area": [9, None, 7, 13, 7],
    "nearly_flat / area + 1": [2.25, 0, 3.5, 1.625, 3.5],
}


def map_to_municipalities(values: list) -> dict:
    return {
        code: value
        for code, value in zip(MUNICIPALITIES, values, strict=True)
        if value is not ...
    }


@pytest.fixture(scope="module")
def example() -> ExampleBuilder:
    example = ExampleBuilder()
    example.stored("patchy", [10, ..., 40, 0, 0])
    example.stored("nearly_flat", [5, None, 5, 5, 5])
    for case, (
        equation,
        criterion,
        unit,
        source_values,
        _,
    ) in DISAGGREGATION_CASES.items():
        example.staged(
            case,
            dict(zip(DISTRICTS, source_values, strict=True)),
            example.proxy(equation, criterion),
            unit=unit,
        )
    for name, values in {"people": [10, 30, 40, 0, 0], "land": [4, 0, 2, 8, 2]}.items():
        example.stored(name, values)
        totals = {
            "AA1": sum(values),
            "AA11": sum(values),
            "AA111": sum(values[:3]),
            "AA112": sum(values[3:]),
        }
        example.tables[FACTS] += [
            (REGION_IDS[code], example.ids[name], 5, None, 2020, total)
            for code, total in totals.items()
        ]
    example.staged("national", {"AA": 520}, example.proxy("people + land"))
    for method in ("SUM", "avg", "Min", "MAX", "MEDIAN"):
        example.staged(method, map_to_municipalities([10, 30, 40, 0, 0]), method=method)
    example.staged(
        "halves",
        map_to_municipalities([0.00001, 0.00002, None, -0.00001, -0.00002]),
        method="AVG",
    )
    for formula in FORMULA_CASES:
        example.variable(formula, formula=formula)
    return example


@pytest.fixture(scope="module")
def example_dir(example, tmp_path_factory) -> str:
    return example.write(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def allocated(spark, example, example_dir) -> dict[str, dict]:
    allocated_df = jobs.disaggregate_collected(spark, example_dir)
    return {
        column: example.by_variable(allocated_df, column)
        for column in ("value", "confidence_level_id", "is_bad_proxy")
    }


@pytest.mark.parametrize("case", DISAGGREGATION_CASES)
def test_disaggregation_matches_expected_values(allocated, case):
    assert allocated["value"][case] == pytest.approx(
        map_to_municipalities(DISAGGREGATION_CASES[case][-1])
    )


def test_confidence_is_minimum_of_source_proxy_and_operands(allocated):
    confidence_levels = allocated["confidence_level_id"]
    assert confidence_levels[
        "a region on the threshold stays"
    ] == map_to_municipalities([4, 4, 2, 4, 4])
    assert confidence_levels["operands are normalised first"] == map_to_municipalities(
        [3, 3, 2, 3, 3]
    )
    assert confidence_levels["copies are never cut"] == map_to_municipalities([4] * 5)


def test_bad_proxy_is_flagged_only_when_weights_sum_to_zero(allocated):
    assert allocated["is_bad_proxy"]["a source of 0"] == map_to_municipalities(
        [False, False, False, True, True]
    )


def test_levels_are_allocated_directly_from_source_unless_stepwise(
    spark, example, example_dir, allocated
):
    expected_nuts = {"AA1": 520, "AA11": 520, "AA111": 320, "AA112": 200}
    assert allocated["value"]["national"] == pytest.approx(
        map_to_municipalities([97.5, 97.5, 162.5, 130, 32.5]) | expected_nuts
    )
    stepwise = example.by_variable(jobs.stepwise_disaggregation(spark, example_dir))[
        "national"
    ]
    assert stepwise == pytest.approx(
        map_to_municipalities([960 / 11, 960 / 11, 1600 / 11, 160, 40]) | expected_nuts
    )


def test_derived_indicators_match_expected_values(spark, example, example_dir):
    derived = example.by_variable(jobs.derive_indicators(spark, example_dir))
    assert derived == {
        formula: pytest.approx(map_to_municipalities(values))
        for formula, values in FORMULA_CASES.items()
    }
