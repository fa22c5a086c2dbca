"""Test the analysis, repair and audit jobs against hand-calculated results."""

from __future__ import annotations

import math
import random
from itertools import permutations

import pytest

from regiscale import jobs
from regiscale.learning.imputation import predict_out_of_fold
from regiscale.learning.least_squares import assign_fold
from regiscale.model import BEHAVIOURAL, NATIONAL
from regiscale.operators.exact_sums import finalize_totals, compute_partial_totals
from regiscale.sources import schemas
from regiscale.sources.small import create_small_df
from tests.example import REGION_IDS, MUNICIPALITIES, ExampleBuilder


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    example = ExampleBuilder()
    example.staged(
        "residents", dict(zip(MUNICIPALITIES, [10, 30, 40, 15, 5], strict=True))
    )
    example.staged("broadband_share", {"AA111_1": 20, "AA111_2": 60}, method="AVG")
    example.staged("schools", {"AA111": 5, "AA112": -2.5}, unit="number")
    floods_id = example.variable("cimp_floods")
    fuel_id = example.variable("eucalc_fuel")
    doubled_id = example.variable("doubled", formula="2 * pop")
    series = [
        ("AA111", 2020, 1),
        ("AA111", 2030, 2),
        ("AA111", 2030, 4),
        ("AA111", 2040, 4),
        ("AA112", 2020, 6),
    ]
    example.tables[schemas.STAGED_CLIMATE] = [
        (REGION_IDS[code], floods_id, 3, None, *point, "RCP4.5")
        for code, *point in series
    ]
    example.tables[schemas.FACTS] += [
        (REGION_IDS["AA"], example.ids["residents"], 5, None, 2020, 100),
        (REGION_IDS["AA"], fuel_id, 3, None, 2030, 80, None, NATIONAL),
        (REGION_IDS["AA"], fuel_id, 4, None, 2030, 70, None, NATIONAL),
        (REGION_IDS["AA"], fuel_id, 5, None, 2030, None, None, NATIONAL),
        (REGION_IDS["AA"], fuel_id, 3, None, 2030, 60, None, BEHAVIOURAL),
        (REGION_IDS["AA"], fuel_id, 3, None, 2035, 50, None, NATIONAL),
    ]
    stored_rows = [
        (0, 5, 20),
        (0, 5, 3),
        (1, 4, 60),
        (1, 5, 60),
        (2, 2, 80),
        (2, 2, None),
        (3, 5, 0),
        (3, 5, 0),
    ]
    for index, confidence, value in stored_rows:
        example.tables[schemas.FACTS].append(
            (
                REGION_IDS[MUNICIPALITIES[index]],
                doubled_id,
                confidence,
                None,
                2020,
                value,
            )
        )
    return example.write(tmp_path_factory.mktemp("analyses"))


def test_integer_allocation_uses_largest_remainder_method(spark, example_dir):
    allocations = (
        jobs.allocate_whole_counts(spark, example_dir).orderBy("region_code").collect()
    )
    assert [row.amount for row in allocations] == [1, 2, 2, -2, 0]


def test_compaction_prefers_non_null_value_then_highest_confidence(spark, example_dir):
    (row,) = (
        jobs.compact_fact_table(spark, example_dir)
        .filter(f"year = 2030 AND pathway = '{NATIONAL}'")
        .collect()
    )
    assert (row.value, row.confidence_level_id, row.stored_rows, row.has_conflict) == (
        70,
        4,
        3,
        True,
    )


def test_climate_exposure_weights_impacts_by_residents(spark, example_dir):
    (row,) = jobs.climate_exposure(spark, example_dir).filter("year = 2020").collect()
    assert (
        row.residents,
        row.mean_impact,
        row.worst_impact,
        row.exposed_residents,
    ) == (100, 2, 6, 20)


def test_climate_trend_uses_max_value_per_year(spark, example_dir):
    (row,) = jobs.climate_trends(spark, example_dir).collect()
    assert row[3:] == pytest.approx((3, 2020, 2040, 3, 1.5))


def test_missing_values_are_filled_from_nearest_ancestor_with_data(spark, example_dir):
    filled_df = jobs.fill_gaps_from_ancestors(spark, example_dir).orderBy("region_code")
    filled_df = filled_df.filter("var_name = 'broadband_share'")
    expected = [
        (20, "LAU", 5),
        (60, "LAU", 5),
        (40, "NUTS3", 1),
        (40, "NUTS2", 1),
        (40, "NUTS2", 1),
    ]
    assert [row[2:] for row in filled_df.collect()] == expected


def test_savings_require_both_pathways(spark, example_dir):
    assert jobs.pathway_savings(spark, example_dir).collect() == [
        ("AA", "eucalc_fuel", 2030, 80, 60, 20, 0.25, 0.2)
    ]


def test_rollup_weights_rates_by_residents(spark, example_dir):
    means = {
        row.region_code: row[2:]
        for row in jobs.resident_weighted_rollup(spark, example_dir).collect()
    }
    assert means == dict.fromkeys(["AA", "AA1", "AA11", "AA111"], (2, 40, 40, 50))


def test_stale_row_is_reported_even_if_key_has_correct_row(spark, example_dir):
    problems = (
        jobs.stale_indicators(spark, example_dir)
        .orderBy("region_id")
        .select("problem", "stored_value")
        .collect()
    )
    assert problems == [
        ("wrong_value", 3),
        ("wrong_confidence", 60),
        ("wrong_value", None),
        ("missing", None),
    ]


def test_zero_sum_weights_fall_back_to_equal_split_in_any_order(spark, tmp_path):
    example = ExampleBuilder()
    weight_permutations = list(permutations([1, 2, -1, -2]))
    signed_id = example.variable("signed", "LAU")
    output_id = example.variable("output", "NUTS3")
    proxy_id = example.proxy("signed")
    local_jobs_id = example.variable("jobs_there", "LAU")
    tables = example.tables
    for index, weights in enumerate(
        [*weight_permutations, (1e-29, 3e-29, 0, 0), (10, 10, 10, 10)]
    ):
        code, first_id = f"AA2{index:02d}", 100 + 10 * index
        tables[schemas.REGIONS] += [
            (first_id + k, f"{code}_{k}", "LAU") for k in range(4)
        ]
        tables[schemas.REGIONS].append((first_id + 9, code, "NUTS3"))
        tables[schemas.FACTS] += [
            (first_id + k, signed_id, 5, None, 2020, weight)
            for k, weight in enumerate(weights)
        ]
        tables[schemas.STAGED_COLLECTED].append(
            (first_id + 9, output_id, 5, proxy_id, 2020, 100)
        )
        if weights in weight_permutations:
            tables[schemas.STAGED_COLLECTED] += [
                (first_id + k, local_jobs_id, 5, None, 2020, 7) for k in range(4)
            ]
    input_dir = example.write(tmp_path)

    expected_shares = [0.25] * 96 + [0.25, 0.75, 0, 0] + [0.25] * 4
    expected_flags = [True] * 96 + [False] * 8
    allocated_df = jobs.disaggregate_collected(spark, input_dir).selectExpr(
        "*", "value / 100 AS share"
    )
    for df in (
        allocated_df,
        jobs.proxy_shares(spark, input_dir).filter("siblings = 4"),
    ):
        rows = df.orderBy("region_id").collect()
        assert [row.share for row in rows] == pytest.approx(expected_shares) and [
            row.is_bad_proxy for row in rows
        ] == expected_flags
    assert [
        row.source_regions for row in jobs.bad_proxy_report(spark, input_dir).collect()
    ] == [len(weight_permutations)]
    assert [
        row.misplaced_share for row in jobs.proxy_backtest(spark, input_dir).collect()
    ] == [0]


def test_totals_are_exact_regardless_of_magnitude_and_partitioning(spark):
    rng, groups = random.Random(1), {}
    for key in range(300):
        weights = [
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-key - 20, key) for _ in range(8)
        ]
        groups[key] = weights + [-weight / 2 for weight in weights[key % 2 :]] * 2
    pairs = [(key, weight) for key, weights in groups.items() for weight in weights]
    weights_df = create_small_df(spark, pairs, "key int, weight double")
    partial_dfs = (
        compute_partial_totals(df, ["key"])
        for df in (weights_df, weights_df.repartition(7))
    )
    totals, repartitioned_totals = (
        dict(finalize_totals(df, ["key"]).select("key", "total_weight").collect())
        for df in partial_dfs
    )
    expected = {key: math.fsum(weights) for key, weights in groups.items()}
    assert totals == repartitioned_totals == pytest.approx(expected, rel=1e-15, abs=0)


def test_predictions_avoid_target_leakage_when_all_rows_share_a_fold(spark):
    folds_df = (
        spark.range(60)
        .selectExpr("string(id) AS region_code")
        .select("*", assign_fold())
    )
    regions = folds_df.filter("fold = 0").take(3)

    def predict(*observed: float | None) -> list[float]:
        rows = [
            (region.region_code, [0.5], value)
            for region, value in zip(regions, observed, strict=True)
        ]
        df = create_small_df(
            spark, rows, "region_code string, features array<double>, observed double"
        )
        return [row.predicted for row in predict_out_of_fold(df, 1).collect()]

    assert predict(10, 90, None)[:2] == [90, 10]
    assert predict(10, None, None) == [10, 10, 10]
