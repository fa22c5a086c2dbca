"""Test the approximation and ML jobs against exact results, within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from regiscale import jobs
from regiscale.functions.equations import Criterion, Equation
from regiscale.learning import neighbours
from regiscale.learning.typology import Typology, fit_kmeans
from regiscale.model import LEVELS, SAME_VALUE_PROXY
from regiscale.operators.sketches import CLASS_BREAK_QUANTILES, SPREAD_QUANTILES
from regiscale.plans.estimation import SECTOR_PROXIES
from regiscale.plans.proxy_design import PROXY_CANDIDATES
from regiscale.plans.similarity import PROFILE_VARIABLES
from regiscale.sources.files import AtomicPath
from regiscale.sources.schemas import OBSERVATION_COLUMNS, STAGED_COLLECTED
from regiscale.sources.small import create_small_df
from tests.brute_force import load_reference, group_rows, merged
from tests.support import read_report, collect_records, write_table, write_tables


def assert_quantiles(
    row: dict, values: list[float], quantiles: dict[str, float]
) -> None:
    for column, quantile in quantiles.items():
        assert row[column] in values
        assert (
            sum(value < row[column] for value in values)
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            sum(value <= row[column] for value in values)
            >= (quantile - 0.01) * len(values) - 1
        )


def override_staged_values(
    input_dir: str, override_dir, var_name: str, overrides: dict[int, float]
) -> list[str]:
    """Override one variable's staged values in the given regions and return the layered input directories."""
    reference = load_reference(input_dir)
    rows = (
        (
            row | {"value": overrides.get(row["region_id"], row["value"])}
            if reference.name(row) == var_name
            else row
        )
        for row in reference.staged["collected"]
    )
    table = ([row[column] for column in OBSERVATION_COLUMNS] for row in rows)
    write_table(override_dir / f"{STAGED_COLLECTED}.parquet", STAGED_COLLECTED, table)
    return [str(override_dir), input_dir]


def load_municipality_profiles(
    input_dir: str,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the codes, raw values and standardised feature vectors of municipalities with a complete profile."""
    reference = load_reference(input_dir)
    columns = [reference.values(name) for name in PROFILE_VARIABLES]
    ids = sorted(set.intersection(*map(set, columns)), key=reference.code)
    values = np.array([[column[region_id] for column in columns] for region_id in ids])
    log_values = np.log1p(np.maximum(values, 0))
    return (
        list(map(reference.code, ids)),
        values,
        (log_values - log_values.mean(axis=0)) / log_values.std(axis=0),
    )


def test_value_quantiles_are_within_rank_error(spark, input_dir):
    reference = load_reference(input_dir)
    valid_facts = (
        row
        for row in reference.facts
        if reference.name(row) and reference.level(row) and row["value"] is not None
    )
    groups = group_rows(
        valid_facts, lambda row: (reference.name(row), reference.level(row))
    )
    result = collect_records(jobs.approx_value_quantiles(spark, input_dir))
    assert len(result) == len(groups)
    for row in result:
        values = [fact["value"] for fact in groups[row["var_name"], row["resolution"]]]
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles(row, values, CLASS_BREAK_QUANTILES)


def test_region_coverage_is_within_five_percent(spark, input_dir):
    reference = load_reference(input_dir)
    regions = defaultdict(list)
    for fact in (
        fact
        for fact in reference.facts
        if reference.name(fact) and fact["value"] is not None
    ):
        for name in (reference.name(fact), None):
            for confidence in (fact["confidence_level_id"], None):
                regions[name, confidence].append(fact["region_id"])
    result = collect_records(jobs.approx_region_coverage(spark, input_dir))
    assert len(result) == len(regions)
    for row in result:
        ids = regions[row["var_name"], row["confidence_level_id"]]
        assert row["fact_rows"] == len(ids)
        assert row["approx_regions"] == pytest.approx(len(set(ids)), rel=0.05, abs=2)


def test_pathway_spread_is_within_rank_error(spark, input_dir):
    reference = load_reference(input_dir)
    country_rows = [
        row
        for row in reference.staged["pathway"]
        if reference.variables.get(row["var_detail_id"], {}).get("family") == "pathway"
        and reference.level(row) == "NUTS0"
        if row["year"] is not None and row["value"] is not None
    ]
    groups = group_rows(
        country_rows,
        lambda row: (
            reference.code(row["region_id"])[:2],
            reference.name(row),
            row["year"],
        ),
    )
    result = collect_records(jobs.approx_pathway_spread(spark, input_dir))
    assert len(result) == len(groups)
    for row in result:
        by_run = group_rows(
            groups[row["country"], row["var_name"], row["year"]],
            lambda staged: staged["pathway"],
        )
        runs = {pathway: merged(rows)["value"] for pathway, rows in by_run.items()}
        assert (row["runs"], row["national"]) == (len(runs), runs.get("national"))
        assert_quantiles(row, list(runs.values()), SPREAD_QUANTILES)


def test_balanced_sector_jobs_match_iterative_proportional_fitting(
    spark, input_dir, tmp_path
):
    reference = load_reference(input_dir)
    expected = {}
    totals = [reference.values(sector, "NUTS3") for sector in SECTOR_PROXIES]
    proxies = [reference.values(proxy) for proxy in SECTOR_PROXIES.values()]
    workplaces = reference.values("workplaces")
    for parent in totals[0]:
        sector_totals = np.array([total.get(parent, 0.0) for total in totals])
        members = [
            child
            for child in reference.children[parent, "LAU"]
            if workplaces.get(child, 0) > 0
        ]
        if members and sector_totals.min() > 0:
            sizes = np.array([workplaces[member] for member in members])
            matrix = np.array(
                [
                    [1 + max(proxy.get(member, 0.0), 0.0) for proxy in proxies]
                    for member in members
                ]
            )
            while not np.allclose(
                matrix.sum(axis=1),
                sector_totals.sum() * sizes / sizes.sum(),
                rtol=1e-12,
                atol=0,
            ):
                matrix *= (sizes / matrix.sum(axis=1))[:, None]
                matrix *= sector_totals / matrix.sum(axis=0)
            for member, amounts in zip(members, matrix, strict=True):
                expected |= {
                    (reference.code(member), sector): x
                    for sector, x in zip(SECTOR_PROXIES, amounts, strict=True)
                }
    result = jobs.balance_sector_jobs(spark, input_dir, tmp_path).collect()
    assert len(result) == len(expected) > 0
    assert {(row.region_code, row.sector): row.jobs for row in result} == pytest.approx(
        expected, rel=1e-8
    )
    assert max(read_report(tmp_path / "v1/reports/largest_gaps.json").values()) < 1e-6


def test_learned_proxy_weights_minimise_squared_error(spark, input_dir, tmp_path):
    reference = load_reference(input_dir)
    candidates = [reference.values(name) for name in PROXY_CANDIDATES]
    targets = {
        name: values
        for name in reference.additive()
        if (values := reference.values(name, "NUTS3"))
    }
    learned = group_rows(
        collect_records(jobs.learn_proxy_weights(spark, input_dir, tmp_path)),
        lambda row: row["target_name"],
    )
    assert learned.keys() == targets.keys()
    for name, values in targets.items():
        members = [reference.children[parent, "LAU"] for parent in values]
        x = np.array(
            [
                [
                    sum(column.get(member, 0.0) for member in group)
                    for column in candidates
                ]
                for group in members
            ]
        )
        y = np.array(list(values.values()))
        subsets = (
            x[:, list(indices)]
            for size in range(1, 7)
            for indices in combinations(range(6), size)
        )
        fits = ((subset, np.linalg.lstsq(subset, y)[0]) for subset in subsets)
        min_error = min(
            [
                y @ y,
                *(
                    ((subset @ fit - y) ** 2).sum()
                    for subset, fit in fits
                    if fit.min() >= 0
                ),
            ]
        )
        coefficients = {
            row["candidate_name"]: row["coefficient"] for row in learned[name]
        }
        assert min(coefficients.values()) >= 0
        assert {row["training_regions"] for row in learned[name]} == {len(values)}
        error = (
            (x @ [coefficients[candidate] for candidate in PROXY_CANDIDATES] - y) ** 2
        ).sum()
        assert error <= 1.01 * min_error + 1e-6 * (y @ y)
    assert (tmp_path / "v1/proxy_coefficients.parquet").is_dir()


def test_imputation_fills_all_missing_values_within_observed_range(spark, input_dir):
    reference = load_reference(input_dir)
    observed = {
        reference.code(region_id): value
        for region_id, value in reference.values("broadband_share").items()
    }
    result = jobs.impute_missing_values(spark, input_dir).collect()
    assert len(result) == sum(
        region["resolution"] == "LAU" for region in reference.regions.values()
    )
    for row in result:
        assert (row.observed, row.is_imputed) == (
            observed.get(row.region_code),
            row.region_code not in observed,
        )
        assert row.value == observed.get(row.region_code, row.predicted)
        assert min(observed.values()) <= row.predicted <= max(observed.values())


def test_imputation_beats_mean_baseline_without_target_leakage(
    spark, given_dir, tmp_path
):
    observed_rows = (
        jobs.impute_missing_values(spark, given_dir, tmp_path / "out")
        .filter("NOT is_imputed")
        .collect()
    )
    rmse = math.sqrt(
        np.mean([(row.predicted - row.observed) ** 2 for row in observed_rows])
    )
    assert rmse <= 0.9 * np.std([row.observed for row in observed_rows])
    report = read_report(tmp_path / "out/v1/reports/held_out_error.json")
    assert report["root_mean_squared_error"] == pytest.approx(rmse)

    reference = load_reference(given_dir)
    region_id = min(reference.values("broadband_share"))
    modified_dirs = override_staged_values(
        given_dir, tmp_path, "broadband_share", {region_id: 1e6}
    )
    before, after = (
        next(
            row.predicted
            for row in rows
            if row.region_code == reference.code(region_id)
        )
        for rows in (
            observed_rows,
            jobs.impute_missing_values(spark, modified_dirs).collect(),
        )
    )
    assert after == pytest.approx(before)


def test_learned_disaggregation_preserves_totals(spark, input_dir):
    reference = load_reference(input_dir)
    actuals = {
        reference.code(region_id): value
        for region_id, value in reference.values("workplaces").items()
        if value >= 0
    }
    result = jobs.learned_disaggregation(spark, input_dir).collect()
    assert sorted(row.region_code for row in result) == sorted(actuals)
    for members in group_rows(result, lambda row: row.region_code[:5]).values():
        total = sum(actuals[row.region_code] for row in members)
        assert all(
            row.estimate >= 0 and row.nuts3_total == pytest.approx(total)
            for row in members
        )
        assert sum(row.estimate for row in members) == pytest.approx(total)


def test_learned_disaggregation_beats_equal_split_when_trained_on_totals_only(
    spark, given_dir, tmp_path
):
    reference = load_reference(given_dir)
    actuals = {
        region_id: value
        for region_id, value in reference.values("workplaces").items()
        if value >= 0
    }
    districts = group_rows(
        actuals, lambda region_id: reference.code(region_id)[:5]
    ).values()
    equal_split = {
        member: float(np.mean([actuals[other] for other in members]))
        for members in districts
        for member in members
    }
    estimates = dict(
        jobs.learned_disaggregation(spark, given_dir, tmp_path / "out")
        .drop("nuts3_total")
        .collect()
    )
    errors = {
        "model": sum(
            abs(estimates[reference.code(region_id)] - value)
            for region_id, value in actuals.items()
        ),
        "equal_split": sum(
            abs(equal_split[region_id] - value) for region_id, value in actuals.items()
        ),
    }
    assert errors["model"] <= 0.75 * errors["equal_split"]
    assert read_report(
        tmp_path / "out/v1/reports/absolute_error.json"
    ) == pytest.approx(errors)

    retrained_df = jobs.learned_disaggregation(
        spark, override_staged_values(given_dir, tmp_path, "workplaces", equal_split)
    )
    assert dict(retrained_df.drop("nuts3_total").collect()) == pytest.approx(estimates)


def assert_nearest_peers(
    result: list[dict], codes: list[str], points: np.ndarray
) -> None:
    peers_by_region = group_rows(
        sorted(result, key=lambda row: row["peer_rank"]), lambda row: row["region_code"]
    )
    for code, point in zip(codes, points, strict=True):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = [
            peer for peer in np.lexsort((codes, distances))[:6] if codes[peer] != code
        ][:5]
        ranked = list(enumerate((codes[peer] for peer in nearest), start=1))
        assert [
            (row["peer_rank"], row["peer_code"]) for row in peers_by_region[code]
        ] == ranked
        assert [row["distance"] for row in peers_by_region[code]] == pytest.approx(
            list(distances[nearest])
        )


def test_peers_match_exact_nearest_neighbours(spark, input_dir):
    codes, _, points = load_municipality_profiles(input_dir)
    assert_nearest_peers(
        collect_records(jobs.peer_municipalities(spark, input_dir)), codes, points
    )


@pytest.mark.parametrize("size", [1, 4, 1500])
def test_neighbour_search_is_exact_across_cells_with_ties_and_duplicates(
    spark, as_if_large, monkeypatch, size
):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 100)
    monkeypatch.setattr(neighbours, "POINTS_PER_LEAF", 20)
    points = np.random.default_rng(1).normal(scale=5, size=(size, 3)).round() + 0.0
    points[::3] = 1.0
    codes = [f"AA111_{number:04d}" for number in range(size)]
    df = create_small_df(
        spark,
        zip(codes, points.tolist(), strict=True),
        "region_code string, features array<double>",
    )
    assert_nearest_peers(
        collect_records(neighbours.find_nearest_neighbours(df, width=3, count=5)),
        codes,
        points,
    )


def test_clusters_are_compact_and_saved_model_assigns_nearest_centroid(
    spark, input_dir, tmp_path
):
    codes, values, points = load_municipality_profiles(input_dir)
    result = sorted(jobs.municipality_typology(spark, input_dir, tmp_path).collect())
    labels = np.array([row.type_id for row in result])
    assert ([row.region_code for row in result], set(labels)) == (codes, {0, 1, 2, 3})
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == k].mean(axis=0), axis=1)
            for k in range(4)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row.distance for row in result] == pytest.approx(
        list(assigned_distances), abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert (assigned_distances**2).sum() <= 0.6 * (points**2).sum()

    saved_model = Typology.load(AtomicPath(spark, tmp_path / "v1/models/typology.json"))
    profiles_df = create_small_df(
        spark,
        zip(codes, values.tolist(), strict=True),
        "region_code string, `values` array<double>",
    )
    assert [
        row.type_id for row in sorted(saved_model.assign(profiles_df).collect())
    ] == list(distances.argmin(axis=1))


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_kmeans_has_no_empty_clusters_with_many_duplicate_points(spark, distinct):
    points = [([0.0, 0.0],)] * 500 + [([float(k), 1.0],) for k in range(1, distinct)]
    clustered_df, _ = fit_kmeans(
        create_small_df(spark, points, "features array<double>"), types=4
    )
    assert sorted(clustered_df.select("type_id", "distance").distinct().collect()) == [
        (k, 0.0) for k in range(distinct)
    ]


def test_suggests_valid_equations_for_variables_with_missing_or_bad_proxies(
    spark, input_dir
):
    reference = load_reference(input_dir)
    unallocated_vars = {
        row["var_name"]
        for row in reference.unallocated_sources()
        if row["reason"].endswith("proxy")
    }
    bad_proxy_vars = {row["var_name"] for row in reference.bad_proxy_report()}
    result = jobs.suggest_proxy_equations(spark, input_dir).collect()
    assert sorted(row.var_name for row in result) == sorted(
        unallocated_vars | bad_proxy_vars
    )
    for row in result:
        assert 1 <= row.proxy_confidence_level <= 4
        if row.disaggregation_proxy != SAME_VALUE_PROXY:
            assert set(Equation.from_text(row.disaggregation_proxy).operands) <= set(
                reference.additive()
            )
        if row.disaggregation_binary_criteria:
            assert (
                0
                < Criterion.from_text(row.disaggregation_binary_criteria).threshold
                < 1
            )
    assert (
        sum(row.still_affected for row in result)
        < sum(row.affected_allocations for row in result) / 4
    )


def test_suggested_proxy_recovers_generating_equation(spark, tmp_path):
    rng = np.random.default_rng(1)
    lau_values = rng.lognormal(size=(3, 40, 4))
    _, fields, woods = lau_values / lau_values.max(axis=(1, 2), keepdims=True)
    harvest = (0.7 * fields + 0.3 * woods).sum(axis=1) * rng.normal(1000, 10, size=40)
    names = ["residents", "fields", "woods", "harvest", "noise"]
    input_dir = write_tables(
        tmp_path,
        regions=[(district, f"AA1{district:02d}", "NUTS3") for district in range(40)]
        + [
            (100 + number, f"AA1{number // 4:02d}_{number}", "LAU")
            for number in range(160)
        ],
        original_resolutions=enumerate(LEVELS),
        var_details=[
            (k, name, None, "SUM", 4 if k < 3 else 3) for k, name in enumerate(names)
        ],
        processed_data=[
            (100 + n, k, 5, None, 2020, x)
            for (k, n), x in np.ndenumerate(lau_values.reshape(3, -1))
        ],
        staged_collected_data=[
            (district, 3 + k, 5, None, 2020, value)
            for (k, district), value in np.ndenumerate(
                [harvest, rng.lognormal(sigma=2, size=40)]
            )
        ],
    )
    suggestions = {
        row.var_name: row
        for row in jobs.suggest_proxy_equations(spark, input_dir).collect()
    }
    terms = (
        term.split("*")
        for term in suggestions["harvest"].disaggregation_proxy.split(" + ")
    )
    assert {name: float(weight) for weight, name in terms} == pytest.approx(
        {"fields": 0.7, "woods": 0.3}, abs=0.03
    )
    assert [
        suggestions[name].proxy_confidence_level for name in ("harvest", "noise")
    ] == [4, 1]
