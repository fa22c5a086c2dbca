"""Compute region weights by evaluating proxy equations over the stored facts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Catalog, Proxy, Variable, matches_variables
from regiscale.functions.codes import extract_country
from regiscale.functions.equations import Equation, disable_whole_stage_codegen
from regiscale.functions.lookups import literal_sql
from regiscale.operators.hierarchy import REGION_COLUMNS, Hierarchy
from regiscale.operators.operands import OperandTable, split_into_batches
from regiscale.operators.staging import union_all
from regiscale.sources.scratch import materialize
from regiscale.sources.small import create_small_df

_BYTES_PER_FIELD = 16
_REGION_SCHEMA = "region_id bigint, region_code string, resolution string"
_NORMALIZED_SCHEMA = f"{_REGION_SCHEMA}, var_detail_id bigint, value double, year int, confidence_level_id int, normalized double"
_WEIGHT_ROWS_SCHEMA = (
    f"{_REGION_SCHEMA}, proxy_detail_id bigint, raw_weight double, criterion_value double, weight double, year int, "
    "confidence_level_id int"
)
_ENTRY_TYPE = "struct<proxy_detail_id bigint, weight double, confidence int>"


def get_operand_variables(catalog: Catalog, proxies: Iterable[Proxy]) -> list[Variable]:
    """Return the variables referenced by the equations and criteria of ``proxies``."""
    return catalog.named(
        *sorted({name for proxy in proxies for name in proxy.operands})
    )


def filter_operand_rows(facts: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Keep the rows of ``variables``, restricting projections to the proxy year and climate experiment."""
    projections = [
        variable for variable in variables if variable.named_family == model.PROJECTION
    ]
    is_proxy_scenario = (F.col("year") == model.PROXY_YEAR) & (
        F.col("climate_experiment") == model.PROXY_EXPERIMENT
    )
    return facts.filter(
        matches_variables(variables)
        & (~matches_variables(projections) | is_proxy_scenario)
    )


def normalize_operands(
    located: DataFrame, hierarchy: Hierarchy, variables: Sequence[Variable]
) -> DataFrame:
    """Aggregate ``filter_operand_rows`` output by region and variable, and divide by the max per country and level."""
    batches = split_into_batches(variables)
    batch_dfs = []
    located = _materialize_for_batches(located, batches)
    for batch in batches:
        operands = OperandTable(batch)
        unpivoted = _build_normalized_table(located, hierarchy, operands).selectExpr(
            *REGION_COLUMNS, operands.unpivot(batch, "normalized")
        )
        batch_dfs.append(unpivoted.filter(F.col("confidence_level_id").isNotNull()))
    return union_all(
        batch_dfs or [create_small_df(located.sparkSession, [], _NORMALIZED_SCHEMA)]
    )


def compute_weight_rows(
    located: DataFrame, hierarchy: Hierarchy, catalog: Catalog, proxies: Sequence[Proxy]
) -> DataFrame:
    """Return one row per equation proxy and region that has ``filter_operand_rows`` output for every equation operand.

    ``raw_weight`` is the equation evaluated on the normalized operands, or 0 if the result is null. ``weight`` is the
    same, but 0 where ``criterion_value`` is below the proxy's threshold. Year and confidence are the minimums across
    the equation's operands; the criterion's operands are ignored.
    """
    batches = split_into_batches(proxies)
    batch_dfs = []
    located = _materialize_for_batches(located, batches)
    for batch in batches:
        operands = OperandTable(get_operand_variables(catalog, batch))
        entries_sql = disable_whole_stage_codegen(
            f"array({', '.join(_WeightExprs.of(proxy, operands).as_row() for proxy in batch)})"
        )
        entries_df = _build_normalized_table(located, hierarchy, operands).selectExpr(
            *REGION_COLUMNS, f"{entries_sql} AS entries"
        )
        batch_dfs.append(
            entries_df.selectExpr(*REGION_COLUMNS, "inline_outer(entries)").filter(
                F.col("confidence_level_id").isNotNull()
            )
        )
    return union_all(
        batch_dfs or [create_small_df(located.sparkSession, [], _WEIGHT_ROWS_SCHEMA)]
    )


def compute_weight_arrays(
    located: DataFrame, hierarchy: Hierarchy, catalog: Catalog, proxies: Sequence[Proxy]
) -> DataFrame:
    """Like ``compute_weight_rows``, but return one row per region with a ``weights`` array.

    The array has one *slot* (index) per proxy, holding a ``weight_entry_sql`` struct or null. In this layout a region
    is stored, shuffled and sorted once regardless of the number of proxies, and weights are looked up directly by
    index. The array length is bounded by the catalog size.
    """
    batches = split_into_batches(proxies)
    batch_dfs = []
    located = _materialize_for_batches(located, batches)
    for batch in batches:
        operands = OperandTable(get_operand_variables(catalog, batch), dated=False)
        weights_sql = disable_whole_stage_codegen(
            f"array({', '.join(_WeightExprs.of(proxy, operands).as_entry() for proxy in batch)})"
        )
        batch_dfs.append(
            _build_normalized_table(located, hierarchy, operands).selectExpr(
                *REGION_COLUMNS, f"{weights_sql} AS weights"
            )
        )
    if not batch_dfs:
        return create_small_df(
            located.sparkSession, [], f"{_REGION_SCHEMA}, weights array<{_ENTRY_TYPE}>"
        )
    if len(batch_dfs) == 1:
        return batch_dfs[0]
    null_entry = f"CAST(NULL AS {_ENTRY_TYPE})"
    batch_arrays = (
        f"coalesce(first(weights) FILTER (WHERE pass = {index}), array_repeat({null_entry}, {len(batch)}))"
        for index, batch in enumerate(batches)
    )
    indexed_df = union_all(
        df.withColumn("pass", F.lit(index)) for index, df in enumerate(batch_dfs)
    )
    return indexed_df.groupBy(*REGION_COLUMNS).agg(
        F.expr(f"concat({', '.join(batch_arrays)}) AS weights")
    )


def weight_entry_sql(proxy_id: str, weight: str, confidence: str) -> str:
    """Return the SQL expression for one struct in the ``weights`` array."""
    return f"struct({proxy_id} AS proxy_detail_id, {weight} AS weight, {confidence} AS confidence)"


def explode_weights(df: DataFrame) -> DataFrame:
    """Explode ``weights`` into one row per non-null entry, with its ``slot``, proxy id, weight and confidence."""
    # A non-outer explode would add an emptiness filter, which would evaluate the weights a second time.
    entries = df.selectExpr("*", "posexplode_outer(weights) AS (slot, entry)").filter(
        "entry IS NOT NULL"
    )
    fields = {
        "proxy_detail_id": "proxy_detail_id",
        "weight": "weight",
        "weight_confidence": "confidence",
    }
    return entries.withColumns(
        {name: F.col("entry")[field] for name, field in fields.items()}
    ).drop("weights", "entry")


@dataclass(frozen=True)
class _WeightExprs:
    """SQL expressions for a region's weight columns under one proxy. Confidence is null if the region has no weight."""

    proxy_detail_id: str
    raw_weight: str
    criterion_value: str
    weight: str
    year: str
    confidence_level_id: str

    @classmethod
    def of(cls, proxy: Proxy, operands: OperandTable) -> _WeightExprs:
        def equation_sql(equation: Equation) -> str:
            return f"coalesce({equation.sql(lambda name: operands.column('normalized', name))}, 0D)"

        raw_weight = weight = equation_sql(proxy.equation)
        criterion_value = "double(NULL)"
        if criterion := proxy.criterion:
            has_criterion_operands = operands.all_present(criterion.equation.operands)
            criterion_value = f"if({has_criterion_operands}, {equation_sql(criterion.equation)}, NULL)"
            weight = f"if({criterion_value} < {literal_sql(criterion.threshold)}, 0D, {raw_weight})"
        year = operands.oldest_year(proxy.equation.operands)
        confidence = operands.confidence(proxy.equation.operands)
        return cls(
            literal_sql(proxy.id), raw_weight, criterion_value, weight, year, confidence
        )

    def as_row(self) -> str:
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in asdict(self).items())})"

    def as_entry(self) -> str:
        entry = weight_entry_sql(
            self.proxy_detail_id, self.weight, self.confidence_level_id
        )
        return f"if({self.confidence_level_id} IS NULL, NULL, {entry})"


def _materialize_for_batches(located: DataFrame, groups: Sequence) -> DataFrame:
    """Materialize the operand rows, sorted by variable, if multiple batches would repeat the scan and region join."""
    return (
        materialize(located.sortWithinPartitions("var_detail_id"))
        if len(groups) > 1
        else located
    )


def _build_normalized_table(
    located: DataFrame, hierarchy: Hierarchy, operands: OperandTable
) -> DataFrame:
    """Build the wide operand table with a ``normalized`` column per operand.

    Dividing by the maximum keeps true zeros at zero. An operand that is constant within a country and level (treating
    null as a value) carries no spatial information and is normalized to 0.
    """
    wide_df = materialize(operands.align(located, REGION_COLUMNS))
    min_max_aggregates, normalized_exprs = [], []
    for variable in operands.variables:
        value_col, max_col, min_col, normalized_col = (
            operands.column(kind, variable.name)
            for kind in ("value", "largest", "smallest", "normalized")
        )
        comparable_value = f"if({operands.all_present([variable.name])}, coalesce({value_col}, double('-inf')), NULL)"
        min_max_aggregates += [
            F.expr(f"max({comparable_value}) AS {max_col}"),
            F.expr(f"min({comparable_value}) AS {min_col}"),
        ]
        normalized_exprs.append(
            f"if({max_col} = {min_col}, 0D, try_divide({value_col}, {max_col})) AS {normalized_col}"
        )
    min_max_df = wide_df.groupBy(extract_country(), "resolution").agg(
        *min_max_aggregates
    )
    bytes_per_country = (
        len(model.LEVELS) * (len(min_max_aggregates) + 2) * _BYTES_PER_FIELD
    )
    return hierarchy.join_countries(
        wide_df, min_max_df, ["resolution"], bytes_per_country=bytes_per_country
    ).selectExpr("*", *normalized_exprs)
