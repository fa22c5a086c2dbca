"""Variable and proxy catalogs.

The catalogs do not grow with the data, and their formulas determine which expressions a plan contains, so they are
collected to the driver once per job, subject to a size check. Their properties are applied to rows as set lookups on
the id, which avoid a join and are pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from regiscale import model
from regiscale.concurrency import locked_cached_property
from regiscale.functions.equations import Criterion, Equation, MalformedEquation
from regiscale.functions.lookups import is_in, literal_sql, map_values
from regiscale.sources.schemas import PROXIES, RESOLUTIONS, VARIABLES
from regiscale.sources.small import collect_small, create_small_df

_FAMILY_BY_PREFIX = {
    model.PROJECTION_PREFIX: model.PROJECTION,
    model.IMPACT_PREFIX: model.IMPACT,
    model.PATHWAY_PREFIX: model.PATHWAY,
}
_FIXED_LEVEL = {
    model.PROJECTION: model.NUTS3,
    model.IMPACT: model.NUTS3,
    model.PATHWAY: model.NUTS0,
}
_FIXED_METHOD = {model.PROJECTION: model.AVG, model.IMPACT: model.MAX}

SAME_VALUE, EQUATION = "same_value", "equation"


@dataclass(frozen=True)
class Variable:
    """An entry in the variable catalog."""

    id: int
    name: str
    unit: str | None = None
    declared_method: str | None = None
    resolution_id: int | None = None
    formula_text: str | None = None
    statement: str | None = None

    @property
    def named_family(self) -> str:
        """The family inferred from the name prefix alone."""
        matching_families = (
            family
            for prefix, family in _FAMILY_BY_PREFIX.items()
            if self.name.startswith(prefix)
        )
        return next(matching_families, model.COLLECTED)

    @property
    def family(self) -> str:
        return self.named_family if self.formula_text is None else model.DERIVED

    @property
    def method(self) -> str | None:
        """The aggregation method for rollups to coarser regions, or None if the catalog has no supported method."""
        declared_method = (self.declared_method or "").upper()
        return _FIXED_METHOD.get(
            self.family, declared_method if declared_method in model.METHODS else None
        )

    @property
    def is_count(self) -> bool:
        """Whether disaggregated values are truncated to integers. Model output stays fractional regardless of unit."""
        return self.family == model.COLLECTED and self.unit == model.COUNT_UNIT

    @cached_property
    def formula(self) -> Equation | None:
        """The parsed formula of a derived variable, or None if it is missing or malformed."""
        try:
            return Equation.from_text(self.formula_text or "")
        except MalformedEquation:
            return None

    def grid_years(self, grid: model.PublicationGrid) -> tuple[int, ...] | None:
        """Return the years published at finer levels, or None if no year filter applies."""
        if self.family == model.IMPACT and self.name.startswith(
            model.IMPACT_SERIES_PREFIX
        ):
            return grid.impact_series_years
        return {
            model.PROJECTION: grid.projection_years,
            model.PATHWAY: grid.pathway_years,
        }.get(self.family)

    def grid_pathways(self, grid: model.PublicationGrid) -> tuple[str, ...] | None:
        """Return the pathways published at finer levels, or None if no pathway filter applies."""
        return grid.pathways if self.family == model.PATHWAY else None


@dataclass(frozen=True)
class Proxy:
    """A rule for disaggregating a value to finer regions. ``status`` holds the rule type or the validation error."""

    id: int
    confidence: int | None
    status: str
    equation: Equation | None = None
    criterion: Criterion | None = None

    @property
    def is_usable(self) -> bool:
        return self.status in (SAME_VALUE, EQUATION)

    @property
    def operands(self) -> tuple[str, ...]:
        """The distinct variable names in the equation and the criterion, sorted."""
        equations = (self.equation, self.criterion and self.criterion.equation)
        return tuple(
            sorted(
                {
                    name
                    for equation in equations
                    if equation
                    for name in equation.operands
                }
            )
        )


def matches_variables(variables: Iterable[Variable]) -> Column:
    """Return a predicate matching rows that belong to one of ``variables``."""
    return is_in("var_detail_id", (variable.id for variable in variables))


def map_variable_property(
    variables: Iterable[Variable],
    get_property: Callable[[Variable], Hashable],
    data_type: str,
) -> Column:
    """Look up a low-cardinality property of each row's variable. Variables not in ``variables`` map to null."""
    return map_values(
        "var_detail_id",
        {variable.id: get_property(variable) for variable in variables},
        data_type,
    )


def explode_variable_ids(variables: Iterable[Variable]) -> Column:
    """Return a ``var_detail_id`` column that explodes each row into one row per variable."""
    ids_sql = literal_sql(tuple(variable.id for variable in variables))
    return F.expr(f"explode(CAST({ids_sql} AS array<bigint>)) AS var_detail_id")


def matches_proxies(proxies: Iterable[Proxy]) -> Column:
    """Return a predicate matching rows that reference one of ``proxies``."""
    return is_in("proxy_detail_id", (proxy.id for proxy in proxies))


def map_proxy_property(
    proxies: Iterable[Proxy], get_property: Callable[[Proxy], Hashable], data_type: str
) -> Column:
    """Look up a low-cardinality property of each row's proxy. Proxies not in ``proxies`` map to null."""
    return map_values(
        "proxy_detail_id",
        {proxy.id: get_property(proxy) for proxy in proxies},
        data_type,
    )


class Catalog:
    """The variables and proxies of a dataset. Each table is loaded lazily through ``read_table``."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    @locked_cached_property
    def variables(self) -> list[Variable]:
        return [Variable(*row) for row in self._rows(VARIABLES)]

    @cached_property
    def by_name(self) -> dict[str, Variable]:
        return {variable.name: variable for variable in self.variables}

    @locked_cached_property
    def proxies(self) -> list[Proxy]:
        return [self.interpret_proxy(*row) for row in self._rows(PROXIES)]

    @property
    def equation_proxies(self) -> list[Proxy]:
        return [proxy for proxy in self.proxies if proxy.status == EQUATION]

    def named(self, *names: str) -> list[Variable]:
        """Look up variables by name, skipping names that are not in the catalog."""
        return [self.by_name[name] for name in names if name in self.by_name]

    def required(self, *names: str) -> list[Variable]:
        """Look up user-requested variables by name, raising ``ValueError`` if any is not in the catalog."""
        if unknown_names := [name for name in names if name not in self.by_name]:
            raise ValueError(
                f"the catalog lists no variable called {', '.join(map(repr, unknown_names))}"
            )
        return self.named(*names)

    def of_family(self, *families: str) -> list[Variable]:
        return [variable for variable in self.variables if variable.family in families]

    def collected_at(self, *levels: str, method: str | None = None) -> list[Variable]:
        """Return the collected variables native to one of ``levels``, optionally filtered by aggregation ``method``."""
        collected = self.of_family(model.COLLECTED)
        return [
            v
            for v in collected
            if self.native_level(v) in levels and method in (None, v.method)
        ]

    def native_level(self, variable: Variable) -> str | None:
        """Return the level at which a variable is delivered, or None for derived variables and incomplete entries."""
        if variable.family == model.COLLECTED:
            return self._resolutions.get(variable.resolution_id)
        return _FIXED_LEVEL.get(variable.family)

    def with_names(
        self,
        df: DataFrame,
        id_column: str = "var_detail_id",
        name_column: str = "var_name",
    ) -> DataFrame:
        """Add each row's variable name. Rows whose variable is not in the catalog are dropped."""
        return df.join(self._names(df).toDF(id_column, name_column), id_column)

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Add the ``var_detail_id`` for each row's ``var_name``, or null if the name is not in the catalog."""
        return df.join(self._names(df), "var_name", "left")

    def interpret_proxy(
        self,
        proxy_id: int,
        equation_text: str | None,
        confidence: int,
        criterion_text: str | None,
    ) -> Proxy:
        """Parse and validate a proxy entry. An invalid entry gets its first validation error as ``status``."""
        if equation_text is None:
            return Proxy(proxy_id, confidence, "no_text")
        if equation_text == model.SAME_VALUE_PROXY:
            return Proxy(proxy_id, confidence, SAME_VALUE)
        try:
            equation = Equation.from_text(equation_text)
        except MalformedEquation:
            return Proxy(proxy_id, confidence, "bad_equation")
        try:
            criterion = (
                None if criterion_text is None else Criterion.from_text(criterion_text)
            )
        except MalformedEquation:
            return Proxy(proxy_id, confidence, "bad_criterion")
        operands = equation.operands + (
            criterion.equation.operands if criterion else ()
        )
        status = (
            EQUATION
            if all(name in self.by_name for name in operands)
            else "unknown_operand"
        )
        return Proxy(proxy_id, confidence, status, equation, criterion)

    @locked_cached_property
    def _resolutions(self) -> dict[int, str]:
        return dict(self._rows(RESOLUTIONS))

    def _names(self, df: DataFrame) -> DataFrame:
        id_name_pairs = [(variable.id, variable.name) for variable in self.variables]
        return F.broadcast(
            create_small_df(
                df.sparkSession, id_name_pairs, "var_detail_id bigint, var_name string"
            )
        )

    def _rows(self, table: str) -> list[Row]:
        return sorted(collect_small(self._read(table), table), key=lambda row: row.id)
