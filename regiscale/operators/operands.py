"""Pivoting the operands of many equations into a wide table, using one aggregation instead of one join per operand."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.catalog import Variable, matches_variables

T = TypeVar("T")

EQUATIONS_PER_PASS = 32


def split_into_batches(equations: Sequence[T]) -> list[Sequence[T]]:
    """Split equations into batches to bound the width of the pivoted table and the size of its generated code."""
    return [
        equations[start : start + EQUATIONS_PER_PASS]
        for start in range(0, len(equations), EQUATIONS_PER_PASS)
    ]


class OperandTable:
    """A wide table with a value, a confidence and, if ``dated``, a year column per variable.

    Columns are named by position, because variable names may differ only in case or contain arbitrary characters.
    """

    def __init__(self, variables: Iterable[Variable], dated: bool = True):
        self.variables = list(dict.fromkeys(variables))
        self._dated = dated
        self._position = {
            variable.name: position for position, variable in enumerate(self.variables)
        }

    def column(self, kind: str, name: str) -> str:
        return f"{kind}_{self._position[name]}"

    def value(self, name: str) -> str:
        return self.column("value", name)

    def align(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        subset: Sequence[Variable] | None = None,
    ) -> DataFrame:
        """Pivot to one row per ``keys``, taking each variable's maximum value, minimum confidence and earliest year."""
        variables = self.variables if subset is None else subset
        aggregates = {"value": "max(value)", "confidence": "min(confidence_level_id)"}
        if self._dated and "year" not in keys:
            aggregates["year"] = "min(year)"
        columns = [
            F.expr(
                f"{agg_sql} FILTER (WHERE var_detail_id = {variable.id}L) AS {self.column(kind, variable.name)}"
            )
            for variable in variables
            for kind, agg_sql in aggregates.items()
        ]
        filtered = rows.filter(matches_variables(variables))
        return (
            filtered.groupBy(*keys).agg(*columns) if columns else filtered.select(*keys)
        )

    def unpivot(self, variables: Sequence[Variable], *extra_kinds: str) -> str:
        """Return SQL that unpivots ``variables`` into one row each. A missing row has a null confidence."""
        return f"inline({self.entries(variables, *extra_kinds)})"

    def entries(self, variables: Sequence[Variable], *extra_kinds: str) -> str:
        """Return SQL for the array of structs that ``unpivot`` expands into rows."""
        fields = {
            "value": "value",
            "year": "year",
            "confidence": "confidence_level_id",
        } | {k: k for k in extra_kinds}

        def build_struct(variable: Variable) -> str:
            columns = (
                f"{self.column(kind, variable.name)} AS {field}"
                for kind, field in fields.items()
            )
            return f"struct({variable.id}L AS var_detail_id, {', '.join(columns)})"

        return f"array({', '.join(map(build_struct, variables))})"

    def all_present(self, names: Sequence[str]) -> str:
        """Return a SQL predicate for whether each of ``names`` has a row, even one with a null value.

        It checks the confidence column, because every row has a non-null confidence.
        """
        return " AND ".join(
            f"{self.column('confidence', name)} IS NOT NULL" for name in names
        )

    def confidence(self, names: Sequence[str]) -> str:
        """Return SQL for the minimum confidence among ``names``, or null if any of them is missing."""
        return (
            f"if({self.all_present(names)}, {self._lowest('confidence', names)}, NULL)"
        )

    def oldest_year(self, names: Sequence[str]) -> str:
        return self._lowest("year", names)

    def _lowest(self, kind: str, names: Sequence[str]) -> str:
        columns = [self.column(kind, name) for name in names]
        return f"least({', '.join(columns)})" if len(columns) > 1 else columns[0]
