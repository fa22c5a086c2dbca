"""Matrix balancing: scale a table of municipalities by three sectors to match given row and column totals.

The solution is the fixed point of iterative proportional fitting (IPF). Given one factor per sector, the municipality
factors have a closed form, which leaves only three unknowns per parent region. These minimise a convex function, so
Newton's method converges in a few aggregations, whereas alternating row and column scaling can take thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.operators.hierarchy import Hierarchy
from regiscale.sources.scratch import materialize, release

SECTORS = range(3)
# The residual is measured before the final Newton step, which squares it (quadratic convergence).
TOLERANCE = 1e-7
MAX_ITERATIONS = 100


def balance(cells: DataFrame, totals: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Add balanced columns ``amount_0`` to ``amount_2`` to each row of ``cells`` whose parent is in ``totals``.

    ``cells`` has ``region_code``, ``parent_code``, ``size`` and ``start_0`` to ``start_2``; ``totals`` has
    ``parent_code`` and ``total_0`` to ``total_2``. All numbers must be positive. In the result, each sector sums to its
    total, and each municipality sums to its target ``due``: the grand total times its share of the parent's size.
    """
    cells = materialize(cells)
    unconverged = totals.select(
        "*", *(F.lit(1.0).alias(f"factor_{k}") for k in SECTORS)
    )
    converged = None
    state = None
    for iteration in range(MAX_ITERATIONS):
        updated = _run_balancing_iteration(
            hierarchy.join_parents(cells, unconverged, ["parent_code"]),
            is_first=iteration == 0,
        )
        previous_state = state
        state = materialize(
            updated if converged is None else updated.unionByName(converged)
        )
        if previous_state is not None:
            release(previous_state)
        unconverged = state.filter(F.col("gap") > TOLERANCE)
        converged = state.filter(F.col("gap") <= TOLERANCE)
        if unconverged.isEmpty():
            break
    else:
        raise ArithmeticError(
            f"{unconverged.first().parent_code} still misses its totals after {MAX_ITERATIONS} steps"
        )
    row_target = _sum_sectors("total") * F.col("size") / F.col("parent_size")
    amounts = {f"amount_{k}": row_target * _sector_share(k) for k in SECTORS}
    return hierarchy.join_parents(cells, state, ["parent_code"]).withColumns(
        {"due": row_target, **amounts}
    )


def compute_max_residuals(balanced: DataFrame) -> dict[str, float | None]:
    """Return the maximum absolute residuals against the sector totals and the municipality targets (``due``)."""
    parent_residuals = balanced.groupBy("parent_code").agg(
        F.greatest(
            *(F.abs(F.sum(f"amount_{k}") - F.max(f"total_{k}")) for k in SECTORS)
        ).alias("sector_gap"),
        F.max(F.abs(_sum_sectors("amount") - F.col("due"))).alias("municipality_gap"),
    )
    return (
        parent_residuals.agg(
            *(F.max(name).alias(name) for name in ("sector_gap", "municipality_gap"))
        )
        .first()
        .asDict()
    )


def _sum_sectors(prefix: str) -> Column:
    return F.expr(" + ".join(f"{prefix}_{k}" for k in SECTORS))


def _sector_share(sector: int) -> Column:
    return F.expr(
        f"start_{sector} * factor_{sector} / ({' + '.join(f'start_{k} * factor_{k}' for k in SECTORS)})"
    )


def _run_balancing_iteration(cells: DataFrame, is_first: bool) -> DataFrame:
    """Compute each parent's relative residual (``gap``) under the current factors, then update the factors once."""
    state_columns = [f"{prefix}_{k}" for prefix in ("total", "factor") for k in SECTORS]
    size = F.col("size")
    parent_stats = cells.groupBy("parent_code", *state_columns).agg(
        F.sum(size).alias("parent_size"),
        *(
            (F.sum(size * _sector_share(k)) / F.sum(size)).alias(f"reached_{k}")
            for k in SECTORS
        ),
        *(
            (
                F.sum(size * _sector_share((k + 1) % 3) * _sector_share((k + 2) % 3))
                / F.sum(size)
            ).alias(f"mix_{k}")
            for k in SECTORS
        ),
    )
    parent_stats = parent_stats.withColumns(
        {f"wanted_{k}": F.col(f"total_{k}") / _sum_sectors("total") for k in SECTORS}
    )
    residual = F.greatest(
        *(F.expr(f"abs(reached_{k} / wanted_{k} - 1)") for k in SECTORS)
    )
    if is_first:
        # A plain IPF step corrects order-of-magnitude differences at once, which damped Newton steps would not.
        multipliers = [F.expr(f"wanted_{k} / reached_{k}") for k in SECTORS]
    else:
        determinant = "mix_0 * mix_1 + mix_1 * mix_2 + mix_2 * mix_0"
        newton_steps = (
            f"(wanted_{k} - reached_{k}) * mix_{k} / ({determinant}) AS move_{k}"
            for k in SECTORS
        )
        parent_stats = parent_stats.selectExpr("*", *newton_steps)
        # Damping the step so that its span becomes log(1 + span) guarantees progress from any starting point.
        span = F.expr(
            "greatest(move_0, move_1, move_2) - least(move_0, move_1, move_2)"
        )
        damping = F.coalesce(F.try_divide(F.log1p(span), span), F.lit(1.0))
        multipliers = [F.exp(damping * F.col(f"move_{k}")) for k in SECTORS]
    updated = parent_stats.withColumns(
        {f"factor_{k}": F.col(f"factor_{k}") * multipliers[k] for k in SECTORS}
    )
    return updated.select(
        "parent_code", *state_columns, "parent_size", residual.alias("gap")
    )
