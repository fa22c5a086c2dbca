"""Domain model: region levels, variable families, and the published years and pathways."""

from __future__ import annotations

from dataclasses import dataclass

# Region levels from country down to municipality, and the length of the code prefix that identifies each ancestor.
NUTS0, NUTS1, NUTS2, NUTS3, LAU = LEVELS = ("NUTS0", "NUTS1", "NUTS2", "NUTS3", "LAU")
CODE_LENGTH = {NUTS0: 2, NUTS1: 3, NUTS2: 4, NUTS3: 5}
PARENT_LEVELS = LEVELS[:-1]
TARGET_LEVELS = LEVELS[1:]

COLLECTED = "collected"
PROJECTION = "projection"
IMPACT = "impact"
PATHWAY = "pathway"
DERIVED = "derived"
CLIMATE_FAMILIES = (PROJECTION, IMPACT)

# Variable name prefixes that identify a family; the last one identifies time-series impacts.
PROJECTION_PREFIX = "cproj_"
IMPACT_PREFIX = "cimp_"
PATHWAY_PREFIX = "eucalc_"
IMPACT_SERIES_PREFIX = "cimp_ts"

# Catalog string values with special meaning.
SAME_VALUE_PROXY = "no proxy, same value all regions"
COUNT_UNIT = "number"
SUM, AVG, MIN, MAX = METHODS = ("SUM", "AVG", "MIN", "MAX")
NATIONAL = "national"
BEHAVIOURAL = "with_behavioural_changes"

# The climate projection year and experiment used as a proxy, and the maximum confidence of a copied climate value.
PROXY_YEAR = 2025
PROXY_EXPERIMENT = "RCP4.5"
CLIMATE_CONFIDENCE_CAP = 3

ROLLUP_DECIMALS = 5


def get_coarser_levels(level: str | None) -> tuple[str, ...]:
    """Return the levels above ``level``, coarsest first, or an empty tuple for an unknown level."""
    return LEVELS[: LEVELS.index(level)] if level in LEVELS else ()


def get_finer_levels(level: str | None) -> tuple[str, ...]:
    """Return the levels below ``level``, coarsest first, or an empty tuple for an unknown level."""
    return LEVELS[LEVELS.index(level) + 1 :] if level in LEVELS else ()


def target_level(level: str) -> str:
    """Validate that ``level`` is a supported disaggregation target and return it."""
    if level not in TARGET_LEVELS:
        raise ValueError(
            f"level must be one of {', '.join(TARGET_LEVELS)}, not {level!r}"
        )
    return level


@dataclass(frozen=True)
class PublicationGrid:
    """The years and pathways for which finer levels are published. Does not affect loading or rollups."""

    projection_years: tuple[int, ...]
    impact_series_years: tuple[int, ...]
    pathway_years: tuple[int, ...]
    pathways: tuple[str, ...] = (NATIONAL, BEHAVIOURAL)


FULL_GRID = PublicationGrid(
    projection_years=(2020, 2025, 2030, 2035, 2040, 2045, 2050, 2075, 2099),
    impact_series_years=(2025, 2030, 2035, 2040, 2045, 2050, 2075, 2100),
    pathway_years=(2020, 2025, 2030, 2035, 2040, 2045, 2050),
)
MINI_GRID = PublicationGrid(
    projection_years=(2025, 2099),
    impact_series_years=(2025, 2100),
    pathway_years=(2020, 2030),
)
