"""A synthetic country small enough to verify results by hand: two NUTS3 regions with five municipalities in total."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from regiscale.model import LEVELS
from regiscale.sources import schemas
from tests.support import write_tables

DISTRICTS = ["AA111", "AA112"]
MUNICIPALITIES = ["AA111_1", "AA111_2", "AA111_3", "AA112_1", "AA112_2"]
CODES = ["AA", "AA1", "AA11", *DISTRICTS, *MUNICIPALITIES]
REGION_IDS = {code: region_id for region_id, code in enumerate(CODES)}


def get_region_level(code: str) -> str:
    return LEVELS[min(len(code), 6) - 2]


class ExampleBuilder:
    """Builder for input tables. The fact table is seeded with the municipal proxies ``pop``, ``area`` and ``flat``."""

    def __init__(self):
        self.tables = defaultdict(list)
        self.tables[schemas.REGIONS] = [
            (REGION_IDS[code], code, get_region_level(code)) for code in CODES
        ]
        self.tables[schemas.RESOLUTIONS] = list(enumerate(LEVELS))
        self.ids: dict[str, int] = {}
        self.stored("pop", [10, 30, 40, 0, 0], confidences=[5, 4, 2, 5, 5])
        self.stored("area", [4, 0, 2, 8, 2], confidences=[3] * 5)
        self.stored("flat", [7] * 5)

    def variable(
        self, name, level=None, method="SUM", unit=None, formula=None, statement=None
    ) -> int:
        self.ids[name] = len(self.ids)
        resolution_id = LEVELS.index(level) if level else None
        self.tables[schemas.VARIABLES].append(
            (self.ids[name], name, unit, method, resolution_id, formula, statement)
        )
        return self.ids[name]

    def proxy(self, equation: str | None, criterion: str | None = None) -> int:
        self.tables[schemas.PROXIES].append(
            (len(self.tables[schemas.PROXIES]), equation, 4, criterion)
        )
        return self.tables[schemas.PROXIES][-1][0]

    def stored(
        self, name: str, values: Sequence, confidences: Sequence[int] = (5,) * 5
    ) -> None:
        """Add a municipal variable to the fact table. Pass ``...`` as a value to omit that row."""
        variable_id = self.variable(name, "LAU")
        for code, value, confidence in zip(
            MUNICIPALITIES, values, confidences, strict=True
        ):
            if value is not ...:
                self.tables[schemas.FACTS].append(
                    (REGION_IDS[code], variable_id, confidence, None, 2020, value)
                )

    def staged(
        self,
        name: str,
        values: dict[str, float | None],
        proxy_id: int | None = None,
        **details,
    ) -> None:
        """Add a collected variable to the staging table, inferring its native level from the codes in ``values``."""
        variable_id = self.variable(
            name, get_region_level(next(iter(values))), **details
        )
        rows = [
            (REGION_IDS[code], variable_id, 5, proxy_id, 2020, value)
            for code, value in values.items()
        ]
        self.tables[schemas.STAGED_COLLECTED] += rows

    def write(self, directory: Path) -> str:
        return write_tables(directory, **self.tables)

    def by_variable(
        self, facts_df: DataFrame, column: str = "value"
    ) -> dict[str, dict]:
        """Collect ``column`` into a nested dict keyed by variable name and region code, in ``CODES`` order."""
        names, result = list(self.ids), defaultdict(dict)
        for row in facts_df.orderBy("region_id").collect():
            assert CODES[row.region_id] not in result[names[row.var_detail_id]]
            result[names[row.var_detail_id]][CODES[row.region_id]] = row[column]
        return result
