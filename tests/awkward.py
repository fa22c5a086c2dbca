"""A small dataset of edge cases and data quality issues. All data is synthetic, including the malformed strings."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from regiscale.model import BEHAVIOURAL, LEVELS, NATIONAL, SAME_VALUE_PROXY

# Municipality count per NUTS3 code. "07" looks numeric, and "Ö/" contains characters that are unsafe in paths.
_DISTRICTS = {"AA111": 24, "AA112": 3, "AA121": 5, "AA211": 4, "AA212": 2, "AAZZZ": 0}
_DISTRICTS |= {"07111": 4, "07112": 1, "07211": 3, "Ö/111": 3, "Ö/1%_": 2, "aa111": 1}
_UNLISTED_CODES = {"AA212", "0721"}
_UNLISTED_ID = 999_999

_VARIABLES = [
    ("residents", "number", "SUM", "LAU"),
    ("land_area", "km²", "sum", "LAU"),
    ("cropland_area", "km²", "Sum", "LAU"),
    ("woodland_area", "km²", "SUM", "LAU"),
    ("workplaces", "number", "SUM", "LAU"),
    ("factory_sites", "number", "SUM", "LAU"),
    ("yield", " t ", "SUM", "LAU"),
    ("Yield", "", "MIN", "LAU"),
    ("flat", None, "AVG", "LAU"),
    ("broadband_share", "percent", "AVG", "LAU"),
    ("peak_elevation", "m", "MAX", "LAU"),
    ("rent", None, "MEDIAN", "LAU"),
    ("economic_output", None, "SUM", "NUTS3"),
    ("jobs_farming", "number", "SUM", "NUTS3"),
    ("jobs_industry", "number", "SUM", "NUTS3"),
    ("jobs_services", "number", "SUM", "NUTS3"),
    ("mean_age", "years", "avg", "NUTS3"),
    ("road_haulage", "kt", "SUM", "NUTS2"),
    ("livestock", "number", None, "NUTS2"),
    ("dwellings", "number", "SUM", "NUTS0"),
    ("eucalcXfuel", "Number", "SUM", "NUTS0"),
    ("homeless", None, "SUM", None),
    ("cproj_heat", "°C", "SUM", "LAU"),
    ("cimp_ts_floods", "number", None, "NUTS3"),
    ("cimp_past_storm_damage", None, "AVG", None),
    ("eucalc_heat_emissions", "kt", "SUM", "NUTS0"),
    ("eucalc_heat_use_wood", "number", "SUM", "NUTS3"),
]
_FORMULAS = {
    "density": "residents / land_area",
    "odd_arithmetic": "-yield % Yield + residents // Yield + land_area ** 0.5",
    "eucalc_per_head": "1e3 * eucalc_total\n / residents",
    "eucalc_total": "eucalc_heat_emissions + eucalc_heat_use_wood",
    "intensity": "eucalc_heat_emissions / eucalc_heat_use_wood",
    "eucalc_peak": "intensity * density + cproj_heat",
    "eucalc_twice_peak": "2 * eucalc_peak",
    "hen": "egg + 1",
    "egg": "hen - 1",
    "omelette": "egg * residents",
    "unknown": "nothing / residents",
    "broken": "residents +",
}
_PROXIES = [
    (SAME_VALUE_PROXY, "not even a criterion"),
    ("residents", None),
    ("2*workplaces + 1e-1*residents\n + residents", "land_area >= 0.3"),
    ("economic_output + land_area", None),
    ("road_haulage - 0.4*yield", "economic_output/factory_sites>=1e-1"),
    ("residents * cproj_heat", "cimp_ts_floods>=0.5"),
    ("flat", None),
    ("1/(residents/factory_sites) + workplaces/cropland_area", None),
    ("(residents*8)//1 + -yield % 0.25 + Yield ** 0.5", None),
    ("dwellings + eucalc_heat_use_wood + density", None),
    ("residents", "residents>=500"),
    ("residents + night_lights", None),
    ("residents", "Residents>=0"),
    ("log(residents)", None),
    ("residents", "residents>0.1"),
    ("2 + 3", None),
    (None, None),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _EdgeCaseDataGenerator(random.Random(seed))
    collected = [
        name
        for name, *_ in _VARIABLES
        if not name.startswith(("cproj_", "cimp_", "eucalc_"))
    ]
    climate = [name for name, *_ in _VARIABLES if name.startswith(("cproj_", "cimp_"))]
    pathways = [name for name, *_ in _VARIABLES if name.startswith("eucalc_")]
    native_levels = {name: level for name, _, _, level in _VARIABLES}
    resolution_ids = {level: 10 - position for position, level in enumerate(LEVELS)}
    delivered = [
        (name, unit, method, resolution_ids.get(level))
        for name, unit, method, level in _VARIABLES
    ]
    derived = [
        (name, None, "SUM", resolution_ids["LAU"], formula)
        for name, formula in _FORMULAS.items()
    ]
    return {
        "regions": [
            (region_id, code, level)
            for code, (region_id, level) in generator.regions.items()
        ],
        "original_resolutions": [
            (resolution_id, level) for level, resolution_id in resolution_ids.items()
        ],
        "var_details": [
            (generator.ids[name], name, *details)
            for name, *details in delivered + derived
        ],
        "proxy_details": [
            (k - 1, text, 1 + k % 5, criterion)
            for k, (text, criterion) in enumerate(_PROXIES)
        ],
        "staged_collected_data": [
            row[:6]
            for row in generator.rows(
                {name: [native_levels[name]] for name in collected}
            )
        ],
        "staged_climate_data": [
            row[:7] for row in generator.rows(dict.fromkeys(climate, ["NUTS3"]))
        ],
        "staged_eucalc_data": [
            (*row[:6], row[7] or "")
            for row in generator.rows(dict.fromkeys(pathways, ["NUTS0"]))
        ],
        "processed_data": generator.rows(
            dict.fromkeys(
                [*native_levels, "density", "eucalc_total"], [*LEVELS, "ward"]
            )
        ),
        "collected_revisions": generator.revisions(),
        "job_log": generator.job_log(),
        "mini_variables": [
            (name, "collected")
            for name in ("economic_output", "dwellings", "density", "Livestock")
        ]
        + [
            (name, "pathway")
            for name in (
                "eucalc_heat_emissions",
                "eucalc_per_head",
                "intensity",
                "road_haulage",
            )
        ]
        + [("cproj_heat", "climate")] * 2,
    }


class _EdgeCaseDataGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        levels = {
            code[:length]: LEVELS[length - 2]
            for code in _DISTRICTS
            for length in range(2, 6)
        }
        levels |= {
            f"{code}_é{k}": "LAU"
            for code, size in _DISTRICTS.items()
            for k in range(size)
        }
        levels |= {"AA111_ward": "ward", "QQ999_" + "x" * 200: "LAU"}
        listed_codes = [code for code in levels if code not in _UNLISTED_CODES]
        region_ids = [2**63 - 1, -(2**63), 0, *range(2**53, 2**53 + len(listed_codes))]
        self.regions = {
            code: (region_id, levels[code])
            for code, region_id in zip(listed_codes, region_ids, strict=False)
        }
        names = [name for name, *_ in _VARIABLES] + list(_FORMULAS)
        self.ids = {
            name: (position - 3) * 3_000_000_000 for position, name in enumerate(names)
        }

    def rows(self, levels_by_variable: dict[str, list[str]]) -> list[tuple]:
        rng = self.rng
        rows = [
            self._row(region_id, name, scenario)
            for name, levels in levels_by_variable.items()
            for region_id, level in self.regions.values()
            if level in levels
            for scenario in self._scenarios(name)
            if rng.random() > 0.05
        ]
        region_ids = [region_id for region_id, _ in self.regions.values()]
        names = rng.choices(list(self.ids), k=60)
        noise_rows = [
            self._row(rng.choice(region_ids), name, rng.choice(self._scenarios(name)))
            for name in names
        ]
        orphan_rows = [(_UNLISTED_ID, *row[1:]) for row in rows[::9]] + [
            (rows[0][0], _UNLISTED_ID, *rows[0][2:])
        ]
        conflicts = [
            (*row[:2], 1, *row[3:5], self._value(""), *row[6:])
            for row in rng.sample(rows, len(rows) // 20)
        ]
        rows += (
            noise_rows
            + orphan_rows
            + conflicts
            + rng.sample(rows, len(rows) // 20)
            + [rows[-1]] * 45
        )
        rng.shuffle(rows)
        return rows

    def revisions(self) -> list[tuple]:
        rng = self.rng
        start = datetime(2024, 3, 30, tzinfo=timezone.utc)
        codes = [
            "AA111_é0",
            "AA111_é1",
            "AA112_é0",
            "AA212_é0",
            "AA111",
            "AA211",
            "aa111_é0",
            "aa11",
        ]
        rows = []
        for revision_id in range(150):
            received_at = start + timedelta(
                minutes=15 * rng.randrange(60), microseconds=rng.randrange(2)
            )
            name = rng.choice(
                [
                    "workplaces",
                    "broadband_share",
                    "economic_output",
                    "peak_elevation",
                    "livestock",
                ]
            )
            rows.append(
                (
                    revision_id,
                    rng.choice(codes * 4 + [None, "", " AA111", "AA212"]),
                    rng.choice([name] * 12 + [None, "Workplaces", "density"]),
                    rng.choice(["set"] * 7 + ["withdraw"] * 4 + ["SET", None]),
                    *self._row(0, name, rng.choice(self._scenarios(name)))[2:6],
                    rng.choice(
                        [
                            start,
                            start,
                            received_at - timedelta(hours=24),
                            received_at - timedelta(days=2),
                            None,
                        ]
                    ),
                    received_at,
                )
            )
        return rows + rng.sample(rows, 20) + [rows[0]] * 45

    def job_log(self) -> list[tuple]:
        rng = self.rng
        logged_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
        names = [
            *list(self.ids)[10:30],
            *["eucalc_heat_emissions", "cproj_heat"] * 4,
            "nothing",
        ]
        entries = []
        for name in rng.choices(names, k=90):
            year, _, pathway = rng.choice(self._scenarios(name))
            job = (
                name,
                rng.choice([*LEVELS[1:], "LAU", None]),
                year if "_heat" in name else None,
                pathway,
            )
            entries += [
                (*job, rng.choice(["finished", "failed"]), logged_at)
                for _ in range(rng.randint(1, 2))
            ]
        return [(entry_id, *entry) for entry_id, entry in enumerate(entries)]

    def _scenarios(self, name: str) -> list[tuple]:
        if name.startswith("eucalc_"):
            years = (2020, 2023, 2030, None)
            return [
                (year, None, pathway)
                for year in years
                for pathway in (NATIONAL, BEHAVIOURAL, "National")
            ]
        if name.startswith(("cproj_", "cimp_ts")):
            return [
                (year, experiment, None)
                for year in (2020, 2025, 2100, None)
                for experiment in ("RCP4.5", None)
            ]
        if name.startswith("cimp_"):
            return [(None, None, None), (None, "", None)]
        return [(self.rng.choice([2019, 2020, 2020, None]), None, None)]

    def _row(self, region_id: int, name: str, scenario: tuple) -> tuple:
        rng = self.rng
        proxy_id = rng.choice(
            [
                *range(-1, 10),
                *range(-1, 10),
                *range(-1, 6),
                10,
                12,
                13,
                15,
                _UNLISTED_ID,
                None,
            ]
        )
        return (
            region_id,
            self.ids[name],
            rng.randint(1, 5),
            proxy_id,
            scenario[0],
            self._value(name),
            *scenario[1:],
        )

    def _value(self, name: str) -> float | None:
        rng = self.rng
        if name == "flat":
            return rng.choice([7.0] * 40 + [None])
        if rng.random() < 0.08:
            return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5])
        if name == "factory_sites":
            return float(rng.choice([0, 0, 0, 1, 2, 90]))
        return (
            rng.gauss(0, 9) if name.lower() == "yield" else rng.lognormvariate(4, 1.5)
        )
