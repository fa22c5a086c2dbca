"""Row-by-row Python reference implementation of the jobs that evaluate equations. Shares no code with the library."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

LEVELS = ["NUTS0", "NUTS1", "NUTS2", "NUTS3", "LAU"]
PATHWAYS = ["national", "with_behavioural_changes"]
YEAR_GRID = {
    "cproj_": [*range(2020, 2051, 5), 2075, 2099],
    "cimp_ts": [*range(2025, 2051, 5), 2075, 2100],
}
YEAR_GRID["eucalc_"] = list(range(2020, 2051, 5))
MINI_YEAR_GRID = {
    "cproj_": [2025, 2099],
    "cimp_ts": [2025, 2100],
    "eucalc_": [2020, 2030],
}
STAGED_TABLES = {
    "collected": "staged_collected_data",
    "climate": "staged_climate_data",
    "pathway": "staged_eucalc_data",
}
NO_SCENARIO = {"climate_experiment": None, "pathway": None}
_TOKEN_PATTERN = re.compile(r"(\d+\.?\d*(?:[eE][+-]?\d+)?)|[A-Za-z_]\w*")


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def merged(rows):
    def get_non_null(column):
        return [row[column] for row in rows if row[column] is not None]

    minimums = {
        column: min(get_non_null(column), default=None)
        for column in ("year", "confidence_level_id")
    }
    return {"value": max(get_non_null("value"), default=None), **minimums}


def evaluate_equation(text, values, number=np.float64):
    """Evaluate a test equation with Python's built-in ``eval``."""
    one_line = " ".join(text.split())
    code = _TOKEN_PATTERN.sub(
        lambda token: f"number({token[0]})" if token[1] else f"values[{token[0]!r}]",
        one_line,
    )
    with np.errstate(all="ignore"):
        return eval(
            code,
            {
                "number": number,
                "values": {name: number(value) for name, value in values.items()},
            },
        )


def extract_operands(text):
    """Return the operand names of an equation, or an empty set if it is malformed."""
    names = {token[0] for token in _TOKEN_PATTERN.finditer(text) if not token[1]}
    try:
        return (
            names
            if isinstance(evaluate_equation(text, dict.fromkeys(names, 1.0)), float)
            else set()
        )
    except (SyntaxError, TypeError):
        return set()


def split(value, weights):
    total = math.fsum(weights)
    return [
        None if value is None else value * w / total if total else value / len(weights)
        for w in weights
    ]


@cache
def load_reference(input_dir: str) -> BruteForceReference:
    return BruteForceReference(input_dir)


class BruteForceReference:
    """Expected results for one input directory. Each method named after a job returns that job's expected rows."""

    def __init__(self, input_dir: str):
        self.folder = Path(input_dir)
        self.regions = {row["id"]: row for row in self.read("regions")}
        resolutions = {
            row["id"]: row["original_resolution"]
            for row in self.read("original_resolutions")
        }
        self.variables = {row["id"]: row for row in self.read("var_details")}
        self.ids = {
            variable["var_name"]: key for key, variable in self.variables.items()
        }
        for variable in self.variables.values():
            if variable["post_disagg_calculation_eq"] is not None:
                variable |= {"family": "derived", "level": None}
            elif variable["var_name"].startswith(("cproj_", "cimp_")):
                variable |= {"family": "climate", "level": "NUTS3"}
            elif variable["var_name"].startswith("eucalc_"):
                variable |= {"family": "pathway", "level": "NUTS0"}
            else:
                variable |= {
                    "family": "collected",
                    "level": resolutions.get(variable["original_resolution_id"]),
                }
        self.proxies = {
            row["id"]: row | self._interpret(row) for row in self.read("proxy_details")
        }
        self.staged = {
            family: [NO_SCENARIO | row for row in self.read(table)]
            for family, table in STAGED_TABLES.items()
        }
        self.facts = self.read("processed_data")
        self.children = defaultdict(list)
        region_lookup = {
            (region["region_code"], region["resolution"]): key
            for key, region in self.regions.items()
        }
        for key, region in self.regions.items():
            for depth, level in enumerate(LEVELS):
                parent = region_lookup.get((region["region_code"][: depth + 2], level))
                if parent is not None and region["resolution"] in LEVELS[depth + 1 :]:
                    self.children[parent, region["resolution"]].append(key)
        self.stored = self.weights(self.facts)

    def read(self, table):
        rows = pq.read_table(self.folder / f"{table}.parquet").to_pylist()
        return [
            row | {"value": None} if not math.isfinite(row.get("value") or 0) else row
            for row in rows
        ]

    def _interpret(self, proxy):
        text = proxy["disaggregation_proxy"]
        criterion = proxy["disaggregation_binary_criteria"]
        if text is None or text == "no proxy, same value all regions":
            return {"status": "same_value" if text else "no_text", "names": set()}
        if not extract_operands(text):
            return {"status": "bad_equation", "names": set()}
        parts = re.fullmatch(
            r"(.*)>=\s*(-?[\d.]+(?:e-?\d+)?)", criterion or "", re.DOTALL
        )
        if criterion is not None and not (parts and extract_operands(parts[1])):
            return {"status": "bad_criterion", "names": set()}
        names = extract_operands(text) | (
            extract_operands(parts[1]) if parts else set()
        )
        return {
            "status": "equation" if names <= self.ids.keys() else "unknown_operand",
            "names": names,
            "parts": parts,
        }

    def name(self, row):
        return self.variables.get(row["var_detail_id"], {}).get("var_name", "")

    def code(self, region_id):
        return self.regions[region_id]["region_code"]

    def level(self, row):
        return self.regions.get(row["region_id"], {}).get("resolution")

    def status(self, row):
        if self.variables[row["var_detail_id"]]["family"] == "climate":
            return "climate"
        return self.proxies.get(row["proxy_detail_id"], {}).get("status")

    def finer(self, level):
        return LEVELS[LEVELS.index(level) + 1 :] if level in LEVELS else []

    def job(self, row, grid=YEAR_GRID):
        """Return the row's job key (variable, year, pathway), or None if its year or pathway is out of scope."""
        name = self.name(row)
        years = next(
            (years for prefix, years in grid.items() if name.startswith(prefix)), None
        )
        pathway = row["pathway"] if name.startswith("eucalc_") else None
        if (
            years
            and row["year"] not in years
            or name.startswith("eucalc_")
            and pathway not in PATHWAYS
        ):
            return None
        return name, row["year"] if years else None, pathway

    def sources(self, *families, grid=YEAR_GRID):
        return [
            row
            for family in families or STAGED_TABLES
            for row in self.staged[family]
            for variable in [self.variables.get(row["var_detail_id"], {})]
            if variable.get("family") == family and self.finer(variable["level"])
            if self.level(row) == variable["level"] and self.job(row, grid)
        ]

    def splittable(self, *families):
        return [
            source
            for source in self.sources(*families)
            if self.status(source) == "equation"
        ]

    def normalized(self, facts):
        names = {
            name
            for proxy in self.proxies.values()
            if proxy["status"] == "equation"
            for name in proxy["names"]
        }
        rows = [
            row
            for row in facts
            if self.name(row) in names and self.level(row) in LEVELS[1:]
            if not self.name(row).startswith("cproj_")
            or (row["year"], row["climate_experiment"]) == (2025, "RCP4.5")
        ]
        cells = {
            key: merged(group)
            for key, group in group_rows(
                rows, lambda r: (self.name(r), r["region_id"])
            ).items()
        }
        for keys in group_rows(
            cells,
            lambda k: (k[0], self.code(k[1])[:2], self.regions[k[1]]["resolution"]),
        ).values():
            values = {cells[key]["value"] for key in keys}
            max_value = max(values - {None}, default=None)
            for cell in (cells[key] for key in keys):
                scaled = (
                    cell["value"] / max_value
                    if cell["value"] is not None and max_value
                    else None
                )
                cell["normalized"] = 0.0 if len(values) == 1 else scaled
        return cells

    def weights(self, facts):
        cells = self.normalized(facts)
        region_ids = {region_id for _, region_id in cells}

        def evaluate_by_region(text):
            names, results = extract_operands(text), {}
            for region_id in (
                r for r in region_ids if all((name, r) in cells for name in names)
            ):
                values = {name: cells[name, region_id]["normalized"] for name in names}
                result = (
                    0.0
                    if None in values.values()
                    else float(evaluate_equation(text, values))
                )
                merged_operands = merged([cells[name, region_id] for name in names])
                results[region_id] = merged_operands | {
                    "raw_weight": result if math.isfinite(result) else 0.0
                }
            return results

        weights = {}
        for proxy in (
            proxy for proxy in self.proxies.values() if proxy["status"] == "equation"
        ):
            criteria = evaluate_by_region(proxy["parts"][1]) if proxy["parts"] else {}
            for region_id, row in evaluate_by_region(
                proxy["disaggregation_proxy"]
            ).items():
                criterion = criteria.get(region_id, {}).get("raw_weight")
                weight = (
                    0.0
                    if criterion is not None and criterion < float(proxy["parts"][2])
                    else row["raw_weight"]
                )
                ids = {"proxy_detail_id": proxy["id"], "region_id": region_id}
                weights[proxy["id"], region_id] = (
                    row | ids | {"criterion_value": criterion, "weight": weight}
                )
        return weights

    def receivers(self, source, level, weights):
        keys = (
            (source["proxy_detail_id"], child)
            for child in self.children[source["region_id"], level]
        )
        return [weights[key] for key in keys if key in weights]

    def allocate(self, source, level, weights, truncate=True):
        status = self.status(source)
        variable = self.variables[source["var_detail_id"]]
        if status not in ("climate", "same_value", "equation"):
            return []
        max_confidence = (
            3
            if status == "climate"
            else self.proxies[source["proxy_detail_id"]]["proxy_confidence_level"]
        )
        source = source | {
            "confidence_level_id": min(source["confidence_level_id"], max_confidence),
            "is_bad_proxy": False,
        }
        if status != "equation":
            return [
                source | {"region_id": child}
                for child in self.children[source["region_id"], level]
            ]
        receivers = self.receivers(source, level, weights)
        amounts = split(source["value"], [receiver["weight"] for receiver in receivers])
        if (
            truncate
            and variable["family"] == "collected"
            and variable["var_unit"] == "number"
        ):
            amounts = [
                amount and float(math.trunc(round(amount, 6))) for amount in amounts
            ]
        source["is_bad_proxy"] = (
            math.fsum(receiver["weight"] for receiver in receivers) == 0
        )
        return [
            source
            | {"region_id": receiver["region_id"], "value": amount}
            | {
                "confidence_level_id": min(
                    source["confidence_level_id"], receiver["confidence_level_id"]
                )
            }
            for receiver, amount in zip(receivers, amounts, strict=True)
        ]

    def to_all_levels(self, sources):
        return [
            r
            for s in sources
            for level in self.finer(self.level(s))
            for r in self.allocate(s, level, self.stored)
        ]

    def in_waves(self, level, facts, should_recompute=lambda row: True, grid=YEAR_GRID):
        """Disaggregate to ``level`` in stages, returning the new rows and all resulting rows at that level."""
        new_rows, facts = [], [row for row in facts if self.level(row) == level]
        stages = [
            (["climate"], "NUTS3"),
            (["collected"], "NUTS3"),
            (["collected"], "NUTS2"),
        ]
        for families, native_level in [*stages, (["collected", "pathway"], "NUTS0")]:
            if level in self.finer(native_level):
                var_ids = {
                    key
                    for key, v in self.variables.items()
                    if v["family"] in families and v["level"] == native_level
                }
                sources = [
                    s
                    for s in self.sources(grid=grid)
                    if s["var_detail_id"] in var_ids and should_recompute(s)
                ]
                weights = self.weights(facts)
                rows = [
                    row
                    for source in sources
                    for row in self.allocate(source, level, weights)
                ]
                facts = [
                    row
                    for row in facts
                    if not (row["var_detail_id"] in var_ids and should_recompute(row))
                ] + rows
                new_rows += rows
        return new_rows, facts

    def derive(self, facts, allowed_names=None):
        formulas = {
            v["var_name"]: v["post_disagg_calculation_eq"]
            for v in self.variables.values()
        }
        stored = group_rows(facts, self.name)
        resolved = {
            name: stored[name] for name, formula in formulas.items() if formula is None
        }
        targets = [
            name
            for name, text in formulas.items()
            if extract_operands(text or "") and name in (allowed_names or formulas)
        ]
        while ready := [
            name
            for name in targets
            if name not in resolved
            and extract_operands(formulas[name]) <= resolved.keys()
        ]:
            resolved[ready[0]] = list(
                self._apply_formula(ready[0], formulas[ready[0]], resolved)
            )
        return [row for name in targets for row in resolved.get(name, [])]

    def _apply_formula(self, name, formula, rows_by_name):
        names = extract_operands(formula)
        pathway_vars = {operand for operand in names if operand.startswith("eucalc_")}
        cells = {
            n: group_rows(
                rows_by_name[n], lambda r: (r["region_id"], r["year"], r["pathway"])
            )
            for n in pathway_vars
        }
        cells |= {
            n: group_rows(rows_by_name[n], lambda r: (r["region_id"],))
            for n in names - pathway_vars
        }
        for key in cells[min(pathway_vars or names)]:
            groups = {
                operand: cells[operand].get(key if operand in pathway_vars else key[:1])
                for operand in names
            }
            if None not in groups.values():
                values = {
                    operand: merged(group)["value"] for operand, group in groups.items()
                }
                try:
                    value = evaluate_equation(
                        formula,
                        {n: math.nan if v is None else v for n, v in values.items()},
                        float,
                    )
                except ZeroDivisionError:
                    value = 0.0
                row = NO_SCENARIO | merged(
                    [row for group in groups.values() for row in group]
                )
                row |= dict(zip(("region_id", "year", "pathway"), key, strict=False))
                value = (
                    value if isinstance(value, float) and math.isfinite(value) else None
                )
                yield row | {
                    "var_detail_id": self.ids[name],
                    "proxy_detail_id": None,
                    "value": value,
                }

    def release(self, loaded_rows, mini=False):
        allowlist = {
            (row["var_name"], row["list_name"]) for row in self.read("mini_variables")
        }

        def is_allowed(row):
            return (
                not mini
                or (self.name(row), self.variables[row["var_detail_id"]]["family"])
                in allowlist
            )

        grid = MINI_YEAR_GRID if mini else YEAR_GRID
        rows = loaded_rows + [
            row
            for level in LEVELS[1:]
            for row in self.in_waves(level, loaded_rows, is_allowed, grid)[0]
        ]
        return rows + self.derive(
            rows,
            (
                {name for name, family in allowlist if family != "climate"}
                if mini
                else None
            ),
        )

    def dependencies(self):
        graph = {
            v["var_name"]: extract_operands(v["post_disagg_calculation_eq"] or "")
            for v in self.variables.values()
        }
        for family in ("collected", "pathway"):
            for row in self.staged[family]:
                if self._is_coarse(row, family) and self.status(row) == "equation":
                    graph[self.name(row)] |= self.proxies[row["proxy_detail_id"]][
                        "names"
                    ]
        hops = {
            (dependent, operand): 1
            for dependent, names in graph.items()
            for operand in names & graph.keys()
        }
        for via in graph:
            for dependent, operand in [
                (a, b)
                for a in graph
                for b in graph
                if (a, via) in hops and (via, b) in hops
            ]:
                hops[dependent, operand] = min(
                    hops.get((dependent, operand), math.inf),
                    hops[dependent, via] + hops[via, operand],
                )
        return hops

    def _is_coarse(self, row, family):
        variable = self.variables.get(row["var_detail_id"], {})
        is_native = (
            variable.get("family") == family and self.level(row) == variable["level"]
        )
        return is_native and self.finer(variable["level"])

    def consolidate_version(self):
        return self.facts

    def disaggregate_to_nuts1(self):
        return self.in_waves("NUTS1", self.facts)[0]

    def disaggregate_to_nuts2(self):
        return self.in_waves("NUTS2", self.facts)[0]

    def disaggregate_to_nuts3(self):
        return self.in_waves("NUTS3", self.facts)[0]

    def disaggregate_to_lau(self):
        return self.in_waves("LAU", self.facts)[0]

    def disaggregate_collected(self):
        return self.to_all_levels(self.sources("collected"))

    def disaggregate_pathways(self):
        return self.to_all_levels(self.sources("pathway"))

    def stream_pathway_allocation(self):
        return [
            row
            for source in self.sources("pathway")
            for row in self.allocate(source, "LAU", self.stored)
        ]

    def refresh_pathway_variable(self):
        name = "eucalc_heat_use_wood"
        unchanged = [row for row in self.facts if self.name(row) != name]
        reloaded = [row for row in self.staged["pathway"] if self.name(row) == name]
        return (
            unchanged
            + reloaded
            + self.to_all_levels(
                s for s in self.sources("pathway") if self.name(s) == name
            )
        )

    def resume_stopped_run(self):
        entries = [
            entry for entry in self.read("job_log") if entry["status"] == "finished"
        ]
        rows = [row for row in self.facts if self.level(row) not in LEVELS[1:]]
        for level in LEVELS[1:]:
            level_entries = (
                entry for entry in entries if entry["target_resolution"] == level
            )
            finished = {None} | {
                (entry["var_name"], entry["year"], entry["pathway"])
                for entry in level_entries
            }
            rows += self.in_waves(
                level,
                self.facts,
                lambda row, finished=finished: self.job(row) not in finished,
            )[1]
        return rows

    def stepwise_disaggregation(self):
        rows, step_rows = [], self.splittable("collected")
        while step_rows:
            targets = [
                (source, level)
                for source in step_rows
                for level in self.finer(self.level(source))[:1]
            ]
            step_rows = [
                row
                for source, level in targets
                for row in self.allocate(source, level, self.stored, False)
            ]
            rows += step_rows
        return rows

    def derive_indicators(self):
        return self.derive(self.facts)

    def normalize_proxies(self):
        return [
            cell | {"var_name": key[0], "region_id": key[1]}
            for key, cell in self.normalized(self.facts).items()
        ]

    def proxy_weights(self):
        return self.stored.values()

    def proxy_shares(self):
        for proxy_id in self.proxies:
            for parent, level in list(self.children):
                siblings = self.receivers(
                    {"proxy_detail_id": proxy_id, "region_id": parent},
                    level,
                    self.stored,
                )
                weights = [sibling["weight"] for sibling in siblings]
                group_info = {
                    "parent_id": parent,
                    "siblings": len(siblings),
                    "is_bad_proxy": math.fsum(weights) == 0,
                }
                yield from (
                    row | group_info | {"share": s}
                    for row, s in zip(siblings, split(1.0, weights), strict=True)
                )

    def validate_proxy_catalog(self):
        usage_counts = Counter(
            row["proxy_detail_id"]
            for row in self.staged["collected"] + self.staged["pathway"]
        )
        for key, proxy in self.proxies.items():
            operands = ",".join(sorted(proxy["names"])) or None
            yield proxy | {
                "proxy_detail_id": key,
                "operands": operands,
                "staged_rows": usage_counts[key],
            }

    def bad_proxy_report(self):
        regions = defaultdict(set)
        for source in self.splittable("collected", "pathway"):
            for level in self.finer(self.level(source)):
                receivers = self.receivers(source, level, self.stored)
                if (
                    receivers
                    and math.fsum(receiver["weight"] for receiver in receivers) == 0
                ):
                    regions[
                        (level, self.code(source["region_id"])[:2], *self.job(source))
                    ].add(source["region_id"])
        columns = (
            "target_level",
            "country",
            "var_name",
            "year",
            "pathway",
            "source_regions",
        )
        return [
            dict(zip(columns, (*key, len(ids)), strict=True))
            for key, ids in regions.items()
        ]

    def unallocated_sources(self):
        for source in self.sources():
            for level in self.finer(self.level(source)):
                status = self.status(source)
                reasons = {
                    "no_proxy": status is None,
                    "unusable_proxy": status
                    not in ("climate", "same_value", "equation"),
                    "no_children": not self.children[source["region_id"], level],
                    "no_weights": status == "equation"
                    and not self.receivers(source, level, self.stored),
                }
                if reason := next(
                    (reason for reason, applies in reasons.items() if applies), None
                ):
                    labels = {
                        "region_code": self.code(source["region_id"]),
                        "var_name": self.name(source),
                    }
                    yield source | labels | {"target_level": level, "reason": reason}

    def confidence_bottlenecks(self):
        ratings_by_group = defaultdict(list)
        for source in self.splittable("collected", "pathway"):
            base_ratings = (
                source["confidence_level_id"],
                self.proxies[source["proxy_detail_id"]]["proxy_confidence_level"],
            )
            for receiver in self.receivers(source, "LAU", self.stored):
                group_key = self.code(source["region_id"])[:2], self.name(source)
                ratings_by_group[group_key].append(
                    (*base_ratings, receiver["confidence_level_id"])
                )
        for (country, name), ratings in ratings_by_group.items():
            row = {"country": country, "var_name": name, "pairs": len(ratings)}
            for position, column in enumerate(("by_source", "by_proxy", "by_operands")):
                row[column] = sum(rating[position] == min(rating) for rating in ratings)
            yield row | {"mean_rating": sum(map(min, ratings)) / len(ratings)}

    def cross_level_drift(self):
        sums = defaultdict(dict)
        for source in (
            s
            for s in self.splittable("collected")
            if self.level(s) != "NUTS3" and s["value"] is not None
        ):
            for level in ("NUTS3", "LAU"):
                for row in self.allocate(source, level, self.stored, truncate=False):
                    level_sums = sums[self.code(row["region_id"])[:5], self.name(row)]
                    level_sums[level] = level_sums.get(level, 0.0) + row["value"]
        for (code, name), level_sums in sums.items():
            direct = level_sums.get("NUTS3")
            lau = level_sums.get("LAU")
            has_drift = len(level_sums) < 2 or abs(direct - lau) > 0.01 * max(
                abs(direct), abs(lau)
            )
            yield {
                "nuts3_code": code,
                "var_name": name,
                "direct_value": direct,
                "lau_value": lau,
                "drifts": has_drift,
            }

    def trace_estimates(self):
        for source in self.sources():
            rows = self.allocate(source, "LAU", self.stored)
            is_copy = self.status(source) != "equation"
            total = (
                None
                if is_copy
                else math.fsum(
                    r["weight"] for r in self.receivers(source, "LAU", self.stored)
                )
            )
            proxy = (
                {}
                if self.status(source) == "climate"
                else self.proxies.get(source["proxy_detail_id"])
            )
            for row in rows:
                weight_row = (
                    {}
                    if is_copy
                    else self.stored[row["proxy_detail_id"], row["region_id"]]
                )
                yield row | {
                    "region_code": self.code(row["region_id"]),
                    "var_name": self.name(row),
                    "source_code": self.code(source["region_id"]),
                    "source_value": source["value"],
                    "method": (
                        "copy"
                        if is_copy
                        else "equal_split" if row["is_bad_proxy"] else "proportional"
                    ),
                    "weight": weight_row.get("weight"),
                    "total_weight": total,
                    "receivers": len(rows),
                    "source_confidence": source["confidence_level_id"],
                    "proxy_confidence": proxy.get("proxy_confidence_level", 3),
                    "weight_confidence": weight_row.get("confidence_level_id"),
                }

    def truncation_losses(self):
        amounts_by_group = defaultdict(list)
        for source in self.splittable("collected"):
            if (
                self.variables[source["var_detail_id"]]["var_unit"] == "number"
                and source["value"] is not None
            ):
                for level in self.finer(self.level(source)):
                    exact, truncated = (
                        self.allocate(source, level, self.stored, truncate)
                        for truncate in (False, True)
                    )
                    for before, after in zip(exact, truncated, strict=True):
                        group_key = (
                            self.code(source["region_id"])[:2],
                            self.name(source),
                            level,
                        )
                        amounts_by_group[group_key].append(
                            (abs(before["value"]), abs(after["value"]))
                        )
        for (country, name, level), pairs in amounts_by_group.items():
            exact, published = map(sum, zip(*pairs, strict=True))
            yield {
                "country": country,
                "var_name": name,
                "target_level": level,
                "estimates": len(pairs),
            } | {
                "emptied_estimates": sum(
                    before > 0 and after == 0 for before, after in pairs
                ),
                "exact_amount": exact,
                "published_amount": published,
                "kept_share": published / exact if exact else None,
            }

    def stale_indicators(self):
        def group_by_key(rows):
            return dict(
                group_rows(
                    rows,
                    lambda row: (
                        row["region_id"],
                        self.name(row),
                        row["year"],
                        row["pathway"],
                    ),
                )
            )

        def rank_by_error(value, target):
            return (
                0
                if value == target
                else math.inf if None in (value, target) else abs(value - target)
            ), value or 0

        derived_ids = {
            key
            for key, variable in self.variables.items()
            if variable["family"] == "derived"
        }
        stored_rows = group_by_key(
            row for row in self.facts if row["var_detail_id"] in derived_ids
        )
        expected_rows = group_by_key(self.derive(self.facts))
        for key in stored_rows.keys() | expected_rows.keys():
            expected = merged(expected_rows.get(key, []))["value"]
            actual = max(
                (row["value"] for row in stored_rows.get(key, [])),
                key=partial(rank_by_error, target=expected),
                default=None,
            )
            if key not in stored_rows or key not in expected_rows:
                problem = "orphaned" if key in stored_rows else "missing"
            elif actual != expected and (
                None in (actual, expected)
                or abs(actual - expected) > 1e-9 * abs(expected)
            ):
                problem = "wrong_value"
            elif (
                len(
                    {
                        row["confidence_level_id"]
                        for row in stored_rows[key] + expected_rows[key]
                    }
                )
                > 1
            ):
                problem = "wrong_confidence"
            else:
                continue
            row = dict(
                zip(("region_id", "var_name", "year", "pathway"), key, strict=True)
            )
            yield row | {
                "problem": problem,
                "stored_value": actual,
                "expected_value": expected,
            }

    def values(self, name, level="LAU"):
        """Return the maximum native-level value of a collected variable per region, keyed by region ID."""
        variable = self.variables.get(self.ids.get(name), {})
        if (variable.get("family"), variable.get("level")) != ("collected", level):
            return {}
        rows = [
            r
            for r in self.staged["collected"]
            if r["var_detail_id"] == variable["id"] and r["value"] is not None
        ]
        groups = group_rows(
            (row for row in rows if self.level(row) == level),
            lambda row: row["region_id"],
        )
        return {
            region_id: merged(group)["value"] for region_id, group in groups.items()
        }

    def additive(self):
        return [
            v["var_name"]
            for v in self.variables.values()
            if (v["var_aggregation_method"] or "").upper() == "SUM"
        ]

    def proxy_backtest(self):
        for name in self.additive():
            actuals = self.values(name)
            for proxy_id in self.proxies:
                tested_ids, error = [
                    region_id
                    for region_id in actuals
                    if (proxy_id, region_id) in self.stored
                ], 0.0
                for members in group_rows(
                    tested_ids, lambda region_id: self.code(region_id)[:5]
                ).values():
                    weights = [
                        self.stored[proxy_id, member]["weight"] for member in members
                    ]
                    estimates = split(
                        sum(actuals[member] for member in members), weights
                    )
                    error += sum(
                        abs(estimate - actuals[m])
                        for estimate, m in zip(estimates, members, strict=True)
                    )
                if tested_ids:
                    denominator = 2 * sum(
                        abs(actuals[region_id]) for region_id in tested_ids
                    )
                    row = {
                        "var_name": name,
                        "proxy_detail_id": proxy_id,
                        "municipalities": len(tested_ids),
                    }
                    yield row | {
                        "misplaced_share": (
                            round(error / denominator, 9) if denominator else None
                        )
                    }

    def variable_build_order(self):
        hops = self.dependencies()

        def get_operands(name):
            return [
                operand
                for (dependent, operand), distance in hops.items()
                if dependent == name and distance == 1
            ]

        def get_depth(name):
            return max(
                (1 + get_depth(operand) for operand in get_operands(name)), default=0
            )

        for name in self.ids:
            depends_on_cycle = any(
                dependent == name and (operand, operand) in hops
                for dependent, operand in hops
            )
            row = {
                "var_name": name,
                "direct_operands": len(get_operands(name)),
                "on_cycle": (name, name) in hops,
            }
            yield row | {"depth": None if depends_on_cycle else get_depth(name)}

    def variable_dependents(self):
        row_counts = Counter(map(self.name, self.facts))
        return [
            {
                "var_name": operand,
                "dependent_name": dependent,
                "hops": hops,
                "stored_rows": row_counts[dependent],
            }
            for (dependent, operand), hops in self.dependencies().items()
            if dependent != operand
        ]
