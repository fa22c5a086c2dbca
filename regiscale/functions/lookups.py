"""Convert Python constants, sets and mappings to column expressions.

Each is built as a single SQL string, because composing it from Columns costs a JVM call per entry.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = int | float | str | tuple

_SMALL_LOOKUP_SIZE = 4


def literal_sql(value: Constant) -> str:
    """Return the SQL literal for a bigint, a full-precision double, an arbitrary string, or an array of these."""
    if isinstance(value, tuple):
        return f"array({', '.join(map(literal_sql, value))})"
    if isinstance(value, str):
        # Hex literals need no escaping, regardless of the string's content or the session's parser settings.
        return (
            f"'{value}'"
            if value.isidentifier()
            else f"string(X'{value.encode().hex()}')"
        )
    return f"{value}L" if isinstance(value, int) else f"double('{float(value)!r}')"


def is_in(key: str, values: Iterable[Constant]) -> Column:
    """Test whether the SQL expression ``key`` is in ``values``. Pushed down to the Parquet scan for a plain column."""
    return F.expr(_in_clause_sql(key, values))


def map_values(
    key: str, mapping: Mapping[Constant, Constant | None], data_type: str
) -> Column:
    """Look up the SQL expression ``key`` in ``mapping``, returning null if it is absent.

    Spark's map lookup is a linear scan, so when many keys share a value, one set lookup per value is used instead.
    """
    non_null_mapping = {
        map_key: value for map_key, value in mapping.items() if value is not None
    }
    keys_by_value = defaultdict(list)
    for map_key, value in non_null_mapping.items():
        keys_by_value[value].append(map_key)
    if len(keys_by_value) > _SMALL_LOOKUP_SIZE and len(
        non_null_mapping
    ) <= _SMALL_LOOKUP_SIZE * len(keys_by_value):
        lookup_sql = f"map_from_arrays({literal_sql(tuple(non_null_mapping))}, {literal_sql(tuple(non_null_mapping.values()))})[{key}]"
    else:
        when_clauses = (
            f"WHEN {_in_clause_sql(key, keys)} THEN {literal_sql(value)}"
            for value, keys in keys_by_value.items()
        )
        lookup_sql = (
            f"CASE {' '.join(when_clauses)} END" if non_null_mapping else "NULL"
        )
    return F.expr(f"CAST({lookup_sql} AS {data_type})")


def _in_clause_sql(key: str, values: Iterable[Constant]) -> str:
    values_sql = ", ".join(map(literal_sql, sorted(set(values))))
    return f"{key} IN ({values_sql})" if values_sql else "false"
