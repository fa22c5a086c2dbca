"""Helpers for deriving ancestor regions and partition values from region codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscale.functions.lookups import map_values
from regiscale.model import CODE_LENGTH, NUTS0


def region_code_at_level(level: str, code: str = "region_code") -> Column:
    """Return the code of the enclosing region at ``level``."""
    return F.substring(code, 1, CODE_LENGTH[level])


def parent_code() -> Column:
    """Return the code of the enclosing region at each row's ``parent_level``."""
    return F.substring("region_code", 1, map_values("parent_level", CODE_LENGTH, "int"))


def extract_country(code: str = "region_code") -> Column:
    """Extract the country from a region code as a column named ``country``."""
    return region_code_at_level(NUTS0, code).alias("country")


def encode_partition_value(value: Column) -> Column:
    """Percent-encode a non-ASCII partition value. ASCII is left as is, since every file system and locale accepts it."""
    return F.when(F.octet_length(value) == F.length(value), value).otherwise(
        F.url_encode(value)
    )


def country_partition_value(code: str = "region_code") -> Column:
    """Return the country partition value for a region code."""
    return encode_partition_value(region_code_at_level(NUTS0, code))


def normalize_codes(codes: Iterable[str] | None) -> list[str] | None:
    """Deduplicate and sort user-supplied codes. None, meaning all codes, is returned unchanged."""
    if isinstance(codes, str):
        raise TypeError(f"expected several codes, such as [{codes!r}]")
    return None if codes is None else sorted(set(codes))
