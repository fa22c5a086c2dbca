"""Names and declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

REGIONS = "regions"
RESOLUTIONS = "original_resolutions"
VARIABLES = "var_details"
PROXIES = "proxy_details"
STAGED_COLLECTED = "staged_collected_data"
STAGED_CLIMATE = "staged_climate_data"
STAGED_PATHWAYS = "staged_eucalc_data"
STAGED_TABLES = (STAGED_COLLECTED, STAGED_CLIMATE, STAGED_PATHWAYS)
FACTS = "processed_data"
REVISIONS = "collected_revisions"
JOB_LOG = "job_log"
MINI_VARIABLES = "mini_variables"

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


_MEASUREMENT_FIELDS = {
    "confidence_level_id": _INT,
    "proxy_detail_id": _LONG,
    "year": _INT,
    "value": _DOUBLE,
}
_OBSERVATION_FIELDS = {
    "region_id": _LONG,
    "var_detail_id": _LONG,
    **_MEASUREMENT_FIELDS,
}

SCHEMAS = {
    REGIONS: _schema(id=_LONG, region_code=_TEXT, resolution=_TEXT),
    RESOLUTIONS: _schema(id=_LONG, original_resolution=_TEXT),
    VARIABLES: _schema(
        id=_LONG,
        var_name=_TEXT,
        var_unit=_TEXT,
        var_aggregation_method=_TEXT,
        original_resolution_id=_LONG,
        post_disagg_calculation_eq=_TEXT,
        calculation_sql_cmd=_TEXT,
    ),
    PROXIES: _schema(
        id=_LONG,
        disaggregation_proxy=_TEXT,
        proxy_confidence_level=_INT,
        disaggregation_binary_criteria=_TEXT,
    ),
    STAGED_COLLECTED: _schema(**_OBSERVATION_FIELDS),
    STAGED_CLIMATE: _schema(**_OBSERVATION_FIELDS, climate_experiment=_TEXT),
    STAGED_PATHWAYS: _schema(**_OBSERVATION_FIELDS, pathway=_TEXT),
    FACTS: _schema(**_OBSERVATION_FIELDS, climate_experiment=_TEXT, pathway=_TEXT),
    REVISIONS: _schema(
        revision_id=_LONG,
        region_code=_TEXT,
        var_name=_TEXT,
        change_kind=_TEXT,
        **_MEASUREMENT_FIELDS,
        issued_at=_TIME,
        received_at=_TIME,
        remark=_TEXT,
    ),
    JOB_LOG: _schema(
        id=_LONG,
        var_name=_TEXT,
        target_resolution=_TEXT,
        year=_INT,
        pathway=_TEXT,
        status=_TEXT,
        logged_at=_TIME,
        message=_TEXT,
    ),
    MINI_VARIABLES: _schema(var_name=_TEXT, list_name=_TEXT),
}

OBSERVATION_COLUMNS = tuple(_OBSERVATION_FIELDS)
FACT_COLUMNS = tuple(SCHEMAS[FACTS].names)
SCENARIO_KEY = ("year", "climate_experiment", "pathway")
FACT_KEY = ("region_id", "var_detail_id", *SCENARIO_KEY)
# Partition columns of a release.
AREA = ("country", "resolution")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Check ``actual_schema`` against the declared columns and raise ``SchemaMismatchError`` listing all mismatches."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
