"""Indicators computed by a SQL query stored in the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.catalog import Variable
from regiscale.functions.numeric import finite_or_null
from regiscale.operators.staging import select_fact_columns
from regiscale.sources.schemas import FACTS, SCHEMAS

RESULT_COLUMNS = ("region_id", "confidence_level_id", "year", "pathway", "value")


def statement_rows(spark: SparkSession, variable: Variable) -> DataFrame:
    """Run the stored SQL statement of ``variable`` against the session's views and return the result as fact rows.

    The statement is used as the body of a view, where Spark's grammar allows exactly one query. Anything else, such as
    ``DROP``, ``WITH ... INSERT`` or multiple statements, raises a parse error without being executed.
    """
    view_name = f"statement_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TEMPORARY VIEW {view_name} AS {variable.statement}")
    columns = (
        F.col(name).cast(SCHEMAS[FACTS][name].dataType).alias(name)
        for name in RESULT_COLUMNS
    )
    df = spark.table(view_name).select(
        *columns, F.lit(variable.id).cast("long").alias("var_detail_id")
    )
    return select_fact_columns(df.withColumn("value", finite_or_null(F.col("value"))))
