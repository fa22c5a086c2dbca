"""Derived indicators: percentages, intensities, totals and other variables computed from existing ones."""

from __future__ import annotations

import re
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from regiscale import model
from regiscale.catalog import Variable
from regiscale.concurrency import run_concurrently
from regiscale.operators.slices import drop_variables
from regiscale.operators.stored_sql import statement_rows
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.stages import DERIVED, PipelineRun, derive
from regiscale.plans.updates import build_variable_selection, write_update
from regiscale.session import create_child_session, limit_task_sizes
from regiscale.sources.schemas import FACTS, VARIABLES
from regiscale.sources.versions import FIRST_VERSION, OutputDir

# SQLSTATE classes that always indicate a query or data error, regardless of the rest of the message.
_SQL_ERROR_PATTERN = re.compile("SQLSTATE: (0A|21|22|42(?!K03)|P0)")
# Matches executor loss, fetch failures, storage errors, OOM and cancellation in an exception or its causes.
_CLUSTER_ERROR_PATTERN = re.compile(
    r"ExecutorLostFailure|FetchFailed|FAILED_READ_FILE|PATH_NOT_FOUND|OutOfMemoryError|InterruptedException"
    r"|(java\.(io|net|nio)|org\.apache\.hadoop)\.[\w.]*Exception\b|SPARK_JOB_CANCELLED|cancelled|SparkContext"
    r"( was| has been) shut ?down|stopped SparkContext"
)


def derive_indicators(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Evaluate the catalog's formulas for every region and return the derived rows.

    Derived operands are computed first. Confidence is the minimum across operands, and division by zero yields 0.
    The new version contains the stored fact table with all derived rows replaced, plus a report of formulas that
    are malformed, reference an unknown variable or are part of a dependency cycle.
    """
    inputs = Inputs(spark, input_dir)
    derived_vars = inputs.catalog.of_family(model.DERIVED)
    with write_update(
        inputs, output_dir, version, "derive", build_variable_selection(derived_vars)
    ) as update:
        run_concurrently(
            spark,
            [
                lambda: derive(update, inputs.facts, derived_vars),
                lambda: update.keep(
                    lambda stored_df: drop_variables(stored_df, derived_vars)
                ),
            ],
        )
    return update.version.facts(DERIVED)


def derive_with_stored_sql(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Compute each derived variable from its SQL query in the catalog and return the derived rows.

    Queries read the stored tables through the ``processed_data`` and ``var_details`` views. A statement that is
    missing, is not a single query, or fails is reported and produces no rows; other variables are unaffected.
    """
    session = create_child_session(spark)
    inputs = Inputs(session, input_dir)
    limit_task_sizes(session, inputs.facts.count())
    derived_vars = inputs.catalog.of_family(model.DERIVED)
    inputs.facts.createTempView(FACTS)
    # Safe to broadcast: the table's size was checked when the catalog was loaded.
    inputs.read(VARIABLES).hint("broadcast").createTempView(VARIABLES)
    with write_update(
        inputs,
        output_dir,
        version,
        "derive with stored SQL",
        build_variable_selection(derived_vars),
    ) as update:
        retain_other_rows = partial(
            update.keep, lambda stored_df: drop_variables(stored_df, derived_vars)
        )
        _, *errors = run_concurrently(
            session,
            [retain_other_rows, *(partial(_run, update, v) for v in derived_vars)],
        )
        results = zip(derived_vars, errors, strict=True)
        update.version.warn(
            "failed_statements",
            [{"var_name": v.name, "error": error} for v, error in results if error],
        )
    return update.version.in_session(spark).facts(DERIVED)


def _run(run: PipelineRun, variable: Variable) -> str | None:
    """Run a variable's SQL and write the result, or return an error message. Cluster failures are re-raised."""
    if variable.statement is None:
        return "no statement is stored"
    try:
        run.add(
            f"{DERIVED}_variable_{variable.id}",
            statement_rows(run.inputs.spark, variable),
        )
    except (PySparkException, Py4JJavaError) as error:
        lines = [line.strip(": \t") for line in str(error).strip().splitlines()] or [
            type(error).__name__
        ]
        message = "\n".join(line for line in lines if not line.startswith("at "))
        if _CLUSTER_ERROR_PATTERN.search(message) and not _SQL_ERROR_PATTERN.search(
            message
        ):
            raise
        return lines[1] if isinstance(error, Py4JJavaError) else lines[0]
    return None
