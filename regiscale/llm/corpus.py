"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscale.session import temporary_default_settings
from regiscale.sources.scratch import materialize

# IDs may be null or duplicated, so results are joined back to their documents on both the ID and the text hash.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

_HASH_RANGE = 2**62
_OVERSAMPLING_FACTOR = 1.2
_ASCII_WORD_PATTERN = r"(?<!\S)[A-Za-z]{2,24}(?![^\s.,])"


def read_table(spark: SparkSession, directory: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{table}.parquet")


def text_hash(text: Column | str = "text") -> Column:
    return F.xxhash64(text).alias("text_hash")


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY_COLUMNS`` of each document, followed by ``columns``."""
    return docs.select(F.col("doc_id").cast("long"), text_hash(), *columns)


def pack_document() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("document")


def unpack_document_with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``document`` struct and add ``results``, overwriting any columns with the same names."""
    document = F.col("document")
    for name, result in results.items():
        document = document.withField(name, result)
    return rows.select(document.alias("document")).select("document.*")


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct as columns, overwriting any columns with the same names."""
    packed_df = docs.select(pack_document(), result.alias("result"))
    return unpack_document_with_results(
        packed_df,
        **{
            name: F.col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        },
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up the shuffle files immediately so they do not accumulate across steps."""
    with temporary_default_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is stable across reruns and task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / float(_HASH_RANGE)


def sampling_rate(limit: int, rows: Column) -> Column:
    """Return the fraction of ``rows`` to sample so that slightly more than ``limit`` remain to be ranked."""
    return _OVERSAMPLING_FACTOR * (limit + 20) / F.greatest(rows, F.lit(1))


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by hashing ``doc_id``."""
    sample_key = deterministic_uniform("doc_id", F.lit("sample"))
    return (
        rows.filter(sample_key < sampling_rate(limit, F.lit(rows.count())))
        .orderBy(sample_key)
        .limit(limit)
    )


def sample_words(docs: DataFrame, max_documents: int, max_words: int) -> list[str]:
    """Sample up to ``max_words`` distinct words of ASCII letters from up to ``max_documents`` documents."""
    texts_df = bounded_sample(docs.select("doc_id", "text"), max_documents)
    words_df = texts_df.select(
        F.explode(F.regexp_extract_all("text", F.lit(_ASCII_WORD_PATTERN), 0)).alias(
            "word"
        )
    ).distinct()
    return [
        row.word
        for row in words_df.orderBy(deterministic_uniform("word"))
        .limit(max_words)
        .collect()
    ]


def with_running_sums(
    rows: DataFrame, order_by: Sequence[Column], sums: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum for each entry of ``sums``. ``order_by`` must define a unique ordering.

    Rows are range-partitioned and each partition is summed independently. Only one total per partition is sorted in a
    single task and broadcast. Spark samples the range boundaries, so the partitions are materialized before reuse.
    """
    partitioned_df = store(
        rows.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("range").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    preceding_window = (
        Window.partitionBy(F.col("range") < 0)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = totals_df.select(
        "range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in sums
        ),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.col(name) + F.sum(expr).over(running_window)
        for name, expr in sums.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), "range")
        .withColumns(running_sums)
        .drop("range")
    )
