"""Reading and writing tables in a SQL database over JDBC."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from regiscale.sources import schemas
from regiscale.sources.files import compute_content_digest
from regiscale.sources.schemas import SCHEMAS
from regiscale.sources.small import create_small_df
from regiscale.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

MIN_ROWS_PER_CONNECTION = 50_000
MAX_APPEND_ATTEMPTS = 3
OBSERVATION_PARTITION_COLUMNS = ("region_id", "var_detail_id", "year")
# Integer columns used to partition parallel JDBC reads of the tables that can grow large.
_PARTITION_COLUMNS = {
    schemas.REGIONS: ("id",),
    schemas.REVISIONS: ("revision_id",),
    **dict.fromkeys(
        (*schemas.STAGED_TABLES, schemas.FACTS), OBSERVATION_PARTITION_COLUMNS
    ),
}
_PARTITION_HASH_PRIME = 1009
_BULK_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
_DERBY_DROPPED_SQLSTATE = "08006"


class Statement(NamedTuple):
    """A parameterized SQL statement with one ``?`` placeholder for each string in ``texts``."""

    sql: str
    texts: Sequence[str] = ()


@dataclass(frozen=True)
class Database:
    """Connection settings: a JDBC ``url``, extra JDBC ``options`` such as the user, and ``tables`` name overrides."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8


class DatabaseTables:
    """Reads and writes the tables of a ``Database`` using up to ``connections`` parallel tasks."""

    def __init__(self, spark: SparkSession, database: Database):
        self.spark = spark
        self._database = database
        self._spellings: dict[str, dict[str, str]] = {}

    def __str__(self) -> str:
        """Return the JDBC URL without its parameters, which may contain a password."""
        return self._database.url.split("?")[0].split(";")[0].rpartition("@")[2]

    def read(self, table: str) -> DataFrame:
        """Read a table and conform it to its declared schema."""
        return conform_to_schema(
            self._load(table, SCHEMAS[table], _PARTITION_COLUMNS.get(table, ())), table
        )

    def query(
        self,
        sql: str,
        schema: StructType | None = None,
        partition_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Run a SELECT in the database's SQL dialect. Integer ``partition_columns`` enable parallel reads."""
        return self._load(
            f"({sql.strip().removesuffix(';')}) selected", schema, partition_columns
        )

    def read_variables(self, variable_ids: Sequence[int]) -> DataFrame:
        """Read the facts for ``variable_ids``, pushing the filter down to the database."""
        column = self._columns(schemas.FACTS)["var_detail_id"]
        predicate = (
            f"{column} IN ({', '.join(str(int(var_id)) for var_id in variable_ids)})"
            if variable_ids
            else "1 = 0"
        )
        sql = f"SELECT * FROM {self._name(schemas.FACTS)} WHERE {predicate}"
        return conform_to_schema(
            self.query(sql, SCHEMAS[schemas.FACTS], OBSERVATION_PARTITION_COLUMNS),
            schemas.FACTS,
        )

    def fingerprint(self, table: str) -> str:
        """Return a digest of the table's content, since a database offers no cheaper way to detect changes."""
        return compute_content_digest(self.read(table))

    def stored_schema(self, table: str) -> StructType:
        return self._reader(table).load().schema

    def create(self, table: str, schema: StructType | None = None) -> None:
        """Create an empty table, by default with its declared schema. Raises an error if the table already exists."""
        self._writer(
            create_small_df(self.spark, [], schema or SCHEMAS[table]), table
        ).mode("errorifexists").save()

    def deletion(
        self,
        variable_id: int,
        level: str | None = None,
        year: int | None = None,
        pathway: str | None = None,
    ) -> Statement:
        """Build a DELETE statement for a variable's facts, optionally filtered by level, year and pathway.

        Strings are matched with LIKE because many databases ignore trailing spaces in equality comparisons.
        """
        fact_columns = self._columns(schemas.FACTS)
        like_clause = "LIKE ? ESCAPE '!'"
        conditions = [f"{fact_columns['var_detail_id']} = {int(variable_id)}"]
        if level is not None:
            region_columns = self._columns(schemas.REGIONS)
            regions_table = self._name(schemas.REGIONS)
            conditions.append(
                f"{fact_columns['region_id']} IN (SELECT {region_columns['id']} FROM {regions_table} WHERE {region_columns['resolution']} {like_clause})"
            )
        if year is not None:
            conditions.append(f"{fact_columns['year']} = {int(year)}")
        if pathway is not None:
            conditions.append(f"{fact_columns['pathway']} {like_clause}")
        params = [
            re.sub("([!%_])", r"!\1", value)
            for value in (level, pathway)
            if value is not None
        ]
        return Statement(
            f"DELETE FROM {self._name(schemas.FACTS)} WHERE {' AND '.join(conditions)}",
            params,
        )

    def execute(self, *statements: Statement) -> None:
        """Run ``statements`` in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for sql, params in statements:
                    prepared = connection.prepareStatement(sql)
                    for index, param in enumerate(params, start=1):
                        prepared.setString(index, param)
                    prepared.execute()
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def append(
        self, df: DataFrame, table: str, after: Sequence[Statement] = ()
    ) -> None:
        """Append ``df`` atomically and exactly once. Columns are matched by name, and missing ones are left null.

        A task that fails just after committing is retried and duplicates its rows, so the tasks write to a staging
        table whose row count is verified. A single transaction then runs the statements in ``after`` (such as
        deletes), followed by the insert from the staging table.
        """
        expected_count = df.count()
        quoted_columns = self._columns(table)
        target = f"{self._name(table)} ({', '.join(quoted_columns[name.lower()] for name in df.columns)})"
        for _ in range(MAX_APPEND_ATTEMPTS):
            staging_table = f"{self._name(table)}_{uuid.uuid4().hex[:12]}"
            self.create(staging_table, df.schema)
            try:
                self._writer(df, staging_table).mode("append").save()
                if self._count(staging_table) == expected_count:
                    self.execute(
                        *after,
                        Statement(
                            f"INSERT INTO {target} SELECT * FROM {staging_table}"
                        ),
                    )
                    return
                log.warning(
                    "the database did not receive exactly %d rows for %s",
                    expected_count,
                    table,
                )
            finally:
                self.execute(Statement(f"DROP TABLE {staging_table}"))
        raise OSError(
            f"could not append to {table} in {MAX_APPEND_ATTEMPTS} attempts; it is unchanged"
        )

    def _load(
        self, table: str, schema: StructType | None, partition_columns: Sequence[str]
    ) -> DataFrame:
        """Read a table, hash-partitioned on ``partition_columns`` to avoid skew from hot keys or outlier IDs."""
        reader = self._reader(table).option(
            "customSchema", schema.toDDL() if schema else ""
        )
        num_partitions = (
            min(
                self._database.connections,
                1 + self._count(table) // MIN_ROWS_PER_CONNECTION,
            )
            if partition_columns
            else 1
        )
        if num_partitions == 1:
            return reader.load()
        quoted_columns = self._columns(table)
        hash_expr = " + ".join(
            f"MOD(COALESCE({quoted_columns[name.lower()]}, 0), {_PARTITION_HASH_PRIME})"
            for name in partition_columns
        )
        predicates = [
            f"MOD(ABS({hash_expr}), {num_partitions}) = {partition}"
            for partition in range(num_partitions)
        ]
        return reader.jdbc(self._database.url, self._name(table), predicates=predicates)

    def _name(self, table: str) -> str:
        return self._database.tables.get(table, table)

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options(table))

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options(table))

    def _options(self, table: str) -> dict[str, str]:
        database = self._database
        table_options = {"url": database.url, "dbtable": self._name(table)}
        return {
            **_BULK_OPTIONS,
            "numPartitions": str(database.connections),
            **database.options,
            **table_options,
        }

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self._database.options.items():
            properties.setProperty(key, value)
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(
                self._database.url, properties
            )
        )

    def _columns(self, table: str) -> dict[str, str]:
        """Return a mapping from lowercase column name to quoted SQL identifier."""
        if table not in self._spellings:
            with self._connect() as connection:
                quote = connection.getMetaData().getIdentifierQuoteString()
            self._spellings[table] = {
                name.lower(): quote + name + quote
                for name in self.stored_schema(table).names
            }
        return self._spellings[table]

    def _count(self, table: str) -> int:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {self._name(table)}"
            )
            result_set.next()
            return result_set.getLong(1)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit.

    It needs no server but is visible only to this process, so it is suitable for local testing, not for a cluster.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "executors in other processes cannot see an embedded database; name one that they can reach"
        )
    system = spark._jvm.java.lang.System
    driver_manager = spark._jvm.java.sql.DriverManager
    if system.getProperty("derby.stream.error.method") is None:
        # Derby would otherwise leave a log file in the working directory.
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        # Disable predicate pushdown: Spark stores strings in Derby as CLOBs, which Derby cannot compare.
        yield Database(url, {"pushDownPredicate": "false"})
    finally:
        try:
            driver_manager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
