"""JDBC connectors for polling rule tables and appending with exactly-once semantics."""

import logging
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from floorpulse.storage.scratch import cached
from floorpulse.storage.tables import Sink

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 300


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection properties, such as `user` and `password`."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**self.properties, url=self.url, query=sql)
            .load()
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        settings = {**self.properties, "url": self.url, "dbtable": "unused"}
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            spark._jvm.PythonUtils.toScalaMap(settings)
        )
        connection = (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class Poller:
    """Appends full snapshots of a query result to a poll table, from which the jobs read rules.

    Query columns are matched to `schema` by case-insensitive name and cast to its types. Values
    that fail the cast become null and are counted in a warning; the snapshot is still written.
    """

    database: Database
    sql: str
    schema: StructType
    polls: Sink

    def poll(self, spark: SparkSession, polled_at: datetime | None = None) -> bool:
        """Append one snapshot. On failure, log the error and return False; earlier polls stay in effect."""
        polled_at = polled_at or datetime.now(UTC)
        metadata_columns = {
            "polled_at": lit(polled_at),
            "row_id": monotonically_increasing_id(),
        }
        try:
            df = self.database.query(spark, self.sql).withColumns(metadata_columns)
            cast_columns = {
                f.name: col(f.name).try_cast(f.dataType).alias(f.name)
                for f in self.schema
            }
            with cached(df):
                failed_casts_expr = sum(
                    count(name) - count(value) for name, value in cast_columns.items()
                )
                if num_failed_casts := df.agg(failed_casts_expr).first()[0]:
                    log.warning(
                        "%d cells of the poll at %s do not fit their type",
                        num_failed_casts,
                        polled_at,
                    )
                self.polls.append(
                    df.select(*cast_columns.values()),
                    polled_at.strftime("poll-%Y%m%dT%H%M%S%f"),
                )
        except (PySparkException, Py4JJavaError):
            log.exception("the poll at %s failed and is skipped", polled_at)
            return False
        return True

    def run(
        self, spark: SparkSession, interval_seconds: float = POLL_INTERVAL_SECONDS
    ) -> None:
        """Poll until interrupted."""
        while True:
            self.poll(spark)
            time.sleep(interval_seconds)


@dataclass(frozen=True)
class JdbcTable:
    """A sink that appends each labelled batch to an existing table exactly once.

    Executors load a staging table in parallel. A single transaction then copies it to the target and
    records the label in `ledger`, an existing table whose primary key is the text column `batch_label`.
    `columns` maps source to target column names. Maps, arrays and structs are serialized as JSON.
    """

    database: Database
    table: str
    ledger: str
    columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def append(self, df: DataFrame, label: str) -> None:
        spark = df.sparkSession
        ledger_key = f"{self.table}/{label}".replace("'", "''")
        nested_columns = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, MapType | ArrayType | StructType)
        ]
        df = df.withColumns({name: to_json(name) for name in nested_columns})
        df = df.withColumnsRenamed(dict(self.columns))
        columns_sql = ", ".join(df.columns)
        staging_table = f"staged_{uuid.uuid4().hex[:20]}"
        with self.database.transaction(spark) as statement:
            if _count_rows(
                statement, f"{self.ledger} WHERE batch_label = '{ledger_key}'"
            ):
                return
        try:
            self._stage(df, staging_table)
            expected_count = df.count()
            with self.database.transaction(spark) as statement:
                # A task retried after its commit writes duplicate rows to the staging table.
                if _count_rows(statement, staging_table) != expected_count:
                    raise RuntimeError(
                        f"{staging_table} does not hold the {expected_count} rows of {label}"
                    )
                statement.execute(
                    f"INSERT INTO {self.ledger} (batch_label) VALUES ('{ledger_key}')"
                )
                statement.execute(
                    f"INSERT INTO {self.table} ({columns_sql}) SELECT {columns_sql} FROM {staging_table}"
                )
        finally:
            self._drop(spark, staging_table)

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        """Write `df` to a new staging table with the target's column names and CHAR/VARCHAR types."""
        schema_query = f"SELECT {', '.join(df.columns)} FROM {self.table}"
        target_schema = self.database.query(df.sparkSession, schema_query).schema
        char_types = {
            f.name: f.metadata.get("__CHAR_VARCHAR_TYPE_STRING") for f in target_schema
        }
        column_types_ddl = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in char_types.items() if sql_type
        )
        writer = df.toDF(*target_schema.names).write.option(
            "numPartitions", self.connections
        )
        if column_types_ddl:
            writer = writer.option("createTableColumnTypes", column_types_ddl)
        writer.jdbc(
            self.database.url, staging_table, properties=dict(self.database.properties)
        )

    def _drop(self, spark: SparkSession, staging_table: str) -> None:
        try:
            with self.database.transaction(spark) as statement:
                statement.execute(f"DROP TABLE {staging_table}")
        except Py4JJavaError:
            log.warning("could not drop the staging table %s", staging_table)


def _count_rows(statement, from_clause: str) -> int:
    result = statement.executeQuery(f"SELECT COUNT(*) FROM {from_clause}")
    result.next()
    return result.getLong(1)
