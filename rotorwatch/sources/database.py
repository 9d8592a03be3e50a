"""JDBC access to the log table in a relational database."""

import logging
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorwatch.functions.grading import NORMAL
from rotorwatch.operators.constraints import MAX_ID_LENGTH, MAX_LEVEL_LENGTH
from rotorwatch.schemas import LOG_SCHEMA
from rotorwatch.sources.workspace import is_local_mode

logger = logging.getLogger(__name__)

ROWS_PER_INSERT = 1000
SETTING_PREFIX = "spark.rotorwatch.jdbc."

# SQLSTATE codes that Derby and PostgreSQL return for a missing table or schema.
_NO_SUCH_TABLE = {"42X05", "42Y07", "42P01"}
# Make embedded Derby log to stderr instead of a file and preallocate ids in large blocks.
_DERBY_SETTINGS = {
    "derby.stream.error.field": "java.lang.System.err",
    "derby.language.sequence.preallocator": "100000",
    "derby.storage.pageCacheSize": "4000",
}


class StagingError(RuntimeError):
    """The staged row count differs from the source, e.g. after a retried task wrote duplicates."""


class DatabaseLog:
    """A PostgreSQL or Derby log table with database-generated ids.

    `properties` are JDBC connection properties (`user`, `password`, etc.). `connections` caps the
    number of tasks that connect concurrently. `time_column` is the database column that maps to
    `event_time`. Writes are tried up to `attempts` times in total, with exponential backoff
    starting at `first_wait` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "maintenance_logs",
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        time_column: str = "event_time",
        attempts: int = 3,
        first_wait: float = 1.0,
    ):
        for name in (table, time_column):
            if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name):
                raise ValueError(f"not a plain SQL name: {name!r}")
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.connections = connections
        self.time_column = time_column
        self.attempts = attempts
        self.first_wait = first_wait
        self._loads = f"{table}_loads"
        self._is_derby = url.startswith("jdbc:derby:")
        self.properties.setdefault(
            "driver",
            (
                "org.apache.derby.jdbc.EmbeddedDriver"
                if self._is_derby
                else "org.postgresql.Driver"
            ),
        )

    def create_if_absent(self, indexed: bool = False, long_ids: bool = True) -> None:
        """Create the log table and its load-tracking table if they do not exist.

        `indexed` adds indexes on machine, time and level, which speed up queries but slow inserts.
        """
        id_type = "BIGINT" if long_ids else "INTEGER"
        pk_ddl = f'"id" {id_type} GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY'
        prefix = self.table.rpartition(".")[2]
        index_cols = (
            ("machine_id", self.time_column, "anomaly_level") if indexed else ()
        )
        statements = {
            self.table: [
                f"CREATE TABLE {self.table} ({pk_ddl}, {self._column_definitions()})",
                *(
                    f'CREATE INDEX {prefix}_by_{c} ON {self.table} ("{c}")'
                    for c in index_cols
                ),
            ],
            self._loads: [
                f'CREATE TABLE {self._loads} ("load" VARCHAR(200) PRIMARY KEY)'
            ],
        }

        def create_missing_tables() -> None:
            for table in filter(self._lacks, statements):
                with self._transaction() as connection:
                    for statement in statements[table]:
                        connection.createStatement().executeUpdate(statement)

        self._with_retries(create_missing_tables)

    def append(self, df: DataFrame, load: str) -> None:
        """Atomically append log rows without their ids, unless `load` is already committed.

        Tasks write to a staging table in parallel. A single transaction then copies the rows and
        records the load, so neither executor loss nor a replayed batch can create duplicates.
        """
        insert_df = df.select(*StructType.fromDDL(LOG_SCHEMA).names[1:])
        insert_df = insert_df.withColumnRenamed("event_time", self.time_column)
        self._with_retries(
            lambda: self._holds(load) or self._stage_and_move(insert_df, load)
        )

    def read(self) -> DataFrame:
        """Read the full table in parallel, partitioned by id range."""
        min_id, max_id = (
            self._number(f'SELECT {agg}("id") FROM {self.table}')
            for agg in ("MIN", "MAX")
        )
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            "id",
            min_id,
            max_id,
            self.connections,
            properties=properties,
        )
        return df.withColumnRenamed(self.time_column, "event_time")

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return self._number(f"SELECT COUNT(*) FROM {self.table}")

    def _column_definitions(self) -> str:
        # Derby measures VARCHAR length in UTF-16 code units, and one character can take two.
        units_per_char, text_type = (
            (2, "VARCHAR(32672)") if self._is_derby else (1, "TEXT")
        )
        columns = {
            "machine_id": f"VARCHAR({MAX_ID_LENGTH * units_per_char}) NOT NULL",
            "rpm": "INTEGER NOT NULL",
            "bearing_temperature": "INTEGER NOT NULL",
            self.time_column: "TIMESTAMP NOT NULL",
            "processed_at": "TIMESTAMP DEFAULT CURRENT_TIMESTAMP",
            "anomaly_level": f"VARCHAR({MAX_LEVEL_LENGTH * units_per_char}) DEFAULT '{NORMAL}'",
            "alert_message": text_type,
        }
        return ", ".join(
            f'"{name}" {definition}' for name, definition in columns.items()
        )

    def _stage_and_move(self, df: DataFrame, load: str) -> None:
        staging = f"{self.table}_{uuid.uuid4().hex[:12]}"
        expected = df.count()
        columns = ", ".join(f'"{name}"' for name in df.columns)
        write_options = {
            "batchsize": str(ROWS_PER_INSERT),
            "numPartitions": str(self.connections),
        }
        self._execute(f"CREATE TABLE {staging} ({self._column_definitions()})")
        try:
            df.write.jdbc(
                self.url, staging, "append", {**write_options, **self.properties}
            )
            with self._transaction() as connection:
                _prepare_statement(
                    connection, f"INSERT INTO {self._loads} VALUES (?)", load
                ).executeUpdate()
                sql = f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging}"
                if (
                    inserted := _prepare_statement(connection, sql).executeLargeUpdate()
                ) != expected:
                    raise StagingError(
                        f"{inserted} rows were staged for a load of {expected}"
                    )
        finally:
            with suppress(
                Py4JJavaError
            ):  # A lost connection must not mask the original error.
                self._execute(f"DROP TABLE {staging}")

    def _with_retries(self, action: Callable[[], object]) -> None:
        for attempt in range(1, self.attempts + 1):
            try:
                action()
                return
            except (Py4JJavaError, PySparkException, StagingError):
                logger.error(
                    "write %d of %d to %s failed", attempt, self.attempts, self.table
                )
                if attempt == self.attempts:
                    raise
                time.sleep(self.first_wait * 2 ** (attempt - 1))

    def _holds(self, load: str) -> bool:
        return (
            self._number(f'SELECT COUNT(*) FROM {self._loads} WHERE "load" = ?', load)
            > 0
        )

    def _lacks(self, table: str) -> bool:
        try:
            self._number(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _NO_SUCH_TABLE:
                return True
            raise
        return False

    def _number(self, sql: str, *params: str) -> int:
        with self._transaction() as connection:
            result_set = _prepare_statement(connection, sql, *params).executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def _execute(self, sql: str) -> None:
        with self._transaction() as connection:
            _prepare_statement(connection, sql).executeUpdate()

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self) -> JavaObject:
        """Connect using Spark's class loader, which includes JARs passed to spark-submit."""
        java = self.spark._jvm.java
        props = java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        return (
            loader.loadClass(self.properties["driver"])
            .newInstance()
            .connect(self.url, props)
        )


def get_jdbc_log_table(spark: SparkSession, folder: str) -> DatabaseLog:
    """Return the log table configured by `spark.rotorwatch.jdbc.{url,table,user,password}`.

    If no URL is set, local mode falls back to an embedded Derby database in `folder`. Only one
    process can open an embedded database, so a cluster must configure an external one.
    """

    def get_conf(name: str) -> str | None:
        return spark.conf.get(SETTING_PREFIX + name, None)

    url = get_conf("url")
    if url is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that all executors reach"
            )
        for key, value in _DERBY_SETTINGS.items():
            spark._jvm.java.lang.System.setProperty(key, value)
        parsed_uri = urlparse(folder)
        storage = "directory" if parsed_uri.scheme in ("", "file") else "memory"
        url = f"jdbc:derby:{storage}:{parsed_uri.path};create=true"
    credentials = {
        name: get_conf(name) for name in ("user", "password") if get_conf(name)
    }
    return DatabaseLog(spark, url, get_conf("table") or "maintenance_logs", credentials)


def _prepare_statement(connection: JavaObject, sql: str, *params: str) -> JavaObject:
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(params, 1):
        statement.setString(index, value)
    return statement
