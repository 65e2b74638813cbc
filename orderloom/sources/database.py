"""JDBC access to the raw table and data marts in a relational database.

Spark tasks commit independently, so a failed or retried write could leave partial or duplicate rows.
Rows are therefore written to a staging table, then moved to the target table in a single transaction.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    make_timestamp,
    substring,
    substring_index,
)

from orderloom.functions.text import has_overlong_text
from orderloom.schema import RAW_COLUMNS, RAW_SCHEMA, TEXT_LIMITS
from orderloom.session import configure, is_local_mode
from orderloom.sources.scratch import new_scratch_path

SETTINGS_PREFIX = "spark.orderloom.database"

_TIME_COLUMNS = ("event_ts", "ingested_at")
_TIME_PARTS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE")
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database with a connection limit. Marts are written to ``schema``, or to the user's default schema."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    schema: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Read ``url``, ``user``, ``password``, ``driver``, ``connections`` and ``schema`` from the Spark config.

        If no URL is set, a local-mode session falls back to an embedded database in its scratch directory.
        """
        return cls(
            configure(spark),
            url=url or _get_setting(spark, "url") or _embedded_url(spark),
            properties={
                name: value
                for name in ("user", "password", "driver")
                if (value := _get_setting(spark, name))
            },
            connections=int(_get_setting(spark, "connections") or cls.connections),
            schema=_get_setting(spark, "schema"),
        )

    @property
    def product(self) -> str:
        """The database type from the JDBC URL, such as ``postgresql`` or ``derby``."""
        return self.url.split(":")[1]

    def reader(self) -> DataFrameReader:
        """Return a configured JDBC reader. The caller sets the table or query."""
        # Derby stores unbounded text as CLOB, which it cannot compare, so disable predicate pushdown there.
        options = {
            "url": self.url,
            "fetchsize": 10_000,
            "pushDownPredicate": self.product != "derby",
        }
        return self.spark.read.format("jdbc").options(**options, **self.properties)

    def has_table(self, table: str) -> bool:
        """Return whether the table can be queried."""
        with self.transaction() as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
            except Py4JJavaError:
                statement.getConnection().rollback()
                return False
            return True

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite the given tables, creating them and the schema if needed.

        All rows are staged first, then a single transaction replaces the contents of every table.
        Readers see the old data until the commit, and after any failure.
        """
        self._create_schema()
        with ExitStack() as stack:
            queries = []
            for name, df in tables.items():
                table, columns = self._qualify(name), ", ".join(
                    f'"{column}"' for column in df.columns
                )
                self._write(df.limit(0), table, "ignore")
                staging = stack.enter_context(self.staged(df, df.count()))
                queries += [
                    f"DELETE FROM {table}",
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
                ]
            with self.transaction() as statement:
                for query in queries:
                    statement.execute(query)

    def read(self, name: str, spread_by: str) -> DataFrame:
        """Read a table in parallel, partitioned by the numeric ``spread_by`` column modulo the connection count."""
        partition_expr = (
            f'ABS(MOD(CAST(COALESCE("{spread_by}", 0) AS BIGINT), {self.connections}))'
        )
        subquery = f'(SELECT stored.*, {partition_expr} AS "_part" FROM {self._qualify(name)} stored) fetched'
        reader = self.reader().options(dbtable=subquery, numPartitions=self.connections)
        return reader.load(
            partitionColumn="_part", lowerBound=0, upperBound=self.connections
        ).drop("_part")

    @contextmanager
    def staged(self, rows: DataFrame, expected_count: int) -> Iterator[str]:
        """Write rows to a new staging table, verify the row count and yield its name. Drop the table on exit."""
        table = f"staged_{uuid.uuid4().hex}"
        try:
            for _ in range(_STAGING_ATTEMPTS):
                # Repartition so the connection limit caps the parallelism of the inserts, not of upstream stages.
                self._write(rows.repartition(self.connections), table, "overwrite")
                # A task retried after committing leaves duplicate rows, so verify the count.
                if self.number(f"SELECT COUNT(*) FROM {table}") == expected_count:
                    yield table
                    return
            raise OSError(
                f"could not stage exactly {expected_count} rows in {_STAGING_ATTEMPTS} attempts"
            )
        finally:
            if self.has_table(table):
                with self.transaction() as statement:
                    statement.execute(f"DROP TABLE {table}")

    def number(self, query: str) -> int:
        """Run a scalar query and return its integer result."""
        with self.transaction() as statement, closing(
            statement.executeQuery(query)
        ) as result:
            result.next()
            return result.getLong(1)

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            if name == "driver":
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                    value
                )
            else:
                properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _qualify(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name

    def _create_schema(self) -> None:
        if not self.schema:
            return
        with self.transaction() as statement:
            # Not every database supports IF NOT EXISTS.
            with closing(
                statement.getConnection().getMetaData().getSchemas()
            ) as schemas:
                while schemas.next():
                    if schemas.getString(1).lower() == self.schema.lower():
                        return
            statement.execute(f"CREATE SCHEMA {self.schema}")

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        rows.write.jdbc(
            self.url, table, mode, {"batchsize": "10000", **self.properties}
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A typed table with the fourteen raw columns and no primary key. ``ingested_at`` defaults to the current time.

    With ``limit_text``, text columns are limited to ``TEXT_LIMITS`` code points, and a longer value fails
    the whole batch. Timestamps are stored as ``TIMESTAMP WITH TIME ZONE`` in PostgreSQL and as a UTC
    ``TIMESTAMP`` elsewhere. JDBC would convert the latter through each machine's local time zone and shift
    the values, so they are transferred as strings and numeric components instead.
    """

    database: Database
    table: str = "raw_orders"
    limit_text: bool = False

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None
    ) -> "DatabaseTable":
        """Read the database settings, ``table`` and ``limitText`` from the Spark config."""
        table = _get_setting(spark, "table") or cls.table
        limit_text = _get_setting(spark, "limitText") == "true"
        return cls(Database.from_settings(spark, url), table, limit_text)

    def fresh(self) -> "DatabaseTable":
        """Return a copy of this table definition with a new, unique table name."""
        return replace(self, table=f"{self.table}_{uuid.uuid4().hex[:12]}")

    def create(self) -> None:
        """Create the table and its batch tracking table if they do not exist."""
        if not self.database.has_table(self.table):
            types = self._types | {
                "ingested_at": f"{self._types['ingested_at']} DEFAULT CURRENT_TIMESTAMP"
            }
            columns = ", ".join(
                f'"{name}" {sql_type}' for name, sql_type in types.items()
            )
            with self.database.transaction() as statement:
                statement.execute(f"CREATE TABLE {self.table} ({columns})")
        if not self.database.has_table(self._batches):
            with self.database.transaction() as statement:
                statement.execute(
                    f"CREATE TABLE {self._batches} (batch_id BIGINT PRIMARY KEY)"
                )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Atomically append raw rows and record the batch ID. Skip empty or already committed batches."""
        count = rows.count()
        if not count or self.database.number(
            f"SELECT COUNT(*) FROM {self._batches} WHERE batch_id = {batch_id:d}"
        ):
            return
        if self.limit_text:
            rows = _enforce_text_limits(rows)
        exprs = {name: f'"{name}"' for name in RAW_COLUMNS}
        if not self._has_zoned_times:
            rows = rows.withColumns(
                {
                    name: date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
                    for name in _TIME_COLUMNS
                }
            )
            exprs |= {
                name: f'TIMESTAMP(CAST("{name}" AS VARCHAR(26)))'
                for name in _TIME_COLUMNS
            }
        columns = ", ".join(f'"{name}"' for name in exprs)
        insert_sql = (
            f"INSERT INTO {self.table} ({columns}) SELECT {', '.join(exprs.values())}"
        )
        with self.database.staged(
            rows.select(*exprs), count
        ) as staging, self.database.transaction() as statement:
            statement.execute(f"INSERT INTO {self._batches} VALUES ({batch_id:d})")
            statement.execute(f"{insert_sql} FROM {staging}")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by the minute of ``ingested_at``."""
        if self._has_zoned_times:
            time_exprs = []
            minute_expr = 'CAST(EXTRACT(MINUTE FROM "ingested_at") AS INTEGER)'
        else:
            time_exprs = [
                f'{part}("{name}") AS "{name}_{part}"'
                for name in _TIME_COLUMNS
                for part in _TIME_PARTS
            ]
            time_exprs += [
                f'CAST("{name}" AS VARCHAR(29)) AS "{name}_text"'
                for name in _TIME_COLUMNS
            ]
            minute_expr = 'MINUTE("ingested_at")'
        columns = ", ".join(["stored.*", *time_exprs, f'{minute_expr} AS "part"'])
        reader = self.database.reader().option(
            "dbtable", f"(SELECT {columns} FROM {self.table} stored) fetched"
        )
        reader = reader.option("numPartitions", self.database.connections)
        df = reader.load(partitionColumn="part", lowerBound=0, upperBound=60)
        if not self._has_zoned_times:
            df = df.withColumns(
                {name: _time_from_parts(name) for name in _TIME_COLUMNS}
            )
        return df.select(
            *(col(column.name).cast(column.dataType) for column in RAW_SCHEMA)
        )

    @property
    def _batches(self) -> str:
        return f"{self.table}_batches"

    @property
    def _has_zoned_times(self) -> bool:
        return self.database.product == "postgresql"

    @property
    def _types(self) -> dict[str, str]:
        text_types = {
            name: self._text_type(limit) for name, limit in TEXT_LIMITS.items()
        }
        time_types = dict.fromkeys(
            _TIME_COLUMNS,
            "TIMESTAMP WITH TIME ZONE" if self._has_zoned_times else "TIMESTAMP",
        )
        return (
            {column.name: column.dataType.simpleString() for column in RAW_SCHEMA}
            | text_types
            | time_types
        )

    def _text_type(self, limit: int) -> str:
        if self.database.product != "derby":
            return f"VARCHAR({limit})" if self.limit_text else "TEXT"
        # Derby measures length in UTF-16 code units, and one code point can take two.
        return f"VARCHAR({2 * limit})" if self.limit_text else "CLOB"


def _enforce_text_limits(rows: DataFrame) -> DataFrame:
    """Truncate trailing spaces beyond the length limits, and raise if any other text exceeds them."""
    if not rows.where(has_overlong_text()).isEmpty():
        raise ValueError("the batch has text that is too long for the table")
    return rows.withColumns(
        {name: substring(name, 1, limit) for name, limit in TEXT_LIMITS.items()}
    )


def _time_from_parts(name: str) -> Column:
    seconds = substring_index(f"{name}_text", ":", -1).cast("decimal(8,6)")
    return make_timestamp(*(col(f"{name}_{part}") for part in _TIME_PARTS), seconds)


def _get_setting(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)


def _embedded_url(spark: SparkSession) -> str:
    scratch_uri = urlsplit(new_scratch_path(spark, "database"))
    if not is_local_mode(spark) or scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}.url: only its own process can see an embedded database"
        )
    return f"jdbc:derby:{scratch_uri.path};create=true"
