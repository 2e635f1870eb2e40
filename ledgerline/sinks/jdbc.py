"""Keyed tables in a relational database, upserted over JDBC (PostgreSQL dialect).

Spark's JDBC writer only inserts, so an upsert is two steps: the executors
write the batch's rows to a staging table in parallel (``batchsize`` rows per
round trip, at most ``max_writers`` connections), then one
``INSERT ... ON CONFLICT DO UPDATE`` statement moves them into the table
inside the database. Only the statements pass through the driver, never the
rows. Rows must hold one row per key (apply the latest-row operator first):
PostgreSQL refuses to update one row twice in a statement. Writing absolute
values makes a replayed batch harmless.

The database needs its JDBC driver on the Spark classpath.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TableSpec

# PostgreSQL column types of the Spark types the tables use.
SQL_TYPES = {
    "string": "TEXT",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "boolean": "BOOLEAN",
}


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def create_table_sql(spec: TableSpec, unique: list[str] | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with the primary key, and an optional unique key."""
    columns = [f"{_quote(f.name)} {SQL_TYPES[f.dataType.simpleString()]}" for f in spec.schema.fields]
    columns.append(f"PRIMARY KEY ({', '.join(_quote(k) for k in spec.key)})")
    if unique:
        columns.append(f"UNIQUE ({', '.join(_quote(k) for k in unique)})")
    return f"CREATE TABLE IF NOT EXISTS {_quote(spec.name)} ({', '.join(columns)})"


def upsert_sql(spec: TableSpec, staging: str, conflict: list[str] | None = None) -> str:
    """Move staged rows into the table; a row whose key exists replaces its other columns."""
    keys = conflict or spec.key
    cols = ", ".join(_quote(c) for c in spec.columns)
    casts = ", ".join(
        f"CAST({_quote(f.name)} AS {SQL_TYPES[f.dataType.simpleString()]})" for f in spec.schema.fields
    )
    updates = ", ".join(f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in spec.columns if c not in keys)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return (
        f"INSERT INTO {_quote(spec.name)} ({cols}) SELECT {casts} FROM {_quote(staging)} "
        f"ON CONFLICT ({', '.join(_quote(k) for k in keys)}) {action}"
    )


def staging_name(spec: TableSpec, commit: str) -> str:
    digest = hashlib.sha1(commit.encode("utf-8")).hexdigest()[:12]
    return f"{spec.name}_staging_{digest}"


class JdbcTables:
    """Keyed tables in a database reached over JDBC, written like those of a :class:`TableStore`."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 batch_size: int = 1000, max_writers: int = 8, retries: int = 5, retry_delay: float = 0.2):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.batch_size = batch_size
        self.max_writers = max_writers
        self.retries = retries
        self.retry_delay = retry_delay
        self.specs: dict[str, TableSpec] = {}

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _execute(self, statement: str) -> None:
        connection = self._connect()
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _stage(self, staging: str, rows: DataFrame) -> None:
        options = {**self.properties, "batchsize": str(self.batch_size)}
        rows.repartition(self.max_writers).write.mode("overwrite").jdbc(self.url, _quote(staging), properties=options)

    def _retried(self, step: Callable[[], object]):
        """The result of a step that is tried again after a failure, up to ``retries`` times."""
        for attempt in range(1, self.retries + 1):
            try:
                return step()
            except Exception:
                time.sleep(self.retry_delay * attempt)
        return step()

    def exists(self, name: str) -> bool:
        connection = self._connect()
        try:
            return connection.getMetaData().getTables(None, None, name, None).next()
        finally:
            connection.close()

    def spec(self, name: str) -> TableSpec:
        return self.specs[name]

    def create(self, spec: TableSpec, base: str | None = None) -> bool:
        """Create the table with its primary key if it is absent, with the rows of the dataset ``base``.

        An existing table keeps its rows. Returns whether the table was created.
        """
        self.specs[spec.name] = spec
        if self._retried(lambda: self.exists(spec.name)):
            return False
        self._retried(lambda: self._execute(create_table_sql(spec)))
        if base is not None:
            self.write(spec.name, self.spark.read.parquet(base), "base")
        return True

    def read(self, name: str) -> DataFrame:
        spec = self.spec(name)
        table = self.spark.read.jdbc(self.url, _quote(name), properties=self.properties)
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def write(self, name: str, rows: DataFrame, commit: str) -> None:
        """Upsert absolute rows, one per key; a write that fails is repeated as a whole."""
        spec = self.spec(name)
        staging = staging_name(spec, commit)

        def upsert() -> None:
            self._stage(staging, rows.select(*spec.columns))
            self._execute(upsert_sql(spec, staging))
            self._execute(f"DROP TABLE IF EXISTS {_quote(staging)}")

        self._retried(upsert)

    def replace(self, name: str, rows: DataFrame, commit: str) -> None:
        """The same as ``write``: in a database the last write of a key always counts."""
        self.write(name, rows, commit)
