"""Keyed output tables on Parquet, written through idempotent upserts.

Parquet has no MERGE, so a table is kept as its rows plus a change log:

* ``<root>/<table>/_table.json`` describes the columns and the primary key,
  and may name an existing dataset as the table's starting rows;
* ``<root>/<table>/changes/<commit>/`` holds the rows one write replaced or
  added, each with ``_version``.

Reading takes, per key, the row with the largest ``_version``; starting rows
have the smallest. There are two ways to write absolute rows, and neither reads
the table's rows:

* ``write`` takes the versions from the rows. Transactions have their message's
  seq, so the newest message wins whatever order the commits are written in.
* ``replace`` ranks the whole write above all earlier ones of the table. Totals
  are written this way: the last job to write a key decides it, whether that is
  a batch job, a live job or a live job that started anew.

Repeating a write replaces its own commit, so a replayed batch changes nothing.
The relational counterpart is :mod:`ledgerline.sinks.jdbc`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.latest import latest_per_key
from ledgerline.schemas import OUTPUT_TABLES, TableSpec
from ledgerline.sinks import files

VERSION = "_version"
# Version of a table's starting rows: older than any message.
BASE_VERSION = -(1 << 63)


def _spec_to_json(spec: TableSpec, base: str | None) -> str:
    return json.dumps(
        {
            "name": spec.name,
            "columns": [[f.name, f.dataType.simpleString()] for f in spec.schema.fields],
            "key": spec.key,
            "base": base,
        }
    )


# Column types a keyed table may hold, by their simple names.
_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "decimal(38,9)": T.DecimalType(38, 9),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _spec_from_json(text: str) -> tuple[TableSpec, str | None]:
    meta = json.loads(text)
    schema = T.StructType(
        [T.StructField(name, _TYPES[kind], True) for name, kind in meta["columns"]]
    )
    return TableSpec(meta["name"], schema, meta["key"]), meta.get("base")


class TableStore:
    """A folder of keyed tables; see the module description."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _meta_path(self, name: str) -> str:
        return f"{self._folder(name)}/_table.json"

    def _changes(self, name: str) -> str:
        return f"{self._folder(name)}/changes"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self._meta_path(name))

    def create(self, spec: TableSpec, base: str | None = None) -> bool:
        """Create the table if it is absent; an existing table keeps its rows.

        ``base`` names an existing Parquet dataset that holds the table's
        starting rows. Returns whether the table was created.
        """
        return files.create_text(self.spark, self._meta_path(spec.name), _spec_to_json(spec, base))

    def spec(self, name: str) -> TableSpec:
        return _spec_from_json(files.read_text(self.spark, self._meta_path(name)))[0]

    def _base(self, name: str) -> str | None:
        return _spec_from_json(files.read_text(self.spark, self._meta_path(name)))[1]

    def commits(self, name: str) -> list[str]:
        return files.list_folders(self.spark, self._changes(name))

    def write(self, name: str, rows: DataFrame, commit: str) -> None:
        """Upsert absolute rows (the table's columns plus ``_version``).

        Writing the same commit again replaces it, so a replayed batch is safe.
        Rows must hold one row per key; the table keeps the highest version.
        """
        spec = self.spec(name)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        out = rows.select(*columns, F.col(VERSION).cast("bigint").alias(VERSION))
        out.write.mode("overwrite").parquet(f"{self._changes(name)}/{commit}")

    def replace(self, name: str, rows: DataFrame, commit: str) -> None:
        """Upsert absolute rows above all earlier writes of the table.

        The commit's folder begins with its number, one more than the largest so
        far; the same commit keeps its number when it is written again.
        """
        numbers = {}
        for folder in self.commits(name):
            number, _, writer = folder.partition("-")
            if number.isdigit():
                numbers[writer] = int(number)
        version = numbers.get(commit) or max(numbers.values(), default=0) + 1
        self.write(name, rows.withColumn(VERSION, F.lit(version)), f"{version:012d}-{commit}")

    def _change_schema(self, spec: TableSpec) -> T.StructType:
        return T.StructType(spec.schema.fields + [T.StructField(VERSION, T.LongType(), True)])

    def changes(self, name: str, commits: list[str] | None = None) -> DataFrame:
        """Every row that all commits, or those given, wrote, with its version."""
        schema = self._change_schema(self.spec(name))
        commits = self.commits(name) if commits is None else commits
        if not commits:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._changes(name)}/{c}" for c in commits])

    def read(self, name: str, values: list[str] | None = None) -> DataFrame:
        """The table: per key, the row of the highest version.

        With ``values``, only the key and those columns are read and shuffled.
        """
        spec = self.spec(name)
        base = self._base(name)
        columns = spec.columns if values is None else [c for c in spec.columns if c in {*spec.key, *values}]
        rows = self.changes(name).select(*columns, VERSION)
        if base is not None:
            start = self.spark.read.parquet(base).select(
                *[F.col(c).cast(spec.schema[c].dataType).alias(c) for c in columns],
                F.lit(BASE_VERSION).cast("bigint").alias(VERSION),
            )
            rows = start.unionByName(rows)
        return latest_per_key(rows, spec.key, VERSION).select(*columns)

    def check(self, name: str) -> None:
        """Raise an error if the table's starting rows lack a column or break its key."""
        spec, base = self.spec(name), self._base(name)
        if base is None:
            return
        rows = self.spark.read.parquet(base)
        lacking = [c for c in spec.columns if c not in rows.columns]
        if lacking:
            raise ValueError(f"{base} lacks the columns {lacking} of table {name}")
        without = F.greatest(*[F.col(k).isNull().cast("int") for k in spec.key], F.lit(0))
        broken = rows.groupBy(*spec.key).count().where((F.col("count") > 1) | (without == 1)).first()
        if broken:
            raise ValueError(f"{base} breaks the key {spec.key} of table {name}: {broken}")

    def describe(self, names: list[str] | None = None) -> DataFrame:
        """One row per column: table_name, ordinal, column_name, data_type, key_position.

        Each table is opened and checked first.
        """
        rows = []
        for name in names or [t.name for t in OUTPUT_TABLES]:
            self.check(name)
            key = self.spec(name).key
            for ordinal, field in enumerate(self.read(name).schema.fields, start=1):
                key_position = key.index(field.name) + 1 if field.name in key else None
                rows.append((name, ordinal, field.name, field.dataType.simpleString(), key_position))
        return self.spark.createDataFrame(
            rows,
            "table_name string, ordinal int, column_name string, data_type string, key_position int",
        )


def create_output_tables(store: TableStore, bases: dict[str, str] | None = None) -> dict[str, bool]:
    """Create the four keyed output tables once, before any job writes.

    Tables that exist keep all their rows. ``bases`` maps a table name to the
    dataset holding its current rows. Returns which tables were created now.
    """
    bases = bases or {}
    return {spec.name: store.create(spec, bases.get(spec.name)) for spec in OUTPUT_TABLES}
