"""Running totals of the stream: one new total after every accepted message.

Spark does not run row windows on streams, so each micro-batch is added up as a
batch. The batch operator splits hot keys, a category with a third of all
messages say, over many tasks, and carries on from the totals that earlier
micro-batches left for their keys in a table of its own. A later micro-batch may
bring smaller seqs, from another topic partition; they are added when they
arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.arrival import number_rows
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.running import key_totals, running_sum
from ledgerline.operators.totals import category_sale, daily_sale, monthly_sale
from ledgerline.schemas import TableSpec
from ledgerline.session import materialize
from ledgerline.sinks.tables import VERSION, TableStore
from ledgerline.streaming.jobs import StreamSettings, _start, accepted_sales

_KINDS = {
    "category": (category_sale, ["category"], ["seq", "transaction_date", "category", "total_sales"]),
    "millisecond": (daily_sale, ["transaction_time"], ["seq", "transaction_time", "transaction_date", "total_sales"]),
    "month": (monthly_sale, ["year", "month"], ["seq", "year", "month", "total_sales"]),
}

_TYPES = {
    "seq": T.LongType(),
    "transaction_date": T.DateType(),
    "transaction_time": T.TimestampType(),
    "category": T.StringType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "total_sales": T.DoubleType(),
}


def running_table(kind: str) -> TableSpec:
    columns = _KINDS[kind][2]
    return TableSpec(f"running_{kind}_totals", T.StructType([T.StructField(c, _TYPES[c], True) for c in columns]), ["seq"])


def carried_table(kind: str) -> TableSpec:
    """What each key's next running total starts from."""
    keys = [T.StructField(c, _TYPES[c], True) for c in _KINDS[kind][1]]
    sums = [T.StructField("exact", T.DecimalType(38, 9), True), T.StructField("rest", T.DoubleType(), True),
            T.StructField("label", T.DateType(), True)]
    return TableSpec(f"running_{kind}_carried", T.StructType(keys + sums), _KINDS[kind][1])


def start_running(messages: DataFrame, store: TableStore, kind: str, settings: StreamSettings,
                  name: str | None = None) -> StreamingQuery:
    """Emit running totals and keep every emitted row in a table keyed by seq."""
    spec, carried = running_table(kind), carried_table(kind)
    store.create(spec)
    store.create(carried)
    project, keys, columns = _KINDS[kind]
    label = "transaction_date" if kind == "category" else None

    def write(batch: DataFrame, commit: str) -> None:
        sales = materialize(project(batch))
        order = "seq"
        if settings.partitioned:
            sales, order = number_rows(sales, ["seq"]), "position"
        # Commits of one query are equal but for the number of the micro-batch at the end.
        query, _, number = commit.rpartition("-")
        earlier = [c for c in store.commits(carried.name) if c.rpartition("-")[0] == query and c < commit]
        before = latest_per_key(store.changes(carried.name, earlier), keys, VERSION) if earlier else None
        after = key_totals(sales, keys, order=order, first_label=label, before=before)
        store.write(carried.name, after.withColumn(VERSION, F.lit(int(number))), commit)
        totals = running_sum(sales, keys, order=order, first_label=label, before=before)
        if settings.partitioned:
            totals = totals.withColumn("seq", F.col("seq.seq"))
        store.replace(spec.name, totals.select(*columns), commit)

    return _start(accepted_sales(messages, settings), name or spec.name, settings, write, "append")
