"""Streaming queries of the live job.

Every query reads the message stream, decodes it with the batch decoder and
writes through ``foreachBatch`` into a :class:`TableStore`. Commits are named
after the query's own id, which its checkpoint keeps, and the micro-batch. A
batch replayed after a failure rewrites the same commit with the same absolute
rows, and a query that starts with a new checkpoint overwrites none of them.

* Totals keep Spark state: an update-mode aggregation with no watermark, so a
  message of any age still updates its total. The state holds one row per
  key, and the ranges of seen seqs if the source may deliver a message twice.
* Each write of totals ranks above all earlier ones of its table, those of batch
  jobs included. A query with a new checkpoint reads the topic from its earliest
  message and so replaces the totals that an earlier one left.
* Per-record outputs (transactions, index, console, quarantine) are
  stateless: versions make the upserts exact whatever the batch split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import money_total
from ledgerline.functions.times import calendar_date, calendar_month, calendar_year
from ledgerline.operators import totals
from ledgerline.operators.latest import latest_transactions
from ledgerline.schemas import CONSOLE_TABLE, DECODED_COLUMNS, REJECTS_TABLE
from ledgerline.sinks.console import print_records
from ledgerline.sinks.jdbc import JdbcTables
from ledgerline.sinks.search_index import deliver, versioned_actions
from ledgerline.sinks.tables import VERSION, TableStore
from ledgerline.sinks.upserts import versioned_transactions
from ledgerline.sources import decode
from ledgerline.streaming.deliveries import first_deliveries


@dataclass
class StreamSettings:
    """How the streaming queries run.

    ``checkpoint_root`` must be on storage every executor and the driver share.
    ``available_now`` processes what is there and stops; otherwise queries run
    on ``processing_time``. ``redelivers`` says whether the source may deliver
    a seq twice, as message files may: the ranges of seen seqs then stay in the
    state. A Kafka source delivers each offset once, so turn it off there.
    ``partitioned`` says whether seqs order the messages of one topic partition
    only, as those of Kafka do: the message time then comes before the seq.
    """

    checkpoint_root: str
    available_now: bool = True
    processing_time: str = "1 second"
    redelivers: bool = True
    partitioned: bool = False
    options: dict[str, str] = field(default_factory=dict)

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{name}"


def commit_name(query: str, query_id: str, batch_id: int) -> str:
    return f"{query}-{query_id}-{batch_id:012d}"


def _start(frame: DataFrame, name: str, settings: StreamSettings, write: Callable[[DataFrame, str], None],
           mode: str) -> StreamingQuery:
    """Run a query that hands each micro-batch to ``write`` with the name of its commit."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The id that the checkpoint keeps: a restarted query has the same one, a new checkpoint another.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        write(batch, commit_name(name, query_id, batch_id))

    writer = (
        frame.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", settings.checkpoint(name))
    )
    for key, value in settings.options.items():
        writer = writer.option(key, value)
    if settings.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.processing_time)
    return writer.start()


def accepted_sales(messages: DataFrame, settings: StreamSettings) -> DataFrame:
    """What totals read of the stream's accepted transactions, each message once.

    ``seq`` orders them by arrival: a number, or a time and a number where the
    topic has several partitions.
    """
    sales = decode.decode_messages(messages, keep=("msg_time",)).select(
        "seq", "status", "msg_time", "transaction_date", "product_category", "total_amount")
    if settings.redelivers:
        sales = first_deliveries(sales)
    seq = F.struct("msg_time", "seq") if settings.partitioned else F.col("seq")
    return sales.where(F.col("status") == decode.ACCEPTED).select(
        seq.alias("seq"), "transaction_date", "product_category", "total_amount")


def start_totals(messages: DataFrame, store: TableStore, table: str, kind: str,
                 settings: StreamSettings, name: str | None = None) -> StreamingQuery:
    """Maintain one kind of total in update mode, upserting absolute totals."""
    return start_all_totals(messages, store, {kind: table}, settings, name or f"{table}_{kind}")


def start_days_as_written(messages: DataFrame, store: TableStore, table: str,
                          settings: StreamSettings, name: str | None = None) -> StreamingQuery:
    """Daily totals as the earlier job wrote them into the stored daily table.

    The state keeps a running total per exact millisecond. Each day touched by
    a batch has its last-arriving row in that batch, the one with the largest
    seq; its day row takes the total of that row's millisecond.
    """
    name = name or f"{table}_as_written"
    txns = accepted_sales(messages, settings)
    per_ms = totals.sales_per_millisecond(txns)

    def write(batch: DataFrame, commit: str) -> None:
        store.replace(table, totals.days_as_written(batch), commit)

    return _start(per_ms, name, settings, write, "update")


@dataclass
class RecordOutputs:
    """Which per-record outputs the stateless query feeds."""

    transactions: str | None = None
    index: bool = False
    console: bool = False
    print_console: bool = True
    rejects: bool = True
    delivery: dict = field(default_factory=dict)


def start_records(messages: DataFrame, store: TableStore, outputs: RecordOutputs, settings: StreamSettings,
                  name: str = "records", tables: TableStore | JdbcTables | None = None) -> StreamingQuery:
    """The stateless branch: quarantine, transactions upsert, index and console.

    Each micro-batch is decoded once and cached while its outputs are written,
    payloads of rejected messages alone; every output is one commit named after
    the batch. The newest messages are found once for the transactions table and
    the index, and the console prints what its table recorded. ``tables`` holds
    the transactions table if it is not in the ``store`` of the other outputs.
    """
    if outputs.rejects:
        store.create(REJECTS_TABLE)
    if outputs.console:
        store.create(CONSOLE_TABLE)
    decoded = decode.decode_messages(messages)
    rejected = F.col("status") == decode.REJECTED
    if outputs.transactions or outputs.index or outputs.console:
        decoded = decoded.withColumn("msg_value", F.when(rejected, F.col("msg_value")))
    else:
        decoded = decoded.where(rejected)

    def write_accepted(copies: DataFrame, commit: str) -> None:
        # Transactions and the index take the newest message of an id, so copies need not be removed first.
        newest = latest_transactions(copies).persist()
        try:
            if outputs.transactions:
                (tables or store).write(outputs.transactions, versioned_transactions(newest), commit)
            if outputs.index:
                deliver(store, versioned_actions(newest), commit, **outputs.delivery)
        finally:
            newest.unpersist()
        if outputs.console:
            accepted = decode.distinct_messages(copies)
            store.write(CONSOLE_TABLE.name, accepted.withColumn(VERSION, F.col("seq")), commit)
            if outputs.print_console:
                print_records(store.changes(CONSOLE_TABLE.name, [commit]).select(*DECODED_COLUMNS))

    def write(batch: DataFrame, commit: str) -> None:
        batch = batch.persist()
        try:
            if outputs.rejects:
                bad = decode.distinct_messages(batch.where(rejected).select("seq", "msg_value", "reason"))
                store.write(REJECTS_TABLE.name, bad.withColumn(VERSION, F.col("seq")), commit)
            write_accepted(batch.where(F.col("status") == decode.ACCEPTED).select(*DECODED_COLUMNS), commit)
        finally:
            batch.unpersist()

    return _start(decoded, name, settings, write, "append")


def _kinds_of(txns: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per transaction and kind of total, with that kind's key columns."""
    date = calendar_date(F.col("transaction_date"))
    keys = {
        "category": (F.lit(None).cast("date"), F.col("product_category"), F.lit(None).cast("int"), F.lit(None).cast("int")),
        "category_day": (date, F.col("product_category"), F.lit(None).cast("int"), F.lit(None).cast("int")),
        "day": (date, F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("int")),
        "month": (F.lit(None).cast("date"), F.lit(None).cast("string"),
                  calendar_year(F.col("transaction_date")), calendar_month(F.col("transaction_date"))),
    }
    entries = [
        F.struct(F.lit(kind).alias("kind"), k_date.alias("k_date"), k_cat.alias("k_category"),
                 k_year.alias("k_year"), k_month.alias("k_month"))
        for kind in kinds
        for k_date, k_cat, k_year, k_month in [keys[kind]]
    ]
    # The micro-batch's time, which Spark logs with its offsets: a batch that runs again has the same.
    arrived = F.current_timestamp().alias("_arrived")
    return txns.select("seq", "transaction_date", "total_amount", arrived, F.inline(F.array(*entries)))


def start_all_totals(messages: DataFrame, store: TableStore | JdbcTables, tables: dict[str, str],
                     settings: StreamSettings, name: str = "totals") -> StreamingQuery:
    """Maintain several kinds of totals in one stateful query.

    ``tables`` maps a kind (``category``, ``category_day``, ``day``,
    ``month``) to its table. Every transaction is decoded and de-duplicated
    once, then emitted once per kind and aggregated by (kind, key): one read
    of the topic and one state for all totals, instead of one per table.

    A category's row carries the date of its first message by arrival: the
    smallest seq of the first micro-batch that had one. Later messages never
    change that date, whatever their seq, so each category keeps one row.
    """
    kinds = list(tables)
    txns = accepted_sales(messages, settings)
    rows = _kinds_of(txns, kinds)
    state = rows.groupBy("kind", "k_date", "k_category", "k_year", "k_month").agg(
        money_total(F.col("total_amount")).alias("total_sales"),
        F.min_by(calendar_date(F.col("transaction_date")), F.struct("_arrived", "seq")).alias("first_date"),
    )

    def write(batch: DataFrame, commit: str) -> None:
        batch = batch.persist()
        try:
            for kind, table in tables.items():
                part = batch.where(F.col("kind") == kind)
                if kind == "category":
                    out = part.select(F.col("first_date").alias("transaction_date"),
                                      F.col("k_category").alias("category"), "total_sales")
                elif kind == "category_day":
                    out = part.select(F.col("k_date").alias("transaction_date"),
                                      F.col("k_category").alias("category"), "total_sales")
                elif kind == "day":
                    out = part.select(F.col("k_date").alias("transaction_date"), "total_sales")
                else:
                    out = part.select(F.col("k_year").alias("year"), F.col("k_month").alias("month"), "total_sales")
                store.replace(table, out, commit)
        finally:
            batch.unpersist()

    return _start(state, name, settings, write, "update")
