"""Batch jobs over a data folder holding the topic and the stored tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write
keep their tables in a folder of their own inside the session's shared
checkpoint folder, unless a store is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import money_total
from ledgerline.operators import audits, documents, forecast, latest, running, summaries, totals
from ledgerline.plans import inputs
from ledgerline.schemas import (
    CONSOLE_TABLE,
    DECODED_SCHEMA,
    INDEX_NAME,
    OUTPUT_TABLES,
    REJECTS_TABLE,
    SALES_PER_CATEGORY_TABLE,
    SALES_PER_DAY_TABLE,
    SALES_PER_MONTH_TABLE,
    TRANSACTIONS_TABLE,
)
from ledgerline.session import new_run_folder
from ledgerline.sinks import search_index
from ledgerline.sinks.console import print_records
from ledgerline.sinks.tables import VERSION, TableStore, create_output_tables
from ledgerline.sinks.topic import write_message_folder
from ledgerline.sinks.upserts import transaction_changes
from ledgerline.sources import decode, topic


# Without a search server every document counts as delivered, and the delivery log stands in for the index.
OFFLINE_DELIVERY = {"transport_factory": search_index.AcceptingTransport}


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows, one per seq."""
    return decode.accepted_transactions(inputs.messages(spark, data_dir))


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows with redelivered copies kept, for consumers that fold them."""
    return decode.accepted_rows(inputs.messages(spark, data_dir))


def _store(spark: SparkSession, name: str, store: TableStore | None) -> TableStore:
    return store if store is not None else TableStore(spark, new_run_folder(spark, name))


def new_commit(job: str) -> str:
    """The name of one run's writes, which no other run has."""
    return f"{job}-{uuid.uuid4().hex}"


# --- the topic and decoding ------------------------------------------------


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic from its earliest message, one row per distinct seq."""
    return topic.read_topic(inputs.messages(spark, data_dir))


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted messages, one per seq."""
    return _accepted(spark, data_dir)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected messages with the rule each broke."""
    return decode.rejected_messages(inputs.messages(spark, data_dir))


def decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict decoding: the job fails if any message is rejected."""
    return decode.strict_transactions(inputs.messages(spark, data_dir))


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored transactions as the producer's messages, keyed by id; returns what was written."""
    messages = documents.publish_messages(inputs.stored_transactions(spark, data_dir))
    folder = new_run_folder(spark, "published")
    write_message_folder(messages, folder)
    return spark.read.parquet(folder).select(*messages.columns)


# --- totals -----------------------------------------------------------------


def sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_category(_copies(spark, data_dir), dedupe=True)


def sales_per_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_category_day(_copies(spark, data_dir), dedupe=True)


def sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_day(_copies(spark, data_dir), dedupe=True)


def sales_per_day_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_day_as_written(_copies(spark, data_dir), dedupe=True)


def sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_month(_copies(spark, data_dir), dedupe=True)


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.reconcile_daily_totals(_copies(spark, data_dir), dedupe=True)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.latest_transactions(_copies(spark, data_dir))


def _latest_sales(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("product_category",)) -> DataFrame:
    """Each transaction's latest version, with its date, its amount and only those other ``columns`` that are read."""
    return latest.latest_transactions(_copies(spark, data_dir).select(
        "seq", "transaction_id", "transaction_date", "total_amount", *columns))


def deduplicated_sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales counting each transaction once, at its latest version."""
    return totals.sales_per_day(_latest_sales(spark, data_dir))


def deduplicated_sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_month(_latest_sales(spark, data_dir))


def deduplicated_sales_per_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_category_day(_latest_sales(spark, data_dir))


def running_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_category_totals(_copies(spark, data_dir), dedupe=True)


def running_millisecond_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_millisecond_totals(_copies(spark, data_dir), dedupe=True)


def running_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_monthly_totals(_copies(spark, data_dir), dedupe=True)


# --- search documents -------------------------------------------------------


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A search document per accepted message, with the message's seq."""
    return documents.search_documents(_accepted(spark, data_dir))


def index_transactions(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       delivery: dict | None = None) -> DataFrame:
    """Bulk-index the accepted messages; returns the index's final content.

    ``delivery`` passes transport and flush settings to the bulk sender, for
    example ``{"transport_factory": lambda: HttpTransport(url)}``.
    """
    store = _store(spark, "index", store)
    search_index.index_newest(store, _copies(spark, data_dir), new_commit("batch"), **(delivery or OFFLINE_DELIVERY))
    return search_index.index_content(store)


def reindex_from_store(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       delivery: dict | None = None) -> DataFrame:
    """Rebuild the index from the stored transactions table, a document per row."""
    store = _store(spark, "reindex", store)
    stored = inputs.stored_transactions(spark, data_dir)
    actions = stored.select(
        F.lit(INDEX_NAME).alias("_index"),
        F.col("transaction_id").alias("_id"),
        documents.document_source(stored).alias("source"),
        F.lit(0).cast("bigint").alias("_version"),
    )
    search_index.deliver(store, actions, new_commit("reindex"), **(delivery or OFFLINE_DELIVERY))
    return search_index.index_content(store)


# --- keyed tables -----------------------------------------------------------


def open_output_tables(spark: SparkSession, data_dir: str, name: str,
                       store: TableStore | None = None) -> TableStore:
    """A store whose four output tables start as the stored and prior tables."""
    store = _store(spark, name, store)
    create_output_tables(store, inputs.starting_rows(data_dir))
    return store


def create_sink_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create the four output tables if absent; returns their columns and keys."""
    store = open_output_tables(spark, data_dir, "tables", store)
    create_output_tables(store)
    return store.describe([t.name for t in OUTPUT_TABLES])


def upsert_transactions(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = open_output_tables(spark, data_dir, "transactions", store)
    store.write(TRANSACTIONS_TABLE.name, transaction_changes(_copies(spark, data_dir)), new_commit("batch"))
    return store.read(TRANSACTIONS_TABLE.name)


def _upsert_total(spark: SparkSession, data_dir: str, table: str, compute, store: TableStore | None) -> DataFrame:
    store = open_output_tables(spark, data_dir, table, store)
    store.replace(table, compute(_copies(spark, data_dir), dedupe=True), new_commit("batch"))
    return store.read(table)


def upsert_sales_per_category(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Lifetime category totals keyed by (first-arrival date, category)."""
    return _upsert_total(spark, data_dir, SALES_PER_CATEGORY_TABLE.name, totals.sales_per_category, store)


def upsert_sales_per_category_day(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return _upsert_total(spark, data_dir, SALES_PER_CATEGORY_TABLE.name, totals.sales_per_category_day, store)


def upsert_sales_per_day(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return _upsert_total(spark, data_dir, SALES_PER_DAY_TABLE.name, totals.sales_per_day, store)


def upsert_sales_per_month(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return _upsert_total(spark, data_dir, SALES_PER_MONTH_TABLE.name, totals.sales_per_month, store)


# --- the backfill -----------------------------------------------------------


def output_summary(store: TableStore) -> DataFrame:
    """One row per output: its name, row count and money total."""
    amount = F.get_json_object(F.col("source"), "$.totalAmount").cast("double")
    parts = [
        ("transactions", store.read(TRANSACTIONS_TABLE.name, ["total_amount"]), F.col("total_amount")),
        ("sales_per_category", store.read(SALES_PER_CATEGORY_TABLE.name), F.col("total_sales")),
        ("sales_per_day", store.read(SALES_PER_DAY_TABLE.name), F.col("total_sales")),
        ("sales_per_month", store.read(SALES_PER_MONTH_TABLE.name), F.col("total_sales")),
        ("index", search_index.index_content(store, amount), F.col("source")),
        ("console", store.read(CONSOLE_TABLE.name, ["total_amount"]), F.col("total_amount")),
        ("rejects", store.read(REJECTS_TABLE.name, []), None),
    ]
    frames = []
    for name, frame, money in parts:
        total = money_total(money) if money is not None else F.lit(None).cast("double")
        frames.append(
            frame.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).select(
                F.lit(name).alias("output"), "rows", "total"
            )
        )
    summary = frames[0]
    for frame in frames[1:]:
        summary = summary.unionByName(frame)
    return summary


def backfill(store: TableStore, messages: DataFrame, delivery: dict, print_console: bool = False) -> None:
    """Write every output of the live job from a batch of messages.

    Decoding runs once: the verdict of every distinct message is written,
    partitioned by status, and each output reads only its partition and the
    columns it needs. Payloads are kept for rejected messages alone. All rows
    are absolute, so running the backfill again changes nothing. ``delivery``
    says how documents reach the search index: at least its ``transport_factory``.
    """
    commit = new_commit("backfill")
    for table in (*OUTPUT_TABLES, REJECTS_TABLE, CONSOLE_TABLE):
        store.create(table)
    decoded = decode.decode_messages(messages)
    payload = F.when(F.col("status") == decode.REJECTED, F.col("msg_value"))
    path = f"{store.root}/_decoded/{commit}"
    decode.distinct_messages(decoded.withColumn("msg_value", payload)).write.partitionBy("status").parquet(path)
    verdicts = store.spark.read.schema(decoded.schema).parquet(path)
    accepted = verdicts.where(F.col("status") == decode.ACCEPTED).select(*DECODED_SCHEMA.fieldNames())
    rejected = verdicts.where(F.col("status") == decode.REJECTED).select("seq", "msg_value", "reason")

    store.write(REJECTS_TABLE.name, rejected.withColumn(VERSION, F.col("seq")), commit)
    store.write(CONSOLE_TABLE.name, accepted.withColumn(VERSION, F.col("seq")), commit)
    if print_console:
        print_records(accepted)
    store.write(TRANSACTIONS_TABLE.name, transaction_changes(accepted), commit)
    store.replace(SALES_PER_CATEGORY_TABLE.name, totals.sales_per_category(accepted), commit)
    store.replace(SALES_PER_DAY_TABLE.name, totals.sales_per_day(accepted), commit)
    store.replace(SALES_PER_MONTH_TABLE.name, totals.sales_per_month(accepted), commit)
    # The transactions just written are the newest messages, which the index takes too.
    newest = store.changes(TRANSACTIONS_TABLE.name, [commit]).withColumnRenamed(VERSION, "seq")
    search_index.deliver(store, search_index.versioned_actions(newest), commit, **delivery)


def sales_backfill_job(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       delivery: dict | None = None, print_console: bool = False) -> DataFrame:
    """Run the live job's transformations over all stored messages at once; one row per output."""
    store = open_output_tables(spark, data_dir, "backfill", store)
    backfill(store, inputs.messages(spark, data_dir), delivery or OFFLINE_DELIVERY, print_console)
    return output_summary(store)


# --- audits -------------------------------------------------------------------


def sales_per_currency_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales split by currency, with the messages counted."""
    return audits.sales_per_currency_day(_copies(spark, data_dir), dedupe=True)


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages whose amount differs from price times quantity by more than half a cent."""
    return audits.amount_mismatches(_copies(spark, data_dir), dedupe=True)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date, how late the accepted messages came after their sales."""
    decoded = decode.decode_messages(inputs.messages(spark, data_dir), keep=("msg_time",))
    accepted = decoded.where(F.col("status") == decode.ACCEPTED)
    return audits.late_arrival_profile(accepted, dedupe=True)


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that differ only in case or padding, with their messages and sales."""
    return audits.category_variants(_copies(spark, data_dir), dedupe=True)


# --- summaries ----------------------------------------------------------------


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of each customer in each currency, each transaction counted once."""
    return summaries.customer_summary(_latest_sales(spark, data_dir, ("customer_id", "currency", "product_id")))


def customer_retention(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """How many customers buy again in later months, over the transactions table brought up to date."""
    return summaries.customer_retention(upsert_transactions(spark, data_dir, store))


def monthly_sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by product, category, brand and payment method, each transaction counted once."""
    columns = ("currency", "product_quantity", *summaries.BREAKDOWN_COLUMNS)
    return summaries.monthly_sales_breakdown(_latest_sales(spark, data_dir, columns))


def forecast_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's daily units four weeks ahead, and the same forecast tested on the latest four weeks."""
    return forecast.forecast_category_units(_latest_sales(spark, data_dir, ("product_category", "product_quantity")))


def failed_index_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the search index never accepted, although all retries were made."""
    return summaries.failed_index_deliveries(spark.read.parquet(inputs.table_path(data_dir, inputs.INDEX_DELIVERIES)))
