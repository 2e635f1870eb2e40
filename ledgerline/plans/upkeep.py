"""Jobs that audit and repair what earlier runs left behind.

Like the other jobs, each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history, upkeep
from ledgerline.plans import inputs
from ledgerline.plans.batch import OFFLINE_DELIVERY, new_commit, open_output_tables
from ledgerline.session import materialize, new_run_folder
from ledgerline.sinks import search_index
from ledgerline.sinks.jdbc import JdbcTables
from ledgerline.sinks.tables import TableStore
from ledgerline.sinks.upserts import sync_tables
from ledgerline.sources import decode


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each transaction, with its range of seqs and its messages."""
    return history.transaction_history(decode.accepted_transactions(inputs.messages(spark, data_dir)))


def restore_sales_totals(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the stored totals from the transactions table.

    For when a restart overwrote totals and the topic no longer holds every
    message. Totals of other keys stay; ``restored`` tells the two apart.
    """
    store = open_output_tables(spark, data_dir, "restore", store)
    commit = new_commit("restore")
    tables = []
    for name, rows in upkeep.totals_of_stored(store.read("transactions")).items():
        store.replace(name, rows, commit)
        keys = rows.select(*store.spec(name).key, F.lit(True).alias("restored"))
        table = store.read(name).join(keys, store.spec(name).key, "left").na.fill(False, ["restored"])
        tables.append(upkeep.with_all_keys(name, table))
    return reduce(DataFrame.union, tables)


def audit_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three stored totals tables with what the messages give; nothing is repaired."""
    stored = {table.name: inputs.stored_table(spark, data_dir, inputs.STARTING_ROWS[table.name], table)
              for table in upkeep.TOTALS_TABLES}
    return upkeep.audit_totals(stored, upkeep.expected_totals(decode.accepted_rows(inputs.messages(spark, data_dir))))


def repair_search_index(spark: SparkSession, data_dir: str, delivery: dict | None = None) -> DataFrame:
    """Send the index every document that it lacks or holds in another version; returns those documents.

    The delivery log tells what the index holds, so nothing is read from the index itself.
    """
    attempts = spark.read.parquet(inputs.table_path(data_dir, inputs.INDEX_DELIVERIES))
    messages = decode.accepted_rows(inputs.messages(spark, data_dir))
    documents = materialize(upkeep.documents_to_repair(messages, attempts))
    store = TableStore(spark, new_run_folder(spark, "repair"))
    search_index.deliver(store, documents, new_commit("repair"), **(delivery or OFFLINE_DELIVERY))
    return documents.drop("_version")


def sync_sales_database(spark: SparkSession, data_dir: str,
                        tables: TableStore | JdbcTables | None = None) -> DataFrame:
    """Bring a database's four tables up to date with the topic; one row per table says what changed.

    ``tables`` is the database (:class:`~ledgerline.sinks.jdbc.JdbcTables`).
    Without one, the stored tables are brought up to date in a folder of this run.
    """
    tables = open_output_tables(spark, data_dir, "database", tables)
    messages = materialize(decode.accepted_transactions(inputs.messages(spark, data_dir)))
    return sync_tables(tables, messages, new_commit("sync"))
