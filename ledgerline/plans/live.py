"""The live sales job and its streaming branches, replayed from stored messages.

``live_sales_job`` is the entry point of the live job: one start creates the
four tables, then runs two queries together: one stateful query keeps the
category, daily and monthly totals, one stateless query feeds the
transactions table, the index, the console and the quarantine.

The ``stream_*`` jobs each run one branch. Every job here replays the stored
topic through its streaming queries: the topic is landed as message files in
seq order, half of them are delivered, the queries run to the end of what
is there and stop, the rest is delivered, and the queries resume from their
checkpoints. Each returns the branch's final output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import inputs
from ledgerline.plans.batch import OFFLINE_DELIVERY, output_summary
from ledgerline.schemas import (
    CONSOLE_TABLE,
    REJECTS_TABLE,
    SALES_PER_CATEGORY_TABLE,
    SALES_PER_DAY_TABLE,
    SALES_PER_MONTH_TABLE,
    TRANSACTIONS_TABLE,
)
from ledgerline.session import new_run_folder
from ledgerline.sinks import search_index
from ledgerline.sinks.jdbc import JdbcTables
from ledgerline.sinks.tables import TableStore, create_output_tables
from ledgerline.sources.topic import land_topic, read_message_stream
from ledgerline.streaming.jobs import (
    RecordOutputs,
    StreamSettings,
    start_all_totals,
    start_days_as_written,
    start_records,
    start_totals,
)
from ledgerline.streaming.running import running_table, start_running

REPLAY_SLICES = 4


class Replay:
    """A run folder holding landed message files, checkpoints and tables."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, slices: int = REPLAY_SLICES,
                 settings: StreamSettings | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_run_folder(spark, name)
        self.landing = f"{self.root}/landing"
        self.slices = slices
        self.settings = settings or StreamSettings(checkpoint_root=f"{self.root}/checkpoints")
        self.store = TableStore(spark, f"{self.root}/tables")

    def messages(self) -> DataFrame:
        """The landed messages. They lie in about as many files as they had tasks, so each query reads them in place."""
        return read_message_stream(self.spark, self.landing)

    def run(self, start: Callable[[DataFrame], list]) -> None:
        """Deliver the topic in two parts, running the queries after each."""
        stored = inputs.messages(self.spark, self.data_dir)
        half = self.slices // 2
        for part in (list(range(half)), list(range(half, self.slices))):
            land_topic(stored, self.landing, self.slices, only=part)
            for query in start(self.messages()):
                query.awaitTermination()


def _with_tables(replay: Replay) -> TableStore:
    create_output_tables(replay.store, inputs.starting_rows(replay.data_dir))
    return replay.store


def _quarantine(messages: DataFrame, replay: Replay):
    return start_records(messages, replay.store, RecordOutputs(rejects=True), replay.settings, name="quarantine")


def _totals_job(spark: SparkSession, data_dir: str, name: str, table: str, kind: str) -> DataFrame:
    replay = Replay(spark, data_dir, name)
    store = _with_tables(replay)
    replay.run(lambda m: [start_totals(m, store, table, kind, replay.settings), _quarantine(m, replay)])
    return store.read(table)


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime sales per category, each keyed by its first-arrival date."""
    return _totals_job(spark, data_dir, "stream_category_totals", SALES_PER_CATEGORY_TABLE.name, "category")


def stream_category_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals_job(spark, data_dir, "stream_category_day_totals", SALES_PER_CATEGORY_TABLE.name, "category_day")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals_job(spark, data_dir, "stream_daily_totals", SALES_PER_DAY_TABLE.name, "day")


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals_job(spark, data_dir, "stream_monthly_totals", SALES_PER_MONTH_TABLE.name, "month")


def stream_daily_totals_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals as the earlier job wrote them (each day keeps its last-arriving millisecond), over the stored daily table."""
    replay = Replay(spark, data_dir, "stream_daily_totals_as_written")
    store = _with_tables(replay)
    table = SALES_PER_DAY_TABLE.name
    replay.run(lambda m: [start_days_as_written(m, store, table, replay.settings), _quarantine(m, replay)])
    return store.read(table)


def stream_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    replay = Replay(spark, data_dir, "stream_transactions_upsert")
    store = _with_tables(replay)
    outputs = RecordOutputs(transactions=TRANSACTIONS_TABLE.name, rejects=True)
    replay.run(lambda m: [start_records(m, store, outputs, replay.settings)])
    return store.read(TRANSACTIONS_TABLE.name)


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    replay = Replay(spark, data_dir, "stream_search_index")
    outputs = RecordOutputs(index=True, rejects=True, delivery=OFFLINE_DELIVERY)
    replay.run(lambda m: [start_records(m, replay.store, outputs, replay.settings)])
    return search_index.index_content(replay.store)


def stream_console_echo(spark: SparkSession, data_dir: str, print_console: bool = True) -> DataFrame:
    """Print every accepted record; returns the records printed, each seq once."""
    replay = Replay(spark, data_dir, "stream_console_echo")
    outputs = RecordOutputs(console=True, print_console=print_console, rejects=True)
    replay.run(lambda m: [start_records(m, replay.store, outputs, replay.settings)])
    return replay.store.read(CONSOLE_TABLE.name)


def stream_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    replay = Replay(spark, data_dir, "stream_decode_quarantine")
    replay.run(lambda m: [_quarantine(m, replay)])
    return replay.store.read(REJECTS_TABLE.name)


def _running_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    replay = Replay(spark, data_dir, f"stream_running_{kind}_totals")
    replay.run(lambda m: [start_running(m, replay.store, kind, replay.settings), _quarantine(m, replay)])
    return replay.store.read(running_table(kind).name)


def stream_running_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running_job(spark, data_dir, "category")


def stream_running_millisecond_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running_job(spark, data_dir, "millisecond")


def stream_running_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running_job(spark, data_dir, "month")


def start_live_job(messages: DataFrame, store: TableStore, settings: StreamSettings,
                   delivery: dict, print_console: bool = True, tables: TableStore | JdbcTables | None = None) -> list:
    """Start every branch of the live job over one message stream.

    The four output tables must exist (see :func:`create_output_tables`)
    before this is called. ``delivery`` says how documents reach the search
    index: at least its ``transport_factory``. ``tables`` is the database of the
    four tables if they are not in ``store``, which keeps the quarantine, the
    console's records and the delivery log. Returns the running queries.
    """
    outputs = RecordOutputs(
        transactions=TRANSACTIONS_TABLE.name,
        index=True,
        console=True,
        print_console=print_console,
        rejects=True,
        delivery=delivery,
    )
    names = {
        "category": SALES_PER_CATEGORY_TABLE.name,
        "day": SALES_PER_DAY_TABLE.name,
        "month": SALES_PER_MONTH_TABLE.name,
    }
    return [
        start_all_totals(messages, tables or store, names, settings),
        start_records(messages, store, outputs, settings, tables=tables),
    ]


def live_sales_job(spark: SparkSession, data_dir: str, print_console: bool = True) -> DataFrame:
    """Run the live job over the stored topic, with a restart half-way.

    Returns one row per output: its name, row count and money total.
    """
    replay = Replay(spark, data_dir, "live_sales_job")
    store = _with_tables(replay)
    store.create(REJECTS_TABLE)
    store.create(CONSOLE_TABLE)
    replay.run(lambda m: start_live_job(
        m, store, replay.settings, OFFLINE_DELIVERY, print_console))
    return output_summary(store)
