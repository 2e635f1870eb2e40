"""The tables a job reads from a data folder: ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import (
    SALES_PER_CATEGORY_TABLE,
    SALES_PER_DAY_TABLE,
    SALES_PER_MONTH_TABLE,
    TRANSACTIONS_TABLE,
    TableSpec,
)
from ledgerline.sources.topic import read_messages

MESSAGES = "txn_messages"
INDEX_DELIVERIES = "index_deliveries"
STORED_TRANSACTIONS = "stored_transactions"
PRIOR_SALES_PER_CATEGORY = "prior_sales_per_category"
PRIOR_SALES_PER_DAY = "prior_sales_per_day"
PRIOR_SALES_PER_MONTH = "prior_sales_per_month"

# Which stored dataset holds the current rows of each output table.
STARTING_ROWS = {
    TRANSACTIONS_TABLE.name: STORED_TRANSACTIONS,
    SALES_PER_CATEGORY_TABLE.name: PRIOR_SALES_PER_CATEGORY,
    SALES_PER_DAY_TABLE.name: PRIOR_SALES_PER_DAY,
    SALES_PER_MONTH_TABLE.name: PRIOR_SALES_PER_MONTH,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, MESSAGES))


def stored_table(spark: SparkSession, data_dir: str, name: str, spec: TableSpec) -> DataFrame:
    """A stored dataset with the columns and types of its output table."""
    frame = spark.read.parquet(table_path(data_dir, name))
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_table(spark, data_dir, STORED_TRANSACTIONS, TRANSACTIONS_TABLE)


def starting_rows(data_dir: str) -> dict[str, str]:
    """Output table name to the path of the dataset holding its current rows."""
    return {table: table_path(data_dir, name) for table, name in STARTING_ROWS.items()}
