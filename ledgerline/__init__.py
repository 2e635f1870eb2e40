"""ledgerline: e-commerce sales transactions on Spark.

Decodes JSON transaction messages, keeps the latest version of each
transaction, maintains sales totals by category, day and month, and writes
them to keyed tables and a search index through idempotent writes. The same
DataFrame functions serve batch backfills and Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle

from ledgerline.schemas import (
    MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
    SALES_PER_CATEGORY_SCHEMA,
    SALES_PER_DAY_SCHEMA,
    SALES_PER_MONTH_SCHEMA,
)

# Functions of this package that run in Python workers (the bulk sender, the
# running-total state function) travel by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "MESSAGE_SCHEMA",
    "TRANSACTION_SCHEMA",
    "SALES_PER_CATEGORY_SCHEMA",
    "SALES_PER_DAY_SCHEMA",
    "SALES_PER_MONTH_SCHEMA",
]
