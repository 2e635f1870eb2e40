"""Transformations from DataFrame to DataFrame; each serves batch and streaming."""

from ledgerline.operators.arrival import merge_partitions
from ledgerline.operators.documents import publish_messages, search_documents
from ledgerline.operators.history import transaction_history
from ledgerline.operators.latest import latest_per_key, latest_transactions
from ledgerline.operators.running import (
    running_category_totals,
    running_millisecond_totals,
    running_monthly_totals,
    running_sum,
)
from ledgerline.operators.totals import (
    reconcile_daily_totals,
    sales_per_category,
    sales_per_category_day,
    sales_per_day,
    sales_per_day_as_written,
    sales_per_month,
)

__all__ = [
    "merge_partitions",
    "transaction_history",
    "publish_messages",
    "search_documents",
    "latest_per_key",
    "latest_transactions",
    "running_category_totals",
    "running_millisecond_totals",
    "running_monthly_totals",
    "running_sum",
    "reconcile_daily_totals",
    "sales_per_category",
    "sales_per_category_day",
    "sales_per_day",
    "sales_per_day_as_written",
    "sales_per_month",
]
