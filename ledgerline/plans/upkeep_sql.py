"""Reference SQL of the upkeep jobs, for DuckDB over the same tables."""

from __future__ import annotations

from ledgerline.plans.batch_sql import (
    DECODE_TRANSACTIONS_SQL,
    INDEX_TRANSACTIONS_SQL,
    LATEST_TRANSACTIONS_SQL,
    SALES_PER_CATEGORY_SQL,
    SALES_PER_DAY_SQL,
    SALES_PER_MONTH_SQL,
    UPSERT_SALES_PER_CATEGORY_SQL,
    UPSERT_SALES_PER_DAY_SQL,
    UPSERT_SALES_PER_MONTH_SQL,
    UPSERT_TRANSACTIONS_SQL,
)

_VALUES = ("product_id, product_name, product_category, product_price, product_quantity, product_brand, "
           "total_amount, currency, customer_id, transaction_date, payment_method")
# The key columns of all totals tables, filled for each one.
_KEYS = {
    "sales_per_category": "{0}.transaction_date, {0}.category, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month",
    "sales_per_day": "{0}.transaction_date, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month",
    "sales_per_month": "CAST(NULL AS DATE) AS transaction_date, CAST(NULL AS VARCHAR) AS category, {0}.year, {0}.month",
}
_JOIN_KEYS = {"sales_per_category": ["transaction_date", "category"], "sales_per_day": ["transaction_date"],
              "sales_per_month": ["year", "month"]}

TRANSACTION_HISTORY_SQL = f"""
WITH t AS ({DECODE_TRANSACTIONS_SQL}), r AS (
  SELECT *, row({_VALUES}) IS NOT DISTINCT FROM lag(row({_VALUES})) OVER w
            AND lag(seq) OVER w IS NOT NULL AS repeats
  FROM t WINDOW w AS (PARTITION BY transaction_id ORDER BY seq)
), v AS (
  SELECT *, CAST(sum(CASE WHEN repeats THEN 0 ELSE 1 END) OVER (PARTITION BY transaction_id ORDER BY seq) AS INTEGER) AS version
  FROM r
), h AS (
  SELECT transaction_id, version, min(seq) AS from_seq, count(*) AS messages FROM v GROUP BY ALL
)
SELECT h.transaction_id, h.version, from_seq,
  lead(from_seq) OVER (PARTITION BY h.transaction_id ORDER BY h.version) AS to_seq, messages, {_VALUES}
FROM h JOIN v ON v.seq = h.from_seq
"""

# Of each stored transaction with a date: its keys and its amount.
_STORED = """
  SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category,
    CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
    CAST(coalesce(total_amount, 0) AS DECIMAL(38,9)) AS amount
  FROM stored_transactions WHERE transaction_date IS NOT NULL
"""


def _restored(table: str) -> str:
    keys = _JOIN_KEYS[table]
    named = ", ".join(keys)
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    match = " AND ".join(f"n.{k} = p.{k}" for k in keys)
    new = f"SELECT {named}, CAST(sum(amount) AS DOUBLE) AS total_sales FROM ({_STORED}) WHERE {present} GROUP BY {named}"
    return f"""
SELECT '{table}' AS table_name, {_KEYS[table].format('n')}, n.total_sales, true AS restored FROM ({new}) n
UNION ALL
SELECT '{table}' AS table_name, {_KEYS[table].format('p')}, p.total_sales, false AS restored
FROM prior_{table} p WHERE NOT EXISTS (SELECT 1 FROM ({new}) n WHERE {match})
"""


RESTORE_SALES_TOTALS_SQL = "UNION ALL".join(_restored(table) for table in _KEYS)


def _audited(table: str, expected: str) -> str:
    match = " AND ".join(f"e.{k} = p.{k}" for k in _JOIN_KEYS[table])
    keys = {k: f"coalesce(e.{k}, p.{k}) AS {k}" for k in _JOIN_KEYS[table]}
    return f"""
SELECT '{table}' AS table_name, {_KEYS[table].format('x')}, stored_total, expected_total,
  CASE WHEN NOT is_expected THEN 'extra' WHEN stored_total IS NULL THEN 'missing'
       WHEN abs(stored_total - expected_total) < 0.005 THEN 'equal'
       WHEN stored_total < expected_total THEN 'low' ELSE 'high' END AS state
FROM (
  SELECT {', '.join(keys.values())}, p.total_sales AS stored_total, e.total_sales AS expected_total,
         e.{_JOIN_KEYS[table][0]} IS NOT NULL AS is_expected
  FROM prior_{table} p FULL JOIN ({expected}) e ON {match}
) x
"""


AUDIT_STORED_TOTALS_SQL = "UNION ALL".join([
    _audited("sales_per_category", SALES_PER_CATEGORY_SQL), _audited("sales_per_day", SALES_PER_DAY_SQL),
    _audited("sales_per_month", SALES_PER_MONTH_SQL)])

REPAIR_SEARCH_INDEX_SQL = f"""
WITH held AS (
  SELECT document_id, arg_max(seq, log_id) AS seq FROM index_deliveries WHERE status BETWEEN 200 AND 299 GROUP BY document_id
)
SELECT i._index, i._id, i.source, CASE WHEN held.seq IS NULL THEN 'missing' ELSE 'stale' END AS state
FROM ({INDEX_TRANSACTIONS_SQL}) i JOIN ({LATEST_TRANSACTIONS_SQL}) l ON l.transaction_id = i._id
LEFT JOIN held ON held.document_id = i._id WHERE held.seq IS DISTINCT FROM l.seq
"""


def _synced(table: str, new: str, old: str, keys: list[str], values: list[str], texts: list[str],
            after: str, amount: str) -> str:
    match = " AND ".join(f"n.{k} = p.{k}" for k in keys)
    refused = " OR ".join([f"coalesce(length(n.{c}) > 255, false)" for c in texts] or ["false"])
    same = " AND ".join(
        f"n.{c} IS NOT DISTINCT FROM p.{c}" if c != "total_sales"
        else f"(n.{c} IS NOT DISTINCT FROM p.{c} OR coalesce(abs(n.{c} - p.{c}) < 0.005, false))" for c in values)
    return f"""
SELECT '{table}' AS table_name, count(*) FILTER (WHERE state = 'inserted') AS inserted,
  count(*) FILTER (WHERE state = 'updated') AS updated, count(*) FILTER (WHERE state = 'unchanged') AS unchanged,
  count(*) FILTER (WHERE state = 'refused') AS refused,
  (SELECT CAST(sum(CAST({amount} AS DECIMAL(38,9))) AS DOUBLE) FROM ({after}) a
   WHERE NOT ({refused.replace('n.', 'a.')})) AS total
FROM (
  SELECT CASE WHEN {refused} THEN 'refused' WHEN p.{keys[0]} IS NULL THEN 'inserted'
              WHEN {same} THEN 'unchanged' ELSE 'updated' END AS state
  FROM ({new}) n LEFT JOIN {old} p ON {match}
) s
"""


_TEXTS = ["transaction_id", "product_id", "product_name", "product_category", "product_brand", "currency",
          "customer_id", "payment_method"]

# The total after the run leaves out refused rows, which holds where none of them replaces a stored row.
SYNC_SALES_DATABASE_SQL = "UNION ALL".join([
    _synced("transactions", LATEST_TRANSACTIONS_SQL, "stored_transactions", ["transaction_id"], _VALUES.split(", "),
            _TEXTS, UPSERT_TRANSACTIONS_SQL, "total_amount"),
    _synced("sales_per_category", SALES_PER_CATEGORY_SQL, "prior_sales_per_category", ["transaction_date", "category"],
            ["total_sales"], ["category"], UPSERT_SALES_PER_CATEGORY_SQL, "total_sales"),
    _synced("sales_per_day", SALES_PER_DAY_SQL, "prior_sales_per_day", ["transaction_date"], ["total_sales"], [],
            UPSERT_SALES_PER_DAY_SQL, "total_sales"),
    _synced("sales_per_month", SALES_PER_MONTH_SQL, "prior_sales_per_month", ["year", "month"], ["total_sales"], [],
            UPSERT_SALES_PER_MONTH_SQL, "total_sales"),
])

UPKEEP_SQL: dict[str, str] = {
    "transaction_history": TRANSACTION_HISTORY_SQL,
    "restore_sales_totals": RESTORE_SALES_TOTALS_SQL,
    "audit_stored_totals": AUDIT_STORED_TOTALS_SQL,
    "repair_search_index": REPAIR_SEARCH_INDEX_SQL,
    "sync_sales_database": SYNC_SALES_DATABASE_SQL,
}
