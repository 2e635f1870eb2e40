"""Reference SQL of the batch jobs, for DuckDB over the same tables.

Each constant states what one job returns, written independently of the
Spark code: decoding uses DuckDB's JSON functions, totals plain GROUP BY,
running totals plain window sums. Tests run them over views named after the
tables (``txn_messages``, ``stored_transactions``, ``prior_sales_per_day``,
...) and compare with the jobs. Money is added as ``DECIMAL(38,9)``, as the
jobs do, so sums do not depend on row order.
"""

from __future__ import annotations

_FIELDS = [
    "transactionId", "productId", "productName", "productCategory", "productPrice",
    "productQuantity", "productBrand", "totalAmount", "currency", "customerId",
    "transactionDate", "paymentMethod",
]
_KNOWN = ", ".join(f"'{f}'" for f in _FIELDS)
_NUMBER = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
# DuckDB reads a time without an offset in the session's zone, which is UTC.
_ISO = r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?)?"
_MILLIS = r"-?\d{1,16}"


def _text(field: str) -> str:
    return f"CASE WHEN jt = 'OBJECT' THEN json_extract_string(v, '$.{field}') END"


def _kind(field: str) -> str:
    return f"CASE WHEN jt = 'OBJECT' THEN json_type(v, '$.{field}') END"


# Every distinct message with its verdict, reason and typed columns.
DECODED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT DISTINCT seq, msg_value FROM txn_messages
), j AS (
  SELECT seq, msg_value AS v,
    CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN json_type(msg_value) END AS jt
  FROM m
), f AS (
  SELECT seq, v, jt,
    CASE WHEN jt = 'OBJECT' THEN json_keys(v) END AS keys,
    {_text('transactionId')} AS transaction_id,
    {_text('productId')} AS product_id,
    {_text('productName')} AS product_name,
    {_text('productCategory')} AS product_category,
    {_text('productPrice')} AS price_text,
    {_text('productQuantity')} AS quantity_text,
    {_text('productBrand')} AS product_brand,
    {_text('totalAmount')} AS amount_text,
    {_text('currency')} AS currency,
    {_text('customerId')} AS customer_id,
    trim({_text('transactionDate')}) AS date_text,
    {_text('paymentMethod')} AS payment_method,
    {_kind('transactionId')} AS id_kind,
    {_kind('productCategory')} AS category_kind,
    {_kind('transactionDate')} AS date_kind
  FROM j
), g AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(date_text, '{_MILLIS}')
           AND abs(CAST(date_text AS BIGINT)) <= 253402300799999
        THEN make_timestamp(CAST(date_text AS BIGINT) * 1000)
      WHEN regexp_full_match(date_text, '{_ISO}')
        THEN make_timestamp(
          epoch_us(try_cast(date_text AS TIMESTAMPTZ))
          - ((epoch_us(try_cast(date_text AS TIMESTAMPTZ)) % 1000) + 1000) % 1000)
    END AS ts,
    list_filter(keys, lambda k: NOT list_contains([{_KNOWN}], k)) AS unknown
  FROM f
), r AS (
  SELECT *,
    CASE
      WHEN v IS NULL THEN 'null payload'
      WHEN trim(v) = '' THEN 'empty payload'
      WHEN jt IS NULL THEN 'invalid JSON'
      WHEN jt = 'ARRAY' THEN 'not a JSON object: top-level array'
      WHEN jt <> 'OBJECT' THEN 'not a JSON object'
      WHEN len(unknown) > 0 THEN 'unknown field: ' || array_to_string(unknown, ', ')
      WHEN transaction_id IS NULL THEN 'missing transactionId'
      WHEN product_category IS NULL THEN 'missing productCategory'
      WHEN date_text IS NULL THEN 'missing transactionDate'
      WHEN ts IS NULL THEN 'unparseable transactionDate'
      WHEN price_text IS NOT NULL AND NOT regexp_full_match(price_text, '{_NUMBER}') THEN 'non-numeric productPrice'
      WHEN quantity_text IS NOT NULL AND NOT regexp_full_match(quantity_text, '{_NUMBER}') THEN 'non-numeric productQuantity'
      WHEN amount_text IS NOT NULL AND NOT regexp_full_match(amount_text, '{_NUMBER}') THEN 'non-numeric totalAmount'
      WHEN quantity_text IS NOT NULL
           AND TRY_CAST(trunc(CAST(trim(quantity_text) AS DOUBLE)) AS INTEGER) IS NULL
        THEN 'productQuantity out of range'
    END AS reason
  FROM g
)
SELECT seq, v AS msg_value,
  CASE WHEN jt = 'NULL' THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN jt = 'NULL' THEN NULL ELSE reason END AS reason,
  transaction_id, product_id, product_name, product_category,
  CASE WHEN reason IS NULL AND jt = 'OBJECT' THEN coalesce(CAST(trim(price_text) AS DOUBLE), 0.0) END AS product_price,
  CASE WHEN reason IS NULL AND jt = 'OBJECT'
    THEN coalesce(CAST(trunc(CAST(trim(quantity_text) AS DOUBLE)) AS INTEGER), 0) END AS product_quantity,
  product_brand,
  CASE WHEN reason IS NULL AND jt = 'OBJECT' THEN coalesce(CAST(trim(amount_text) AS DOUBLE), 0.0) END AS total_amount,
  currency, customer_id, ts AS transaction_date, payment_method
FROM r
"""

_COLUMNS = (
    "seq, transaction_id, product_id, product_name, product_category, product_price, "
    "product_quantity, product_brand, total_amount, currency, customer_id, transaction_date, "
    "payment_method"
)
_TABLE_COLUMNS = _COLUMNS.replace("seq, ", "", 1)

DECODE_TRANSACTIONS_SQL = f"""
SELECT {_COLUMNS} FROM ({DECODED_MESSAGES_SQL}) d WHERE status = 'accepted'
"""

DECODE_REJECTS_SQL = f"""
SELECT seq, msg_value, reason FROM ({DECODED_MESSAGES_SQL}) d WHERE status = 'rejected'
"""

READ_TOPIC_SQL = """
SELECT DISTINCT seq, msg_key, msg_value, msg_time FROM txn_messages
"""


def _with_accepted(body: str) -> str:
    return f"WITH t AS ({DECODE_TRANSACTIONS_SQL})\n{body}"


_MONEY = "CAST(SUM(CAST({} AS DECIMAL(38,9))) AS DOUBLE)"

SALES_PER_CATEGORY_SQL = _with_accepted(f"""
SELECT arg_min(CAST(transaction_date AS DATE), seq) AS transaction_date,
       product_category AS category,
       {_MONEY.format('total_amount')} AS total_sales
FROM t GROUP BY product_category
""")

SALES_PER_CATEGORY_DAY_SQL = _with_accepted(f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category,
       {_MONEY.format('total_amount')} AS total_sales
FROM t GROUP BY 1, 2
""")

SALES_PER_DAY_SQL = _with_accepted(f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, {_MONEY.format('total_amount')} AS total_sales
FROM t GROUP BY 1
""")

SALES_PER_MONTH_SQL = _with_accepted(f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       {_MONEY.format('total_amount')} AS total_sales
FROM t GROUP BY 1, 2
""")

SALES_PER_DAY_AS_WRITTEN_SQL = _with_accepted("""
, ms AS (
  SELECT transaction_date AS instant, SUM(CAST(total_amount AS DECIMAL(38,9))) AS total, max(seq) AS last_seq
  FROM t GROUP BY transaction_date
)
SELECT CAST(instant AS DATE) AS transaction_date, CAST(arg_max(total, last_seq) AS DOUBLE) AS total_sales
FROM ms GROUP BY 1
""")

RECONCILE_DAILY_TOTALS_SQL = _with_accepted(f"""
, d AS (
  SELECT CAST(transaction_date AS DATE) AS transaction_date, {_MONEY.format('total_amount')} AS total_sales
  FROM t GROUP BY 1
), ms AS (
  SELECT transaction_date AS instant, SUM(CAST(total_amount AS DECIMAL(38,9))) AS total, max(seq) AS last_seq
  FROM t GROUP BY transaction_date
), w AS (
  SELECT CAST(instant AS DATE) AS transaction_date, CAST(arg_max(total, last_seq) AS DOUBLE) AS total_as_written
  FROM ms GROUP BY 1
)
SELECT d.transaction_date, d.total_sales, w.total_as_written,
       abs(d.total_sales - w.total_as_written) < 0.005 AS agrees
FROM d JOIN w USING (transaction_date)
""")

LATEST_TRANSACTIONS_SQL = _with_accepted(f"""
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) AS rn FROM t
) x WHERE rn = 1
""")

_LATEST = f"""
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) AS rn FROM t
  ) x WHERE rn = 1
)"""

DEDUPLICATED_SALES_PER_DAY_SQL = _with_accepted(_LATEST + f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, {_MONEY.format('total_amount')} AS total_sales
FROM latest GROUP BY 1
""")

DEDUPLICATED_SALES_PER_MONTH_SQL = _with_accepted(_LATEST + f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       {_MONEY.format('total_amount')} AS total_sales
FROM latest GROUP BY 1, 2
""")

DEDUPLICATED_SALES_PER_CATEGORY_DAY_SQL = _with_accepted(_LATEST + f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category,
       {_MONEY.format('total_amount')} AS total_sales
FROM latest GROUP BY 1, 2
""")

_RUNNING = "CAST(SUM(CAST(total_amount AS DECIMAL(38,9))) OVER (PARTITION BY {} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)"

RUNNING_CATEGORY_TOTALS_SQL = _with_accepted(f"""
SELECT seq,
  CAST(first_value(transaction_date) OVER (PARTITION BY product_category ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DATE) AS transaction_date,
  product_category AS category,
  {_RUNNING.format('product_category')} AS total_sales
FROM t
""")

RUNNING_MILLISECOND_TOTALS_SQL = _with_accepted(f"""
SELECT seq, transaction_date AS transaction_time, CAST(transaction_date AS DATE) AS transaction_date,
  {_RUNNING.format('transaction_date')} AS total_sales
FROM t
""")

RUNNING_MONTHLY_TOTALS_SQL = _with_accepted(f"""
SELECT seq, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
  {_RUNNING.format('year(transaction_date), month(transaction_date)')} AS total_sales
FROM t
""")


def _document(alias: str = "") -> str:
    p = alias
    return (
        f"json_object('transactionId', {p}transaction_id, 'productId', {p}product_id, "
        f"'productName', {p}product_name, 'productCategory', {p}product_category, "
        f"'productPrice', {p}product_price, 'productQuantity', {p}product_quantity, "
        f"'productBrand', {p}product_brand, 'totalAmount', {p}total_amount, "
        f"'currency', {p}currency, 'customerId', {p}customer_id, "
        f"'transactionDate', epoch_ms({p}transaction_date), 'paymentMethod', {p}payment_method)"
    )


SEARCH_DOCUMENTS_SQL = _with_accepted(f"""
SELECT seq, transaction_id AS _id, {_document()} AS source FROM t WHERE transaction_id IS NOT NULL
""")

INDEX_TRANSACTIONS_SQL = _with_accepted(_LATEST + f"""
SELECT 'transactions' AS _index, transaction_id AS _id, {_document()} AS source FROM latest
""")

REINDEX_FROM_STORE_SQL = f"""
SELECT 'transactions' AS _index, transaction_id AS _id, {_document()} AS source FROM stored_transactions
"""

CREATE_SINK_TABLES_SQL = """
SELECT * FROM (VALUES
  ('transactions', 1, 'transaction_id', 'string', 1),
  ('transactions', 2, 'product_id', 'string', NULL),
  ('transactions', 3, 'product_name', 'string', NULL),
  ('transactions', 4, 'product_category', 'string', NULL),
  ('transactions', 5, 'product_price', 'double', NULL),
  ('transactions', 6, 'product_quantity', 'int', NULL),
  ('transactions', 7, 'product_brand', 'string', NULL),
  ('transactions', 8, 'total_amount', 'double', NULL),
  ('transactions', 9, 'currency', 'string', NULL),
  ('transactions', 10, 'customer_id', 'string', NULL),
  ('transactions', 11, 'transaction_date', 'timestamp', NULL),
  ('transactions', 12, 'payment_method', 'string', NULL),
  ('sales_per_category', 1, 'transaction_date', 'date', 1),
  ('sales_per_category', 2, 'category', 'string', 2),
  ('sales_per_category', 3, 'total_sales', 'double', NULL),
  ('sales_per_day', 1, 'transaction_date', 'date', 1),
  ('sales_per_day', 2, 'total_sales', 'double', NULL),
  ('sales_per_month', 1, 'year', 'int', 1),
  ('sales_per_month', 2, 'month', 'int', 2),
  ('sales_per_month', 3, 'total_sales', 'double', NULL)
) AS c(table_name, ordinal, column_name, data_type, key_position)
"""

UPSERT_TRANSACTIONS_SQL = _with_accepted(_LATEST + f"""
SELECT {_TABLE_COLUMNS} FROM latest
UNION ALL
SELECT {_TABLE_COLUMNS.replace('transaction_date', 'CAST(transaction_date AS TIMESTAMP) AS transaction_date')}
FROM stored_transactions s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.transaction_id = s.transaction_id)
""")


def _upsert(new_sql_body: str, prior: str, keys: list[str], columns: str) -> str:
    match = " AND ".join(f"n.{k} = p.{k}" for k in keys)
    return _with_accepted(f"""
, n AS ({new_sql_body})
SELECT {columns} FROM n
UNION ALL
SELECT {columns} FROM {prior} p WHERE NOT EXISTS (SELECT 1 FROM n WHERE {match})
""")


def _strip(sql: str) -> str:
    prefix = f"WITH t AS ({DECODE_TRANSACTIONS_SQL})\n"
    return sql[len(prefix):]


UPSERT_SALES_PER_CATEGORY_SQL = _upsert(
    _strip(SALES_PER_CATEGORY_SQL), "prior_sales_per_category", ["transaction_date", "category"],
    "transaction_date, category, total_sales",
)
UPSERT_SALES_PER_CATEGORY_DAY_SQL = _upsert(
    _strip(SALES_PER_CATEGORY_DAY_SQL), "prior_sales_per_category", ["transaction_date", "category"],
    "transaction_date, category, total_sales",
)
UPSERT_SALES_PER_DAY_SQL = _upsert(
    _strip(SALES_PER_DAY_SQL), "prior_sales_per_day", ["transaction_date"], "transaction_date, total_sales",
)
UPSERT_SALES_PER_MONTH_SQL = _upsert(
    _strip(SALES_PER_MONTH_SQL), "prior_sales_per_month", ["year", "month"], "year, month, total_sales",
)


def _summary(name: str, sql: str, money: str | None) -> str:
    total = _MONEY.format(money) if money else "CAST(NULL AS DOUBLE)"
    return f"SELECT '{name}' AS output, CAST(count(*) AS BIGINT) AS rows, {total} AS total FROM ({sql}) x"


SALES_BACKFILL_JOB_SQL = "\nUNION ALL\n".join(
    [
        _summary("transactions", UPSERT_TRANSACTIONS_SQL, "total_amount"),
        _summary("sales_per_category", UPSERT_SALES_PER_CATEGORY_SQL, "total_sales"),
        _summary("sales_per_day", UPSERT_SALES_PER_DAY_SQL, "total_sales"),
        _summary("sales_per_month", UPSERT_SALES_PER_MONTH_SQL, "total_sales"),
        _summary("index", LATEST_TRANSACTIONS_SQL, "total_amount"),
        _summary("console", DECODE_TRANSACTIONS_SQL, "total_amount"),
        _summary("rejects", DECODE_REJECTS_SQL, None),
    ]
)

SALES_PER_CURRENCY_DAY_SQL = _with_accepted(f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, currency,
       {_MONEY.format('total_amount')} AS total_sales, count(*) AS messages
FROM t GROUP BY 1, 2
""")

AMOUNT_MISMATCHES_SQL = _with_accepted("""
SELECT seq, transaction_id, product_price, product_quantity, total_amount,
       CAST(CAST(product_price AS DECIMAL(38,9)) * CAST(product_quantity AS DECIMAL(38,9)) AS DOUBLE) AS expected_amount,
       CAST(CAST(total_amount AS DECIMAL(38,9))
            - CAST(product_price AS DECIMAL(38,9)) * CAST(product_quantity AS DECIMAL(38,9)) AS DOUBLE) AS difference
FROM t
WHERE abs(CAST(total_amount AS DECIMAL(38,9))
          - CAST(product_price AS DECIMAL(38,9)) * CAST(product_quantity AS DECIMAL(38,9))) > 0.005
""")

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH a AS (
  SELECT d.seq, d.total_amount, d.transaction_date, m.msg_time
  FROM ({DECODED_MESSAGES_SQL}) d
  JOIN (SELECT DISTINCT seq, msg_time FROM txn_messages) m USING (seq)
  WHERE d.status = 'accepted'
), l AS (
  SELECT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
         (epoch_ms(msg_time) - epoch_ms(transaction_date)) / 1000.0 AS late, total_amount
  FROM a
)
SELECT arrival_date,
  CASE WHEN late < 0 THEN 'ahead of arrival'
       WHEN late < 3600 THEN 'within an hour'
       WHEN late < 86400 THEN 'within a day'
       WHEN late < 2592000 THEN 'within 30 days'
       ELSE 'later' END AS lateness,
  count(*) AS messages,
  {_MONEY.format('total_amount')} AS total_sales
FROM l GROUP BY 1, 2
"""

CATEGORY_VARIANTS_SQL = _with_accepted(f"""
, c AS (
  SELECT product_category, count(*) AS messages, {_MONEY.format('total_amount')} AS total_sales,
         lower(trim(product_category)) AS normalized_category
  FROM t GROUP BY product_category
), s AS (
  SELECT normalized_category FROM c GROUP BY 1 HAVING count(*) > 1
)
SELECT c.normalized_category, c.product_category AS category, c.messages, c.total_sales
FROM c JOIN s USING (normalized_category)
""")

CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM ({UPSERT_TRANSACTIONS_SQL}) WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT cohort, month, cohort_size, count(DISTINCT customer_id) AS customers, count(*) AS transactions
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""

ORACLE_SQL: dict[str, str] = {
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "category_variants": CATEGORY_VARIANTS_SQL,
    "sales_per_currency_day": SALES_PER_CURRENCY_DAY_SQL,
    "amount_mismatches": AMOUNT_MISMATCHES_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "read_topic": READ_TOPIC_SQL,
    "decode_transactions": DECODE_TRANSACTIONS_SQL,
    "decode_rejects": DECODE_REJECTS_SQL,
    "search_documents": SEARCH_DOCUMENTS_SQL,
    "index_transactions": INDEX_TRANSACTIONS_SQL,
    "reindex_from_store": REINDEX_FROM_STORE_SQL,
    "create_sink_tables": CREATE_SINK_TABLES_SQL,
    "upsert_transactions": UPSERT_TRANSACTIONS_SQL,
    "upsert_sales_per_category": UPSERT_SALES_PER_CATEGORY_SQL,
    "upsert_sales_per_category_day": UPSERT_SALES_PER_CATEGORY_DAY_SQL,
    "upsert_sales_per_day": UPSERT_SALES_PER_DAY_SQL,
    "upsert_sales_per_month": UPSERT_SALES_PER_MONTH_SQL,
    "sales_per_category": SALES_PER_CATEGORY_SQL,
    "sales_per_category_day": SALES_PER_CATEGORY_DAY_SQL,
    "sales_per_day": SALES_PER_DAY_SQL,
    "sales_per_day_as_written": SALES_PER_DAY_AS_WRITTEN_SQL,
    "sales_per_month": SALES_PER_MONTH_SQL,
    "latest_transactions": LATEST_TRANSACTIONS_SQL,
    "deduplicated_sales_per_day": DEDUPLICATED_SALES_PER_DAY_SQL,
    "deduplicated_sales_per_month": DEDUPLICATED_SALES_PER_MONTH_SQL,
    "deduplicated_sales_per_category_day": DEDUPLICATED_SALES_PER_CATEGORY_DAY_SQL,
    "running_category_totals": RUNNING_CATEGORY_TOTALS_SQL,
    "running_millisecond_totals": RUNNING_MILLISECOND_TOTALS_SQL,
    "running_monthly_totals": RUNNING_MONTHLY_TOTALS_SQL,
    "reconcile_daily_totals": RECONCILE_DAILY_TOTALS_SQL,
    "sales_backfill_job": SALES_BACKFILL_JOB_SQL,
}

# The stored daily table with each date's as-written total replacing or adding its row.
UPSERT_SALES_PER_DAY_AS_WRITTEN_SQL = _with_accepted("""
, ms AS (
  SELECT transaction_date AS instant, SUM(CAST(total_amount AS DECIMAL(38,9))) AS total, max(seq) AS last_seq
  FROM t GROUP BY transaction_date
), n AS (
  SELECT CAST(instant AS DATE) AS transaction_date, CAST(arg_max(total, last_seq) AS DOUBLE) AS total_sales
  FROM ms GROUP BY 1
)
SELECT transaction_date, total_sales FROM n
UNION ALL
SELECT transaction_date, total_sales FROM prior_sales_per_day p
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.transaction_date = p.transaction_date)
""")

# Streaming jobs end where the batch jobs over the same messages end.
STREAM_ORACLE_SQL: dict[str, str] = {
    "live_sales_job": SALES_BACKFILL_JOB_SQL,
    "stream_transactions_upsert": UPSERT_TRANSACTIONS_SQL,
    "stream_category_totals": UPSERT_SALES_PER_CATEGORY_SQL,
    "stream_category_day_totals": UPSERT_SALES_PER_CATEGORY_DAY_SQL,
    "stream_daily_totals": UPSERT_SALES_PER_DAY_SQL,
    "stream_daily_totals_as_written": UPSERT_SALES_PER_DAY_AS_WRITTEN_SQL,
    "stream_monthly_totals": UPSERT_SALES_PER_MONTH_SQL,
    "stream_search_index": INDEX_TRANSACTIONS_SQL,
    "stream_console_echo": DECODE_TRANSACTIONS_SQL,
    "stream_decode_quarantine": DECODE_REJECTS_SQL,
    "stream_running_category_totals": RUNNING_CATEGORY_TOTALS_SQL,
    "stream_running_millisecond_totals": RUNNING_MILLISECOND_TOTALS_SQL,
    "stream_running_monthly_totals": RUNNING_MONTHLY_TOTALS_SQL,
}
