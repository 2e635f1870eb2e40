"""Schemas, keys and the field-name mapping between messages and tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Message payload member names (camelCase) and the table column each maps to,
# in the order of the transaction record.
FIELD_TO_COLUMN: dict[str, str] = {
    "transactionId": "transaction_id",
    "productId": "product_id",
    "productName": "product_name",
    "productCategory": "product_category",
    "productPrice": "product_price",
    "productQuantity": "product_quantity",
    "productBrand": "product_brand",
    "totalAmount": "total_amount",
    "currency": "currency",
    "customerId": "customer_id",
    "transactionDate": "transaction_date",
    "paymentMethod": "payment_method",
}

# Member order of a published message: the producer adds totalAmount last.
MESSAGE_FIELD_ORDER: list[str] = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productPrice",
    "productQuantity",
    "productBrand",
    "currency",
    "customerId",
    "transactionDate",
    "paymentMethod",
    "totalAmount",
]

# Member order of a search document: the transaction record order.
DOCUMENT_FIELD_ORDER: list[str] = list(FIELD_TO_COLUMN)

STRING_FIELDS = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productBrand",
    "currency",
    "customerId",
    "paymentMethod",
]
NUMBER_FIELDS = ["productPrice", "productQuantity", "totalAmount"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("msg_value", T.StringType(), True),
        T.StructField("msg_time", T.TimestampType(), False),
    ]
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("product_price", T.DoubleType(), True),
        T.StructField("product_quantity", T.IntegerType(), True),
        T.StructField("product_brand", T.StringType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("transaction_date", T.TimestampType(), True),
        T.StructField("payment_method", T.StringType(), True),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# A decoded message: its arrival position plus the transaction row.
DECODED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)] + TRANSACTION_SCHEMA.fields
)
DECODED_COLUMNS = [f.name for f in DECODED_SCHEMA.fields]

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("msg_value", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

SALES_PER_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)
SALES_PER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)
SALES_PER_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType(), True),
        T.StructField("_id", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)


class TableSpec:
    """A keyed output table: its name, schema and primary key."""

    def __init__(self, name: str, schema: T.StructType, key: list[str]):
        self.name = name
        self.schema = schema
        self.key = list(key)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]

    def __repr__(self) -> str:
        return f"TableSpec({self.name!r}, key={self.key!r})"


TRANSACTIONS_TABLE = TableSpec("transactions", TRANSACTION_SCHEMA, ["transaction_id"])
SALES_PER_CATEGORY_TABLE = TableSpec(
    "sales_per_category", SALES_PER_CATEGORY_SCHEMA, ["transaction_date", "category"]
)
SALES_PER_DAY_TABLE = TableSpec("sales_per_day", SALES_PER_DAY_SCHEMA, ["transaction_date"])
SALES_PER_MONTH_TABLE = TableSpec("sales_per_month", SALES_PER_MONTH_SCHEMA, ["year", "month"])

OUTPUT_TABLES = [
    TRANSACTIONS_TABLE,
    SALES_PER_CATEGORY_TABLE,
    SALES_PER_DAY_TABLE,
    SALES_PER_MONTH_TABLE,
]

INDEX_NAME = "transactions"

# Quarantine of rejected messages, one row per seq.
REJECTS_TABLE = TableSpec("rejects", REJECT_SCHEMA, ["seq"])
# Records the console printed, one row per seq.
CONSOLE_TABLE = TableSpec("console", DECODED_SCHEMA, ["seq"])
