"""Bulk indexing of search documents.

Each partition of a document DataFrame is sent as ``_bulk`` requests, one
``index`` action per document, in chunks bounded by action count and bytes.
Items that fail with a retryable status (429 or 5xx, or a request that does
not get through) are sent again with exponential backoff; items that still
fail are reported with their status and error, never dropped silently.
Indexing under the transaction id makes delivery idempotent: sending a
document again changes nothing.

The transport is a small object with ``send(body: bytes) -> dict`` that
returns the parsed bulk response. :class:`HttpTransport` posts to a search
server; :class:`AcceptingTransport` is the offline stand-in. :func:`deliver`
keeps the outcome of every delivery in a keyed table, from which
:func:`index_content` rebuilds what the index holds.
"""

from __future__ import annotations

import json
import logging
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.documents import document_source, indexable
from ledgerline.operators.latest import latest_per_key, latest_transactions
from ledgerline.schemas import INDEX_NAME, TableSpec

LOG = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "_index string, _id string, source string, _version bigint, "
    "status int, error string, attempts int"
)

# Delivery settings of the live job: exponential backoff, 2 retries, 1 s base.
DEFAULT_RETRIES = 2
DEFAULT_BASE_DELAY = 1.0
DEFAULT_MAX_ACTIONS = 1000
DEFAULT_MAX_BYTES = 1 << 20


def bulk_body(actions: list[tuple[str, str, str]]) -> bytes:
    """NDJSON body of a bulk request: an action line, then the document."""
    lines = []
    for index, doc_id, source in actions:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
        lines.append(source)
    return ("\n".join(lines) + "\n").encode("utf-8")


class HttpTransport:
    """Posts bulk bodies to ``<url>/_bulk``."""

    def __init__(self, url: str, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.url = url.rstrip("/") + "/_bulk"
        self.timeout = timeout
        self.headers = {"Content-Type": "application/x-ndjson", **(headers or {})}

    def send(self, body: bytes) -> dict:
        request = urllib.request.Request(self.url, data=body, headers=self.headers, method="POST")
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.loads(response.read().decode("utf-8"))


class AcceptingTransport:
    """Offline stand-in for a search server: every item succeeds."""

    def send(self, body: bytes) -> dict:
        lines = body.decode("utf-8").splitlines()
        items = []
        for action in lines[0::2]:
            meta = json.loads(action)["index"]
            items.append({"index": {"_index": meta["_index"], "_id": meta["_id"], "status": 201}})
        return {"errors": False, "items": items}


def _retryable(status: int) -> bool:
    return status == 429 or status >= 500


def send_with_retries(transport, actions: list[tuple[str, str, str]],
                      retries: int = DEFAULT_RETRIES, base_delay: float = DEFAULT_BASE_DELAY,
                      sleep: Callable[[float], None] = time.sleep) -> list[tuple[int, str | None, int]]:
    """Send one chunk; returns ``(status, error, attempts)`` per action, in order."""
    outcome: list[tuple[int, str | None, int] | None] = [None] * len(actions)
    pending = list(range(len(actions)))
    attempt = 0
    while pending:
        attempt += 1
        body = bulk_body([actions[i] for i in pending])
        try:
            response = transport.send(body)
            items = response.get("items", [])
            if len(items) != len(pending):
                raise ValueError(f"bulk response has {len(items)} items for {len(pending)} actions")
            results = []
            for item in items:
                result = next(iter(item.values()))
                status = int(result.get("status", 500))
                error = result.get("error")
                results.append((status, None if error is None else json.dumps(error)))
        except Exception as err:  # the request did not get through: retry every item
            results = [(503, f"request failed: {err}")] * len(pending)
        retry = []
        for i, (status, error) in zip(pending, results):
            if status < 300:
                outcome[i] = (status, None, attempt)
            elif _retryable(status) and attempt <= retries:
                retry.append(i)
            else:
                outcome[i] = (status, error, attempt)
        if retry:
            sleep(base_delay * (2 ** (attempt - 1)))
        pending = retry
    return [o for o in outcome]  # every slot is filled once pending is empty


def _chunks(frame: pd.DataFrame, max_actions: int, max_bytes: int) -> Iterator[pd.DataFrame]:
    start, size = 0, 0
    sizes = sum(frame[name].fillna("").str.encode("utf-8").str.len() for name in ("source", "_id")) + 64
    for pos, item_size in enumerate(sizes.tolist()):
        if pos > start and (pos - start >= max_actions or size + item_size > max_bytes):
            yield frame.iloc[start:pos]
            start, size = pos, 0
        size += item_size
    if start < len(frame):
        yield frame.iloc[start:]


def send_documents(docs: DataFrame, transport_factory: Callable[[], object],
                   max_actions: int = DEFAULT_MAX_ACTIONS, max_bytes: int = DEFAULT_MAX_BYTES,
                   retries: int = DEFAULT_RETRIES, base_delay: float = DEFAULT_BASE_DELAY) -> DataFrame:
    """Send ``_index, _id, source, _version`` rows; returns one result row per document.

    Runs in the executors through ``mapInPandas``: each task opens its own
    transport and sends its partition in bounded chunks. The result is lazy;
    writing or counting it sends the documents.
    """

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            for chunk in _chunks(batch.reset_index(drop=True), max_actions, max_bytes):
                actions = list(zip(chunk["_index"], chunk["_id"], chunk["source"]))
                results = send_with_retries(transport, actions, retries, base_delay)
                out = chunk[["_index", "_id", "source", "_version"]].copy()
                out["status"] = [r[0] for r in results]
                out["error"] = [r[1] for r in results]
                out["attempts"] = [r[2] for r in results]
                yield out

    rows = docs.select("_index", "_id", "source", F.col("_version").cast("bigint"))
    return rows.mapInPandas(send_partition, RESULT_SCHEMA)


DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType(), True),
        T.StructField("_id", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("attempts", T.IntegerType(), True),
    ]
)
# Every delivery of a document, kept to rebuild the offline index and to report failures.
DELIVERIES_TABLE = TableSpec("index_deliveries", DELIVERY_SCHEMA, ["_index", "_id"])


def deliver(store, docs: DataFrame, commit: str, transport_factory: Callable[[], object],
            max_actions: int = DEFAULT_MAX_ACTIONS, max_bytes: int = DEFAULT_MAX_BYTES,
            retries: int = DEFAULT_RETRIES, base_delay: float = DEFAULT_BASE_DELAY) -> None:
    """Send documents and record each delivery's outcome as one commit.

    The documents are sent once, by the write of the outcome log; a replayed
    commit sends them again, which the index absorbs because ids repeat.
    """
    store.create(DELIVERIES_TABLE)
    results = send_documents(docs, transport_factory, max_actions, max_bytes, retries, base_delay)
    store.write(DELIVERIES_TABLE.name, results, commit)
    failed = store.changes(DELIVERIES_TABLE.name, [commit]).where(F.col("status") >= 300).count()
    if failed:
        LOG.warning("%d documents of %s still failed after their retries; see failed_deliveries", failed, commit)


def index_content(store, value: Column | None = None) -> DataFrame:
    """The index as deliveries left it: per id, the newest delivered document.

    With ``value``, an expression of ``source``, its result takes the place of the
    document, so that whole documents are not shuffled.
    """
    delivered = store.changes(DELIVERIES_TABLE.name).where(F.col("status") < 300)
    if value is not None:
        delivered = delivered.withColumn("source", value)
    latest = latest_per_key(delivered.select("_index", "_id", "source", "_version"), ["_index", "_id"], "_version")
    return latest.select("_index", "_id", "source")


def failed_deliveries(store) -> DataFrame:
    """Documents whose last delivery still failed after its retries."""
    rows = store.changes(DELIVERIES_TABLE.name)
    latest = latest_per_key(rows, ["_index", "_id"], "_version")
    return latest.where(F.col("status") >= 300)


def versioned_actions(txns: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Index actions of transactions with an id, versioned by their seq."""
    rows = indexable(txns)
    return rows.select(
        F.lit(index).alias("_index"),
        F.col("transaction_id").alias("_id"),
        document_source(rows).alias("source"),
        F.col("seq").alias("_version"),
    )


def index_newest(store, txns: DataFrame, commit: str, **delivery) -> None:
    """Index the newest accepted message of each id; older ones would be replaced anyway."""
    deliver(store, versioned_actions(latest_transactions(txns)), commit, **delivery)


def write_bulk_files(docs: DataFrame, path: str) -> None:
    """Write ``_index, _id, source`` rows as NDJSON bulk bodies, for loading later.

    Each line pair is an ``index`` action and its document; every file is a
    valid ``_bulk`` request body.
    """
    action = F.to_json(F.struct(F.struct(F.col("_index"), F.col("_id")).alias("index")))
    lines = docs.select(F.concat_ws("\n", action, F.col("source")).alias("value"))
    lines.write.mode("overwrite").text(path)
