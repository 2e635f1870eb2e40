"""Message sources and decoding."""

from ledgerline.sources.decode import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    accepted_transactions,
    decode_messages,
    distinct_messages,
    rejected_messages,
    strict_transactions,
)
from ledgerline.sources.topic import (
    read_kafka_batch,
    read_kafka_stream,
    read_message_stream,
    read_messages,
    read_topic,
)

__all__ = [
    "ACCEPTED",
    "REJECTED",
    "SKIPPED",
    "accepted_transactions",
    "decode_messages",
    "distinct_messages",
    "rejected_messages",
    "strict_transactions",
    "read_kafka_batch",
    "read_kafka_stream",
    "read_message_stream",
    "read_messages",
    "read_topic",
]
