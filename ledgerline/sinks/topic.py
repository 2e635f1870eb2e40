"""Publishing messages: to a Kafka topic, or to a message folder for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_message_folder(messages: DataFrame, path: str) -> None:
    """Write ``seq, msg_key, msg_value`` rows, stamped with the write time, as Parquet."""
    stamped = messages.select("seq", "msg_key", "msg_value", F.current_timestamp().alias("msg_time"))
    stamped.write.mode("append").parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send each message to the topic, keyed by its transaction id.

    Needs the Kafka connector on the classpath; the producer retries and
    acknowledges as the connector's ``kafka.*`` options say.
    """
    records = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
