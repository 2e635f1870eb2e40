"""The transaction topic: raw messages ``(seq, msg_key, msg_value, msg_time)``.

``seq`` is the arrival order (the offset); ``msg_time`` is when the topic
stored the message. Batch reads take the whole topic from its earliest
message; streaming reads start from the earliest message when no checkpoint
holds a position, then resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Bits of a packed Kafka position kept for the offset; the partition takes the rest.
OFFSET_BITS = 44

# A topic of fewer splits than this for each core is spread before decoding.
SPLITS_PER_CORE = 3


def read_messages(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """All stored message rows of a message folder or file, copies included.

    Decoding is the costly step and runs where the rows are read. Files are
    split by bytes, but a row group is read as a whole, so some splits have no
    rows and others hold a large row group. A topic of few splits is therefore
    first spread evenly over the cores by a hash of seq; the copies of a message
    then share a partition, so the later seq de-duplication needs no shuffle of
    its own. A topic stored in many splits is decoded in place.
    """
    frame = spark.read.parquet(path).select(*MESSAGE_COLUMNS)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        splits = frame.rdd.getNumPartitions()
        if splits < SPLITS_PER_CORE * cores:
            # As many partitions as keep all cores busy to the end.
            frame = frame.repartition(max(1, -(-splits // cores)) * cores, "seq")
    return frame


def read_topic(messages: DataFrame) -> DataFrame:
    """One row per distinct seq, exactly as stored.

    Rows that repeat a seq are redeliveries of one message. Nothing is decoded,
    trimmed or dropped: null keys and null, empty or malformed payloads stay.
    Copies are identical rows, so the de-duplication is a ``distinct``: a hash
    aggregate whose map-side combine folds the copies of a message before the
    shuffle, however many there are.
    """
    return messages.select(*MESSAGE_COLUMNS).distinct()


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None,
                        path_glob: str | None = None,
                        spread: int | None = None) -> DataFrame:
    """A streaming read of message files under ``path``, oldest file first.

    A new checkpoint starts from the earliest file; a restarted query resumes
    after the last file its checkpoint committed. A file is one task, so a
    micro-batch of few large files can be ``spread`` over that many
    partitions by a hash of seq before decoding; with the session's shuffle
    partition count, the seq de-duplication state then needs no second
    shuffle.
    """
    reader = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob is not None:
        reader = reader.option("pathGlobFilter", path_glob)
    frame = reader.parquet(path).select(*MESSAGE_COLUMNS)
    if spread:
        frame = frame.repartition(spread, "seq")
    return frame


def kafka_position_seq(partition_col: str = "partition", offset_col: str = "offset"):
    """A bigint arrival position packed from a Kafka partition and offset.

    Messages are keyed by transaction id, so one id always lands in one
    partition and the offset orders its versions.
    """
    return (F.col(partition_col).cast("bigint") * F.lit(1 << OFFSET_BITS)) + F.col(offset_col)


def kafka_options(bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options of the topic: one topic, earliest offsets by default."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def _from_kafka(frame: DataFrame) -> DataFrame:
    return frame.select(
        kafka_position_seq().alias("seq"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a message stream; needs the Kafka connector on the classpath."""
    options = kafka_options(bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger)
    return _from_kafka(spark.readStream.format("kafka").options(**options).load())


def read_kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The whole topic from its earliest retained message, as one batch."""
    options = kafka_options(bootstrap_servers, topic)
    options.pop("maxOffsetsPerTrigger", None)
    options["endingOffsets"] = "latest"
    return _from_kafka(spark.read.format("kafka").options(**options).load())


def land_topic(messages: DataFrame, folder: str, slices: int,
               only: list[int] | None = None) -> list[str]:
    """Land stored messages as message files for replay, in arrival order.

    The seq range is cut into ``slices`` consecutive slices and each slice is
    written by its own job, one after the other, so a file stream reading the
    folder oldest-first delivers the messages in seq order. Copies of a
    message share its seq and land in the same slice. ``only`` lands some
    slices now and leaves the rest for a later call. All tasks write a slice
    together, one file each, so a micro-batch should take whole slices.
    Returns the folders written, in delivery order.
    """
    bounds = messages.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        # An empty topic still lands one empty file, so a stream over the folder starts.
        path = f"{folder.rstrip('/')}/part-00000"
        messages.select(*MESSAGE_COLUMNS).limit(0).write.mode("overwrite").parquet(path)
        return [path]
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, -(-(hi - lo + 1) // max(1, slices)))
    written = []
    for part, start in enumerate(range(lo, hi + 1, step)):
        if only is not None and part not in only:
            continue
        path = f"{folder.rstrip('/')}/part-{part:05d}"
        piece = messages.where((F.col("seq") >= start) & (F.col("seq") < start + step))
        piece.select(*MESSAGE_COLUMNS).write.mode("overwrite").parquet(path)
        written.append(path)
    return written
