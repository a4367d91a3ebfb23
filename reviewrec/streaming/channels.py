"""Message channels: where requests and responses are published and read.

A channel is either a Kafka topic (format ``kafka``, with the usual
``kafka.bootstrap.servers`` and ``topic``/``subscribe`` options) or a folder
of message files.  Both yield the same columns: ``topic_partition``,
``msg_offset``, ``ts`` and the text ``value``.  Messages carry no key.

A folder channel keeps each publish in its own sub-folder.  Publishing again
under the same name replaces that sub-folder, so a streaming micro-batch that
is replayed after a failure publishes its messages once, not twice.  It is a
stand-in for a topic on shared storage: each publish also notes the next free
offset under ``_next``, so numbering new messages doesn't read the old ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import folder_names, path_exists
from ..schema import REQUEST_LOG_SCHEMA

# Sub-folder of a folder channel whose file names say which offset follows each publish.
_NEXT = "_next"
MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "ts", "value")


@dataclass(frozen=True)
class Channel:
    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def subscribe(spark: SparkSession, channel: Channel, starting: str | None = None, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame of the channel's messages.

    ``starting`` is the starting offset, 'latest' or 'earliest'; Kafka topics
    start at the latest by default.  A folder can only be read from its first
    file, new files are picked up as they land; 'latest' is refused there.
    """
    if channel.is_kafka:
        reader = spark.readStream.format("kafka").options(**channel.options).option("startingOffsets", starting or "latest")
        return _from_kafka(reader.load())
    if starting == "latest":
        raise ValueError("a folder channel can't start at its latest message; read it from the earliest one")
    reader = spark.readStream.format(channel.format).options(**channel.options).schema(REQUEST_LOG_SCHEMA)
    reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(channel.path).select(*MESSAGE_COLUMNS)


def replay(spark: SparkSession, channel: Channel) -> DataFrame:
    """All messages currently in the channel, as a batch DataFrame."""
    if channel.is_kafka:
        df = spark.read.format("kafka").options(**channel.options).option("startingOffsets", "earliest").load()
        return _from_kafka(df)
    reader = spark.read.format(channel.format).options(**channel.options).schema(REQUEST_LOG_SCHEMA)
    return reader.option("recursiveFileLookup", "true").load(channel.path)


def publish(values: DataFrame, channel: Channel, name: str | None = None) -> None:
    """Append messages (a ``value`` column) to the channel.

    A folder channel numbers the new messages after the ones it holds, in
    partition 0, stamped with the current time, and writes them to the
    sub-folder ``name`` (a fresh one by default).  A name that has already
    been published in full is left as it is, so a replayed batch isn't
    delivered twice.
    """
    if channel.is_kafka:
        values.select(F.col("value").cast("string").alias("value")).write.format("kafka").options(**channel.options).save()
        return
    spark = values.sparkSession
    target = f"{channel.path}/{name or uuid.uuid4().hex}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    base = _next_offset(spark, channel)
    numbered = values.select(
        F.lit(0).cast("int").alias("topic_partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.current_timestamp().alias("ts"),
        F.col("value").cast("string").alias("value"),
    )
    numbered.write.format(channel.format).options(**channel.options).mode("overwrite").save(target)
    _note_next(spark, channel, [target.rsplit("/", 1)[1]], base)


def _next_offset(spark: SparkSession, channel: Channel) -> int:
    """The first free offset of a folder channel, from the notes of earlier publishes.

    Messages are only read where a note is missing, because they were put there
    by hand or their publisher was stopped before it left one.
    """
    noted = folder_names(spark, f"{channel.path}/{_NEXT}")
    base = max([0, *(int(name.rsplit("=", 1)[1]) for name in noted)])
    known = {name.rsplit("=", 1)[0] for name in noted}
    missing = [name for name in folder_names(spark, channel.path) if not name.startswith(("_", ".")) and name not in known]
    return _note_next(spark, channel, missing, base) if missing else base


def _note_next(spark: SparkSession, channel: Channel, names: list[str], base: int) -> int:
    """Note the offset after the messages in the given sub-folders, as the name of an empty file."""
    reader = spark.read.format(channel.format).options(**channel.options).schema(REQUEST_LOG_SCHEMA).option("recursiveFileLookup", "true")
    last = reader.load([f"{channel.path}/{name}" for name in names]).agg(F.max("msg_offset")).first()[0]
    following = max(base, -1 if last is None else last + 1)
    for name in names:
        note = spark._jvm.org.apache.hadoop.fs.Path(f"{channel.path}/{_NEXT}/{name}={following}")
        note.getFileSystem(spark._jsc.hadoopConfiguration()).create(note, True).close()
    return following
