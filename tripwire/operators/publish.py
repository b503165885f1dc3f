"""Keyed JSON messages for the transaction topic."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.schemas import TXN_FIELDS


def keyed_messages(txns: DataFrame, topic: str) -> DataFrame:
    """Key = user id as decimal UTF-8 text; value = UTF-8 JSON of the eight fields.

    JSON has no infinity; an infinite amount is written as a number too large
    for a double, which decodes to infinity again.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in TXN_FIELDS]))
    value = F.replace(value, F.lit('"amount":"Infinity"'), F.lit('"amount":1e999'))
    return txns.select(
        F.encode(F.col("user_id").cast("string"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(spark: SparkSession, messages: DataFrame, folder: str, kafka_options=None) -> DataFrame:
    """Send messages to Kafka (given connection options) or to an envelope-shaped folder.

    Returns what was published: the folder read back, or the messages.
    """
    if kafka_options:
        writer = messages.write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return messages
    messages.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select("key", "value", "topic")


def envelope_folder(folder: str) -> str:
    return os.path.join(folder, "messages")
