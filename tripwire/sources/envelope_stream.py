"""The transaction topic as a stream of broker envelopes.

In production the stream comes from Kafka, with ``maxOffsetsPerTrigger`` as
the per-trigger cap. Envelopes landed as files are replayed through the file
source instead: :func:`land_envelopes` writes them in arrival order into
small files with rising modification times, and :func:`envelope_stream`
reads a fixed number of consecutive files per trigger. Micro-batches thus
follow arrival order, never exceed the cap, and large ones still arrive in
several splits, so decoding runs on all cores.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from tripwire.schemas import ARRIVAL_COLUMNS, ENVELOPE

DEFAULT_MAX_ROWS = 50_000
TASK_ROWS = 5_000  # with fewer, starting a task and writing its files takes longer than the task's work
FILES_PER_SLICE = 20


def files_per_trigger(spark: SparkSession, max_rows_per_trigger: int) -> int:
    """Files read per trigger: one per core, so a micro-batch decodes in parallel, but none of less than ``TASK_ROWS``."""
    return max(1, min(spark.sparkContext.defaultParallelism, int(max_rows_per_trigger) // TASK_ROWS))


def file_rows(spark: SparkSession, max_rows_per_trigger: int) -> int:
    """File size that keeps ``files_per_trigger`` files within the per-trigger cap."""
    return max(1, int(max_rows_per_trigger) // files_per_trigger(spark, max_rows_per_trigger))


def land_envelopes(spark: SparkSession, envelopes: DataFrame, folder: str, max_rows_per_trigger: int = DEFAULT_MAX_ROWS) -> int:
    """Write envelopes into ``folder`` as arrival-ordered files for a capped replay.

    Files hold at most ``max_rows_per_trigger / files_per_trigger`` rows.
    Range partitioning on the arrival order gives contiguous slices of about
    ``FILES_PER_SLICE`` files, all full but the last; files
    are then stamped with modification times in slice order, which is the
    order in which the file source picks them up. Returns the number of files.
    """
    per_file = file_rows(spark, max_rows_per_trigger)
    rows = envelopes.count()
    slices = max(1, math.ceil(rows / (per_file * FILES_PER_SLICE)))
    (
        envelopes.select(*[f.name for f in ENVELOPE.fields])
        .repartitionByRange(slices, *ARRIVAL_COLUMNS)
        .sortWithinPartitions(*ARRIVAL_COLUMNS)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", per_file)
        .parquet(folder)
    )
    return _stamp_in_order(spark, folder)


def _landed_files(spark: SparkSession, folder: str):
    """The folder's store and its data files in (task, file sequence) order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [status.getPath() for status in store.listStatus(path)]

    def order(file):
        name = file.getName()
        return int(name.split("-")[1]), int(name.split("-c")[-1].split(".")[0])

    found = [f for f in files if f.getName().startswith("part-") and f.getName().endswith(".parquet")]
    return store, sorted(found, key=order)


def _stamp_in_order(spark: SparkSession, folder: str) -> int:
    """Give the data files rising modification times in arrival order."""
    store, files = _landed_files(spark, folder)
    base = 1_000_000_000_000  # a fixed epoch-ms base keeps reruns identical
    for i, file in enumerate(files):
        store.setTimes(file, base + i * 1000, -1)
    return len(files)


def deliver(spark: SparkSession, waiting: str, folder: str, share: float = 1.0) -> int:
    """Move the next ``share`` of the files in ``waiting`` to ``folder``, one by one in arrival order.

    A stream that reads ``folder`` meanwhile never sees a file before an
    earlier one. Both folders are to be in one store. Returns the number of files.
    """
    store, files = _landed_files(spark, waiting)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store.mkdirs(to)
    files = files[: math.ceil(len(files) * share)]
    for file in files:
        if not store.rename(file, to):
            raise OSError(f"could not move {file} to {folder}")
    return len(files)


def envelope_stream(
    spark: SparkSession, source: str = None, max_rows_per_trigger: int = DEFAULT_MAX_ROWS, kafka_options=None
) -> DataFrame:
    """Stream of envelopes (key, value, topic, partition, offset, timestamp, timestampType).

    With ``kafka_options`` (bootstrap servers, topic subscription) this reads
    Kafka from the earliest offsets with ``maxOffsetsPerTrigger``. Otherwise it
    reads a landed folder a fixed number of files per trigger; together they hold at most
    ``max_rows_per_trigger`` rows in total when landed with :func:`land_envelopes`.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        reader = reader.option("maxOffsetsPerTrigger", int(max_rows_per_trigger))
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load()
    return (
        spark.readStream.schema(ENVELOPE)
        .option("maxFilesPerTrigger", files_per_trigger(spark, max_rows_per_trigger))
        .parquet(source)
    )
