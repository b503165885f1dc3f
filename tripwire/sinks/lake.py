"""Parquet lake partitioned by event date, written idempotently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.sinks.compaction import read_merged


def write_partitioned(df: DataFrame, path: str, partition_cols=("event_date",)) -> None:
    """Overwrite exactly the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite makes a rerun over the same days replace those
    days instead of appending a second copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_lake_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch into the lake under (event_date, batch_id) partitions.

    Replaying a batch id rewrites that batch's partitions only, so reading
    the lake back gives each row once.
    """
    write_partitioned(df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), path, ("event_date", "batch_id"))


def read_lake(spark: SparkSession, path: str, schema: T.StructType = None) -> DataFrame:
    """Read the lake back with ``event_date`` as a column and the batch bookkeeping dropped.

    Batches whose small files were merged are read from the merged files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return read_merged(spark, path, df)[0].drop("batch_id") if "batch_id" in df.columns else df


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a whole table folder (quarantine, dead letters, state tables)."""
    df.write.mode("overwrite").parquet(path)
