"""Run folders and the run clock.

Jobs that write (lakes, quarantines, state tables, stream checkpoints) put
their output under a fresh folder below the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for this purpose. Only a session whose
executors are threads of the driver may leave it unset; its warehouse folder is
used then. Nothing here deletes anything.
"""

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOW_CONF = "tripwire.now_ms"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_tripwire")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return os.path.join(work_root(spark), "tripwire", name, f"{stamp}-{uuid.uuid4().hex[:10]}")


def run_clock(spark: SparkSession, now_ms=None, txns: DataFrame = None, latest_ms=None) -> int:
    """The run's clock in epoch milliseconds.

    An explicit ``now_ms`` wins, then the session setting ``tripwire.now_ms``.
    Otherwise, for a batch over landed transactions, the latest swipe time in
    the input (``latest_ms``, if the caller knows it): reruns over the same
    input then give the same output. Without input, the wall clock.
    """
    if now_ms is not None:
        return int(now_ms)
    conf = spark.conf.get(NOW_CONF, None)
    if conf:
        return int(conf)
    if latest_ms is not None:
        return int(latest_ms)
    if txns is not None:
        latest = txns.agg(F.max("timestamp_ms")).first()[0]
        if latest is not None:
            return int(latest)
    return int(time.time() * 1000)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh run folder and read it back.

    Used where a job reads an expensive intermediate (such as the decoded,
    validated feed) more than once: the later passes then scan a columnar
    table with pruning and pushdown instead of parsing JSON again, and the
    lineage is cut, so a lost executor does not recompute the decode.
    """
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
