"""Tables that cut a job into parts."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import fresh_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps read the files, so the work before them is neither repeated
    nor lost with an executor.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written.

    It does so once the plans that made them are collected as garbage, by
    default every half hour; asking for it between large steps keeps the disk
    they take to that of one step.  The first collection releases the plans, the
    second their shuffles.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
